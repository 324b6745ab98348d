"""Diagnose and resolve species codes that do not map directly to a single taxon."""

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.functions.text import ascii_lower
from nestcensus.operators.abundance import breeding_pairs
from nestcensus.operators.joins import null_safe_join, never_broadcast
from nestcensus.operators.taxonomy import is_accepted_match
from nestcensus.sources.workspace import materialize


def species_match_report(
    broods: DataFrame, species_codes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Report the pair count, names and taxon match outcome for each code with first clutches."""
    match_counts = (
        candidates.withColumnRenamed("query_name", "binomialname")
        .groupBy("binomialname")
        .agg(
            *exprs(
                "count(*) AS found",
                f"count_if({is_accepted_match()} AND canonicalname = binomialname) AS fitting",
            )
        )
    )
    return (
        breeding_pairs(broods, ["species"])
        .join(species_codes.selectExpr("*", "true AS is_listed"), "species", "left")
        .join(match_counts, "binomialname", "left")
        .selectExpr(
            "species",
            "n AS pairs",
            "binomialname",
            "commonname",
            "coalesce(found, 0) AS candidates",
            "coalesce(fitting, 0) AS accepted",
            """CASE
                WHEN species IS NULL THEN 'no_code'
                WHEN is_listed IS NULL THEN 'unlisted'
                WHEN binomialname IS NULL THEN 'no_name'
                WHEN found IS NULL THEN 'no_candidates'
                WHEN fitting = 0 THEN 'not_accepted'
                WHEN fitting > 1 THEN 'ambiguous'
                ELSE 'matched'
            END AS outcome""",
        )
    )


def suggest_species_codes(
    broods: DataFrame, species_codes: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest known code by edit distance for each unknown code.

    Ties go to the most frequently used code. To avoid a cross join, each known code is split into
    ``max_edits + 1`` segments. Any code within ``max_edits`` must contain one segment unchanged
    near its original offset, so the segments serve as join keys.
    """
    num_segments = max_edits + 1
    normalized_code = ascii_lower("trim(species)")
    segment_start = f"int(piece_no * size / {num_segments})"
    segment_length = f"int((piece_no + 1) * size / {num_segments}) - {segment_start}"
    explode_segments = f"explode(sequence(0, {max_edits})) AS piece_no"
    explode_offsets = f"explode(sequence({-max_edits}, {max_edits}))"

    usage_counts = (
        broods.filter("species IS NOT NULL")
        .groupBy("species")
        .agg(*exprs("count(*) AS uses"))
    )
    codes = materialize(
        usage_counts.join(
            species_codes.selectExpr("species", "true AS is_listed"), "species", "full"
        )
    )
    unknown_codes = codes.filter("is_listed IS NULL")
    known_segments = (
        codes.filter("is_listed")
        .selectExpr(
            "species AS suggestion",
            "coalesce(uses, 0) AS uses",
            f"{normalized_code} AS target",
            f"length({normalized_code}) AS size",
            explode_segments,
        )
        .selectExpr(
            "*", f"substring(target, {segment_start} + 1, {segment_length}) AS piece"
        )
    )
    probe_segments = (
        unknown_codes.selectExpr(
            "species", f"{normalized_code} AS code", explode_segments
        )
        .selectExpr("*", f"{explode_offsets} AS growth")
        .selectExpr("*", "length(code) + growth AS size", f"{explode_offsets} AS shift")
        .filter(
            f"{segment_start} + shift >= 0 AND abs(shift) + abs(growth + shift) <= {max_edits}"
        )
        .selectExpr(
            "*",
            f"substring(code, {segment_start} + shift + 1, {segment_length}) AS piece",
        )
    )
    best_matches = (
        null_safe_join(
            never_broadcast(probe_segments),
            known_segments,
            ["size", "piece_no", "piece"],
            "inner",
        )
        .selectExpr("*", "levenshtein(code, target) AS edits")
        .filter(f"edits <= {max_edits}")
        .groupBy("species")
        .agg(*exprs("min(struct(edits, -uses AS rarity, suggestion)) AS best"))
    )
    return unknown_codes.join(best_matches, "species", "left").selectExpr(
        "species", "uses AS row_count", "best.suggestion", "best.edits"
    )


def resolve_accepted_keys(candidates: DataFrame) -> DataFrame:
    """Map each resolvable ``usagekey`` to its nearest ``accepted_key`` and distance in ``steps``.

    Uses pointer jumping: each key stores either its accepted key or the keys a fixed number of
    synonym hops ahead. Each self-join doubles that number, so the iteration count is logarithmic in
    the chain length. If an iteration resolves no key, only cycles and dangling references remain.
    """
    paths = candidates.filter(
        "status = 'ACCEPTED' OR status = 'SYNONYM' AND acceptedusagekey IS NOT NULL"
    ).selectExpr(
        "usagekey",
        "IF(status = 'ACCEPTED', usagekey, acceptedusagekey) AS target",
        "int(status != 'ACCEPTED') AS steps",
        "status = 'ACCEPTED' AS arrived",
    )
    stride = 1
    while True:
        paths = materialize(_select_best_paths(paths))
        progress = paths.agg(
            *exprs(
                "bool_or(NOT arrived) AS open", "max(IF(arrived, steps, -1)) AS longest"
            )
        ).first()
        if not progress.open or progress.longest < stride - 1:
            return paths.filter("arrived").selectExpr(
                "usagekey", "target AS accepted_key", "steps"
            )
        next_hops = paths.selectExpr(
            "usagekey AS target", "struct(target, steps, arrived) AS next"
        )
        extended_paths = null_safe_join(
            paths.filter("NOT arrived"), next_hops, ["target"], "inner"
        ).selectExpr(
            "usagekey", "next.target", "steps + next.steps AS steps", "next.arrived"
        )
        paths = paths.filter("arrived").unionByName(extended_paths)
        stride *= 2


def _select_best_paths(paths: DataFrame) -> DataFrame:
    """Keep each key's shortest resolved path, or its distinct unresolved paths if it has none."""
    order_by = "arrived DESC, steps, IF(arrived, target, NULL)"
    rank_expr = f"rank() OVER (PARTITION BY usagekey ORDER BY {order_by})"
    return (
        paths.distinct()
        .selectExpr("*", f"{rank_expr} AS place")
        .filter("place = 1")
        .drop("place")
    )


def count_pairs_by_accepted_taxon(
    broods: DataFrame, species_codes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count pairs per site, season and accepted taxon, combining aliases and outdated names."""
    exact_matches = candidates.filter("matchtype = 'EXACT'").selectExpr(
        "query_name AS binomialname", "usagekey"
    )
    resolved_codes = (
        exact_matches.join(resolve_accepted_keys(candidates), "usagekey")
        .groupBy("binomialname")
        .agg(*exprs("min(struct(steps, accepted_key)) AS nearest"))
        .join(species_codes, "binomialname")
        .selectExpr("species", "nearest.*")
    )
    return (
        null_safe_join(breeding_pairs(broods), resolved_codes, ["species"])
        .groupBy("popid", "breedingseason", "accepted_key")
        .agg(
            *exprs(
                "sum(n) AS pairs", "count(species) AS codes", "max(steps) AS max_steps"
            )
        )
    )
