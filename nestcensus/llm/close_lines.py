"""Edit-distance similarity join on lines that aggregates links without materializing them."""

from functools import reduce

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.llm import edit_distance
from nestcensus.llm.components import find_connected_components
from nestcensus.llm.corpus import prefiltered_join, store
from nestcensus.llm.edit_distance import EditThreshold
from nestcensus.operators.joins import repartition_by_key, get_shuffle_partitions
from nestcensus.sources.workspace import release_materialized


def filter_shared_keys(entries: DataFrame) -> DataFrame:
    """Keep entries that share a key with another line, adding its indexed count as ``crowd``."""
    shared_keys = store(
        entries.groupBy("key")
        .agg(*exprs("count(*) AS n", "count_if(indexed) AS crowd"))
        .filter("n > 1 AND crowd > 0")
        .drop("n")
    )
    matched = store(prefiltered_join(entries, shared_keys, "key"))
    release_materialized(shared_keys)
    return matched


def link_similar_lines(
    entries: DataFrame, contents: DataFrame, threshold: EditThreshold, tile_size: int
) -> DataFrame:
    """Return ``n_links``, ``component`` and the ``lowest`` neighbour for each linked ``line``.

    Lines from the same template produce quadratically many links, so links are aggregated in the
    task that verifies them, and each line emits at most two. If this leaves a component split, the
    join is repeated for links between the partial components, at least halving their number.
    """
    candidates = _build_candidate_cells(entries, contents, threshold, tile_size)
    link_stats = store(
        _aggregate_links(_links(candidates.selectExpr("*", "line AS piece"), threshold))
    )
    components = find_connected_components(_build_spanning_links(link_stats))
    unresolved = link_stats
    intermediates = [candidates, link_stats, components]
    while not (
        unresolved := unresolved.filter("n_links > 2 AND lowest < highest")
    ).isEmpty():
        labelled = candidates.join(unresolved, "line", "semi").join(
            components.toDF("line", "piece"), "line"
        )
        unresolved = store(_aggregate_links(_links(labelled, threshold)))
        merged = find_connected_components(_build_spanning_links(unresolved))
        remapped = components.join(
            merged.toDF("component", "merged"), "component", "left"
        )
        components = store(
            remapped.selectExpr("node", "coalesce(merged, component) AS component")
        )
        intermediates += [unresolved, merged, components]
    result = store(
        link_stats.drop("piece", "highest").join(
            components.toDF("line", "component"), "line"
        )
    )
    release_materialized(*intermediates)
    return result


def filter_by_edit_distance(
    pairs: DataFrame, col_a: str, col_b: str, max_edits: int
) -> DataFrame:
    """Keep rows where ``col_a`` and ``col_b`` are within ``max_edits``, adding their ``distance``.

    The common prefix and suffix do not affect the distance, so they are stripped first.
    """
    # Spark would inline a plain column expression at each use; a generator evaluates it once.
    prefix_len = edit_distance.common_affix_length_sql(col_a, col_b, "left")
    suffix_len = edit_distance.common_affix_length_sql(col_a, col_b, "right")
    trimmed = (
        f"split(substr({c}, head + 1, length({c}) - head - tail) || '$', '')"
        for c in (col_a, col_b)
    )
    distance = edit_distance.banded_edit_distance_sql("core_a", "core_b", max_edits)
    return (
        pairs.selectExpr("*", f"stack(1, {prefix_len}) AS head")
        .selectExpr(
            "*",
            f"stack(1, least({suffix_len}, length({col_a}) - head, length({col_b}) - head)) AS tail",
        )
        .selectExpr("*", f"stack(1, {', '.join(trimmed)}) AS (core_a, core_b)")
        .selectExpr(*pairs.columns, f"stack(1, {distance}) AS distance")
        .filter(f"distance <= {max_edits}")
    )


def _build_candidate_cells(
    entries: DataFrame, contents: DataFrame, threshold: EditThreshold, tile_size: int
) -> DataFrame:
    """Return one row per line and key, with the verification columns and the line's other keys."""
    levels = _refine_skewed_keys(entries.join(contents, "line"), threshold, tile_size)
    characters = "explode(array(split(content, ''))) AS characters"
    candidates = store(
        reduce(DataFrame.union, levels)
        .filter("rest IS NULL")
        .groupBy("line")
        .agg(
            *exprs(
                "collect_set(struct(key, crowd)) AS entries",
                "collect_set(IF(indexed, key, NULL)) AS index_keys",
            )
        )
        .join(contents, "line")
        .selectExpr("*", characters)
        .selectExpr(
            "* EXCEPT (characters)",
            "entries.key AS probe_keys",
            "size(characters) AS size",
            *(
                f"{edit_distance.parity_signature_sql('characters', n)} AS parity_{n}"
                for n in (1, 2)
            ),
        )
        .selectExpr("* EXCEPT (entries)", "inline(entries)")
        .selectExpr(
            "*",
            f"least(ceil(10 * crowd / {tile_size}), {get_shuffle_partitions(entries)}) AS tiles",
        )
    )
    release_materialized(*levels)
    return candidates


def _refine_skewed_keys(
    entries: DataFrame, threshold: EditThreshold, tile_size: int
) -> list[DataFrame]:
    """Split skewed keys, such as those of templated lines, using sub-keys from the remaining text.

    The shared substring is removed and the remainder is partitioned and probed recursively, until
    no bucket is oversized or no text remains. Returns the materialized entries of each level.
    """
    remainder = threshold.remainder("content", "position")
    columns = (
        "key",
        "line",
        "indexed",
        "crowd",
        f"if(crowd > {tile_size}, {remainder}, NULL) AS rest",
    )
    entries = store(entries.selectExpr(*columns))
    skewed = entries.filter("rest IS NOT NULL")
    if skewed.isEmpty():
        return [entries]
    # A remainder is shorter than its line, but may contain all of that line's edits.
    threshold = EditThreshold(threshold.max_edits)
    sub_keys = f"posexplode({threshold.keys('rest', 'size')}) AS (position, own)"
    refined = skewed.selectExpr("*", "stack(1, length(rest)) AS size").selectExpr(
        "*", sub_keys
    )
    refined = refined.selectExpr(
        "xxhash64(key, own) AS key",
        "line",
        "position",
        f"indexed AND {threshold.is_indexed('position')} AS indexed",
        "rest AS content",
    )
    levels = _refine_skewed_keys(
        shared := filter_shared_keys(refined), threshold, tile_size
    )
    release_materialized(shared)
    return [entries, *levels]


def _links(candidates: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Return pairs of similar lines with different ``piece`` values, verified within the join.

    Lines indexed under a hot key are salted into tiles to spread them across tasks. The longer line
    is the probe side, and a pair is emitted only for its smallest shared key, so no deduplication
    is needed.
    """
    index = candidates.filter("array_contains(index_keys, key)").selectExpr(
        "* EXCEPT (probe_keys)", "pmod(xxhash64(line), tiles) AS tile"
    )
    probes = candidates.selectExpr(
        "* EXCEPT (index_keys)", "explode(sequence(0L, tiles - 1)) AS tile"
    )
    max_edits = threshold.max_edits
    join_condition = exprs(
        "l.key = r.key AND l.tile = r.tile AND l.piece != r.piece",
        "l.size > r.size OR l.size = r.size AND l.line > r.line",
        *(
            f"bit_count(l.parity_{n} ^ r.parity_{n}) <= {2 * n * max_edits}"
            for n in (1, 2)
        ),
        "array_min(array_intersect(l.probe_keys, r.index_keys)) = l.key",
    )
    pairs = (
        repartition_by_key(probes, "key", "tile")
        .alias("l")
        .join(
            repartition_by_key(index, "key", "tile").hint("merge").alias("r"),
            join_condition,
        )
        .select(
            "l.line", "l.piece", "l.content", "r.line", "r.piece", "r.content", "r.size"
        )
        .toDF("a", "piece_a", "text_a", "b", "piece_b", "text_b", "shorter")
    )
    similar_pairs = filter_by_edit_distance(pairs, "text_a", "text_b", max_edits)
    return similar_pairs.filter(f"distance <= {threshold.edits('shorter')}")


def _aggregate_links(links: DataFrame) -> DataFrame:
    """Count links per ``line`` and ``piece``, with the ``lowest`` and ``highest`` linked piece."""
    return (
        links.selectExpr(
            "stack(2, a, piece_a, piece_b, b, piece_b, piece_a) AS (line, piece, met)"
        )
        .groupBy("line", "piece")
        .agg(*exprs("count(*) AS n_links", "min(met) AS lowest", "max(met) AS highest"))
    )


def _build_spanning_links(link_stats: DataFrame) -> DataFrame:
    return link_stats.selectExpr("piece AS a", "explode(array(lowest, highest)) AS b")
