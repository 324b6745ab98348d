"""Data quality checks for brood record errors that would otherwise reach the archive unnoticed."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.functions.dates import iso_date, utc_date
from nestcensus.functions.text import concat_matching_conditions
from nestcensus.operators.abundance import (
    HAS_CLUTCH_TYPE,
    HAS_EVENT_KEY,
    IS_FIRST_CLUTCH,
    filter_first_clutches,
)
from nestcensus.operators.georeference import BOX_KEY, filter_valid_box_locations
from nestcensus.operators.joins import (
    null_safe_join,
    generate_pairs_within_groups,
    estimate_num_partitions,
)
from nestcensus.schemas import EVENT_KEY
from nestcensus.sources.workspace import materialize

_LAY_DATE_COLUMNS = {
    "earliest": "laydate_min",
    "observed": "laydate_observed",
    "latest": "laydate_max",
}


def flag_brood_problems(broods: DataFrame) -> DataFrame:
    """Add a ``problems`` column listing why a record would be dropped, misclassified or misdated.

    The column is an empty string for records that pass every check.
    """
    problems = concat_matching_conditions(
        missing_key=f"NOT ({HAS_EVENT_KEY})",
        clutch_type=f"({HAS_CLUTCH_TYPE}) IS NOT TRUE",
        bad_date=" OR ".join(
            f"{raw} IS NOT NULL AND {parsed} IS NULL"
            for parsed, raw in _LAY_DATE_COLUMNS.items()
        ),
        no_date="observed IS NULL AND (earliest IS NULL OR latest IS NULL)",
        date_order="earliest > observed OR observed > latest OR earliest > latest",
        wrong_year=" OR ".join(
            f"year({parsed}) != breedingseason" for parsed in _LAY_DATE_COLUMNS
        ),
    )
    with_dates = broods.selectExpr(
        "*",
        *(f"{iso_date(raw)} AS {parsed}" for parsed, raw in _LAY_DATE_COLUMNS.items()),
    )
    # The explode blocks predicate pushdown. Spark would otherwise inline the expression into a
    # downstream filter and parse each date many times.
    return with_dates.selectExpr(
        f"* EXCEPT ({', '.join(_LAY_DATE_COLUMNS)})",
        f"explode(array({problems})) AS problems",
    )


def find_orphan_values(
    rules: Mapping[str, tuple[DataFrame, str, DataFrame]],
) -> DataFrame:
    """Find non-null values missing from the reference, per (table, column, reference) rule."""
    # Avoid an anti join: Spark would push it below the aggregation and shuffle every row of a
    # skewed key.
    orphans = (
        table.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .count()
        .join(
            reference.groupBy(column).agg(*exprs("count(*) AS found")), column, "left"
        )
        .filter("found IS NULL")
        .selectExpr(f"'{rule}' AS rule", f"{column} AS code", "count AS row_count")
        for rule, (table, column, reference) in rules.items()
    )
    return reduce(DataFrame.unionByName, orphans)


def site_completeness(
    broods: DataFrame, locations: DataFrame, species_codes: DataFrame
) -> DataFrame:
    """Count records with each required archive field, and late arrivals, per site and season."""
    located_boxes = (
        filter_valid_box_locations(locations)
        .selectExpr(*BOX_KEY, "true AS is_located")
        .distinct()
    )
    known_species = species_codes.selectExpr("species", "true AS is_listed")
    flagged_broods = broods.selectExpr(
        *EVENT_KEY,
        "locationid",
        f"{HAS_CLUTCH_TYPE} AS is_typed",
        f"{iso_date('laydate_observed')} AS lay_date",
        f"year({utc_date('received_at')}) > breedingseason AS is_late",
    )
    return (
        null_safe_join(
            null_safe_join(flagged_broods, known_species, ["species"]),
            located_boxes,
            BOX_KEY,
        )
        .groupBy("popid", "breedingseason")
        .agg(
            *exprs(
                "count(*) AS records",
                "count_if(is_typed) AS typed",
                "count(is_listed) AS identified",
                "count(lay_date) AS dated",
                "count(is_located) AS located",
                "count_if(is_late) AS late",
            )
        )
    )


def pair_count_inflation(broods: DataFrame) -> DataFrame:
    """Find events whose count drops after deduplicating by brood and then by ringed female.

    Nearly every record is its own group, so records are first repartitioned by event key, with a
    partition count that scales with the input, and only then aggregated.
    """
    return (
        filter_first_clutches(broods)
        .repartition(estimate_num_partitions(broods), *EVENT_KEY)
        .groupBy(*EVENT_KEY, "broodid")
        .agg(*exprs("count(*) AS records", "min(femaleid) AS femaleid"))
        .groupBy(*EVENT_KEY)
        .agg(
            *exprs(
                "sum(records) AS n",
                "count(*) AS distinct_broods",
                "count(DISTINCT femaleid) + count_if(femaleid IS NULL) AS distinct_pairs",
            )
        )
        .filter("n > distinct_pairs")
    )


def clutch_type_audit(broods: DataFrame) -> DataFrame:
    """Find clutches whose type contradicts the order of the female's lay dates that season."""
    female_season_key = ["femaleid", "breedingseason"]
    clutches = broods.filter(
        "femaleid IS NOT NULL AND breedingseason IS NOT NULL"
    ).selectExpr(
        "broodid",
        *female_season_key,
        f"{iso_date('laydate_observed')} AS lay_date",
        f"({IS_FIRST_CLUTCH}) IS TRUE AS is_first",
    )
    # Few females have a mismatch, so only those are joined back to their clutches.
    flagged_females = (
        clutches.groupBy(*female_season_key)
        .agg(
            *exprs(
                "min(lay_date) AS earliest_date",
                "max(IF(is_first, lay_date, NULL)) AS last_first",
                "min(IF(is_first, NULL, lay_date)) AS earliest_other",
            )
        )
        .filter("last_first > earliest_date OR earliest_other = earliest_date")
    )
    is_type_mismatch = "l.is_first = (l.lay_date > r.earliest_date)"
    return (
        null_safe_join(
            clutches,
            materialize(flagged_females),
            female_season_key,
            "inner",
            is_type_mismatch,
        )
        .selectExpr(
            "broodid",
            *female_season_key,
            "lay_date",
            "IF(is_first, 'later_marked_first', 'earliest_not_first') AS finding",
            "earliest_date",
        )
        .distinct()
    )


def find_box_double_occupancy(broods: DataFrame, max_days: int = 14) -> DataFrame:
    """Find pairs of broods in the same box whose lay dates are at most ``max_days`` apart.

    Dates are bucketed into slots several times that long, and a brood near the end of a slot is
    replicated to the next. Only broods whose date is shared or close to another in the slot are
    paired, so the cost scales with the number of conflicts, not quadratically with a box's history.
    """
    slot_days = 8 * (max_days + 1)
    primary_slot, last_slot = (
        f"floor((unix_date(day) + {offset}) / {slot_days})" for offset in (0, max_days)
    )
    slot_window = "OVER (PARTITION BY locationid, popid, slot ORDER BY day)"
    min_gap = f"least(datediff(day, lag(day) {slot_window}), datediff(lead(day) {slot_window}, day))"
    box_key = ["popid", "locationid"]
    brood_dates = materialize(
        broods.filter("popid IS NOT NULL AND locationid IS NOT NULL")
        .groupBy(*box_key, "broodid")
        .agg(*exprs(f"min({iso_date('laydate_observed')}) AS day"))
    )
    # Aggregate first so that a window partition has one row per day, even if many broods share a
    # placeholder box.
    candidate_days = (
        brood_dates.groupBy(*box_key, "day")
        .count()
        .selectExpr("*", f"explode(sequence({primary_slot}, {last_slot})) AS slot")
        .selectExpr("*", f"{min_gap} AS gap")
        .filter(f"count > 1 OR gap <= {max_days}")
    )
    candidate_broods = null_safe_join(
        brood_dates, candidate_days, [*box_key, "day"], "inner"
    ).selectExpr(
        "struct(popid, locationid, slot) AS box",
        f"struct(broodid, day, slot = {primary_slot} AS is_at_home) AS brood",
    )
    return (
        generate_pairs_within_groups(materialize(candidate_broods), "box", "brood")
        .filter("brood_a.is_at_home OR brood_b.is_at_home")
        .selectExpr(
            "box.popid",
            "box.locationid",
            "brood_a.broodid AS broodid_a",
            "brood_b.broodid AS broodid_b",
            "brood_a.day AS date_a",
            "brood_b.day AS date_b",
            "abs(datediff(brood_a.day, brood_b.day)) AS days_apart",
        )
        .filter(f"days_apart <= {max_days}")
    )


def count_anomalies(
    counts: DataFrame, history_years: int = 5, min_history: int = 3, min_change: int = 5
) -> DataFrame:
    """Find counts that at least double or halve relative to the population's trailing median."""
    trailing_counts = (
        "collect_list(n) OVER (PARTITION BY popid, species ORDER BY bigint(breedingseason)"
        f" RANGE BETWEEN {history_years} PRECEDING AND 1 PRECEDING)"
    )
    median = (
        "(get(past, int((size(past) - 1) / 2)) + get(past, int(size(past) / 2))) / 2"
    )
    return (
        counts.selectExpr("*", f"sort_array({trailing_counts}) AS past")
        .selectExpr(
            *EVENT_KEY, "n", "size(past) AS history_seasons", f"{median} AS baseline"
        )
        .filter(
            f"history_seasons >= {min_history} AND abs(n - baseline) >= {min_change}"
            " AND (n >= 2 * baseline OR 2 * n <= baseline)"
        )
        .selectExpr("*", "IF(n > baseline, 'up', 'down') AS direction")
    )
