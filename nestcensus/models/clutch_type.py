"""Classify first clutches so that records without a valid clutch type can still count as pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from nestcensus.functions import exprs
from nestcensus.functions.text import ascii_lower
from nestcensus.models import subset
from nestcensus.operators.abundance import (
    HAS_CLUTCH_TYPE,
    IS_FIRST_CLUTCH,
    with_lay_day,
)
from nestcensus.operators.joins import null_safe_join, estimate_num_partitions
from nestcensus.schemas import EVENT_KEY
from nestcensus.sources.workspace import materialize

_FEATURE_EXPRS = {
    "judged_first": (
        f"CASE {ascii_lower('trim(clutchtype_observed)')}"
        " WHEN 'first' THEN true WHEN 'second' THEN false WHEN 'replacement' THEN false END"
    ),
    "place_for_female": (
        "CASE WHEN lay_day > female_start THEN 'later' WHEN lay_day = female_start THEN 'earliest'"
        " WHEN femaleid IS NOT NULL AND lay_day IS NOT NULL THEN 'only' END"
    ),
    "weeks_after_event_start": "width_bucket(lay_day - event_start, 1, 57, 8)",
    "weeks_from_event_mean": "width_bucket(lay_day - event_mean, -14, 42, 8)",
}
"""Low-cardinality features for predicting the clutch type, most informative first."""

_PRIOR_RECORDS = 5

_TWO_BIT_VALUES = {
    "label": ("0", "1"),
    "judged_first": ("false", "true"),
    "place_for_female": ("'only'", "'earliest'", "'later'"),
}
"""Columns packed into two bits each for shuffles: 0 for null, else the value's 1-based index."""


def predict_first_clutch_probability(broods: DataFrame) -> DataFrame:
    """Return each brood's ``label``, ``subset`` and ``p_first``, fitted on the training rows.

    The prediction is the first-clutch rate among training records with the same feature values.
    Sparse groups are smoothed towards the rate of coarser groups, backing off one feature at a time.
    """
    records = materialize(_with_features(broods), "zstd")
    feature_stats = records.groupBy(*_FEATURE_EXPRS).agg(
        *exprs(
            "count_if(subset = 'train') AS trained",
            "count_if(subset = 'train' AND label = 1) AS firsts",
            "0.5D AS p_first",
        )
    )
    feature_cols = list(_FEATURE_EXPRS)
    for depth in range(1, len(feature_cols) + 1):
        window = f"OVER (PARTITION BY {', '.join(feature_cols[:depth])})"
        feature_stats = feature_stats.selectExpr(
            "* EXCEPT (p_first)",
            f"(sum(firsts) {window} + {_PRIOR_RECORDS} * p_first)"
            f" / (sum(trained) {window} + {_PRIOR_RECORDS}) AS p_first",
        )
    # Safe to broadcast: there are at most 3 * 4 * 11 * 11 feature combinations for any input.
    return null_safe_join(records, broadcast(feature_stats), _FEATURE_EXPRS).select(
        "broodid", *EVENT_KEY, "label", "subset", "p_first"
    )


def expected_pairs(predictions: DataFrame) -> DataFrame:
    """Estimate pairs per event, weighting untyped records by :func:`predict_first_clutch_probability`."""
    return (
        predictions.filter("label IS DISTINCT FROM 0")
        .groupBy(*EVENT_KEY)
        .agg(
            *exprs(
                "count(label) AS n",
                "count_if(label IS NULL) AS untyped",
                "sum(coalesce(label, p_first)) AS expected_pairs",
            )
        )
    )


def _with_features(broods: DataFrame) -> DataFrame:
    """Add window features, partitioning first by female and season and then by event.

    Both shuffles carry only the keys and one packed integer, and records without a female skip the
    first. That shuffle is range-partitioned on the female's ring id: hash partitioning would scatter
    similar rows, making compression worse as the number of partitions grows.
    """
    num_partitions = estimate_num_partitions(broods)
    female_key = ("femaleid", "breedingseason")
    female_window, event_window = (
        f"OVER (PARTITION BY {', '.join(key)})" for key in (female_key, EVENT_KEY)
    )
    judged_first_expr, clutch_order_expr, *week_exprs = (
        f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items()
    )
    min_lay_day, max_lay_day = (
        f"{agg_func}(lay_day) {female_window}" for agg_func in ("min", "max")
    )
    records = with_lay_day(broods).selectExpr(
        *EVENT_KEY,
        "femaleid",
        "broodid",
        f"IF({HAS_CLUTCH_TYPE}, int({IS_FIRST_CLUTCH}), NULL) AS label",
        judged_first_expr,
        "string(NULL) AS place_for_female",
        "lay_day",
    )
    return (
        records.filter("femaleid IS NOT NULL")
        .transform(_pack)
        .repartitionByRange(num_partitions, *female_key)
        .transform(_unpack)
        .selectExpr(
            "*",
            f"IF({min_lay_day} < {max_lay_day}, {min_lay_day}, NULL) AS female_start",
        )
        .selectExpr("* EXCEPT (place_for_female, female_start)", clutch_order_expr)
        .unionByName(records.filter("femaleid IS NULL"))
        .drop("femaleid")
        .transform(_pack)
        .repartition(num_partitions, *EVENT_KEY)
        .transform(_unpack)
        .selectExpr(
            "*",
            f"min(lay_day) {event_window} AS event_start",
            f"avg(lay_day) {event_window} AS event_mean",
        )
        .selectExpr(
            "* EXCEPT (lay_day, event_start, event_mean)",
            f"{subset('label', 'unlabelled')} AS subset",
            *week_exprs,
        )
    )


def _pack(records: DataFrame) -> DataFrame:
    """Bit-pack ``lay_day`` and the two-bit columns into ``packed``; each shuffled column costs 8 bytes."""
    packed_expr = "coalesce(lay_day, 0)"
    for name, values in reversed(_TWO_BIT_VALUES.items()):
        when_clauses = " ".join(
            f"WHEN {value} THEN {code}" for code, value in enumerate(values, 1)
        )
        packed_expr = f"({packed_expr}) * 4 + CASE {name} {when_clauses} ELSE 0 END"
    return records.withColumn("packed", F.expr(packed_expr)).drop(
        "lay_day", *_TWO_BIT_VALUES
    )


def _unpack(records: DataFrame) -> DataFrame:
    """Restore the columns encoded by :func:`_pack`."""
    remaining_bits, columns = "packed", []
    for name, values in _TWO_BIT_VALUES.items():
        when_clauses = " ".join(
            f"WHEN {code} THEN {value}" for code, value in enumerate(values, 1)
        )
        columns.append(f"CASE {remaining_bits} % 4 {when_clauses} END AS {name}")
        remaining_bits = f"shiftright({remaining_bits}, 2)"
    return records.selectExpr(
        "* EXCEPT (packed)", *columns, f"nullif({remaining_bits}, 0) AS lay_day"
    )
