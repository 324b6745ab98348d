"""Forecast each population's pair count one season ahead."""

from pyspark.sql import DataFrame

from nestcensus.schemas import EVENT_KEY
from nestcensus.sources.workspace import materialize

_DECAY_FACTORS = (0.6, 0.4, 0.8, 0.2)
"""Candidate per-season decay factors; the first is the default when there is no training history."""


def forecast_counts(counts: DataFrame, from_season: int) -> DataFrame:
    """Compute a ``forecast`` for each season from ``from_season`` onwards, from zero-filled counts.

    The forecast is an exponentially weighted moving average of all the population's past log
    counts. The decay factor is selected by backtesting on seasons before ``from_season``, so no
    data from the forecast season or later leaks into a forecast.
    """
    history_window = (
        "OVER (PARTITION BY popid, species ORDER BY breedingseason"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    histories = counts.selectExpr(
        "*",
        f"collect_list(n) {history_window} AS past",
        f"max(n) {history_window} > 0 AS has_bred",
    )
    histories = materialize(histories.filter("has_bred"))
    errors = (
        histories.filter(f"breedingseason < {from_season}")
        .selectExpr(
            *(f"avg(pow({_ewma_sql(decay)} - log1p(n), 2))" for decay in _DECAY_FACTORS)
        )
        .first()
    )
    # The tolerance prevents floating-point summation order from breaking ties between decay factors.
    decay = next(
        d
        for d, e in zip(_DECAY_FACTORS, errors)
        if e is None or e <= min(errors) + 1e-9
    )
    return histories.filter(f"breedingseason >= {from_season}").selectExpr(
        *EVENT_KEY,
        "n",
        "element_at(past, -1) AS previous_n",
        f"expm1({_ewma_sql(decay)}) AS forecast",
    )


def _ewma_sql(decay: float) -> str:
    weighted_sum = (
        f"aggregate(past, 0D, (older, count) -> {decay}D * older + log1p(count))"
    )
    return f"({weighted_sum} * {1 - decay}D / (1 - pow({decay}D, size(past))))"
