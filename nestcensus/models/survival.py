"""Apparent survival of ringed breeders, using the Cormack (1964), Jolly and Seber (1965) model.

The model has a constant annual survival probability and a constant detection probability per
monitored season. A population's likelihood depends only on its total resightings and the number of
capture histories that begin and end in each season, so each population is aggregated to one small
row regardless of how many birds it has.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.operators.joins import null_safe_join, repartition_by_key
from nestcensus.sources.workspace import materialize

_POPULATION_KEY = ["popid", "species", "sex"]
_ESTIMATE_COLUMNS = ["survival", "detection", "log_likelihood"]
_SCHEMA = (
    "popid string, species string, sex string, birds bigint, resightings bigint,"
    " survival double, detection double, log_likelihood double"
)

# Initial search grid in log odds: dense near p = 0.5, and reaching 0 and 1 to double precision.
_LOG_ODDS_GRID = 2 * np.sinh(np.linspace(-3.6, 3.6, 25))
_GOLDEN_SECTION = (3 - 5**0.5) / 2
_POPULATIONS_PER_BATCH = 2000


def estimate_adult_survival(broods: DataFrame) -> DataFrame:
    """Estimate ``survival`` and ``detection`` per site, species and sex by maximum likelihood."""
    valid_broods = broods.filter("popid IS NOT NULL AND breedingseason IS NOT NULL")
    monitored_seasons = valid_broods.groupBy("popid").agg(
        *exprs("sort_array(collect_set(bigint(breedingseason)), false) AS watched")
    )
    capture_histories = (
        valid_broods.filter("species IS NOT NULL")
        .selectExpr("*", "stack(2, 'female', femaleid, 'male', maleid) AS (sex, ring)")
        .filter("ring IS NOT NULL")
        .selectExpr(*_POPULATION_KEY, "ring", "bigint(breedingseason) AS season")
        .distinct()
        .groupBy(*_POPULATION_KEY, "ring")
        .agg(
            *exprs(
                "min(season) AS first",
                "max(season) AS last",
                "count(*) - 1 AS resightings",
            )
        )
    )
    populations = (
        capture_histories.selectExpr(
            *_POPULATION_KEY,
            "stack(2, first, 1, 0, resightings, last, 0, 1, 0L) AS (season, a, b, r)",
        )
        .groupBy(*_POPULATION_KEY, "season")
        .agg(
            *exprs(
                "struct(sum(a) AS begun, sum(b) AS ended) AS counts",
                "sum(r) AS resightings",
            )
        )
        .groupBy(*_POPULATION_KEY)
        .agg(
            *exprs(
                "sum(counts.begun) AS birds",
                "sum(resightings) AS resightings",
                "map_from_entries(collect_list(struct(season, counts))) AS histories",
            )
        )
    )
    season_count_exprs = (
        f"transform(watched, season -> coalesce(histories[season].{field}, 0)) AS {field}"
        for field in ("begun", "ended")
    )
    summaries = materialize(
        null_safe_join(populations, monitored_seasons, ["popid"], "inner").selectExpr(
            *_POPULATION_KEY, "birds", "resightings", "watched", *season_count_exprs
        )
    )
    fitted = repartition_by_key(
        summaries.filter("resightings > 0"), *_POPULATION_KEY
    ).mapInArrow(_fit_batches, _SCHEMA)
    unfitted = summaries.filter("resightings = 0").select(
        *_POPULATION_KEY, "birds", "resightings"
    )
    return fitted.unionByName(unfitted, allowMissingColumns=True)


class _Likelihood:
    """Vectorised log likelihood for a batch of populations.

    Populations must be sorted by number of monitored seasons, descending. Seasons are in reverse
    chronological order, and step ``n`` applies to the populations with more than ``n`` seasons.
    """

    def __init__(self, populations: pa.RecordBatch):
        lengths = populations["watched"].value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        seasons, first_seen_counts, last_seen_counts = (
            populations[name].flatten().to_numpy()
            for name in ("watched", "begun", "ended")
        )
        # Birds known to survive from each monitored season to the next, and the interval in years.
        known_survivors = np.cumsum(last_seen_counts - first_seen_counts) - (
            last_seen_counts - first_seen_counts
        )
        intervals = -np.diff(seasons, prepend=0).astype(float)
        self._seen = populations["resightings"].to_numpy()
        self._missed = np.add.reduceat(known_survivors, offsets) - self._seen
        self._stayed = np.add.reduceat(known_survivors * intervals, offsets)
        step_indices = (offsets[lengths > step] + step for step in range(1, lengths[0]))
        self._steps = [
            (intervals[idx], last_seen_counts[idx].astype(float))
            for idx in step_indices
        ]

    def at(self, survival_logit: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Fix survival and return the log likelihood as a function of the detection log odds."""
        log_survival = _log_sigmoid(survival_logit)
        steps = []
        for intervals, last_seen_counts in self._steps:
            exponent = intervals * log_survival[: len(intervals)]
            steps.append((-np.expm1(exponent), np.exp(exponent), last_seen_counts))

        def log_likelihood(detection_logit: np.ndarray) -> np.ndarray:
            log_miss = _log_sigmoid(-detection_logit)
            total = self._stayed * log_survival + self._seen * _log_sigmoid(
                detection_logit
            )
            total = total + self._missed * log_miss
            p_miss = np.exp(log_miss)
            p_never_resighted = np.ones_like(total)
            for p_loss, p_survive, last_seen_counts in steps:
                active = np.s_[..., : len(last_seen_counts)]
                p_never_resighted = (
                    p_loss + p_survive * p_miss[active] * p_never_resighted[active]
                )
                total[active] += last_seen_counts * np.log(p_never_resighted)
            return total

        return log_likelihood


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.take(np.argsort(-batch["watched"].value_lengths().to_numpy()))
        for start in range(0, len(batch), _POPULATIONS_PER_BATCH):
            populations = batch.slice(start, _POPULATIONS_PER_BATCH)
            passthrough = populations.select([*_POPULATION_KEY, "birds", "resightings"])
            columns = [*passthrough.columns, *_estimate_parameters(populations)]
            yield pa.record_batch(
                columns, [*passthrough.schema.names, *_ESTIMATE_COLUMNS]
            )


def _estimate_parameters(populations: pa.RecordBatch) -> list[np.ndarray]:
    """Return survival, detection and log likelihood by maximising the profile likelihood.

    Profiling also handles likelihood ridges, where only a product of parameters is identifiable.
    """
    likelihood = _Likelihood(populations)
    # An error in the log odds reduces the log likelihood by about its square per resighting.
    num_iterations = np.ceil(14 + np.log2(populations["resightings"].to_numpy()) * 0.75)

    def profile_likelihood(logit: np.ndarray) -> np.ndarray:
        return _golden_section_search(likelihood.at(logit), num_iterations)[1]

    survival_logit, _ = _golden_section_search(
        lambda logits: np.apply_along_axis(profile_likelihood, -1, logits),
        num_iterations,
    )
    detection_logit, max_log_likelihood = _golden_section_search(
        likelihood.at(survival_logit), num_iterations
    )
    return [
        np.exp(_log_sigmoid(survival_logit)),
        np.exp(_log_sigmoid(detection_logit)),
        max_log_likelihood,
    ]


def _golden_section_search(
    objective: Callable[[np.ndarray], np.ndarray], num_iterations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the argmax and maximum per population, by grid search then golden-section search."""
    grid_values = objective(
        np.repeat(_LOG_ODDS_GRID[:, None], len(num_iterations), axis=1)
    )
    best_idx = grid_values.argmax(axis=0)
    best_value = grid_values.max(axis=0)
    low, best, high = (
        _LOG_ODDS_GRID[np.clip(best_idx + offset, 0, len(_LOG_ODDS_GRID) - 1)]
        for offset in (-1, 0, 1)
    )
    for iteration in range(int(num_iterations.max())):
        trial = best + _GOLDEN_SECTION * np.where(
            high - best > best - low, high - best, low - best
        )
        trial_value = objective(trial)
        improved = (trial_value > best_value) & (iteration < num_iterations)
        best, worse = np.where(improved, trial, best), np.where(improved, best, trial)
        low = np.where(worse < best, worse, low)
        high = np.where(worse > best, worse, high)
        best_value = np.where(improved, trial_value, best_value)
    return best, best_value


def _log_sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, -log_odds)
