"""Compute a yearly abundance index per species from sites monitored in different years.

Counts are modelled as a site effect times a season effect, fitted by iterative proportional
scaling. The fit needs only marginal totals, so sites monitored in the same seasons can be merged.
Each species thus reduces to one row per *schedule* (set of seasons) and one total per season.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from nestcensus.functions import exprs
from nestcensus.operators.joins import null_safe_join
from nestcensus.sources.workspace import materialize

MAX_CELLS_PER_TASK = 1_000_000
"""Maximum number of (schedule, season) cells for a species to be fitted in a single task."""

_SEASON_KEY = ["species", "breedingseason"]


def compute_population_index(
    monitored_counts: DataFrame,
    iterations: int = 25,
    max_cells_per_task: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Compute each species' ``abundance_index`` (mean 1) from materialized ``count_monitored_records``."""
    counts = monitored_counts.filter("species IS NOT NULL")
    site_seasons = monitored_counts.groupBy("popid").agg(
        *exprs("sort_array(collect_set(breedingseason)) AS seasons")
    )
    populations = counts.groupBy("popid", "species").agg(*exprs("sum(n) AS n"))
    schedules = materialize(
        null_safe_join(populations, site_seasons, ["popid"], "inner")
        .groupBy("species", "seasons")
        .agg(*exprs("sum(n) AS total", "count(*) AS sites"))
    )
    totals = (
        schedules.selectExpr(
            "species", "explode(seasons) AS breedingseason", "sites", "0L AS n"
        )
        .unionByName(counts.selectExpr(*_SEASON_KEY, "0L AS sites", "n"))
        .groupBy(*_SEASON_KEY)
        .agg(*exprs("sum(sites) AS sites", "sum(n) AS pairs"))
    )

    cell_counts = schedules.groupBy("species").agg(
        *exprs("sum(size(seasons)) AS cells")
    )
    skewed_species = cell_counts.filter(f"cells > {max_cells_per_task}")
    if skewed_species.isEmpty():
        fitted = _fit_per_species(schedules, totals, iterations)
    else:
        totals = materialize(totals)
        regular_schedules, skewed_schedules = (
            null_safe_join(schedules, skewed_species, ["species"], how)
            for how in ("anti", "semi")
        )
        fitted = _fit_per_species(regular_schedules, totals, iterations).unionByName(
            _fit_distributed(materialize(skewed_schedules), totals, iterations)
        )
    return fitted.selectExpr(
        *_SEASON_KEY,
        "sites",
        "pairs",
        "effect / avg(effect) OVER (PARTITION BY species) AS abundance_index",
    )


def _fit_distributed(
    schedules: DataFrame, totals: DataFrame, iterations: int
) -> DataFrame:
    """Fit with one Spark job per iteration, materializing only the season effects in between."""
    site_effect_expr = (
        "total / aggregate(seasons, 0D, (so_far, season) -> so_far + effects[season])"
    )
    fitted = totals.selectExpr("*", "1D AS effect")
    for _ in range(iterations):
        effects = fitted.groupBy("species").agg(
            *exprs(
                "map_from_entries(collect_list(struct(breedingseason, effect))) AS effects"
            )
        )
        exposure = (
            null_safe_join(schedules, effects, ["species"], "inner")
            .selectExpr("*", f"{site_effect_expr} AS site_effect")
            .selectExpr("species", "explode(seasons) AS breedingseason", "site_effect")
            .groupBy(*_SEASON_KEY)
            .agg(*exprs("sum(site_effect) AS exposure"))
        )
        fitted = materialize(
            totals.join(exposure, _SEASON_KEY).selectExpr(
                *totals.columns, "pairs / exposure AS effect"
            )
        )
    return fitted


def _fit_per_species(
    schedules: DataFrame, totals: DataFrame, iterations: int
) -> DataFrame:
    """Fit each species in a single task, running all iterations inside an Arrow UDF."""

    @arrow_udf("array<double>")
    def fit_effects_udf(schedules: pa.Array, totals: pa.Array) -> pa.Array:
        effects = [
            _fit_season_effects(s.values, t.values, iterations)
            for s, t in zip(schedules, totals)
        ]
        return pa.array(effects, pa.list_(pa.float64()))

    schedules_by_species = schedules.groupBy("species").agg(
        *exprs("sort_array(collect_list(struct(seasons, total))) AS schedules")
    )
    return (
        totals.groupBy("species")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(breedingseason, sites, pairs))) AS totals"
            )
        )
        .join(schedules_by_species, "species")
        .withColumn("effect", fit_effects_udf("schedules", "totals"))
        .selectExpr("species", "inline(arrays_zip(totals, effect))")
        .selectExpr("species", "totals.*", "effect")
    )


def _fit_season_effects(
    schedules: pa.StructArray, totals: pa.StructArray, iterations: int
) -> np.ndarray:
    monitored_seasons = schedules.field("seasons")
    site_totals = schedules.field("total").to_numpy()
    years, season_totals = (
        totals.field(name).to_numpy() for name in ("breedingseason", "pairs")
    )
    site_idx = np.repeat(
        np.arange(len(monitored_seasons)), monitored_seasons.value_lengths().to_numpy()
    )
    season_idx = np.searchsorted(years, monitored_seasons.flatten().to_numpy())
    season_effects = np.ones(len(years))
    for _ in range(iterations):
        site_effects = site_totals / np.bincount(site_idx, season_effects[season_idx])
        season_effects = season_totals / np.bincount(season_idx, site_effects[site_idx])
    return season_effects
