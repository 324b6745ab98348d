"""Bootstrap confidence intervals for the mean number of pairs per site."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from nestcensus.functions import exprs
from nestcensus.operators.joins import repartition_by_key

_CI_QUANTILES = (0.025, 0.975)
_NUM_RESAMPLES = 4000


def bootstrap_mean_pairs(counts: DataFrame, min_sites: int = 5) -> DataFrame:
    """Compute mean pairs per site and its 95% CI by species and season, from zero-filled counts.

    Resampling needs only a histogram of the site counts, which has at most sqrt(2 * pairs) + 1
    entries. This avoids replicating site rows or collecting a season's sites in one task.
    """
    group_cols = ["species", "breedingseason"]
    interval_udf = arrow_udf(_compute_intervals, "array<double>")
    return (
        repartition_by_key(counts.groupBy(*group_cols, "n").count(), *group_cols)
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "sum(count) AS sites",
                "sum(count * n) / sum(count) AS mean_pairs",
                "sort_array(collect_list(array(n, count))) AS histogram",
            )
        )
        .filter(f"sites >= {min_sites}")
        .withColumn("bounds", interval_udf("histogram"))
        .selectExpr(
            *group_cols,
            "sites",
            "mean_pairs",
            "bounds[0] AS lower_bound",
            "bounds[1] AS upper_bound",
        )
    )


def _compute_intervals(histograms: pa.Array) -> pa.Array:
    bounds = [
        bootstrap_mean_bounds(*np.array(entries).T)
        for entries in histograms.to_pylist()
    ]
    return pa.array(bounds, pa.list_(pa.float64()))


def bootstrap_mean_bounds(values: np.ndarray, frequencies: np.ndarray) -> list[float]:
    """Return the 2.5% and 97.5% quantiles of a histogram's bootstrap means, using a fixed seed.

    Each resample is a single multinomial draw, so its cost is independent of the number of sites.
    """
    sample_size = int(frequencies.sum())
    sums = (
        np.random.default_rng(0).multinomial(
            sample_size, frequencies / sample_size, _NUM_RESAMPLES
        )
        @ values
    )
    return (
        np.quantile(sums, _CI_QUANTILES, method="inverted_cdf") / sample_size
    ).tolist()
