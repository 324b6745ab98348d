"""Population and community statistics per site across seasons.

Windows and collected lists here operate on aggregated counts, never on brood records, so they hold
one entry per season.
"""

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.functions.geo import haversine
from nestcensus.operators.joins import null_safe_join, generate_pairs_within_groups
from nestcensus.schemas import EVENT_KEY


def snap_to_zero(value_expr: str) -> str:
    """Return a SQL expression that replaces values within floating-point error of 0 with 0."""
    return f"IF(abs({value_expr}) < 1e-6, 0D, {value_expr})"


def zero_filled_counts(monitored_counts: DataFrame) -> DataFrame:
    """Return a zero-filled count for each monitored season of each species ever seen at a site.

    ``monitored_counts`` is the output of ``count_monitored_records``. It is read three times, so it
    should be materialized.
    """
    counts = monitored_counts.filter("species IS NOT NULL")
    seasons = monitored_counts.select("popid", "breedingseason").distinct()
    event_keys = null_safe_join(
        counts.select("popid", "species").distinct(), seasons, ["popid"], "inner"
    )
    return event_keys.join(counts, list(EVENT_KEY), "left").fillna(0, ["n"])


def population_trends(counts: DataFrame, min_seasons: int = 5) -> DataFrame:
    """Estimate each population's yearly ``growth_factor`` by log-linear regression."""
    return (
        counts.groupBy("popid", "species")
        .agg(
            *exprs(
                "count(*) AS seasons",
                "min(breedingseason) AS first_season",
                "max(breedingseason) AS last_season",
                "avg(n) AS mean_pairs",
                "regr_slope(ln(n), breedingseason) AS slope",
                "avg(ln(n)) AS mean_log",
                "avg(breedingseason) AS mean_season",
            )
        )
        .filter(f"seasons >= {min_seasons}")
        .selectExpr(
            "* EXCEPT (slope, mean_log, mean_season)",
            "exp(slope) AS growth_factor",
            "exp(mean_log + slope * (last_season - mean_season)) AS fitted_last",
        )
    )


def community_diversity(counts: DataFrame) -> DataFrame:
    """Compute richness, Shannon diversity, dominant species and turnover per site and season."""

    def is_consecutive_season(partition_cols: str) -> str:
        previous_season = f"lag(breedingseason) OVER (PARTITION BY {partition_cols} ORDER BY breedingseason)"
        return f"{previous_season} + 1 = breedingseason"

    previous_richness = (
        "lag(richness) OVER (PARTITION BY popid ORDER BY breedingseason)"
    )
    return (
        counts.selectExpr(
            "*", f"{is_consecutive_season('popid, species')} AS has_stayed"
        )
        .groupBy("popid", "breedingseason")
        .agg(
            *exprs(
                "sum(n) AS pairs",
                "count(*) AS richness",
                "IF(count(*) = 1, 0D, ln(sum(n)) - sum(n * ln(n)) / sum(n)) AS shannon",
                "min(struct(-n AS rarity, species)).species AS dominant_species",
                "count_if(has_stayed) AS stayed",
            )
        )
        .selectExpr(
            "* EXCEPT (stayed)",
            f"IF({is_consecutive_season('popid')}, richness - stayed, NULL) AS gained",
            f"IF({is_consecutive_season('popid')}, {previous_richness} - stayed, NULL) AS lost",
        )
    )


def population_synchrony(
    counts: DataFrame,
    dataset_sites: DataFrame,
    pop_codes: DataFrame,
    min_seasons: int = 8,
) -> DataFrame:
    """Compute the per-species count correlation and the distance for each site pair in a dataset.

    Series shorter than ``min_seasons``, and sites left without any series, are filtered out before
    sites are paired.
    """
    series = (
        counts.groupBy("popid", "species")
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(breedingseason, n))) AS counts"
            )
        )
        .filter(f"size(counts) >= {min_seasons}")
    )
    distinct_dataset_sites = dataset_sites.select("packageid", "popid").distinct()
    eligible_sites = null_safe_join(distinct_dataset_sites, series, ["popid"], "semi")
    pairs = (
        generate_pairs_within_groups(eligible_sites, "packageid", "popid")
        .select("popid_a", "popid_b")
        .distinct()
    )
    for side, join_keys in (("a", ["popid_a"]), ("b", ["popid_b", "species"])):
        side_series = series.selectExpr(
            f"popid AS popid_{side}", "species", f"counts AS counts_{side}"
        )
        pairs = null_safe_join(pairs, side_series, join_keys, "inner")

    def sum_over_seasons(term: str) -> str:
        return f"aggregate(common, 0D, (total, n) -> total + {term})"

    zipped_counts = "map_zip_with(counts_a, counts_b, (season, a, b) -> named_struct('a', a, 'b', b))"
    sum_ab, sum_aa, sum_bb = (
        sum_over_seasons(f"(n.{x} - mean_{x}) * (n.{y} - mean_{y})")
        for x, y in ("ab", "aa", "bb")
    )
    correlations = (
        pairs.selectExpr(
            "*",
            f"filter(map_values({zipped_counts}), n -> n.a + n.b IS NOT NULL) AS common",
        )
        .filter(f"size(common) >= {min_seasons}")
        .selectExpr(
            "*",
            *(f"{sum_over_seasons(f'n.{x}')} / size(common) AS mean_{x}" for x in "ab"),
        )
        .selectExpr("*", f"try_divide({sum_ab}, sqrt({sum_aa} * {sum_bb})) AS pearson")
        .selectExpr(
            "popid_a",
            "popid_b",
            "species",
            "bigint(size(common)) AS seasons",
            f"{snap_to_zero('pearson')} AS correlation",
        )
    )
    for side in "ab":
        site_centres = pop_codes.selectExpr(
            f"popid AS popid_{side}",
            f"latitude AS lat_{side}",
            f"longitude AS lon_{side}",
        )
        correlations = null_safe_join(correlations, site_centres, [f"popid_{side}"])
    return correlations.selectExpr(
        "* EXCEPT (lat_a, lon_a, lat_b, lon_b)",
        f"{haversine('lat_a', 'lon_a', 'lat_b', 'lon_b')} AS distance_m",
    )
