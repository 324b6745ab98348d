"""Predict from site coordinates where each species is a regular breeder."""

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.operators.abundance import breeding_pairs
from nestcensus.operators.joins import (
    null_safe_join,
    never_broadcast,
    repartition_by_key,
    get_shuffle_partitions,
)
from nestcensus.operators.ranking import rank_rows
from nestcensus.operators.sites import get_site_centres
from nestcensus.sources.workspace import materialize, materialize_all

# Species ranges depend more on latitude than longitude, so grid cells are 1 degree high and 8 wide.
_CELL_COLUMNS = 45
_KERNEL_BANDWIDTHS = (1, 2, 4)
_PRIOR_SITES = 2
_CELL_KEY = ["cell_row", "cell_col"]


def predict_regular_breeder_probability(
    broods: DataFrame, pop_codes: DataFrame, species_codes: DataFrame
) -> DataFrame:
    """Return ``label``, ``subset`` and ``p_regular`` per located site and observed listed species.

    A species is regular at a site if it accounts for at least 5% of the pairs. The probability is
    the kernel-weighted share of nearby training sites where it is regular, computed on a grid to
    avoid pairwise site comparisons. Every fifth site is held out for testing. The kernel's latitude
    bandwidth is selected by leave-one-out cross-validation on the training sites.
    """
    site_cells = (
        get_site_centres(pop_codes)
        .filter("latitude IS NOT NULL AND longitude IS NOT NULL")
        .selectExpr(
            "popid",
            "floor(least(greatest(latitude, -90), 90)) AS cell_row",
            f"floor(pmod(longitude, 360) * {_CELL_COLUMNS} / 360) AS cell_col",
        )
    )
    pair_counts = breeding_pairs(broods, ["popid", "species"])
    located_counts = materialize(
        null_safe_join(pair_counts, species_codes, ["species"], "semi").join(
            site_cells, "popid"
        )
    )
    site_totals = located_counts.groupBy("popid", *_CELL_KEY).agg(
        *exprs("sum(n) AS pairs")
    )
    sites = materialize(
        rank_rows(site_totals, ["popid"], "place_no").selectExpr(
            "* EXCEPT (place_no)", "IF(place_no % 5 = 0, 'test', 'train') AS subset"
        )
    )
    labelled = located_counts.join(sites, ["popid", *_CELL_KEY]).selectExpr(
        "*", "int(20 * n >= pairs) AS label"
    )

    is_train = "subset = 'train'"
    num_train_sites = max(sites.filter(is_train).count(), 1)
    species_priors = labelled.groupBy("species").agg(
        *exprs(
            f"count_if({is_train} AND label = 1) / {num_train_sites} AS overall_share"
        )
    )
    site_density, regular_density = materialize_all(
        _smooth_grid_counts(sites.filter(is_train), [], "sites"),
        _smooth_grid_counts(
            labelled.filter(f"{is_train} AND label = 1"), ["species"], "regular"
        ),
    )
    bandwidth_filter = (
        f"height = {_select_bandwidth(site_density, regular_density, species_priors)}"
    )
    site_density, regular_density = (
        df.filter(bandwidth_filter).drop("height")
        for df in (site_density, regular_density)
    )
    site_species = _cross_join_species(
        null_safe_join(sites, site_density, _CELL_KEY), species_priors, "popid"
    )
    site_species = null_safe_join(
        site_species, labelled.select("popid", "species", "label"), ["popid", "species"]
    )
    return null_safe_join(
        site_species, regular_density, [*_CELL_KEY, "species"]
    ).selectExpr(
        "popid",
        "species",
        "coalesce(label, 0) AS label",
        "subset",
        f"bround((coalesce(regular_around, 0) + {_PRIOR_SITES} * overall_share)"
        f" / (coalesce(sites_around, 0) + {_PRIOR_SITES}), 6) AS p_regular",
    )


def _smooth_grid_counts(df: DataFrame, by: list[str], prefix: str) -> DataFrame:
    """Return the raw and Gaussian-smoothed row counts per grid cell for each bandwidth."""
    kernel_offsets = (
        df.groupBy(*by, *_CELL_KEY)
        .count()
        .selectExpr("*", f"explode(array{_KERNEL_BANDWIDTHS}) AS height")
        .selectExpr("*", "explode(sequence(-2 * height, 2 * height)) AS north")
        .selectExpr("*", "explode(sequence(-2, 2)) AS east")
    )
    target_cell = exprs(
        "cell_row + north AS cell_row",
        f"pmod(cell_col + east, {_CELL_COLUMNS}) AS cell_col",
    )
    return kernel_offsets.groupBy("height", *by, *target_cell).agg(
        *exprs(
            f"sum(IF(north = 0 AND east = 0, count, 0)) AS {prefix}_here",
            f"sum(count * exp(-(pow(north / height, 2) + pow(east, 2)) / 2)) AS {prefix}_around",
        )
    )


def _select_bandwidth(
    site_density: DataFrame, regular_density: DataFrame, species_priors: DataFrame
) -> int:
    """Return the bandwidth with the lowest leave-one-out squared error on the training sites."""
    cells = _cross_join_species(
        site_density.filter("sites_here > 0"), species_priors, *_CELL_KEY
    )
    cells = null_safe_join(
        cells, regular_density, ["height", *_CELL_KEY, "species"]
    ).fillna(0)
    denominator = f"(sites_around - 1 + {_PRIOR_SITES})"
    p_if_negative = (
        f"((regular_around + {_PRIOR_SITES} * overall_share) / {denominator})"
    )
    squared_error = (
        f"regular_here * pow(1 - {p_if_negative} + 1 / {denominator}, 2)"
        f" + (sites_here - regular_here) * pow({p_if_negative}, 2)"
    )
    errors = cells.groupBy("height").agg(
        *exprs(f"round(sum({squared_error}), 6) AS error")
    )
    return min(
        errors.select("error", "height").collect(), default=(0, _KERNEL_BANDWIDTHS[0])
    )[1]


def _cross_join_species(
    df: DataFrame, species: DataFrame, *shard_cols: str
) -> DataFrame:
    """Cross join by hashing rows into shards and replicating the species table to each shard."""
    num_shards = 4 * get_shuffle_partitions(df)
    replicated_species = species.selectExpr(
        "*", f"explode(sequence(0, {num_shards - 1})) AS shard"
    )
    sharded = df.selectExpr(
        "*", f"pmod(hash({', '.join(shard_cols)}), {num_shards}) AS shard"
    )
    return (
        repartition_by_key(sharded, "shard")
        .join(never_broadcast(replicated_species), "shard")
        .drop("shard")
    )
