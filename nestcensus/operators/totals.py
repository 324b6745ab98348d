"""Aggregate breeding pair counts across sites by country, taxon, decade and dataset."""

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.functions.dates import decade
from nestcensus.functions.text import concat_matching_conditions
from nestcensus.operators.abundance import filter_first_clutches
from nestcensus.operators.coverage import join_to_datasets
from nestcensus.operators.joins import null_safe_join, generate_pairs_within_groups
from nestcensus.operators.sites import with_country_code
from nestcensus.sources.workspace import materialize

# A sketch retains the 2^13 smallest hashes: exact up to that cardinality, about 1.1% error above.
_SKETCH_LG_NOM_ENTRIES = 13


def abundance_rollup(pair_counts: DataFrame, pop_codes: DataFrame) -> DataFrame:
    """Aggregate pair, site and event counts over a cube of country, species and season."""
    dimensions = ("countrycode", "species", "breedingseason")
    grouped_by_expr = concat_matching_conditions(
        **{name: f"grouping({name}) = 0" for name in dimensions}
    )
    return (
        with_country_code(pair_counts, pop_codes)
        .cube(*dimensions)
        .agg(
            *exprs(
                f"{grouped_by_expr} AS names",
                "sum(n) AS pairs",
                "count(DISTINCT popid) AS sites",
                "count(*) AS event_count",
            )
        )
        .selectExpr("IF(names = '', 'total', names) AS grouped_by", "* EXCEPT (names)")
    )


def taxon_rollup(pair_counts: DataFrame, taxa: DataFrame) -> DataFrame:
    """Roll up each season's pair counts by order, family and genus.

    Expects one count per season and species. A code whose taxa conflict on these ranks gets a null
    classification to avoid double counting.
    """
    ranks = ["taxon_order", "family", "genus"]
    classifications = (
        taxa.filter("SpeciesID IS NOT NULL")
        .withColumnRenamed("order", "taxon_order")
        .selectExpr("SpeciesID AS species", f"struct({', '.join(ranks)}) AS place")
        .groupBy("species")
        .agg(*exprs("IF(min(place) = max(place), min(place), NULL) AS place"))
        .selectExpr("species", "place.*")
    )
    grouping_sets = [["breedingseason", *ranks[:depth]] for depth in (1, 2, 3)]
    return (
        null_safe_join(pair_counts, classifications, ["species"])
        .groupingSets(grouping_sets, "breedingseason", *ranks)
        .agg(
            *exprs(
                "CASE WHEN grouping(genus) = 0 THEN 'genus' WHEN grouping(family) = 0 THEN 'family'"
                " ELSE 'order' END AS tier",
                "sum(n) AS pairs",
                "count(species) AS species_count",
            )
        )
        .selectExpr(
            "breedingseason",
            "tier",
            *ranks,
            "pairs",
            "species_count",
            "pairs / sum(pairs) OVER (PARTITION BY breedingseason, tier) AS share",
        )
    )


def top_sites_per_species(
    pair_counts: DataFrame, pop_codes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top sites by pair count per species and decade, with their share of the total."""
    group_cols = ["species", "decade"]
    site_totals = pair_counts.groupBy(
        "species", *exprs(f"{decade()} AS decade"), "popid"
    ).agg(*exprs("sum(n) AS pairs"))
    # Aggregate totals separately so the window can prune rows outside the top N before its shuffle.
    group_totals = site_totals.groupBy(*group_cols).agg(*exprs("sum(pairs) AS total"))
    rank_expr = (
        "row_number() OVER (PARTITION BY species, decade ORDER BY pairs DESC, popid)"
    )
    top_sites = site_totals.selectExpr("*", f"{rank_expr} AS place").filter(
        f"place <= {top_n}"
    )
    named_sites = null_safe_join(
        top_sites.join(group_totals, group_cols),
        pop_codes.select("popid", "popname"),
        ["popid"],
    )
    return named_sites.selectExpr(
        *group_cols, "place", "popid", "popname", "pairs", "pairs / total AS share"
    )


def dataset_overlap(pair_counts: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the pairwise overlap between datasets in sites, events and breeding pairs.

    Sites listed by exactly the same datasets are pre-aggregated, so dataset pairs are generated
    once per site group rather than once per site.
    """
    site_totals = pair_counts.groupBy("popid").agg(
        *exprs("count(*) AS events", "sum(n) AS pairs")
    )
    dataset_sites = materialize(join_to_datasets(site_totals, links))
    # XOR the hashes of the dataset IDs to get an order-independent hash of the set.
    hash_exprs = ", ".join(
        f"bit_xor(bigint(conv(substring(sha2(packageid, 256), {start}, 15), 16, 10)))"
        for start in (1, 16, 31)
    )
    site_groups = (
        dataset_sites.groupBy("popid", "events", "pairs")
        .agg(
            *exprs(
                f"concat_ws(',', {hash_exprs}) AS publishers", "count(*) AS datasets"
            )
        )
        .filter("datasets > 1")
        .groupBy("publishers")
        .agg(
            *exprs(
                "min(popid) AS popid",
                "count(*) AS sites",
                "sum(events) AS events",
                "sum(pairs) AS pairs",
            )
        )
    )
    site_groups = materialize(site_groups)
    group_datasets = null_safe_join(dataset_sites, site_groups, ["popid"], "semi")
    overlap = (
        null_safe_join(
            generate_pairs_within_groups(group_datasets, "popid", "packageid"),
            site_groups,
            ["popid"],
            "inner",
        )
        .groupBy("packageid_a", "packageid_b")
        .agg(
            *exprs(
                *(
                    f"sum({name}) AS shared_{name}"
                    for name in ("sites", "events", "pairs")
                )
            )
        )
    )
    event_counts = dataset_sites.groupBy("packageid").agg(*exprs("sum(events) AS size"))
    for side in "ab":
        join_key = f"packageid_{side}"
        overlap = null_safe_join(
            overlap, event_counts.withColumnRenamed("packageid", join_key), [join_key]
        ).selectExpr("* EXCEPT (size)", f"shared_events / size AS share_{side}")
    return overlap


def build_season_sketches(broods: DataFrame) -> DataFrame:
    """Build pair counts and sketches of distinct nest boxes and females per species and season.

    Theta sketches are mergeable and are used because their estimate is independent of row order.
    """
    sketch_exprs = (
        f"theta_sketch_agg(IF({c} IS NULL, NULL, xxhash64({c})), {_SKETCH_LG_NOM_ENTRIES}) AS {name}"
        for name, c in (("boxes", "locationid"), ("females", "femaleid"))
    )
    return (
        filter_first_clutches(broods)
        .filter("species IS NOT NULL AND breedingseason IS NOT NULL")
        .groupBy("species", "breedingseason")
        .agg(*exprs("count(*) AS pairs", *sketch_exprs))
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the output of :func:`build_season_sketches` into estimates per species and decade.

    A null decade marks the total across all decades.
    """
    estimate_exprs = (
        f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_LG_NOM_ENTRIES})) AS {name}"
        for name in ("boxes", "females")
    )
    return (
        sketches.selectExpr("*", f"explode(array({decade()}, NULL)) AS decade")
        .groupBy("species", "decade")
        .agg(*exprs("sum(pairs) AS pairs", *estimate_exprs))
    )
