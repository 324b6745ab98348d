"""Map species codes to accepted taxa using stored matches from a taxonomy service."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from nestcensus.functions.text import specific_epithet, normalize_taxonomic_status
from nestcensus.operators.joins import null_safe_join


def is_accepted_match(status: str = "status", match_type: str = "matchtype") -> str:
    """Build a SQL predicate for accepted candidates that exactly match the queried name."""
    return f"({status} = 'ACCEPTED' AND {match_type} = 'EXACT')"


def get_distinct_species(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct species codes in ``pair_counts`` as ``SpeciesID``."""
    return pair_counts.selectExpr(*by, "species AS SpeciesID").distinct()


def join_species_names(species: DataFrame, species_codes: DataFrame) -> DataFrame:
    """Join each code's ``binomialname`` and ``commonname``; unmatched codes get nulls."""
    species_names = species_codes.selectExpr(
        "species AS SpeciesID", "binomialname", "commonname"
    )
    return null_safe_join(species, species_names, ["SpeciesID"])


def union_candidates(*tables: DataFrame) -> DataFrame:
    """Union candidate tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def lookup_taxon_candidates(
    species_names: DataFrame, candidates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return all candidates for the given names, deduplicating names shared by several codes."""
    query_names = species_names.selectExpr(*by, "binomialname AS query_name").distinct()
    return null_safe_join(
        candidates.filter("query_name IS NOT NULL"),
        query_names,
        ["query_name"],
        "inner",
    )


def filter_accepted_taxa(candidates: DataFrame) -> DataFrame:
    """Keep all accepted exact matches, including multiple matches for a homonym."""
    return candidates.filter(is_accepted_match())


def join_species_codes(
    accepted_taxa: DataFrame, species_names: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join species codes and common names on ``canonicalname``; unmatched candidates get nulls."""
    codes = species_names.withColumnRenamed("binomialname", "canonicalname")
    return null_safe_join(accepted_taxa, codes, [*by, "canonicalname"])


def map_taxon_terms(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select each match's identifiers and map its columns to the occurrence taxon terms."""
    return matches.selectExpr(
        *by,
        "SpeciesID",
        "usagekey",
        "canonicalname",
        "species",
        "specieskey",
        "scientificname AS scientificName",
        "kingdom",
        "phylum",
        "taxon_class AS class",
        "taxon_order AS `order`",
        "family",
        "genus",
        "genus AS genericName",
        f"{specific_epithet('canonicalname')} AS specificEpithet",
        "'species' AS taxonRank",
        "commonname AS vernacularName",
        f"{normalize_taxonomic_status('status')} AS taxonomicStatus",
    )


def build_taxon_information(
    pair_counts: DataFrame,
    species_codes: DataFrame,
    candidates: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the accepted taxa and their classification for the codes in ``pair_counts``."""
    species_names = join_species_names(
        get_distinct_species(pair_counts, by), species_codes
    )
    accepted_taxa = filter_accepted_taxa(
        lookup_taxon_candidates(species_names, candidates, by)
    )
    return map_taxon_terms(join_species_codes(accepted_taxa, species_names, by), by)
