"""Maintain the mapping between species codes and the taxonomy."""

from pyspark.sql import DataFrame, SparkSession

from nestcensus.operators import species_matching, taxon_responses, taxonomy
from nestcensus.sources.tables import Tables


def union_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored taxon candidates with those parsed from raw service responses.

    A response yields no candidates unless its entire body is a JSON array of objects. Fields that
    are missing or have the wrong type are null.
    """
    tables = Tables(spark, data_dir)
    response_candidates = taxon_responses.extract_response_candidates(
        tables.taxon_responses
    )
    return taxonomy.union_candidates(response_candidates, tables.taxon_candidates)


def species_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each species code with first clutches resolves to a single taxon.

    ``outcome`` is ``matched`` or the first failure reason; ``pairs`` counts the affected pairs.
    """
    tables = Tables(spark, data_dir)
    return species_matching.species_match_report(
        tables.broods, tables.species_codes, tables.taxon_candidates
    )


def species_code_suggestions(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest known code, by edit distance, for each unknown species code.

    Case and surrounding spaces are ignored. The suggestion is null if no code is within
    ``max_edits``.
    """
    tables = Tables(spark, data_dir)
    return species_matching.suggest_species_codes(
        tables.broods, tables.species_codes, max_edits
    )


def taxonomy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the taxonomy service still returns the stored taxa for each named code in use.

    Compares the accepted exact matches in the latest usable response with the stored ones. If they
    are ``changed`` or ``lost``, the code's pairs need to be republished.
    """
    tables = Tables(spark, data_dir)
    return taxon_responses.taxonomy_drift(
        tables.broods,
        tables.species_codes,
        tables.taxon_candidates,
        tables.taxon_responses,
    )


def synonym_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breeding pairs per site, season and accepted taxon after resolving synonyms.

    Each code resolves to the accepted key with the shortest synonym chain. Unresolved codes are
    grouped under a null key.
    """
    tables = Tables(spark, data_dir)
    return species_matching.count_pairs_by_accepted_taxon(
        tables.broods, tables.species_codes, tables.taxon_candidates
    )
