"""Schemas of the input tables and the published archive."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

ColumnTypes = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

BROODS = {
    "broodid": "bigint",
    "popid": "string",
    "breedingseason": "int",
    "species": "string",
    "locationid": "string",
    "femaleid": "string",
    "maleid": "string",
    "clutchtype_observed": "string",
    "clutchtype_calculated": "string",
    "laydate_observed": "string",
    "laydate_min": "string",
    "laydate_max": "string",
    "clutchsize_observed": "int",
    "numberfledged_observed": "int",
    "remarks": "string",
    "received_at": "timestamp",
}

BROOD_UPDATES = {
    "update_id": "bigint",
    "op": "string",
    "changed_at": "timestamp",
    **BROODS,
}

NEST_LOCATIONS = {
    "locationid": "string",
    "popid": "string",
    "latitude": "double",
    "longitude": "double",
    "locationtype": "string",
    "startseason": "int",
    "endseason": "int",
    "habitattype": "string",
}

POP_CODES = {
    "popid": "string",
    "popname": "string",
    "country": "string",
    "countrycode": "string",
    "latitude": "double",
    "longitude": "double",
}

EXTENT_OVERRIDES = {
    "popid": "string",
    "minlat": "double",
    "maxlat": "double",
    "minlon": "double",
    "maxlon": "double",
}

SPECIES_CODES = {"species": "string", "binomialname": "string", "commonname": "string"}

TAXON_CANDIDATES = {
    "query_name": "string",
    "usagekey": "bigint",
    "scientificname": "string",
    "canonicalname": "string",
    "status": "string",
    "matchtype": "string",
    "kingdom": "string",
    "phylum": "string",
    "taxon_class": "string",
    "taxon_order": "string",
    "family": "string",
    "genus": "string",
    "species": "string",
    "specieskey": "bigint",
    "acceptedusagekey": "bigint",
}

TAXON_RESPONSES = {
    "response_id": "bigint",
    "query_name": "string",
    "fetched_at": "timestamp",
    "body": "string",
}

_PERSON = (
    "struct<individualname: struct<givenname: string, surname: string>,"
    " organizationname: string, positionname: string,"
    " address: struct<city: string, country: string>,"
    " electronicmailaddress: string, userid: string, role: string>"
)

DATASETS = {
    "packageid": "string",
    "title": "string",
    "creator": f"array<{_PERSON}>",
    "metadataprovider": _PERSON,
    "language": "string",
    "abstract": "string",
    "keywordset": "array<struct<keyword: array<string>, keywordthesaurus: string>>",
    "licensed": "struct<licensename: string, url: string, identifier: string>",
    "geographicdescription": "string",
    "generaltaxonomiccoverage": "string",
    "maintenance": "struct<description: string, maintenanceupdatefrequency: string>",
    "contact": _PERSON,
    "methods": "array<string>",
    "project": f"struct<title: string, personnel: array<{_PERSON}>, abstract: string>",
    "protocol": "string",
    "institution": "string",
    "institutionid": "string",
}

DATASET_SITES = {"packageid": "string", "popid": "string"}

CSV_DELIVERIES = {
    "file_id": "bigint",
    "kind": "string",
    "file_name": "string",
    "received_at": "timestamp",
    "content": "string",
}

INPUT_TABLES = {
    "broods": BROODS,
    "brood_updates": BROOD_UPDATES,
    "nest_locations": NEST_LOCATIONS,
    "pop_codes": POP_CODES,
    "extent_overrides": EXTENT_OVERRIDES,
    "species_codes": SPECIES_CODES,
    "taxon_candidates": TAXON_CANDIDATES,
    "taxon_responses": TAXON_RESPONSES,
    "datasets": DATASETS,
    "dataset_sites": DATASET_SITES,
    "csv_deliveries": CSV_DELIVERIES,
}

EVENT_KEY = {"popid": "string", "breedingseason": "int", "species": "string"}
"""Composite key of a sampling event: one species at one site in one season."""

# Namespaces of the archive's terms; two of the terms come from Dublin Core.
TERMS_NAMESPACE = "http://rs.tdwg.org/dwc/terms/"
DUBLIN_CORE_NAMESPACE = "http://purl.org/dc/elements/1.1/"
DUBLIN_CORE_TERMS = ("type", "language")


@dataclass(frozen=True)
class RowType:
    """An archive table definition: the name used in file names, class IRI and ordered columns."""

    name: str
    iri: str
    columns: ColumnTypes


EVENT = RowType(
    "event",
    TERMS_NAMESPACE + "Event",
    {
        "eventID": "string",
        "samplingProtocol": "string",
        "sampleSizeValue": "bigint",
        "sampleSizeUnit": "string",
        "eventDate": "string",
        "startDayOfYear": "int",
        "endDayOfYear": "int",
        "year": "int",
        "continent": "string",
        "country": "string",
        "countryCode": "string",
        "decimalLatitude": "double",
        "decimalLongitude": "double",
        "geodeticDatum": "string",
        "coordinateUncertaintyInMeters": "bigint",
        "verbatimLocality": "string",
        "type": "string",
        "language": "string",
        "institutionID": "string",
        "institutionCode": "string",
    },
)

TAXON_TERMS = (
    "scientificName",
    "kingdom",
    "phylum",
    "class",
    "order",
    "family",
    "genus",
    "genericName",
    "specificEpithet",
    "taxonRank",
    "vernacularName",
    "taxonomicStatus",
)

OCCURRENCE = RowType(
    "occurrence",
    TERMS_NAMESPACE + "Occurrence",
    {
        "eventID": "string",
        "occurrenceID": "string",
        "organismQuantity": "bigint",
        "organismQuantityType": "string",
        "occurrenceStatus": "string",
        "basisOfRecord": "string",
        **dict.fromkeys(TAXON_TERMS, "string"),
    },
)

MEASUREMENT = RowType(
    "measurement",
    TERMS_NAMESPACE + "MeasurementOrFact",
    {
        "eventID": "string",
        "measurementType": "string",
        "measurementValue": "double",
        "measurementUnit": "string",
        "records": "bigint",
    },
)

UNMAPPED_COLUMNS = ("records",)
"""Published columns with no corresponding vocabulary term."""


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def get_term_iri(column: str) -> str | None:
    """Return the term IRI for a published column, or None if the column is unmapped."""
    if column in UNMAPPED_COLUMNS:
        return None
    return (
        DUBLIN_CORE_NAMESPACE if column in DUBLIN_CORE_TERMS else TERMS_NAMESPACE
    ) + column


def to_ddl(columns: ColumnTypes) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnError`` listing any missing columns. Case-insensitive, as in Spark."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise MissingColumnError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )
