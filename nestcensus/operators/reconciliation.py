"""Validate a published archive's internal consistency and reconcile it with its source records."""

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.functions.geo import valid_position
from nestcensus.functions.text import event_id, concat_matching_conditions
from nestcensus.operators.abundance import filter_first_clutches
from nestcensus.operators.coverage import with_published_date_range
from nestcensus.operators.joins import null_safe_join


class BrokenArchiveError(ValueError):
    """Raised when the archive violates a referential integrity or uniqueness constraint."""


def check_integrity(events: DataFrame, occurrences: DataFrame) -> None:
    """Raise on an orphaned occurrence or a duplicate ``occurrenceID``, reporting one example."""
    orphans = null_safe_join(occurrences, events, ["eventID"], "anti")
    duplicates = occurrences.groupBy("occurrenceID").count().filter("count > 1")
    violations = orphans.selectExpr(
        "'has no event' AS fault", "occurrenceID"
    ).unionByName(duplicates.selectExpr("'is repeated' AS fault", "occurrenceID"))
    if example := violations.orderBy("fault", "occurrenceID").first():
        raise BrokenArchiveError(f"Occurrence {example.occurrenceID} {example.fault}")


def event_term_issues(events: DataFrame, max_radius_m: int, max_days: int) -> DataFrame:
    """Return events with populated but invalid terms, listing the failed checks in ``issues``."""
    issues_expr = concat_matching_conditions(
        reversed_dates="start_date > end_date",
        other_year="year(start_date) != year OR year(end_date) != year",
        long_period=f"datediff(end_date, start_date) > {max_days}",
        impossible_centre=f"NOT {valid_position('decimalLatitude', 'decimalLongitude')}",
        vast_radius=f"coordinateUncertaintyInMeters > {max_radius_m}",
        country_code=r"countryCode NOT RLIKE r'\A[A-Z]{2}\z'",
    )
    checked_events = with_published_date_range(events).selectExpr(
        "eventID",
        "eventDate",
        "coordinateUncertaintyInMeters",
        f"{issues_expr} AS issues",
    )
    return checked_events.filter("issues != ''")


def reconcile_pair_counts(
    events: DataFrame, occurrences: DataFrame, broods: DataFrame
) -> DataFrame:
    """Compare source and published pair counts per published ``eventID`` and report any issues."""
    source_rows = filter_first_clutches(broods).selectExpr(
        f"{event_id()} AS eventID", "true AS is_source"
    )
    event_rows = events.selectExpr(
        "eventID",
        "true AS is_event",
        "eventDate IS NULL AS no_date",
        "decimalLatitude IS NULL OR decimalLongitude IS NULL AS no_centre",
        "coordinateUncertaintyInMeters IS NULL AS no_radius",
    )
    occurrence_rows = occurrences.selectExpr(
        "eventID",
        "true AS is_occurrence",
        "organismQuantity",
        "scientificName IS NULL AS no_taxon",
    )
    null_flags = ("no_taxon", "no_date", "no_centre", "no_radius")
    totals = (
        source_rows.unionByName(event_rows, allowMissingColumns=True)
        .unionByName(occurrence_rows, allowMissingColumns=True)
        .groupBy("eventID")
        .agg(
            *exprs(
                "count(is_source) AS source_pairs",
                "count(is_event) AS event_rows",
                "count(is_occurrence) AS occurrence_rows",
                "coalesce(sum(organismQuantity), 0) AS published_pairs",
                *(f"bool_or({flag}) AS {flag}" for flag in null_flags),
            )
        )
    )
    findings_expr = concat_matching_conditions(
        repeated_id="event_rows > 1",
        overcount="published_pairs > source_pairs",
        **{flag: flag for flag in null_flags},
    )
    return totals.filter("event_rows + occurrence_rows > 0").selectExpr(
        f"* EXCEPT ({', '.join(null_flags)})", f"{findings_expr} AS findings"
    )
