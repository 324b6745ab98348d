"""Streaming jobs over incoming brood records."""

from pyspark.sql import DataFrame, SparkSession

from nestcensus.functions import exprs
from nestcensus.functions.dates import event_date, iso_date, utc_date
from nestcensus.functions.text import event_id
from nestcensus.operators.abundance import (
    IS_FIRST_CLUTCH,
    filter_first_clutches,
    select_lay_date_ranges,
)
from nestcensus.operators.sites import join_site_attributes, with_country_code
from nestcensus.schemas import BROODS, EVENT_KEY, to_ddl
from nestcensus.sources.keyed_table import KeyedTable
from nestcensus.sources.tables import Tables
from nestcensus.sources.workspace import resolve_output_folder
from nestcensus.streaming.batches import (
    FILES_PER_BATCH,
    merge_partial_aggregates,
    run_available_now,
    deduplicate_stream,
    for_each_batch,
    upsert_stream_updates,
)

_RECORD_SCHEMA = {
    name: dtype for name, dtype in BROODS.items() if name != "received_at"
}
_PAIRS_SCHEMA = {**EVENT_KEY, "n": "bigint", "last_received": "timestamp"}
_EVENTS_SCHEMA = {
    **EVENT_KEY,
    "eventID": "string",
    "sampleSizeValue": "bigint",
    "eventDate": "string",
    "verbatimLocality": "string",
    "countryCode": "string",
}
_WEEK_KEY = {"countrycode": "string", "species": "string", "week_start": "date"}
_WEEKS_SCHEMA = {**_WEEK_KEY, "clutches": "bigint", "late_clutches": "bigint"}
_SLOTS_SCHEMA = {
    "popid": "string",
    "slot": "bigint",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "records": "bigint",
    "pairs": "bigint",
    "first_season": "int",
    "last_season": "int",
}
_LATE_AFTER_DAYS = 365
_SESSION_GAP_MICROS = 12 * 3600 * 10**6


def stream_breeding_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the breeding pair count and latest arrival time for each event.

    Each micro-batch writes only the counts it changes.
    """
    folder = resolve_output_folder(spark, output_dir, "live") + "/breeding_pairs"
    counts = (
        filter_first_clutches(Tables(spark, data_dir).stream("broods", files_per_batch))
        .groupBy(*EVENT_KEY)
        .agg(*exprs("count(*) AS n", "max(received_at) AS last_received"))
    )
    pairs_table = KeyedTable(
        spark, f"{folder}/table", _PAIRS_SCHEMA, EVENT_KEY, "breedingseason"
    )
    return upsert_stream_updates(counts, folder, pairs_table)


def stream_event_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert into the event table, extending date ranges and sample sizes as records arrive.

    Streaming does not support distinct counts, so nest boxes are deduplicated per event first.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live") + "/events"
    broods = tables.stream("broods", files_per_batch)
    box_key = [*EVENT_KEY, "locationid"]
    new_boxes = deduplicate_stream(
        filter_first_clutches(broods).select(*box_key), box_key
    )
    aggregated = (
        select_lay_date_ranges(broods, *EVENT_KEY)
        .unionByName(
            new_boxes.selectExpr(*EVENT_KEY, "1 AS new_box"), allowMissingColumns=True
        )
        .groupBy(*EVENT_KEY)
        .agg(
            *exprs(
                "count(new_box) AS sampleSizeValue",
                f"{event_date('min(start_date)', 'max(end_date)')} AS eventDate",
            )
        )
    )

    def enrich_events(updates: DataFrame) -> DataFrame:
        return join_site_attributes(updates, tables.pop_codes).selectExpr(
            *updates.columns,
            f"{event_id()} AS eventID",
            "popname AS verbatimLocality",
            "countrycode AS countryCode",
        )

    events_table = KeyedTable(
        spark, f"{folder}/table", _EVENTS_SCHEMA, EVENT_KEY, "breedingseason"
    )
    return upsert_stream_updates(aggregated, folder, events_table, enrich_events)


def stream_brood_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append deduplicated brood records to a table, however late the duplicates arrive.

    Records are duplicates if they match on every column except ``received_at``.
    """
    folder = resolve_output_folder(spark, output_dir, "live") + "/distinct_broods"
    records = (
        Tables(spark, data_dir)
        .stream("broods", files_per_batch)
        .selectExpr(*_RECORD_SCHEMA)
    )
    deduplicated = deduplicate_stream(records, _RECORD_SCHEMA)
    run_available_now(
        deduplicated.writeStream.format("parquet").option("path", f"{folder}/table"),
        folder,
    )
    return spark.read.schema(to_ddl(_RECORD_SCHEMA)).parquet(f"{folder}/table")


def stream_laying_weeks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain first-clutch counts by country, species and week of the lay date.

    Weeks start on Monday and accept late data indefinitely. A clutch counts as late if it was
    received more than 365 days after its lay date.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live") + "/laying_weeks"
    weeks_table = KeyedTable(
        spark, f"{folder}/table", _WEEKS_SCHEMA, _WEEK_KEY, "year(week_start)"
    )
    merge_aggs = ("sum(clutches) AS clutches", "sum(late_clutches) AS late_clutches")
    clutches = (
        filter_first_clutches(tables.stream("broods", files_per_batch))
        .selectExpr("*", f"{iso_date('laydate_observed')} AS day")
        .selectExpr(
            "popid",
            "species",
            "date_sub(day, weekday(day)) AS week_start",
            f"datediff({utc_date('received_at')}, day) > {_LATE_AFTER_DAYS} AS is_late",
        )
    )

    def merge_weekly_counts(batch_df: DataFrame, label: str) -> None:
        site_counts = (
            batch_df.filter("week_start IS NOT NULL")
            .groupBy("popid", "species", "week_start")
            .agg(*exprs("count(*) AS clutches", "count_if(is_late) AS late_clutches"))
        )
        grouped = with_country_code(site_counts, tables.pop_codes).groupBy(*_WEEK_KEY)
        merge_partial_aggregates(
            weeks_table, grouped.agg(*exprs(*merge_aggs)), label, *merge_aggs
        )

    for_each_batch(clutches, folder, merge_weekly_counts)
    return weeks_table.read()


def stream_entry_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each site's records into submissions, split on arrival gaps of over 12 hours.

    The stream aggregates by site and 12-hour tumbling window (slot), which cannot contain such a
    gap. Sessions are derived from the slots, so a late record can merge two sessions, and even the
    busiest site has at most two rows per day to sort.
    """
    folder = resolve_output_folder(spark, output_dir, "live") + "/entry_sessions"
    received_micros = "unix_micros(received_at)"
    slot_aggregates = (
        Tables(spark, data_dir)
        .stream("broods", files_per_batch)
        .groupBy(
            "popid",
            *exprs(
                f"{received_micros} - pmod({received_micros}, {_SESSION_GAP_MICROS}) AS slot"
            ),
        )
        .agg(
            *exprs(
                "min(received_at) AS started_at",
                "max(received_at) AS ended_at",
                "count(*) AS records",
                f"count_if({IS_FIRST_CLUTCH}) AS pairs",
                "min(breedingseason) AS first_season",
                "max(breedingseason) AS last_season",
            )
        )
    )
    slots_table = KeyedTable(spark, f"{folder}/slots", _SLOTS_SCHEMA, ["popid", "slot"])
    return _sessionize(upsert_stream_updates(slot_aggregates, folder, slots_table))


def _sessionize(slots: DataFrame) -> DataFrame:
    site_window = "OVER (PARTITION BY popid ORDER BY slot)"
    gap_micros = f"unix_micros(started_at) - unix_micros(lag(ended_at) {site_window})"
    return (
        slots.selectExpr("*", f"{gap_micros} > {_SESSION_GAP_MICROS} AS is_new")
        .selectExpr("*", f"count_if(is_new) {site_window} AS session")
        .groupBy("popid", "session")
        .agg(
            *exprs(
                "min(started_at) AS started_at",
                "max(ended_at) AS ended_at",
                "sum(records) AS records",
                "sum(pairs) AS pairs",
                "min(first_season) AS first_season",
                "max(last_season) AS last_season",
            )
        )
        .drop("session")
    )
