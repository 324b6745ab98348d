"""Streaming jobs over corrections, file deliveries and nest-box records."""

from pyspark.sql import DataFrame, SparkSession

from nestcensus.functions import exprs
from nestcensus.operators import deliveries, sites
from nestcensus.operators.abundance import (
    IS_FIRST_CLUTCH,
    breeding_pairs,
    filter_first_clutches,
)
from nestcensus.operators.corrections import IS_DELETE, VERSION, unapplied_updates
from nestcensus.operators.joins import null_safe_join
from nestcensus.schemas import EVENT_KEY, EXTENT_OVERRIDES
from nestcensus.session import run_concurrently
from nestcensus.sources.keyed_table import KeyedTable
from nestcensus.sources.tables import Tables
from nestcensus.sources.workspace import (
    materialize,
    resolve_output_folder,
    release_materialized,
)
from nestcensus.streaming.batches import (
    FILES_PER_BATCH,
    merge_partial_aggregates,
    deduplicate_stream,
    for_each_batch,
)

_COUNTS_SCHEMA = {**EVENT_KEY, "n": "bigint"}
_COUNTED_BROODS_SCHEMA = {"broodid": "bigint", **EVENT_KEY, **VERSION}
_REJECTED_RECORDS_SCHEMA = {
    "file_id": "bigint",
    "record_no": "bigint",
    "reason": "string",
    "bad_columns": "string",
    "line": "string",
}
_SITE_RADII_SCHEMA = {
    **EXTENT_OVERRIDES,
    "points": "bigint",
    sites.RADIUS_COLUMN: "bigint",
}

# Corrections mostly affect recent records, so adjacent IDs share a partition.
_BROOD_PARTITION_EXPR = "pmod(broodid DIV 1000000, 1024)"
_SEASON_PARTITION_EXPR = "breedingseason"
_SITE_PARTITION_EXPR = "pmod(hash(popid), 16)"


def stream_corrected_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain breeding pair counts from a CDC feed of out-of-order corrections and deletes.

    A state table tracks the event each brood is counted in and its last applied version. Each
    batch retracts its broods from their old events and adds them to their new ones. Counts are
    committed before the state, so a replay after a crash between the two still sees the old state.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live") + "/corrected_pairs"
    counts_table = KeyedTable(
        spark, f"{folder}/table", _COUNTS_SCHEMA, EVENT_KEY, _SEASON_PARTITION_EXPR
    )
    state_table = KeyedTable(
        spark,
        f"{folder}/counted_broods",
        _COUNTED_BROODS_SCHEMA,
        ["broodid"],
        _BROOD_PARTITION_EXPR,
    )
    initial_state = filter_first_clutches(tables.broods).selectExpr(
        "*", *(f"NULL AS {c}" for c in VERSION)
    )
    run_concurrently(
        spark,
        lambda: counts_table.initialise(breeding_pairs(tables.broods)),
        lambda: state_table.initialise(initial_state),
    )

    def apply_corrections(batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        existing = state_table.read_with_deleted(state_table.parts_of(batch_df))
        existing = materialize(null_safe_join(existing, batch_df, ["broodid"], "semi"))
        updates = materialize(unapplied_updates(batch_df, existing))
        retractions = null_safe_join(
            existing.filter("NOT deleted"), updates, ["broodid"], "semi"
        )
        deltas = retractions.selectExpr(*EVENT_KEY, "-1 AS n").unionByName(
            updates.filter("is_pair").selectExpr(*EVENT_KEY, "1 AS n")
        )
        net_deltas = (
            deltas.groupBy(*EVENT_KEY).agg(*exprs("sum(n) AS n")).filter("n != 0")
        )
        merge_partial_aggregates(
            counts_table, net_deltas, label, "sum(n) AS n", delete_if="n = 0"
        )
        state_table.upsert(updates, label, delete_if="NOT is_pair")
        release_materialized(batch_df, existing, updates)

    change_feed = tables.stream("brood_updates", files_per_batch).selectExpr(
        *_COUNTED_BROODS_SCHEMA,
        f"({IS_FIRST_CLUTCH} AND NOT {IS_DELETE}) IS TRUE AS is_pair",
    )
    for_each_batch(change_feed, folder, apply_corrections)
    return counts_table.read()


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest delivered brood files into breeding pair counts, deduplicating files by content.

    Rejected files and malformed records go to a quarantine table without failing the stream.
    """
    folder = resolve_output_folder(spark, output_dir, "live") + "/file_intake"
    columns = {**_COUNTS_SCHEMA, "files": "bigint"}
    counts_table = KeyedTable(
        spark, f"{folder}/table", columns, EVENT_KEY, _SEASON_PARTITION_EXPR
    )
    quarantine_table = KeyedTable(
        spark,
        f"{folder}/quarantine",
        _REJECTED_RECORDS_SCHEMA,
        ["file_id", "record_no"],
    )

    def ingest_files(batch_df: DataFrame, label: str) -> None:
        records = materialize(deliveries.split_records(batch_df))
        batch_counts = (
            filter_first_clutches(deliveries.typed_records(records, "brood"))
            .groupBy(*EVENT_KEY)
            .agg(*exprs("count(*) AS n", "count(DISTINCT file_id) AS files"))
        )
        quarantine_table.upsert(deliveries.refusals(records), label)
        merge_partial_aggregates(
            counts_table, batch_counts, label, "sum(n) AS n", "sum(files) AS files"
        )
        release_materialized(records)

    delivery_stream = Tables(spark, data_dir).stream("csv_deliveries", files_per_batch)
    brood_files = delivery_stream.filter("kind = 'brood'").select(
        "file_id", "kind", "content"
    )
    for_each_batch(deduplicate_stream(brood_files, ["content"]), folder, ingest_files)
    return counts_table.read()


def stream_site_radius(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each site's uncertainty radius as nest-box records arrive.

    The table also stores the uncorrected bounding box so that later batches can extend it.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live") + "/site_radius"
    radii_table = KeyedTable(
        spark, f"{folder}/table", _SITE_RADII_SCHEMA, ["popid"], _SITE_PARTITION_EXPR
    )
    used_location_ids = materialize(tables.broods.select("locationid").distinct())

    def with_radius(extent: DataFrame) -> DataFrame:
        with_raw_bbox = extent.selectExpr(
            "*", f"struct({', '.join(sites.BBOX_COLUMNS)}) AS uncorrected"
        )
        corrected = sites.apply_extent_overrides(with_raw_bbox, tables.extent_overrides)
        site_radii = sites.with_uncertainty_radius(corrected, tables.pop_codes)
        return site_radii.selectExpr(
            "popid", "uncorrected.*", "points", sites.RADIUS_COLUMN
        )

    def merge_extents(batch_df: DataFrame, label: str) -> None:
        batch_extents = sites.compute_site_extent(
            sites.filter_used_locations(batch_df, used_location_ids)
        ).drop("points_missing")
        merge_aggs = (*sites.MERGE_BBOX_AGGS, "sum(points) AS points")
        merge_partial_aggregates(
            radii_table, batch_extents, label, *merge_aggs, finish=with_radius
        )

    location_stream = tables.stream("nest_locations", files_per_batch)
    for_each_batch(
        location_stream.select("popid", "locationid", "latitude", "longitude"),
        folder,
        merge_extents,
    )
    return radii_table.read().select("popid", "points", sites.RADIUS_COLUMN)
