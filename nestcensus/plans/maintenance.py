"""Incrementally update stored records and counts with corrections and late-arriving data."""

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from nestcensus.functions import exprs
from nestcensus.functions.dates import utc_date
from nestcensus.operators import corrections
from nestcensus.operators.abundance import breeding_pairs, event_measures
from nestcensus.operators.corrections import IS_DELETE, VERSION
from nestcensus.operators.joins import null_safe_join
from nestcensus.schemas import BROODS, EVENT_KEY, to_ddl
from nestcensus.session import run_concurrently
from nestcensus.sources.files import Storage
from nestcensus.sources.keyed_table import KeyedTable
from nestcensus.sources.tables import Tables, create_empty_table
from nestcensus.sources.workspace import (
    materialize,
    resolve_output_folder,
    claim_output_path,
    release_materialized,
)

_MEASURE_COLUMNS = {
    "n": "bigint",
    "sample_size": "bigint",
    "start_date": "date",
    "end_date": "date",
}
_SEASON_COUNTS_SCHEMA = {
    **EVENT_KEY,
    "n": "bigint",
    "first_round": "int",
    "last_round": "int",
    "added_later": "bigint",
}


def merge_brood_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed of inserts, updates and deletes into the stored brood table.

    The first run initialises the table from the broods. The table tracks the version of every
    record, including deleted ones, so duplicate or stale updates are ignored in later runs.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "broods")
    store = KeyedTable(spark, f"{folder}/broods", {**BROODS, **VERSION}, ["broodid"])
    store.initialise(
        tables.broods.selectExpr("*", *(f"NULL AS {name}" for name in VERSION))
    )
    changes = corrections.unapplied_updates(
        tables.brood_updates, store.read_with_deleted()
    )
    store.upsert(changes, delete_if=IS_DELETE)
    return store.read().drop(*VERSION)


def refresh_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored event measures from the change feed.

    The first run initialises the measures from the uncorrected broods. After that, only events
    affected by new updates are recomputed, and only changed rows are written. Updates are marked as
    processed last, so a rerun recovers from an interruption. The feed is assumed to be append-only.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "events")
    broods = tables.broods
    updates = tables.brood_updates
    store = KeyedTable(
        spark, f"{folder}/event_measures", {**EVENT_KEY, **_MEASURE_COLUMNS}, EVENT_KEY
    )
    processed_updates = KeyedTable(
        spark, f"{folder}/absorbed", {"update_id": "bigint"}, ["update_id"]
    )
    update_keys = updates.select("update_id", "broodid").distinct()
    pending_updates = materialize(
        null_safe_join(
            update_keys, processed_updates.read(), processed_updates.key, "anti"
        )
    )
    _, recomputed_events = run_concurrently(
        spark,
        lambda: store.initialise(event_measures(broods)),
        lambda: materialize(
            corrections.remeasured_events(broods, updates, pending_updates)
        ),
    )
    changes = null_safe_join(
        recomputed_events, store.read_with_deleted(), store.columns, "anti"
    )
    store.upsert(changes, delete_if="n IS NULL")
    processed_updates.upsert(pending_updates)
    release_materialized(pending_updates, recomputed_events)
    return store.read()


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archive's events before and after applying the brood corrections.

    Returns one row per ``added``, ``removed`` or ``changed`` event, with its old and new measures.
    """
    tables = Tables(spark, data_dir)
    return corrections.release_diff(tables.broods, tables.brood_updates)


def backfill_late_seasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = 2022,
) -> DataFrame:
    """Load yearly batches, including late-arriving records, into counts partitioned by season.

    The ``first_year`` load includes all records received by the end of that year. Each load stages
    its counts, then overwrites the affected season partitions with the sum of all staged loads. Its
    completion marker stores a checksum per season, so a restart skips completed work without double
    counting and still picks up records added to a completed year. The source is assumed to be
    append-only.
    """
    folder = resolve_output_folder(spark, output_dir, "backfill")
    storage = Storage(spark, folder)
    store, staging_dir = (
        claim_output_path(spark, folder, name) for name in ("pairs_by_season", "loads")
    )
    broods = Tables(spark, data_dir).broods.selectExpr(
        "*", f"greatest(year({utc_date('received_at')}), {first_year}) AS load_year"
    )
    counts = materialize(breeding_pairs(broods, ["load_year", *EVENT_KEY]))
    checksum_expr = "bit_xor(xxhash64(to_json(struct(popid, species, n)))) AS checksum"
    # Collect one row per load year, with a checksum for each season it affects.
    loads = (
        counts.groupBy("load_year", "breedingseason")
        .agg(*exprs(checksum_expr))
        .groupBy("load_year")
        .agg(*exprs("collect_list(array(breedingseason, checksum))"))
        .collect()
    )
    for year, checksums in sorted(loads):
        marker = f"{staging_dir}/{year}/FINISHED"
        stored_checksums = (
            json.loads(storage.read(marker) or "[]") if storage.exists(marker) else []
        )
        if changed_seasons := [
            season
            for season, checksum in checksums
            if [season, checksum] not in stored_checksums
        ]:
            attempt_dir = f"{year}/counts-{uuid4().hex}"
            counts.filter(f"load_year = {year}").write.parquet(
                f"{staging_dir}/{attempt_dir}"
            )
            storage.write(f"{staging_dir}/{year}/STAGED", attempt_dir)
            staged_counts = spark.read.schema(counts.schema).parquet(
                *_list_staged_loads(storage, staging_dir)
            )
            _aggregate_loads(
                staged_counts.filter(_build_season_filter(changed_seasons))
            ).write.save(
                store,
                "parquet",
                "overwrite",
                "breedingseason",
                partitionOverwriteMode="dynamic",
            )
            storage.write(marker, json.dumps(checksums))
    return _read_stored_counts(spark, storage, store)


def _list_staged_loads(storage: Storage, staging_dir: str) -> list[str]:
    markers = (f"{staging_dir}/{year}/STAGED" for year in storage.names(staging_dir))
    return [
        f"{staging_dir}/{storage.read(m).decode()}"
        for m in markers
        if storage.exists(m)
    ]


def _read_stored_counts(spark: SparkSession, storage: Storage, store: str) -> DataFrame:
    if not storage.exists(store):
        return create_empty_table(spark, _SEASON_COUNTS_SCHEMA)
    return (
        spark.read.schema(to_ddl(_SEASON_COUNTS_SCHEMA))
        .parquet(store)
        .selectExpr(*_SEASON_COUNTS_SCHEMA)
    )


def _build_season_filter(seasons: list[int | None]) -> str:
    """Build a SQL predicate for the given seasons that supports partition pruning."""
    values = ", ".join("NULL" if season is None else str(season) for season in seasons)
    null_clause = " OR breedingseason IS NULL" if None in seasons else ""
    return f"breedingseason IN ({values}){null_clause}"


def _aggregate_loads(loads: DataFrame) -> DataFrame:
    agg_exprs = exprs(
        "sum(n) AS n",
        "min(load_year) AS first_round",
        "max(load_year) AS last_round",
        "sum(n) - min_by(n, load_year) AS added_later",
    )
    return loads.groupBy(*EVENT_KEY).agg(*agg_exprs).hint("rebalance", "breedingseason")
