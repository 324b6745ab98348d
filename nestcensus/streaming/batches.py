"""Write streaming micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter

from nestcensus.functions import exprs
from nestcensus.operators.joins import null_safe_join
from nestcensus.sources.keyed_table import KeyedTable
from nestcensus.sources.workspace import materialize, release_materialized

FILES_PER_BATCH = 1000


def run_available_now(writer: DataStreamWriter, folder: str) -> None:
    """Process all data that has arrived since the checkpoint in ``folder``, then stop."""
    query = writer.option("checkpointLocation", f"{folder}/progress").trigger(
        availableNow=True
    )
    query.start().awaitTermination()


def for_each_batch(
    stream: DataFrame, folder: str, handler: Callable[[DataFrame, str], None]
) -> None:
    """Call ``handler`` with each batch's new or updated rows and a label stable across replays."""
    writer = stream.writeStream.outputMode("update")
    run_available_now(
        writer.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, f"batch-{batch_id}")
        ),
        folder,
    )


def upsert_stream_updates(
    aggregated: DataFrame,
    folder: str,
    table: KeyedTable,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert a streaming aggregation's updated groups into ``table`` and return its contents."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.applied(label):
            # Spark only commits state when the batch is evaluated, so a replay must still run.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(finish(batch_df), label)

    for_each_batch(aggregated, folder, upsert_batch)
    return table.read()


def merge_partial_aggregates(
    table: KeyedTable,
    partial_df: DataFrame,
    label: str,
    *merge_aggs: str,
    delete_if: str = "false",
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge a batch's partial aggregates into the rows with matching keys using ``merge_aggs``.

    Only the table partitions containing those keys are read.
    """
    partial_df = materialize(partial_df)
    existing = null_safe_join(
        table.read(table.parts_of(partial_df)), partial_df, table.key, "semi"
    )
    combined = existing.selectExpr(*partial_df.columns).unionByName(partial_df)
    table.upsert(
        finish(combined.groupBy(*table.key).agg(*exprs(*merge_aggs))), label, delete_if
    )
    release_materialized(partial_df)


def deduplicate_stream(stream: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Deduplicate a stream on ``columns``, however far apart the duplicates arrive.

    The state store holds a 32-byte digest per key instead of the key itself. Duplicates within an
    Arrow batch (about 10,000 rows) are dropped before the shuffle, so hot keys do not cause skew.
    Only the digests are sent to Python for that step; the rows stay in the JVM.
    """
    digest_expr = f"unhex(sha2(to_json(struct({', '.join(columns)})), 256))"
    is_first_udf = arrow_udf(_mark_first_occurrences, "boolean").asNondeterministic()
    flagged = stream.selectExpr("*", f"{digest_expr} AS digest").withColumn(
        "leads", is_first_udf("digest")
    )
    return (
        flagged.filter("leads").drop("leads").dropDuplicates(["digest"]).drop("digest")
    )


def _mark_first_occurrences(digests: pa.Array) -> pa.Array:
    codes = digests.dictionary_encode().indices.to_numpy()
    is_first = np.zeros(len(codes), bool)
    is_first[np.unique(codes, return_index=True)[1]] = True
    return pa.array(is_first)
