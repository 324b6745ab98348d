"""Corpus table readers and Spark helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from nestcensus.session import settings
from nestcensus.sources.workspace import materialize

DOC_ID = "bigint(doc_id) AS doc_id"
TEXT = "coalesce(text, '') AS text"

DOC_KEY = (
    "named_struct('unnamed', doc_id IS NULL, 'doc_id', bigint(doc_id),"
    " 'text_hash', xxhash64(coalesce(text, '')))"
)
"""Composite key that distinguishes documents with duplicate or null ids; sorts by id, nulls last."""

DOC_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"

BROADCAST_KEYS = 1_000_000
"""Maximum number of eight-byte keys to broadcast."""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def word_count_sql(text: str) -> str:
    """Return SQL that counts the words delimited by ASCII whitespace."""
    return rf"bigint(regexp_count(coalesce({text}, ''), r'\S+'))"


def collapse_whitespace_sql(text: str) -> str:
    """Return SQL that replaces each run of ASCII whitespace with a single space."""
    return rf"regexp_replace(coalesce({text}, ''), r'\s\s+|[\t-\r]', ' ')"


def store(table: DataFrame) -> DataFrame:
    """Materialize a table in shared storage and clean up its shuffle files immediately."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings(table.sparkSession, cleanup_conf):
        return materialize(table)


def prefiltered_join(wide_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join wide rows containing text to a materialized lookup table on ``key``.

    If ``lookup_df`` has at most ``BROADCAST_KEYS`` rows, a broadcast semi join on its key hashes
    runs first, so only matching rows are shuffled. The result is the same either way.
    """
    if lookup_df.count() <= BROADCAST_KEYS:
        key_hashes = broadcast(lookup_df.selectExpr(f"xxhash64({key}) AS wanted_hash"))
        wide_df = wide_df.join(
            key_hashes, expr(f"xxhash64({key}) = wanted_hash"), "semi"
        )
    return wide_df.join(lookup_df, key)


def alias_passthrough_columns(
    docs: DataFrame, *used_cols: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Alias all columns except ``used_cols`` to avoid name collisions with intermediate columns.

    Also returns a function that projects a result back to the original columns of ``docs``.
    """
    aliases = [
        c if c.lower() in used_cols else f"carried_{i}"
        for i, c in enumerate(docs.columns)
    ]
    return docs.toDF(*aliases), lambda df: df.selectExpr(*aliases).toDF(*docs.columns)
