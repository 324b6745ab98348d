"""Incremental exact deduplication of a document folder using stateful streaming."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from nestcensus.functions import exprs
from nestcensus.llm.corpus import DOC_ID, collapse_whitespace_sql, store
from nestcensus.llm.locators import (
    LOCATOR,
    LOCATOR_TYPE,
    LocatedDocuments,
    read_rows_by_locator,
)
from nestcensus.operators.joins import null_safe_join
from nestcensus.session import settings
from nestcensus.sources.csv_files import escape_glob_path
from nestcensus.sources.csv_layouts import file_path
from nestcensus.sources.files import Storage
from nestcensus.sources.workspace import release_materialized, new_scratch_path
from nestcensus.streaming.batches import FILES_PER_BATCH, for_each_batch

SHA256 = "unhex(sha2(text, 256))"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each state partition preallocates megabytes of disk, even when nearly empty.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}
_NORMALIZED_TEXT = f"{collapse_whitespace_sql('text')} AS text"
_LOG_SCHEMAS = {
    "arrivals": f"doc_id long, locator {LOCATOR_TYPE}, digest binary",
    "hit": f"digest binary, locator {LOCATOR_TYPE}",
    "originals": "first_id long, digest binary, original string",
    "verdicts": (
        f"doc_id long, locator {LOCATOR_TYPE}, digest binary, first_id long, is_hit boolean,"
        " other_text string"
    ),
}


class DedupStream:
    """Deduplicates the Parquet file or folder ``source``, storing state and logs in ``folder``.

    Texts are compared after collapsing each run of ASCII whitespace to a single space; null text
    is treated as empty. RocksDB state maps each digest to the id and locator (file and row) of its
    first document, and never expires. When a later document matches a digest, both texts are read
    by locator and compared in full, so a hash collision in ``digest`` (a SQL expression over
    ``text``) never merges different texts. Ingested files must not be moved or deleted.

    Micro-batches only log digest matches; ``catch_up`` verifies them all at the end. Originals
    that have been matched are cached alongside the state. Each call therefore reads a previously
    ingested file at most once, regardless of the number of batches, and only if one of its texts
    is matched for the first time.
    """

    def __init__(
        self, spark: SparkSession, source: str, folder: str, digest: str = SHA256
    ):
        self._spark = spark
        self._folder = folder
        self._digest = digest
        self._source = escape_glob_path(Storage(spark, source).qualified(source))
        self._storage = Storage(spark, folder)
        self._schema = self.documents().select("doc_id", "text").schema

    def documents(self) -> DataFrame:
        """Return all documents currently in the source, including unprocessed ones."""
        return self._spark.read.parquet(self._source, recursiveFileLookup=True)

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> "DedupStream":
        """Process each file added since the last call exactly once."""
        parent, _, name = self._source.replace(",", "\\,").rpartition("/")
        # The default maxFileAge would skip new files that have an old modification time.
        reader = self._spark.readStream.schema(self._schema).options(
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
            recursiveFileLookup=True,
        )
        # A file stream can only read a single file through a glob pattern.
        stream_df = reader.parquet(f"{parent}/{{{name}}}")
        arrival = "struct(now() AS arrived, doc_id IS NULL AS unnamed, doc_id, locator) AS arrival"
        # File paths are also grouping keys, so each batch can identify its input files. Partial
        # aggregation leaves one row per key per task, so heavily duplicated texts cause no skew.
        keys = f"stack(2, {self._digest}, NULL, NULL, locator.file) AS (digest, file)"
        state = (
            stream_df.selectExpr(DOC_ID, _NORMALIZED_TEXT, LOCATOR)
            .selectExpr(arrival, keys)
            .groupBy("digest", "file")
            .agg(*exprs("min(arrival) AS first", "count(*) AS copies"))
        )
        with settings(self._spark, _ROCKSDB_STATE_CONFIG):
            for_each_batch(state, self._folder, self._log)
        self._verify()
        return self

    def verdicts(self) -> DataFrame:
        """Return the verification result for each processed document.

        ``is_hit`` is true if the document matches a digest first seen in document ``first_id``.
        ``other_text`` is null unless the full comparison showed the match was a hash collision.
        """
        return self._read("verdicts", self._marked("verified"))

    def groups(self) -> DataFrame:
        """Return each document's ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.

        The smallest id in each verified duplicate group is kept, regardless of arrival order. Ties
        are broken by file and row, so exactly one row per group is ``kept``.
        """
        group_keys = ["digest", "other_text"]
        members = self.verdicts().selectExpr(
            "*", "struct(doc_id IS NULL AS unnamed, doc_id, locator) AS place"
        )
        representatives = members.groupBy(*group_keys).agg(
            *exprs("min(place) AS keeper", "count(*) AS n")
        )
        return null_safe_join(members, representatives, group_keys, "inner").selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "n AS group_size",
            "place = keeper AS kept",
            "digest",
            "locator",
        )

    def _marked(self, step: str) -> list[str]:
        """List the attempts that completed ``step``, sorted by the batch number in their names."""
        return sorted(
            self._storage.names(f"{self._folder}/{step}"), key=_parse_batch_number
        )

    def _read(self, log_name: str, attempts: list[str]) -> DataFrame:
        folders = (
            escape_glob_path(f"{self._folder}/{log_name}/{attempt}")
            for attempt in attempts
        )
        return self._spark.read.schema(_LOG_SCHEMAS[log_name]).parquet(*folders)

    def _log(self, updates: DataFrame, batch_name: str) -> None:
        """Log a batch's documents, with the digest for first occurrences, and matched digests."""
        # Spark only commits state as a batch's rows are computed, so materialize on replay too.
        materialized = store(updates)
        if not any(
            attempt.startswith(f"{batch_name}.") for attempt in self._marked("finished")
        ):
            # Re-read in the main session: the stream's session lacks AQE, which splits skewed keys.
            paths = map(file_path, materialized.inputFiles())
            updates = self._spark.read.schema(materialized.schema).parquet(*paths)
            paths = (
                file_path(row.file)
                for row in updates.filter("file IS NOT NULL").collect()
            )
            arrivals = self._spark.read.schema(self._schema).parquet(*paths)
            first_seen = updates.filter("file IS NULL").select(
                "digest", "first.locator", "copies"
            )
            arrival_log = arrivals.selectExpr(DOC_ID, LOCATOR).join(
                first_seen, "locator", "left"
            )

            attempt = f"{batch_name}.{uuid4().hex}"
            arrival_log.drop("copies").write.parquet(
                f"{self._folder}/arrivals/{attempt}"
            )
            first_seen.filter("copies > 1").write.parquet(
                f"{self._folder}/hit/{attempt}"
            )
            self._storage.write(f"{self._folder}/finished/{attempt}")
        release_materialized(materialized)

    def _verify(self) -> None:
        """Compare the digest matches in all unverified batches against the original texts."""
        verified = self._marked("verified")
        last_verified = max(map(_parse_batch_number, verified), default=-1)
        if not (
            pending := [
                b
                for b in self._marked("finished")
                if _parse_batch_number(b) > last_verified
            ]
        ):
            return
        attempt = f"{pending[-1]}.{uuid4().hex}"
        matched_digests = self._read("hit", pending)
        cached = self._read("originals", verified)
        new_originals = self._texts_at(
            matched_digests.join(cached, "digest", "anti")
        ).selectExpr("doc_id AS first_id", "digest", "text AS original")
        new_originals.write.parquet(f"{self._folder}/originals/{attempt}")
        cache_hits = read_rows_by_locator(
            cached.selectExpr("digest", LOCATOR).join(
                matched_digests, "digest", "semi"
            ),
            cached.schema,
        )
        originals = self._read("originals", [attempt]).union(cache_hits.drop("origin"))

        arrivals = self._read("arrivals", pending)
        first_seen = arrivals.filter("digest IS NOT NULL").selectExpr(
            "*", "doc_id AS first_id", "false AS is_hit", "string(NULL) AS other_text"
        )
        matches = (
            self._texts_at(arrivals.filter("digest IS NULL"))
            .join(originals.hint("merge"), "digest", "left")
            .selectExpr(
                "doc_id",
                "origin",
                "digest",
                "first_id",
                "true",
                "nullif(text, original)",
            )
        )
        first_seen.union(matches).write.parquet(f"{self._folder}/verdicts/{attempt}")
        self._storage.write(f"{self._folder}/verified/{attempt}")

    def _texts_at(self, locators: DataFrame) -> DataFrame:
        texts = read_rows_by_locator(locators, self._schema).selectExpr(
            DOC_ID, _NORMALIZED_TEXT, "origin"
        )
        return texts.selectExpr("*", f"{self._digest} AS digest")


def find_exact_duplicate_groups(
    spark: SparkSession, source: str, digest: str = SHA256
) -> DataFrame:
    """Stream an entire Parquet file or folder once and return ``DedupStream.groups``."""
    stream = DedupStream(spark, source, new_scratch_path(spark), digest).catch_up()
    processed_count = stream.verdicts().count()
    source_count = stream.documents().count()
    if processed_count != source_count:
        raise RuntimeError(
            f"{processed_count} documents were judged, but {source} has {source_count}"
        )
    return stream.groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``DedupStream``. Only duplicated texts are shuffled.

    Unless ``docs`` is a plain Parquet scan, it is written out first so its rows have locators.
    """
    located = LocatedDocuments(docs)
    return located.at(
        find_exact_duplicate_groups(docs.sparkSession, located.path).filter("kept")
    )


def _parse_batch_number(attempt: str) -> int:
    return int(attempt.partition(".")[0].removeprefix("batch-"))
