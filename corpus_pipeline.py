"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the output of the previous stage and the input table directory.
All stages but the last preserve the schema of ``documents``. See each stage's operator for how it
handles nulls, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from nestcensus.llm.corpus import read_documents, store
from nestcensus.llm.exact_dedup import drop_exact_duplicates
from nestcensus.llm.mixing import assign_cyclic_weights, mix_documents
from nestcensus.llm.packing import pack_documents
from nestcensus.llm.quality_rules import drop_low_quality, train_line_model
from nestcensus.llm.queries import SEQUENCE_TOKENS, SOURCE_WEIGHTS
from nestcensus.llm.simhash import drop_near_duplicates
from nestcensus.sources.workspace import release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or mostly boilerplate."""
    return drop_low_quality(docs, train_line_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per SimHash cluster (Hamming distance at most 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of the words.

    Repeated documents keep their id. The document that exhausts a source's budget is truncated.
    """
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_documents(
        docs, weights, share=1.0, max_epochs=3, length_column="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return chunks with token ids and positions."""
    return pack_documents(docs, SEQUENCE_TOKENS).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous = docs
        docs = store(stage(spark, docs, sf_dir))
        release_materialized(previous)
    return docs
