"""Small test corpora. All texts are synthetic, including the corrupted and low-quality ones."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en".split(),
    "bb": "sch ung ber keit ä ö zu pf tz ge lich".split(),
    "cc": "да но ст ра ко ли ве по ми ть".split(),
}

# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "doc size kept n_words locator digest identity part copy repeat fingerprint start score"
    " _metadata carried_2 a.b words hash failed salt leaf root tree toxic gains"
).split()


def make_prose(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    text = ""
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        text += word.capitalize() if position % 10 == 1 else word
        text += " " if position % 10 else ". " if position % 30 else ".\n"
    return text.strip()


def make_low_quality_text(seed: int, num_words: int = 80) -> str:
    """Generate text with one of four quality defects, selected by ``seed``."""
    clean_words = words(make_prose(seed, num_words))
    return [
        " ".join(f"{word}###" for word in clean_words),
        " ".join(f"{word.upper()}!!" for word in clean_words),
        " | ".join(clean_words),
        " ".join(word for word in clean_words[: num_words // 10] for _ in range(10)),
    ][seed % 4]


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, lang, source) rows with nulls, blanks, long texts, ties and duplicates."""
    return [
        (901, None, None, None),
        (902, "", "aa", ""),
        (903, " \t\r\n\v\f", "aa", "web"),
        (904, make_prose(904, 30_000), "aa", "web"),
        (905, make_prose(905), "aa", "books"),
        (905, make_prose(905), "aa", "books"),
        (905, make_prose(906), None, "books"),
        (None, make_prose(907), "aa", None),
        (None, make_prose(905), "aa", "Émile"),
        (-(2**63), "12 + 3 =　🐣\x00", "aa", "web"),
        (2**63 - 1, "x" * 50_000, "aa", "web"),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, row), n_chars=len(row[1] or ""))
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition documents DataFrame with ``CONFLICTING_COLUMNS`` added."""
    extra_columns = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(make_documents_table(rows))
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def make_labels_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(LABELS_SCHEMA.names, row)) for row in rows], LABELS_SCHEMA
    )


def write_corpus(folder: Path, rows: list[tuple], labels: list[tuple] = ()) -> str:
    """Write documents (with ``CONFLICTING_COLUMNS``) and labels to ``folder``; return its path."""
    table = make_documents_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    folder.mkdir(exist_ok=True)
    pq.write_table(table, folder / "documents.parquet")
    pq.write_table(make_labels_table(labels), folder / "labels.parquet")
    return str(folder)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()
