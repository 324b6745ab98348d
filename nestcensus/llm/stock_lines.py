"""Detection of boilerplate lines, such as cookie notices and licence footers, across documents."""

import numpy as np
from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.llm.corpus import prefiltered_join, store
from nestcensus.llm.line_measures import StockWording, hash_word_trigrams
from nestcensus.llm.slabs import map_chunks, to_utf8_bytes
from nestcensus.sources.workspace import release_materialized

MIN_DOCUMENTS = 5
MAX_LINE_BYTES = 300

_SPLIT_LINES_SQL = r"split(text, '\n')"


def find_boilerplate_lines(docs: DataFrame) -> tuple[np.ndarray, StockWording]:
    """Return the sorted hashes of the boilerplate lines in ``docs`` and their word trigram index.

    Documents are related if their longest lines share a prefix, as in exact and near duplicates.
    A line is boilerplate if it occurs in at least ``MIN_DOCUMENTS`` unrelated documents, and these
    make up at least a quarter of all documents containing it. A widely copied article is therefore
    not boilerplate and is left to deduplication. Lines are counted by hash, and no text is
    collected to the driver.
    """
    longest_line_sql = (
        "aggregate(lines, '', (a, b) -> IF(octet_length(b) > octet_length(a), b, a))"
    )
    is_short_sql = f"octet_length(text) BETWEEN 1 AND {MAX_LINE_BYTES}"
    boilerplate = store(
        docs.selectExpr(f"explode(array({_SPLIT_LINES_SQL})) AS lines")
        .selectExpr(
            "lines", f"stack(1, xxhash64(left({longest_line_sql}, 24))) AS family"
        )
        .selectExpr("family", "explode(lines) AS text")
        .filter(rf"{is_short_sql} AND text RLIKE r'\S'")
        .groupBy(*exprs("xxhash64(text) AS line"), "family")
        .count()
        .groupBy("line")
        .agg(*exprs("count(*) AS families", "sum(count) AS holders"))
        .filter(f"families >= {MIN_DOCUMENTS} AND 4 * families >= holders")
        .select("line")
    )
    lines = docs.selectExpr(f"explode({_SPLIT_LINES_SQL}) AS text").filter(is_short_sql)
    texts = prefiltered_join(
        lines.selectExpr("text", "xxhash64(text) AS line"), boilerplate, "line"
    ).select("text")
    trigrams = map_chunks(
        texts.distinct(),
        lambda chunk: [hash_word_trigrams(to_utf8_bytes(chunk["text"]))],
        "triple long",
    )
    result = _collect_sorted_hashes(boilerplate), StockWording(
        _collect_sorted_hashes(trigrams.distinct())
    )
    release_materialized(boilerplate)
    return result


def _collect_sorted_hashes(hashes: DataFrame) -> np.ndarray:
    return np.sort(hashes.toArrow()[0].to_numpy().view(np.uint64))
