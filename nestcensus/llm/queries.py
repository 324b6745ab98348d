"""Corpus jobs, each applying one operator to the full ``documents`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from nestcensus.llm.corpus import (
    read_documents,
    read_labels,
    collapse_whitespace_sql,
    store,
)
from nestcensus.llm.exact_dedup import find_exact_duplicate_groups
from nestcensus.llm.filter_audit import audit_filters
from nestcensus.llm.language_id import identify_languages, train_language_profiles
from nestcensus.llm.line_dedup import deduplicate_lines
from nestcensus.llm.manifest import (
    Manifest,
    root_from_proof_sql,
    hash_leaves,
    merkle_proof_sql,
)
from nestcensus.llm.mixing import assign_cyclic_weights, plan_mix
from nestcensus.llm.packing import pack_documents
from nestcensus.llm.quality_classifier import score_quality, train_quality_model
from nestcensus.llm.quality_rules import evaluate_document_quality, train_line_model
from nestcensus.llm.simhash import find_near_duplicate_groups
from nestcensus.llm.substring_dedup import remove_repeated_spans
from nestcensus.llm.token_counts import count_tokens
from nestcensus.llm.toxicity import classify_toxicity

SEQUENCE_TOKENS = 1024
SOURCE_WEIGHTS = (1, 2, 3)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    return pack_documents(read_documents(spark, data_dir), SEQUENCE_TOKENS).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines transitively linked to an earlier line, allowing up to two edits per link."""
    return deduplicate_lines(read_documents(spark, data_dir), max_edits=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 35-word passage and return per-document removal statistics."""
    return remove_repeated_spans(
        read_documents(spark, data_dir), min_words=35
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(trim({collapse_whitespace_sql('text')}), 256) AS kept_sha256",
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT
        row_number() OVER () AS doc,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
), passages AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc, word, position, count(passage) OVER (PARTITION BY passage) > 1 AS repeated
    FROM passages
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc ORDER BY position ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc)
GROUP BY doc, doc_id
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    holdout_sql = _in_fold_sql(2, of=4)
    profiles = train_language_profiles(docs.filter(f"NOT {holdout_sql}"))
    return identify_languages(docs, profiles).selectExpr(
        "doc_id", f"{holdout_sql} AS held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled per document, with cyclic source weights 1, 2, 3 and up to 3 epochs."""
    docs = read_documents(spark, data_dir)
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return find_exact_duplicate_groups(
        spark, f"{data_dir}/documents.parquet"
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


EXACT_DUPLICATES_SQL = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER (PARTITION BY text) AS keep_id,
    count(*) OVER (PARTITION BY text) AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id) = 1 AS kept,
    sha256(text) AS text_sha256
FROM spaced
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and component (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents longer than a training sequence."""
    counts = count_tokens(read_documents(spark, data_dir))
    return counts.selectExpr("*", f"n_tokens > {SEQUENCE_TOKENS} AS over_limit")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    holdout_sql = _in_fold_sql(1, of=3)
    model = train_quality_model(
        docs, read_labels(spark, data_dir).filter(f"NOT {holdout_sql}")
    )
    return score_quality(docs, model).selectExpr(
        "doc_id",
        f"{holdout_sql} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base and content-ratio rules."""
    docs = read_documents(spark, data_dir)
    return evaluate_document_quality(docs, train_line_model(docs))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes per source, at each step of every filter order."""
    return audit_filters(read_documents(spark, data_dir), read_labels(spark, data_dir))


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT
        doc_id,
        coalesce(source, '') AS part,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT
        part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
        concat(
            if(len(words) < 50, 'A', ''),
            if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(rank() OVER (PARTITION BY body ORDER BY doc_id) > 1, 'E', '')
        ) AS failed
    FROM texts
), kinds AS (
    SELECT *, count(*) AS n FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), fates AS (
    SELECT
        *,
        filter_order[step] AS letter,
        list_min([i FOR i IN range(1, 7) IF i = 6 OR contains(failed, filter_order[i])]) AS leaves
    FROM kinds, steps
), counted AS (
    SELECT
        part,
        filter_order,
        step,
        sum(if(leaves > step, n, 0))::BIGINT AS kept,
        sum(if(leaves = step, n, 0))::BIGINT AS removed,
        sum(if(leaves < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
        sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(leaves = step AND good, n, 0))::BIGINT AS good_lost,
        sum(if(leaves = step AND toxic, n, 0))::BIGINT AS toxic_lost,
        letter
    FROM fates GROUP BY ALL
)
SELECT
    * EXCLUDE (letter),
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
    letter AS "filter"
FROM counted
"""


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's manifest entry and whether its Merkle proof verifies after tampering.

    Tampering is simulated by stripping line feeds from documents whose id has an even checksum.
    """
    tampered_text_sql = rf"IF({_in_fold_sql(0, of=2)}, replace(text, '\n', ''), text)"
    leaves = store(
        hash_leaves(read_documents(spark, data_dir), {"text": tampered_text_sql})
    )
    proofs = Manifest(leaves, arity=3).versions(leaves)
    recomputed_root_sql = (
        f"coalesce(version_root, {root_from_proof_sql('leaf', 'ancestors')})"
    )
    return proofs.selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2(concat_ws('', {merkle_proof_sql('ancestors')}), 256) AS proof_sha256",
        f"{recomputed_root_sql} AS folded_root",
    ).selectExpr("*", "folded_root = root AS verified")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with dictionaries, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    holdout_sql = _in_fold_sql(0, of=5)
    scored = classify_toxicity(
        docs, read_labels(spark, data_dir).filter(f"NOT {holdout_sql}")
    )
    return scored.selectExpr(
        "doc_id",
        f"{holdout_sql} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "saving",
        "window_start",
    )


def _in_fold_sql(fold: int, of: int) -> str:
    """Return a SQL predicate for membership in ``fold`` out of ``of``. Null ids match no fold."""
    return f"(crc32(string(doc_id)) % {of} <=> {fold})"
