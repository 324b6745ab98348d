"""Measure how a cleaning pipeline's filters overlap and what each removes under any ordering.

Each filter is evaluated once per document. The results for any step of any ordering are then
derived from the document counts per combination of failures, without rescanning the documents.
"""

from collections.abc import Iterable, Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from nestcensus.functions import exprs
from nestcensus.llm.corpus import DOC_ID, TEXT, store
from nestcensus.llm.locators import LOCATOR, LocatedDocuments, read_rows_by_locator
from nestcensus.operators.joins import get_shuffle_partitions
from nestcensus.sources.workspace import release_materialized

RULES = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
"""Failure conditions: too short, too repetitive, too much uppercase, or has disallowed symbols."""

DUPLICATE_FILTER = "E"
TEXT_HASH = "xxhash64(text)"

_PART_EXPR = "coalesce(source, '') AS part"
_DOCUMENT_COLUMNS = ["locator", "doc_id", "part"]


def flag_filter_failures(
    docs: DataFrame, rules: Mapping[str, str] = RULES, text_hash: str = TEXT_HASH
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and a bitmask of the filters it ``failed``.

    Bit ``i`` corresponds to the ``i``-th of the ``rules``, which are SQL predicates over ``text``
    and its ``words``; a null result counts as a pass. The next bit flags a duplicate of a text with
    a smaller ``doc_id`` in any part. ``part`` is the source; null sources and texts are treated as
    empty. Rows tied for a text's smallest id are not duplicates, and null ids sort last. Unless
    ``docs`` is a plain Parquet scan, it is written out first so its rows have locators.
    """
    files = LocatedDocuments(docs, "source").files
    rule_bits = (
        f"IF({rule}, {1 << bit}, 0)" for bit, rule in enumerate(rules.values())
    )
    # Spark would inline a plain column expression at each use; a generator evaluates it once.
    evaluated = store(
        files.selectExpr(LOCATOR, DOC_ID, _PART_EXPR, TEXT)
        .selectExpr(
            "*", r"explode(array(regexp_extract_all(text, r'\S+', 0))) AS words"
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            f"{text_hash} AS hash",
            f"{' | '.join(['0', *rule_bits])} AS failed",
        )
    )
    duplicates = _find_duplicate_documents(evaluated, files, text_hash)
    failure_flags = store(
        evaluated.select(*_DOCUMENT_COLUMNS, "failed")
        .union(duplicates.selectExpr(*_DOCUMENT_COLUMNS, f"{1 << len(rules)}"))
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(*exprs("bit_or(failed) AS failed"))
        .drop("locator")
    )
    release_materialized(evaluated, duplicates)
    return failure_flags


def count_failure_combinations(
    failure_flags: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count all ``documents``, and ``good`` and ``toxic`` ones, per ``part`` and ``failed`` mask.

    A document is good or toxic if any label for its id says so. Unlabelled documents are neither.
    """
    doc_labels = labels.groupBy(*exprs(DOC_ID)).agg(
        *exprs("any(quality = 1) AS is_good", "any(toxic = 1) AS is_toxic")
    )
    counts = (f"count_if(is_{label}) AS {label}" for label in ("good", "toxic"))
    return (
        failure_flags.join(doc_labels, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(*exprs("count(*) AS documents", *counts))
    )


def audit_filter_orders(
    combinations: DataFrame, filters: str, orders: Iterable[str] | None = None
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, even if all its counts are zero.

    ``filters`` has one letter per bit of ``failed``. ``orders`` lists the permutations of those
    letters to audit, by default all of them. ``kept`` and ``removed`` count the documents that the
    step's ``filter`` keeps and drops; ``good_lost`` and ``toxic_lost`` count the dropped documents
    with those labels. ``redundant`` counts failures already removed by an earlier step, and
    ``unique_fails`` counts documents that fail only this filter. ``shapley`` sums the filter's
    removals over all permutations, in which each filter a document fails comes first equally often.
    """
    filter_bits = {letter: 1 << bit for bit, letter in enumerate(filters)}
    if len(filter_bits) != len(filters) or not filters.isalnum():
        raise ValueError(
            f"Each filter needs a letter or digit of its own, not {filters!r}"
        )
    steps = (
        f"('{order}', {index + 1}, '{letter}', {filter_bits[letter]},"
        f" {sum(filter_bits[earlier] for earlier in set(order[:index]))})"
        for order in orders or map("".join, permutations(filters))
        for index, letter in enumerate(order)
    )

    def sum_if(condition: str, value: str = "c.documents") -> str:
        return f"aggregate(combinations, 0L, (n, c) -> n + IF({condition}, {value}, 0))"

    fails = "(c.failed & bit) != 0"
    reached = "(c.failed & earlier) = 0"
    shapley_weight = f"({factorial(len(filters))}L DIV bit_count(c.failed))"
    return (
        combinations.groupBy("part")
        .agg(
            *exprs(
                "collect_list(struct(failed, documents, good, toxic)) AS combinations"
            )
        )
        .selectExpr(
            "*",
            f"inline(array({', '.join(steps)})) AS (filter_order, step, filter, bit, earlier)",
        )
        .selectExpr(
            "part",
            "filter_order",
            "step",
            f"{sum_if(f'{reached} AND NOT {fails}')} AS kept",
            f"{sum_if(f'{reached} AND {fails}')} AS removed",
            f"{sum_if(f'NOT {reached} AND {fails}')} AS redundant",
            f"{sum_if('c.failed = bit')} AS unique_fails",
            f"{sum_if(f'{reached} AND {fails}', 'c.good')} AS good_lost",
            f"{sum_if(f'{reached} AND {fails}', 'c.toxic')} AS toxic_lost",
            f"{sum_if(fails, f'c.documents * {shapley_weight}')} AS shapley",
            "filter",
        )
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, str] = RULES,
    duplicate_filter: str = DUPLICATE_FILTER,
    orders: Iterable[str] | None = None,
) -> DataFrame:
    """Run ``audit_filter_orders`` on ``rules`` and the duplicate filter, each named by a letter."""
    combinations = count_failure_combinations(flag_filter_failures(docs, rules), labels)
    return audit_filter_orders(combinations, "".join(rules) + duplicate_filter, orders)


def _find_duplicate_documents(
    evaluated: DataFrame, files: DataFrame, text_hash: str
) -> DataFrame:
    """Return the documents whose text also appears under a smaller id.

    Only texts with a repeated hash are re-read and shuffled for the self-join. The right side is
    reduced to the smallest id per text, so each row matches at most one row regardless of the
    number of duplicates. To handle skew, a hash with more than half of an average task's rows is
    salted, and its right-side rows are replicated for every salt.
    """
    rows_per_salt = evaluated.count() // (2 * get_shuffle_partitions(evaluated)) + 1
    repeated_hashes = store(
        evaluated.groupBy("hash")
        .count()
        .filter("count > 1")
        .selectExpr("hash", f"ceil(count / {rows_per_salt}) AS salts")
    )

    def add_salt(df: DataFrame) -> DataFrame:
        # Safe to broadcast: at most two hashes per task can be this frequent.
        hot_keys = broadcast(repeated_hashes.filter("salts > 1"))
        df = df.join(hot_keys, "hash", "left").fillna({"salts": 1})
        return df.selectExpr("*", "pmod(xxhash64(locator), salts) AS salt")

    explode_salts = "explode(sequence(0L, salts - 1)) AS salt"
    locators = add_salt(evaluated).join(
        repeated_hashes.selectExpr("hash", explode_salts), ["hash", "salt"], "semi"
    )
    candidates = store(
        read_rows_by_locator(locators, files.select("doc_id", "source", "text").schema)
        .selectExpr("origin AS locator", DOC_ID, _PART_EXPR, TEXT)
        .selectExpr(
            "*", f"{text_hash} AS hash", "struct(doc_id IS NULL, doc_id) AS rank"
        )
        .transform(add_salt)
    )
    originals = (
        candidates.groupBy("hash", "salts", "text")
        .agg(*exprs("min(rank) AS rank"))
        .selectExpr("*", explode_salts)
    )
    join_condition = exprs(
        "l.hash = r.hash", "l.salt = r.salt", "l.text = r.text", "r.rank < l.rank"
    )
    matched = candidates.alias("l").join(
        originals.hint("merge").alias("r"), join_condition, "left_semi"
    )
    duplicates = store(matched.select(*_DOCUMENT_COLUMNS))
    release_materialized(repeated_hashes, candidates)
    return duplicates
