"""Corpus-wide removal of exact and near-duplicate lines, based on edit distance."""

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.llm.close_lines import link_similar_lines, filter_shared_keys
from nestcensus.llm.corpus import DOC_KEY, TEXT, prefiltered_join, store
from nestcensus.llm.edit_distance import EditThreshold
from nestcensus.operators.joins import null_safe_join
from nestcensus.sources.workspace import release_materialized

_SPLIT_LINES_SQL = r"split(text, '\n')"


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    chars_per_edit: int = 6,
    whole_classes: bool = False,
    tile: int = 1000,
) -> DataFrame:
    """Remove lines from each row's ``text`` that duplicate an earlier retained line.

    Two lines are linked if their Levenshtein distance is at most ``max_edits``, and at most one
    per ``chars_per_edit`` characters of the shorter line. A class is a connected component of
    linked or identical lines. Lines are ordered by ``doc_id``, then line number.

    Later exact duplicates are removed. A line is also removed if its earliest link is to an earlier
    line that has no earlier link itself and is therefore kept. Transitive links can connect
    dissimilar lines, such as a template filled with different numbers, so a class is reduced to
    its first line only if ``whole_classes`` is set. Blank lines are always kept.

    Also returns ``doc_id``, ``n_lines`` (non-blank), ``n_removed``, ``n_links`` and
    ``repeated_lines``. The latter has an entry for each line in a multi-line class: its zero-based
    ``line_no``, the class's first line (``class_doc_id``, ``class_line_no``), its ``n_links`` to
    distinct lines, and whether it was ``removed``. Null text is treated as empty. Rows with the
    same id and text count as one document and get the same result. All links are found; ``tile``
    is the size threshold above which a key is treated as skewed.
    """
    if chars_per_edit < 2:
        raise ValueError("chars_per_edit must be at least 2")
    threshold = EditThreshold(max_edits, chars_per_edit)
    texts = docs.selectExpr(f"{DOC_KEY} AS doc", TEXT)
    occurrences = store(_extract_line_occurrences(texts, threshold))
    lines = store(
        occurrences.groupBy("digest")
        .agg(*exprs("min(struct(doc, line_no, keys)) AS first", "count(*) AS copies"))
        .selectExpr(
            "monotonically_increasing_id() AS id", "digest", "copies", "first.*"
        )
    )
    linked = _cluster_similar_lines(texts, lines, threshold, tile)
    duplicates = _find_duplicate_lines(occurrences, lines, linked, whole_classes)
    release_materialized(occurrences, lines, linked)

    # Slice out the runs between removed lines so the cost stays linear in document length.
    kept_lines_sql = """flatten(zip_with(
        array_prepend(removed, -1), array_append(removed, size(lines)),
        (after, before) -> slice(lines, after + 2, before - after - 1)))"""
    return (
        texts.join(duplicates, "doc", "left")
        .selectExpr(
            "doc.doc_id",
            f"{_SPLIT_LINES_SQL} AS lines",
            "coalesce(found, array()) AS repeated_lines",
            "filter(coalesce(found, array()), x -> x.removed).line_no AS removed",
        )
        .selectExpr(
            "doc_id",
            r"bigint(size(filter(lines, x -> x RLIKE r'\S'))) AS n_lines",
            "bigint(size(removed)) AS n_removed",
            "aggregate(repeated_lines, 0L, (n, x) -> n + x.n_links) AS n_links",
            "repeated_lines",
            rf"array_join({kept_lines_sql}, '\n') AS text",
        )
    )


def _extract_line_occurrences(texts: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Return each non-blank line's position, exact-match digest and near-duplicate join keys."""
    digest = "unhex(left(sha2(content, 256), 32)) AS digest"
    return (
        texts.selectExpr("doc", f"posexplode({_SPLIT_LINES_SQL}) AS (line_no, content)")
        .filter(r"content RLIKE r'\S'")
        .selectExpr("*", "length(content) AS size")
        .selectExpr(
            "doc", "line_no", digest, f"{threshold.keys('content', 'size')} AS keys"
        )
    )


def _cluster_similar_lines(
    texts: DataFrame, lines: DataFrame, threshold: EditThreshold, tile: int
) -> DataFrame:
    """Return ``n_links``, ``component`` and ``is_variant`` for each linked line ``id``."""
    line_keys = lines.selectExpr("id", "posexplode(keys) AS (position, key)").filter(
        "key IS NOT NULL"
    )
    indexed_sql = f"{threshold.is_indexed('position')} AS indexed"
    entries = filter_shared_keys(line_keys.selectExpr("*", indexed_sql))
    # Number candidates in corpus order so that the lowest number is also the earliest line.
    candidates = store(
        lines.join(entries, "id", "semi")
        .select("id", "doc", "line_no")
        .orderBy("doc", "line_no")
        .selectExpr("*", "monotonically_increasing_id() AS line")
    )
    collect_lines_sql = "collect_list(struct(line, line_no)) AS own"
    candidates_by_doc = store(candidates.groupBy("doc").agg(*exprs(collect_lines_sql)))
    contents = store(
        prefiltered_join(texts, candidates_by_doc, "doc")
        .selectExpr("own", f"explode(array({_SPLIT_LINES_SQL})) AS lines")
        .selectExpr(
            "inline(transform(own, x -> struct(x.line, lines[x.line_no] AS content)))"
        )
        .distinct()
    )
    id_mapping = candidates.select("id", "line")
    linked = link_similar_lines(
        entries.join(id_mapping, "id"), contents, threshold, tile
    )
    representatives = linked.filter("line < lowest").selectExpr(
        "line AS lowest", "true AS is_variant"
    )
    result = store(
        null_safe_join(linked, representatives, ["lowest"])
        .join(id_mapping, "line")
        .drop("line", "lowest")
    )
    release_materialized(entries, candidates, candidates_by_doc, contents, linked)
    return result


def _find_duplicate_lines(
    occurrences: DataFrame, lines: DataFrame, linked: DataFrame, whole_classes: bool
) -> DataFrame:
    """Collect each document's lines in multi-line classes as ``found``, and materialize them."""
    members = store(
        lines.join(linked, "id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "digest",
            "struct(doc, line_no) AS place",
            "coalesce(component, -1 - id) AS class",
            "coalesce(n_links, 0) AS n_links",
            "is_variant IS TRUE AS is_variant",
        )
    )
    first_lines = members.groupBy("class").agg(*exprs("min(place) AS first"))
    position = "struct(doc, line_no)"
    is_removed = (
        f"{position} != first"
        if whole_classes
        else f"{position} != place OR is_variant"
    )
    line_struct = f"""struct(
        line_no, first.doc.doc_id AS class_doc_id, first.line_no AS class_line_no, n_links,
        {is_removed} AS removed)"""
    duplicates = store(
        occurrences.join(
            null_safe_join(members, first_lines, ["class"], "inner"), "digest"
        )
        .groupBy("doc")
        .agg(*exprs(f"sort_array(collect_set({line_struct})) AS found"))
    )
    release_materialized(members)
    return duplicates
