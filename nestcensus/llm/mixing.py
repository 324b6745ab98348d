"""Resample the sources of a corpus to target mixture weights, measured in words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.llm.corpus import (
    DOC_KEY,
    alias_passthrough_columns,
    prefiltered_join,
    store,
    word_count_sql,
)
from nestcensus.operators.joins import null_safe_join
from nestcensus.sources.workspace import release_materialized


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns each row's ``doc_id``, ``size`` and words ``taken``, along with its ``source`` and that
    source's ``source_size`` and ``target``.

    The mix totals ``share`` of the corpus word count, allocated in proportion to the ``weight`` of
    each ``source`` in ``weights``. A source is capped at ``max_epochs`` times its size, and the
    excess is redistributed among the others. A null source is treated like any other. Sources
    without a positive weight contribute nothing.

    A source's budget is its target rounded to a whole word. Each document is sampled once per full
    epoch in the budget. The remainder is filled to the exact word in a hash order determined by
    ``seed``, so one document per source may be truncated. Texts with no words are never sampled.
    """
    return _build_plan(docs, weights, share, max_epochs, seed).selectExpr(
        "doc.doc_id", "size", "source_size", "target", "taken", "source"
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    length_column: str = "",
) -> DataFrame:
    """Return the rows of ``docs``, each repeated as many times as ``plan_mix`` samples it.

    The document at a source's budget cutoff gets one extra copy, truncated after the last sampled
    word. If ``docs`` has ``length_column``, it is set to the truncated length in characters.
    Other rows need no shuffle: their copy count comes from comparing their hash with the cutoff.
    """
    plan = store(_build_plan(docs, weights, share, max_epochs, seed))
    cutoff_sql = "max(if(taken > epochs * size, draw, NULL)) AS cut"
    cutoffs = store(plan.groupBy("source", "epochs").agg(*exprs(cutoff_sql)))
    aliased, restore = alias_passthrough_columns(
        docs, "doc_id", "text", "source", length_column
    )
    join_key = "struct(source, doc) AS identity"
    keyed = aliased.selectExpr(
        "*", f"{DOC_KEY} AS doc", _sampling_hash_sql(seed), join_key
    )
    full_copies = (
        null_safe_join(keyed, cutoffs, ["source"], "inner")
        .filter(r"draw IS DISTINCT FROM cut AND text RLIKE r'\S'")
        .selectExpr(
            "*", "explode(array_repeat(0, int(epochs + if(draw < cut, 1, 0)))) AS copy"
        )
    )

    cutoff_counts = (
        null_safe_join(plan, cutoffs, ["source"], "semi", "draw = cut")
        .groupBy(*exprs(join_key), "size")
        .agg(*exprs("sum(taken) AS taken", "count(*) AS repeats"))
        .selectExpr(
            "identity", "repeats", "taken DIV size AS whole", "taken % size AS part"
        )
    )
    # Duplicate rows share a join key, so its copies are assigned to them round-robin.
    cutoff_copies = (
        prefiltered_join(keyed, store(cutoff_counts), "identity")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY identity ORDER BY identity) AS turn",
            "whole + int(part > 0) AS copies",
        )
        .filter("turn <= copies")
        .selectExpr("*", "explode(sequence(turn, copies, repeats)) AS copy")
    )
    prefix_sql = r"regexp_extract(text, concat(r'^(?:\s*+\S++){', part, '}+'), 0)"
    for column, truncated in (("text", prefix_sql), (length_column, "length(text)")):
        if column in aliased.columns:
            cutoff_copies = cutoff_copies.withColumn(
                column, *exprs(f"if(copy > whole, {truncated}, {column})")
            )
    release_materialized(plan)
    return restore(full_copies).union(restore(cutoff_copies))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the ``cycle`` weights round-robin to sources sorted by code point, nulls last."""
    sources = (
        docs.select("source").distinct().selectExpr("*", "source IS NULL AS unnamed")
    )
    ranked = with_prefix_sums(sources, ["unnamed", "source"], {"rank": "1"})
    literals = ", ".join(f"{float(weight)}D" for weight in cycle)
    return ranked.selectExpr(
        "source", f"array({literals})[int(rank % {len(cycle)})] AS weight"
    )


def allocate_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column, computed from ``source_size`` and ``weight`` by water-filling.

    Sources reach their cap in ascending order of size / weight. Assuming that all earlier sources
    are capped gives one candidate level per source, in words per unit of weight. The actual level
    is the maximum of these candidates.
    """
    total_size, total_weight = sources.selectExpr(
        "sum(source_size)", "sum(weight)"
    ).first()
    level = 0.0
    if total_weight:
        weighted = sources.filter("weight > 0").selectExpr(
            "*", "source_size / weight AS depth"
        )
        sums = {"size_before": "source_size", "weight_before": "weight"}
        remaining = f"{share * total_size}D - {max_epochs} * size_before"
        level_sql = (
            f"max(({remaining}) / greatest({total_weight}D - weight_before, weight))"
        )
        level = (
            with_prefix_sums(weighted, ["depth", "source"], sums)
            .selectExpr(level_sql)
            .first()[0]
        )
    target_sql = f"least({max_epochs} * source_size, {level}D * weight) AS target"
    return sources.selectExpr("*", target_sql)


def with_prefix_sums(
    df: DataFrame,
    order_by: list[str],
    sums: dict[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the named ``sums`` as exclusive prefix sums per group, without using one task per group.

    Rows are range-partitioned, so a large group spans many partitions. Each partition sums its own
    rows, and only one subtotal per partition and group is combined with the rest of that group.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    partitioned = store(partitioned.selectExpr("*", "spark_partition_id() AS part"))
    keys = [*group_by, "part"]

    def prefix_sum(
        value: str, partition: Sequence[str], ordering: Sequence[str]
    ) -> str:
        window = f"PARTITION BY {', '.join(partition)}" if partition else ""
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum({value}) OVER ({window} ORDER BY {', '.join(ordering)} {frame}), 0)"

    totals = partitioned.groupBy(*keys).agg(
        *exprs(*(f"sum({v}) AS {n}" for n, v in sums.items()))
    )
    offsets = totals.selectExpr(
        *keys, *(f"{prefix_sum(n, group_by, ['part'])} AS {n}" for n in sums)
    )
    return null_safe_join(partitioned, offsets, keys, "inner").selectExpr(
        *df.columns,
        *(f"{n} + {prefix_sum(v, keys, order_by)} AS {n}" for n, v in sums.items()),
    )


def _sampling_hash_sql(seed: int) -> str:
    return f"xxhash64({seed}, doc) AS draw"


def _build_plan(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int, seed: int
) -> DataFrame:
    doc_sizes = store(
        docs.selectExpr(
            "source", f"{DOC_KEY} AS doc", f"{word_count_sql('text')} AS size"
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(*exprs("sum(size) AS source_size"))
    weights = weights.groupBy("source").agg(*exprs("double(sum(weight)) AS weight"))
    sources = null_safe_join(source_sizes, weights, ["source"]).selectExpr(
        "source", "source_size", "greatest(weight, 0D) AS weight"
    )
    budgets = allocate_source_targets(store(sources), share, max_epochs).selectExpr(
        "*",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )
    hashed = doc_sizes.selectExpr("*", _sampling_hash_sql(seed))
    ordered = with_prefix_sums(
        hashed, ["draw", "doc"], {"words_before": "size"}, ["source"]
    )
    release_materialized(doc_sizes)
    return null_safe_join(ordered, budgets, ["source"], "inner").selectExpr(
        "*", "epochs * size + least(size, greatest(rest - words_before, 0)) AS taken"
    )
