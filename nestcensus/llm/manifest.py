"""Merkle manifest of a corpus, stored as a persistent tree and versioned by path copying.

Each node is identified by its digest and holds the digests of its children. A version that changes
one leaf therefore only needs new copies of that leaf's ancestors, which reference the unchanged
nodes (Driscoll, Sarnak, Sleator and Tarjan, 1989). Digests are SHA-256, encoded as lowercase hex.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.llm.corpus import DOC_ID, store
from nestcensus.llm.mixing import with_prefix_sums
from nestcensus.operators.joins import null_safe_join, repartition_by_key
from nestcensus.sources.workspace import release_materialized

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_EMPTY_ANCESTORS_SQL = (
    "cast(array() AS array<struct<slot: int, children: array<string>>>)"
)
_EMPTY_NODES_SQL = (
    "cast(array() AS array<struct<digest: string, children: array<string>>>)"
)


def hash_leaves(
    docs: DataFrame,
    edits: Mapping[str, str] | None = None,
    fields: Sequence[str] = LEAF_FIELDS,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf`` and ``new_leaf`` (after ``edits``) for each row.

    A leaf is the digest of the serialized ``fields``. A null is encoded as ``-``, and any other
    value as its length in UTF-8 bytes, a colon and its text. This distinguishes nulls from empty
    strings and makes the encoding unambiguous. ``edits`` maps field names to SQL expressions for
    their new values.
    """

    def digest_sql(overrides: Mapping[str, str]) -> str:
        texts = (f"string({overrides.get(field, field)})" for field in fields)
        encoded = (
            f"coalesce(concat(octet_length({text}), ':', {text}), '-')"
            for text in texts
        )
        return f"sha2(concat({', '.join(encoded)}), 256)"

    return docs.selectExpr(
        DOC_ID,
        "source",
        f"{digest_sql({})} AS leaf",
        f"{digest_sql(edits or {})} AS new_leaf",
    )


class Manifest:
    """Merkle tree built from the ``doc_id``, ``source`` and ``leaf`` of each row.

    Within a source, leaves are sorted by id (nulls last) and then by digest. Duplicate rows each
    get their own leaf. Consecutive groups of ``arity`` nodes, including a shorter final group, are
    hashed into parents until one node remains. The per-source subroots, sorted by source in byte
    order (nulls first), are combined into the root the same way. An empty manifest has no nodes
    and no root.

    The tree is stored in tiers of aligned blocks, each ``block_height`` levels high. A block is one
    row, so no task holds more than ``arity ** block_height`` leaves at once, regardless of the size
    or number of sources. ``block_height`` does not affect the results.
    """

    def __init__(self, leaves: DataFrame, arity: int = 3, block_height: int = 6):
        if arity < 2 or block_height < 1:
            raise ValueError("arity must be at least 2, and block_height at least 1")
        self._arity = arity
        self._block_height = block_height
        self._span = arity**block_height
        # The serial number lets range partitioning split up heavily duplicated rows.
        numbered = store(
            leaves.selectExpr(
                "source AS tree",
                "doc_id IS NULL AS unnamed",
                "doc_id AS member",
                "leaf AS digest",
                "monotonically_increasing_id() AS serial",
            )
        )
        self._lower = self._tiers(numbered, ["unnamed", "member", "digest", "serial"])
        subroots = self._lower[-1].selectExpr(
            "0 AS tree", "tree AS member", "top AS digest"
        )
        self._upper = self._tiers(subroots, ["member"])
        release_materialized(numbered)

    def root(self) -> str | None:
        row = self._upper[-1].select("top").first()
        return row and row.top

    def subroots(self) -> DataFrame:
        """Return the ``subroot`` of each ``source``."""
        return self._lower[-1].selectExpr("tree AS source", "top AS subroot")

    def nodes(self) -> DataFrame:
        """Return the ``digest`` and ``children`` of every internal node."""
        children = self._run("levels[below]", "i")
        level = (
            f"transform(level, (digest, i) -> struct(digest, {children} AS children))"
        )
        internal = f"flatten(transform(slice(levels, 2, size(levels)), (level, below) -> {level}))"
        tiers = (tier.select("levels") for tier in self._lower + self._upper)
        return reduce(DataFrame.union, tiers).selectExpr(
            f"inline({internal}) AS (digest, children)"
        )

    def versions(self, changes: DataFrame) -> DataFrame:
        """Return each leaf's Merkle proof and the tree version in which only that leaf changes.

        ``changes`` maps a ``leaf`` to its ``new_leaf``; if there are several, the minimum is used.
        The result has ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``ancestors``.
        Ancestors are listed bottom-up, each with its ``children`` and the ``slot`` of the child on
        the path. Changed leaves also have ``new_leaf``, the ``copied`` nodes and the resulting
        ``version_root``. These are null for unchanged leaves, which need no new version.

        All leaves in a block share the ancestors above it. These are propagated down and copied
        within the block, which avoids skew from shuffling versions to the few blocks near the root.
        """
        changes = changes.filter("new_leaf != leaf").groupBy("leaf")
        explode_leaves = "posexplode(levels[0]) AS (place, leaf)"
        positions = self._lower[0].selectExpr("tree", "block", explode_leaves)
        edits = (
            null_safe_join(
                positions, changes.agg(*exprs("min(new_leaf) AS new_leaf")), ["leaf"]
            )
            .groupBy("tree", "block")
            .agg(
                *exprs(
                    "sort_array(collect_list(struct(place, new_leaf))).new_leaf AS new_leaves"
                )
            )
        )
        root_block = self._upper[-1].selectExpr(
            "tree", "block", "top AS root", f"{_EMPTY_ANCESTORS_SQL} AS ancestors"
        )
        source_paths = self._hand_down(self._upper, root_block).selectExpr(
            "0L AS block",
            "root",
            f"inline(arrays_zip(members, levels[0], {self._paths()}))"
            " AS (tree, subroot, ancestors)",
        )
        blocks = null_safe_join(
            self._hand_down(self._lower, source_paths), edits, ["tree", "block"]
        )
        leaves = repartition_by_key(blocks, "tree", "block").selectExpr(
            "tree AS source",
            "subroot",
            "root",
            f"inline(arrays_zip(members, levels[0], {self._paths()}, new_leaves))"
            " AS (doc_id, leaf, ancestors, new_leaf)",
        )
        copied = f"IF(new_leaf IS NULL, NULL, {path_copy_sql('new_leaf', 'ancestors')}) AS copied"
        return leaves.selectExpr(
            "doc_id",
            "source",
            "leaf",
            "subroot",
            "root",
            "ancestors",
            "new_leaf",
            copied,
        ).selectExpr("*", f"{_top_digest_sql('copied', 'new_leaf')} AS version_root")

    def _tiers(self, nodes: DataFrame, order_by: list[str]) -> list[DataFrame]:
        """Build and materialize the block tiers of each ``tree``, from ``nodes`` up to its root."""
        widths = store(nodes.groupBy("tree").agg(*exprs("count(*) AS width")))
        max_width = widths.selectExpr("max(width)").first()[0] or 0
        indexed = with_prefix_sums(nodes, order_by, {"position": "1"}, ["tree"])
        tiers = [
            store(self._blocks(null_safe_join(indexed, widths, ["tree"], "inner")))
        ]
        while max_width > self._span ** len(tiers):
            width = f"(width + {self._span - 1}) DIV {self._span} AS width"
            columns = (
                "tree",
                "block AS position",
                "block AS member",
                "top AS digest",
                width,
            )
            tiers.append(store(self._blocks(tiers[-1].selectExpr(*columns))))
        release_materialized(widths)
        return tiers

    def _blocks(self, nodes: DataFrame) -> DataFrame:
        """Group nodes into aligned blocks with ``members``, bottom-up ``levels`` and ``top``.

        The number of levels depends on the ``width`` of the tree, not on that of the block.
        """
        spans = ", ".join(
            f"{self._arity**level}L" for level in range(self._block_height)
        )
        level = "element_at(levels, -1)"
        parents = f"""transform(
            sequence(0, int((size({level}) - 1) DIV {self._arity})),
            i -> {_parent_digest_sql(self._run(level, "i"))})"""
        levels = f"""aggregate(
            filter(array({spans}), span -> width > span),
            cast(array(nodes.digest) AS array<array<string>>),
            (levels, span) -> array_append(levels, {parents}))"""
        return (
            nodes.groupBy(
                "tree", "width", *exprs(f"position DIV {self._span} AS block")
            )
            .agg(
                *exprs(
                    "sort_array(collect_list(struct(position, member, digest))) AS nodes"
                )
            )
            .selectExpr("*", f"explode(array({levels})) AS levels")
            .selectExpr(
                "tree",
                "block",
                "width",
                "nodes.member AS members",
                "levels",
                f"{level}[0] AS top",
            )
        )

    def _hand_down(self, tiers: list[DataFrame], paths: DataFrame) -> DataFrame:
        """Propagate the ``ancestors`` in ``paths`` from the top tier down to the bottom blocks."""
        passthrough = [
            column for column in paths.columns if column not in ("block", "ancestors")
        ]
        for tier in reversed(tiers[1:]):
            paths = null_safe_join(
                tier, paths.hint("merge"), ["tree", "block"], "inner"
            ).selectExpr(
                *passthrough,
                f"inline(arrays_zip(members, {self._paths()})) AS (block, ancestors)",
            )
        return null_safe_join(tiers[0], paths.hint("merge"), ["tree", "block"], "inner")

    def _paths(self) -> str:
        """Return SQL for each block member's ancestors, first within the block, then above it."""
        parent = f"int(i DIV {self._arity})"
        node = f"named_struct('slot', i % {self._arity}, 'children', {self._run('level', parent)})"
        return f"""aggregate(
            slice(reverse(levels), 2, size(levels)), array(ancestors),
            (paths, level) -> transform(level, (_, i) -> array_prepend(paths[{parent}], {node})))"""

    def _run(self, level: str, parent_idx: str) -> str:
        """Return SQL for the digests in ``level`` that are children of parent ``parent_idx``."""
        nodes = (
            f"get({level}, {self._arity} * {parent_idx} + {n})"
            for n in range(self._arity)
        )
        return f"array_compact(array({', '.join(nodes)}))"


def path_copy_sql(leaf: str, ancestors: str) -> str:
    """Return SQL that copies the ancestors bottom-up, putting the new child in each ``slot``."""
    new_child = _top_digest_sql("copies", leaf)
    children = f"transform(node.children, (child, slot) -> IF(slot = node.slot, {new_child}, child))"
    new_node = f"named_struct('digest', {_parent_digest_sql('run')}, 'children', run)"
    return f"""aggregate({ancestors}, {_EMPTY_NODES_SQL},
        (copies, node) -> concat(copies, transform(array({children}), run -> {new_node})))"""


def merkle_proof_sql(ancestors: str) -> str:
    """Return SQL for a leaf's Merkle proof: its path's siblings, bottom-up and left to right."""
    siblings = "filter(node.children, (child, slot) -> slot != node.slot)"
    return f"flatten(transform({ancestors}, node -> {siblings}))"


def root_from_proof_sql(leaf: str, ancestors: str) -> str:
    """Return SQL that recomputes the root from a leaf and its siblings, as a verifier would."""
    children = (
        "transform(node.children, (child, slot) -> IF(slot = node.slot, below, child))"
    )
    return f"aggregate({ancestors}, {leaf}, (below, node) -> {_parent_digest_sql(children)})"


def _parent_digest_sql(children: str) -> str:
    return f"sha2(concat_ws('', {children}), 256)"


def _top_digest_sql(nodes: str, leaf: str) -> str:
    return f"coalesce(try_element_at({nodes}, -1).digest, {leaf})"
