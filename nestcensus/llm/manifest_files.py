"""Write a manifest alongside a released corpus and verify copies of the corpus against it.

The manifest directory contains the ``leaves``, internal ``nodes`` and ``subroots`` as Parquet, plus
``manifest.json`` with the root. Only the root needs to be shared over a trusted channel.
"""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.llm.manifest import LEAF_FIELDS, Manifest, hash_leaves
from nestcensus.session import run_concurrently
from nestcensus.sources.csv_files import escape_glob_path
from nestcensus.sources.files import Storage
from nestcensus.sources.workspace import claim_output_path

HEADER_FILE = "manifest.json"

_LEAF_COLUMNS = ["doc_id", "source", "leaf"]


class InvalidManifestError(ValueError):
    """A folder holds no finished manifest, or one whose leaves do not lead to the trusted root."""


def write_manifest(
    docs: DataFrame, folder: str, arity: int = 3, fields: Sequence[str] = LEAF_FIELDS
) -> str | None:
    """Write the manifest for ``docs`` and return its root, or None if ``docs`` is empty.

    The header is written last, so an interrupted run can be retried. A completed manifest is never
    overwritten.
    """
    spark = docs.sparkSession
    storage = Storage(spark, folder)
    header_path = f"{folder}/{HEADER_FILE}"
    if storage.exists(header_path):
        raise FileExistsError(f"{folder} holds a finished manifest")

    def write(name: str, df: DataFrame) -> None:
        df.write.parquet(claim_output_path(spark, folder, name), mode="overwrite")

    write("leaves", hash_leaves(docs, fields=fields).select(*_LEAF_COLUMNS))
    tree = Manifest(spark.read.parquet(escape_glob_path(f"{folder}/leaves")), arity)
    tables = {"nodes": tree.nodes(), "subroots": tree.subroots()}
    root, *_ = run_concurrently(
        spark, tree.root, *(partial(write, *item) for item in tables.items())
    )
    temp_path = claim_output_path(spark, folder, f".{HEADER_FILE}")
    storage.write(
        temp_path, json.dumps({"root": root, "arity": arity, "fields": list(fields)})
    )
    storage.move(temp_path, header_path)
    return root


def verify_corpus(
    docs: DataFrame, folder: str, trusted_root: str | None = None
) -> DataFrame:
    """Return the differences between ``docs`` and the manifest in ``folder``, empty if they match.

    The result has one row per mismatched ``doc_id`` and ``source``, including null keys.
    ``missing`` counts manifest rows absent from ``docs``, and ``unlisted`` counts rows absent from
    the manifest. ``finding`` is ``changed`` if both are nonzero, otherwise ``missing`` or
    ``unlisted``. Duplicate rows are counted and row order is ignored.

    To detect tampering, the tree is first rebuilt from the stored leaves. ``InvalidManifestError``
    is raised if its root differs from ``trusted_root``, which defaults to the root in the header.
    """
    spark = docs.sparkSession
    storage = Storage(spark, folder)
    header_path = f"{folder}/{HEADER_FILE}"
    if not storage.exists(header_path):
        raise InvalidManifestError(
            f"{folder} holds no finished manifest: it lacks {HEADER_FILE}"
        )
    header = json.loads(storage.read(header_path))
    stored_leaves = spark.read.parquet(escape_glob_path(f"{folder}/leaves"))
    expected = trusted_root or header["root"]
    root = Manifest(stored_leaves, header["arity"]).root()
    if root != expected:
        raise InvalidManifestError(
            f"The leaves in {folder} lead to {root}, not to {expected}"
        )

    actual_leaves = hash_leaves(docs, fields=header["fields"])
    finding_sql = (
        "IF(unlisted = 0, 'missing', IF(missing = 0, 'unlisted', 'changed')) AS finding"
    )
    return (
        actual_leaves.selectExpr(*_LEAF_COLUMNS, "1 AS n")
        .union(stored_leaves.selectExpr(*_LEAF_COLUMNS, "-1"))
        .groupBy(*_LEAF_COLUMNS)
        .agg(*exprs("sum(n) AS n"))
        .filter("n != 0")
        .groupBy("doc_id", "source")
        .agg(
            *exprs("sum(greatest(-n, 0)) AS missing", "sum(greatest(n, 0)) AS unlisted")
        )
        .selectExpr("*", finding_sql)
    )
