"""Write ZIP files of any size, with compression distributed across tasks.

Byte-aligned deflate streams can be concatenated. Each entry is therefore compressed in chunks
before the shuffle, and the task that writes a ZIP file only copies compressed bytes.
"""

import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from itertools import groupby
from operator import itemgetter
from stat import S_IFREG
from typing import BinaryIO
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from nestcensus.functions import exprs
from nestcensus.operators.joins import repartition_by_key
from nestcensus.sources.documents import (
    create_file,
    list_folders,
    open_file,
    retire_folders,
    task_uri,
)
from nestcensus.sources.files import Storage
from nestcensus.sources.workspace import materialize, release_materialized

# The empty block that terminates a deflate stream, and the bit-reflected CRC-32 polynomial.
_FINAL_DEFLATE_BLOCK = b"\x03\x00"
_CRC32_POLYNOMIAL = 0xEDB88320

_DEFLATED_SCHEMA = (
    "folder string, entry string, part long, data binary, crc long, size long"
)


def replace_zip_files(chunks: DataFrame, root: str) -> None:
    """Sync ``root`` so that it contains exactly the ZIP files described by ``chunks``.

    ``folder`` names the ZIP file, and each ``entry`` is the ``content`` of its chunks concatenated
    in ``part`` order. Each file is written atomically. Up-to-date files are left untouched; all
    others are moved to ``<root>_retired``. Identical chunks produce byte-identical files.
    """
    spark = chunks.sparkSession
    typed_chunks = chunks.selectExpr(
        "folder", "entry", "bigint(part)", "binary(content)"
    )
    deflated = materialize(typed_chunks.mapInArrow(_deflate_chunks, _DEFLATED_SCHEMA))
    metadata_expr = "struct(entry, part, crc, size, length(data) AS packed, sha2(data, 256) AS digest)"
    manifests = materialize(
        deflated.groupBy("folder")
        .agg(*exprs(f"sort_array(collect_list({metadata_expr})) AS chunks"))
        .selectExpr("*", "sha2(to_json(chunks), 256) AS digest")
    )
    existing = materialize(_read_existing_digests(spark, root))
    join_keys = ["folder", "digest"]
    retire_folders(existing.join(manifests, join_keys, "anti"), root)

    new_manifests = manifests.join(existing, join_keys, "anti")
    rows = new_manifests.unionByName(
        deflated.join(new_manifests, "folder", "semi"), allowMissingColumns=True
    )
    uri = task_uri(spark, root)
    Storage(spark, root).make_folder(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        for name, archive_rows in groupby(_iter_rows(batches), itemgetter("folder")):
            with create_file(filesystem, base_path, name) as stream:
                _write_zip(stream, next(archive_rows), archive_rows)
            yield pa.record_batch({"folder": [name]})

    sorted_rows = repartition_by_key(rows, "folder").sortWithinPartitions(
        "folder", "entry", "part"
    )
    sorted_rows.mapInArrow(write_partition, "folder string").write.format("noop").mode(
        "append"
    ).save()
    release_materialized(deflated, manifests, existing)


@contextmanager
def open_zip(filesystem: FileSystem, path: str) -> Iterator[ZipFile]:
    """Open a ZIP file in a task. Invalid content raises ``BadZipFile``; I/O errors propagate."""
    with open_file(filesystem, path) as file:
        try:
            archive = ZipFile(file)
        except (BadZipFile, ValueError, NotImplementedError) as error:
            if isinstance(error.__context__, OSError):
                raise error.__context__ from None
            raise BadZipFile(path) from error
        yield archive


def crc32_combine(crc1: int, crc2: int, len2: int) -> int:
    """Return the CRC-32 of two concatenated byte strings from their CRCs and the second's size."""
    for bit in range(len2.bit_length()):
        if len2 >> bit & 1:
            crc1 = _gf2_multiply(crc1, _crc32_shift_polynomial(bit))
    return crc1 ^ crc2


@cache
def _crc32_shift_polynomial(doublings: int) -> int:
    """Return the polynomial that shifts a CRC by ``2 ** doublings`` bytes."""
    return (
        _gf2_multiply(
            _crc32_shift_polynomial(doublings - 1),
            _crc32_shift_polynomial(doublings - 1),
        )
        if doublings
        else 1 << 31 - 8
    )


def _gf2_multiply(a: int, b: int) -> int:
    """Multiply two polynomials over GF(2), modulo the CRC-32 polynomial."""
    product = 0
    for bit in range(31, -1, -1):
        product ^= b * (a >> bit & 1)
        b = b >> 1 ^ _CRC32_POLYNOMIAL * (b & 1)
    return product


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]


def _deflate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in _iter_rows([batch]):
            content = row.pop("content")
            compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
            data = compressor.compress(content) + compressor.flush(zlib.Z_SYNC_FLUSH)
            rows.append(
                row | {"data": data, "crc": zlib.crc32(content), "size": len(content)}
            )
        yield pa.RecordBatch.from_pylist(rows)


def _write_zip(stream: BinaryIO, manifest: dict, chunks: Iterator[dict]) -> None:
    """Write the manifest's entries and the central directory, with the digest as ZIP comment."""
    entries = []
    for name, group in groupby(manifest["chunks"], itemgetter("entry")):
        entry, parts = ZipInfo(name), list(group)
        entry.compress_type, entry.external_attr = ZIP_DEFLATED, (S_IFREG | 0o644) << 16
        entry.file_size = sum(part["size"] for part in parts)
        entry.compress_size = sum(part["packed"] for part in parts) + len(
            _FINAL_DEFLATE_BLOCK
        )
        entry.header_offset, entry.CRC = stream.tell(), 0
        for part in parts:
            entry.CRC = crc32_combine(entry.CRC, part["crc"], part["size"])
        stream.write(entry.FileHeader())
        for _ in parts:
            stream.write(next(chunks)["data"])
        stream.write(_FINAL_DEFLATE_BLOCK)
        entries.append(entry)
    with ZipFile(stream, "w") as archive:
        archive.infolist().extend(entries)
        archive.comment = manifest["digest"].encode()


def _read_existing_digests(spark: SparkSession, root: str) -> DataFrame:
    """List each ``folder`` in ``root`` with its ZIP comment as ``digest`` (null if invalid)."""
    uri = task_uri(spark, root)

    def read_zip_comment(filesystem: FileSystem, path: str) -> str | None:
        try:
            with open_zip(filesystem, path) as archive:
                return archive.comment.decode(errors="replace")
        except (FileNotFoundError, BadZipFile):
            return None

    def append_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            digests = [
                read_zip_comment(filesystem, f"{base_path}/{name}")
                for name in batch[0].to_pylist()
            ]
            yield batch.append_column("digest", pa.array(digests, pa.string()))

    return list_folders(spark, root).mapInArrow(
        append_digests, "folder string, digest string"
    )
