"""NumPy and Arrow helpers for processing a task's texts in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
_ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# An odd 64-bit multiplier, 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable],
    schema: str,
    slab_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows and return a DataFrame with the given ``schema``.

    ``func`` returns the output columns in schema order, as arrays or lists.

    A chunk ends at the row where its cumulative ``text`` size reaches ``slab_bytes``, so task
    memory depends on the longest text rather than the partition size. Unless the session already
    sets an Arrow batch size, batches are capped at the largest chunk size, because several copies
    of each batch are held off-heap.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_CONFIG_KEY, _ARROW_BATCH_BYTES)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch["text"]).to_numpy()
            for start, stop in pairwise(
                find_run_bounds(offsets(lengths)[:-1] // slab_bytes)
            ):
                yield pa.record_batch(list(func(batch[start:stop])), arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def broadcast_with_worker_cache(
    spark: SparkSession, source: Any, build: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Broadcast ``source`` and return a getter that caches ``build(source)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Any:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_build


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def all_characters() -> np.ndarray:
    """Return every code point as a one-character string, for building lookup tables."""
    return np.arange(0x110000, dtype="<u4").view("<U1")


def slice_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``data`` between consecutive bounds."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For concatenated segments, return each element's segment index and offset in that segment."""
    bounds = offsets(lengths)
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return segment_ids, np.arange(bounds[-1]) - bounds[segment_ids]


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def intervals_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_intervals(
    mask: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the maximal runs of true values within each segment."""
    bounds = find_run_bounds(mask, segment_ids)
    is_true_run = mask[bounds[:-1]]
    return bounds[:-1][is_true_run], bounds[1:][is_true_run]


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of ``width`` values by repeatedly doubling the width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = _mix64(hashes[:-step]) + hashes[step:]
        current_width += step
    return hashes


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each input bit affects all output bits."""
    values = values ^ values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    values ^= values >> np.uint64(29)
    values *= GOLDEN_RATIO_64
    return values


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    ``data`` holds the concatenated texts, each followed by a line feed, and text ``t`` begins at
    ``text_bounds[t]``. Word ``w`` is ``data[starts[w]:stops[w]]`` and belongs to text ``owner[w]``.
    Text ``t`` has ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.text_bounds = offsets([len(text) + 1 for text in texts])
        self._blank = is_ascii_whitespace(self.data)
        edges = np.flatnonzero(np.diff(self._blank, prepend=True))
        self.starts = edges[::2].copy()
        self.stops = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and the word offsets in it."""
        data, keep_mask = self.data.copy(), ~self._blank
        data[self.stops], keep_mask[self.stops] = ord(" "), True
        return data[keep_mask], offsets(self.stops - self.starts + 1)

    def encoded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words so that equal words share an index."""
        return slice_bytes(*self.spaced()).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks.

        Nearly all words are at most 16 bytes long and take a vectorized path that reads them as
        two integers.
        """
        padded = self.data.tobytes() + bytes(7)
        uint64_at = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.stops - self.starts
        prefixes = uint64_at[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = _mix64(_mix64(prefixes) + lengths.view(np.uint64))
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] = _mix64(
            hashes[over_8_bytes] + uint64_at[self.stops[over_8_bytes] - 8]
        )
        over_16_bytes = np.flatnonzero(lengths > 16)
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.stops[over_16_bytes].tolist()
        )
        hashes[over_16_bytes] = [
            xxhash.xxh3_64_intdigest(padded[start:stop]) for start, stop in spans
        ]
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within one text."""
        last_word_text_idx = self.owner[width - 1 :]
        return np.flatnonzero(
            self.owner[: len(last_word_text_idx)] == last_word_text_idx
        )


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
