"""Load byte-level BPE tokenizer definitions and encode texts in batches."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nestcensus.llm.slabs import to_code_points, offsets, slice_bytes

LETTER, DIGIT, OTHER, SPACE = range(1, 5)

# English contractions that the standard byte-level split pattern treats as separate fragments.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Vectorized merging is quadratic in a fragment's byte length; the library's implementation is not.
_MAX_VECTORIZED_LENGTH = 48


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default from ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    Only the machine that submits the job needs the file. Anything other than plain byte-level BPE
    with the standard split pattern is rejected, since the operators rely on its split points.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    definition = json.loads(file.read_text("utf-8"))
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(map(model.get, unsupported))
        and all(map(_is_plain_special_token, definition["added_tokens"]))
    )
    if not is_plain_bpe:
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return json.dumps(definition | {"truncation": None, "padding": None})


def _is_plain_special_token(token: dict) -> bool:
    is_context_sensitive = token["single_word"] or token["lstrip"] or token["rstrip"]
    return not is_context_sensitive and token["content"].split() == [token["content"]]


def compile_special_token_pattern(definition: str) -> re.Pattern:
    """Compile a regex that matches the tokenizer's special tokens, preferring the longest."""
    tokens = (token["content"] for token in json.loads(definition)["added_tokens"])
    return re.compile(
        "|".join(map(re.escape, sorted(tokens, key=len, reverse=True))) or "(?!)"
    )


def classify_character(tokenizer: Tokenizer, character: str) -> int:
    """Return a character's class in the split pattern, using the tokenizer's Unicode tables."""
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    examples = {LETTER: "a", DIGIT: "1", OTHER: "!"}
    matches = (
        cls for cls, example in examples.items() if len(split(example + character)) == 1
    )
    return next(matches, SPACE)


class FragmentEncoder:
    """Vectorized batch encoder that produces the same token ids as the tokenizer.

    Tokens never span a split point, so each distinct fragment (pre-token) is encoded only once.
    Fragments are not cached between calls, so memory does not grow with the corpus vocabulary.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = compile_special_token_pattern(definition)
        self._kinds = np.zeros(0x110000, np.uint8)
        to_id = self._tokenizer.token_to_id

        # Printable bytes map to themselves; the rest map to consecutive code points from 256.
        alphabet = set(ByteLevel.alphabet())
        substitutes = map(chr, range(256, 512))
        byte_chars = (
            c if c in alphabet else next(substitutes) for c in map(chr, range(256))
        )
        self._byte_ids = np.array(list(map(to_id, byte_chars)), "<u4")

        merges = json.loads(definition)["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        left, right, merged = np.array(
            [(to_id(a), to_id(b), to_id(a + b)) for a, b in pairs]
        ).T
        keys = pd.Index(left << 32 | right)
        keep_mask = ~keys.duplicated("last")
        self._pairs = keys[keep_mask]
        self._merged = merged[keep_mask]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        decoded = [text.decode(errors="replace") for text in texts]
        joined = "".join(decoded)
        text_offsets = offsets(list(map(len, decoded)))
        spans = [
            (start + match.start(), start + match.end())
            for start, text in zip(text_offsets.tolist(), decoded)
            for match in self._special.finditer(text)
        ]
        special_spans = np.array(spans, np.int64).reshape(-1, 2)
        splits = self._cuts(to_code_points(joined), text_offsets, special_spans)

        data = np.frombuffer(joined.encode() + b" ", np.uint8)
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        fragments = slice_bytes(data, character_starts[splits]).dictionary_encode()
        special_idx = fragments.indices.to_numpy()[
            np.searchsorted(splits, special_spans[:, 0])
        ]
        encoded = self._encode_each(fragments.dictionary, special_idx).take(
            fragments.indices
        )
        text_starts = np.searchsorted(splits, text_offsets)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_starts]

    def _cuts(
        self, code_points: np.ndarray, bounds: np.ndarray, special_spans: np.ndarray
    ) -> np.ndarray:
        """Return the split points. Matches never cross a text or special token boundary."""
        classes = self._kinds_of(code_points)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[bounds] = is_boundary[special_spans] = True
        is_split = is_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last character of a whitespace run; a space attaches to the next fragment.
        is_last_whitespace = (
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:-1]
        )
        is_split[:-2] |= is_last_whitespace
        is_split[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
        for contraction in CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                starts = starts[~is_boundary[starts + offset]]
                starts = starts[code_points[starts + offset] == ord(letter)]
            is_split[starts + 1], is_split[starts + len(contraction)] = False, True
        for start, stop in special_spans:
            is_split[start + 1 : stop] = False
        return np.flatnonzero(is_split)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._kinds.take(code_points)
        uncached = np.flatnonzero(classes == 0)
        for code_point in np.unique(code_points[uncached]).tolist():
            self._kinds[code_point] = classify_character(
                self._tokenizer, chr(code_point)
            )
        classes[uncached] = self._kinds[code_points[uncached]]
        return classes

    def _encode_each(
        self, fragments: pa.Array, special_idx: np.ndarray
    ) -> pa.LargeListArray:
        """The ids of each fragment; those numbered in ``markers`` are special strings.

        Fragments of equal length form a matrix. Each merges its best pair and joins the matrix
        that is one narrower, or is finished if it has no pair left to merge.
        """
        _, bounds, data = fragments.buffers()
        bounds = np.frombuffer(bounds, np.int64, len(fragments) + 1)
        symbols = self._byte_ids[np.frombuffer(data or b"", np.uint8, bounds[-1])]
        lengths = np.diff(bounds)
        use_fallback = lengths > _MAX_VECTORIZED_LENGTH
        use_fallback[special_idx] = True
        finished = [
            ([i], self._ask(fragments[i].as_py()))
            for i in np.flatnonzero(use_fallback).tolist()
        ]
        lengths[use_fallback] = 0

        max_length = lengths.max(initial=0)
        rows, (ids, ranks) = np.empty(0, np.int64), np.empty((2, 0, max_length), "<u4")
        initial_ranks = self._ranks(symbols, np.roll(symbols, -1))
        initial_ranks[bounds[1:] - 1] = len(self._merged)
        for width in range(max_length, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            idx = bounds[new_rows, None] + np.arange(width)
            rows = np.append(rows, new_rows)
            ids = np.vstack([ids, symbols[idx]])
            ranks = np.vstack([ranks, initial_ranks[idx]])
            best = ranks.argmin(axis=1)
            active = ranks[np.arange(len(rows)), best] < len(self._merged)
            finished.append((rows[~active], ids[~active]))
            rows, (ids, ranks) = rows[active], self._merge(
                ids[active], ranks[active], best[active]
            )
        return _scatter_to_list_array(finished, len(fragments))

    def _merge(
        self, ids: np.ndarray, ranks: np.ndarray, column: np.ndarray
    ) -> list[np.ndarray]:
        """Merge each row's id at ``column`` with the next, and update the adjacent pair ranks."""
        n_rows, width = len(ids), ids.shape[1] - 1
        merged_idx = np.arange(n_rows) * width + column
        deleted_idx = merged_idx + np.arange(n_rows)
        merged = self._merged[ranks.ravel()[deleted_idx]]
        ids = np.delete(ids, deleted_idx)
        ranks = np.delete(ranks, deleted_idx)
        ids[merged_idx] = merged
        changed_idx = np.append(
            merged_idx[column > 0] - 1, merged_idx[column < width - 1]
        )
        ranks[changed_idx] = self._ranks(ids[changed_idx], ids[changed_idx + 1])
        return [ids.reshape(n_rows, width), ranks.reshape(n_rows, width)]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or a sentinel above all ranks if it has no merge rule."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            "<u4"
        )

    def _ask(self, fragment: bytes) -> np.ndarray:
        return np.array(
            [self._tokenizer.encode(fragment.decode(), add_special_tokens=False).ids]
        )


def _scatter_to_list_array(blocks: list[tuple], n_rows: int) -> pa.LargeListArray:
    """Scatter the rows of ``(indices, matrix)`` blocks into one list array at those indices."""
    lengths = np.zeros(n_rows, np.int64)
    for indices, matrix in blocks:
        lengths[indices] = matrix.shape[1]
    bounds = offsets(lengths)
    values = np.empty(bounds[-1], "<u4")
    for indices, matrix in blocks:
        values[bounds[indices, None] + np.arange(matrix.shape[1])] = matrix
    return pa.LargeListArray.from_arrays(bounds, values)
