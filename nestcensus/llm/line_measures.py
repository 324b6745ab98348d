"""Per-line text metrics used by the quality rules."""

import unicodedata

import numpy as np
import pyarrow as pa
import xxhash

from nestcensus.llm.slabs import (
    TokenizedTexts,
    to_code_points,
    intervals_to_mask,
    hash_ngrams,
    slice_bytes,
    to_utf8_bytes,
)

# The characters that are counted as symbols, and those that can end a sentence.
SYMBOLS = "#*$%&|<>"
SENTENCE_END_CHARS = ".!?…。！？।؟\"'”’»)"

_SPARK_SEED = 42
_CHAR_CLASSES = _BLANK, _LETTER, _CAPITAL, _DIGIT, _SYMBOL, _MARK = range(6)


def build_char_class_table() -> np.ndarray:
    """Build a code point to character class lookup table. Combining characters count as letters."""
    by_category = dict.fromkeys(("Ll", "Lm", "Lo", "Lt", "Mn", "Mc"), _LETTER)
    by_category |= {"Lu": _CAPITAL, "Nd": _DIGIT}
    categories = map(unicodedata.category, map(chr, range(0x110000)))
    table = np.array(
        [by_category.get(category, _MARK) for category in categories], np.uint8
    )
    table[to_code_points(" \t\n\v\f\r")], table[to_code_points(SYMBOLS)] = (
        _BLANK,
        _SYMBOL,
    )
    return table


class LineMetrics:
    """Metrics as parallel arrays over non-blank lines; ``text`` is each line's text index.

    ``words`` and ``characters`` count words and their characters, which include ``letters``,
    ``capitals``, ``digits`` and ``symbols``. ``ends_sentence`` flags terminal punctuation, and
    ``is_duplicate`` flags a repeat of an earlier line in the same text. ``repeat_words`` counts
    words in a trigram that occurs more than once in the text, ``echo_words`` those in a trigram
    that already occurred earlier in it, and ``stock_words`` those in a boilerplate trigram.
    """

    def __init__(
        self,
        texts: list[bytes],
        char_class_table: np.ndarray,
        boilerplate: "StockWording",
    ):
        words = TokenizedTexts(texts)
        line_bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
        word_bounds = np.searchsorted(words.starts, line_bounds)
        non_blank = np.flatnonzero(np.diff(word_bounds))
        first_word = word_bounds[non_blank]
        self.text = words.owner[first_word]
        self.words = np.diff(word_bounds)[non_blank]

        self._all = slice_bytes(words.data, line_bounds)
        self._filled = non_blank
        self.stock_words = np.add.reduceat(
            boilerplate.covers(words), first_word, dtype=np.int64
        )
        content_ids = self._all.dictionary_encode().indices.to_numpy()
        self.is_duplicate = _is_duplicate(
            _factorize_pairs(self.text, content_ids[non_blank])
        )
        self.repeat_words, self.echo_words = (
            np.add.reduceat(mask, first_word, dtype=np.int64)
            for mask in _flag_repeated_trigrams(words)
        )

        code_points = to_code_points(words.data.tobytes().decode(errors="replace"))
        classes = char_class_table[code_points]
        line_ends = np.flatnonzero(code_points == ord("\n"))
        line_starts = np.append(0, line_ends + 1)[non_blank]
        non_capitals, self.capitals, self.digits, self.symbols, other_chars = (
            np.add.reduceat(classes == char_class, line_starts, dtype=np.int32)
            for char_class in _CHAR_CLASSES[1:]
        )
        self.letters = non_capitals + self.capitals
        self.characters = self.letters + self.digits + self.symbols + other_chars
        word_ends = np.flatnonzero((classes[:-1] != _BLANK) & (classes[1:] == _BLANK))
        self.ends_sentence = np.isin(
            code_points[word_ends[first_word + self.words - 1]],
            to_code_points(SENTENCE_END_CHARS),
        )

    def are_among(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of lines whose Spark ``xxhash64`` is in the sorted, unsigned ``hashes``."""
        lines = to_utf8_bytes(self._all.take(self._filled))
        line_hashes = [xxhash.xxh64_intdigest(line[:-1], _SPARK_SEED) for line in lines]
        return _isin_sorted(np.array(line_hashes, np.uint64), hashes)


class StockWording:
    """Word trigrams of boilerplate lines, used to also detect variants of those lines.

    ``trigram_hashes`` is the lines' :func:`hash_word_trigrams` output, unsigned and sorted.
    """

    def __init__(self, trigram_hashes: np.ndarray):
        self._triples = trigram_hashes

    def covers(self, words: TokenizedTexts) -> np.ndarray:
        if not len(self._triples):
            return np.zeros(len(words), bool)
        starts = words.windows(3)
        starts = starts[
            _isin_sorted(hash_ngrams(words.hashes(), 3)[starts], self._triples)
        ]
        return intervals_to_mask(len(words), starts, starts + 3)


def hash_word_trigrams(lines: list[bytes]) -> np.ndarray:
    """Return the distinct hashes of the word trigrams in ``lines``."""
    words = TokenizedTexts(lines)
    return np.unique(hash_ngrams(words.hashes(), 3)[words.windows(3)]).view(np.int64)


def _isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    if not len(sorted_hashes):
        return np.zeros(len(hashes), bool)
    unsigned = hashes.view(np.uint64)
    return (
        sorted_hashes.take(np.searchsorted(sorted_hashes, unsigned), mode="clip")
        == unsigned
    )


def _flag_repeated_trigrams(words: TokenizedTexts) -> np.ndarray:
    """Return two word masks for trigrams repeated within a text: all occurrences, and later ones."""
    ids = words.encoded().indices.to_numpy()
    starts = words.windows(3)
    bigrams = _factorize_pairs(
        words.owner[starts] * len(words) + ids[starts], ids[starts + 1]
    )
    trigrams = _factorize_pairs(bigrams, ids[starts + 2])
    masks = np.zeros((2, len(words)), bool)
    for mask, selected in zip(
        masks, (np.bincount(trigrams)[trigrams] > 1, _is_duplicate(trigrams))
    ):
        mask[starts[selected, None] + np.arange(3)] = True
    return masks


def _factorize_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Assign a code to each distinct pair of non-negative integers, in order of appearance."""
    base = int(b.max(initial=0)) + 1
    if (int(a.max(initial=0)) + 1) * base >> 63:
        a = np.unique_inverse(a)[1]
    return (
        pa.array(a.astype(np.int64) * base + b).dictionary_encode().indices.to_numpy()
    )


def _is_duplicate(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
