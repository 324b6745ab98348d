"""Spark SQL expressions for candidate generation and verification in edit-distance joins."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class _SegmentProbe(NamedTuple):
    """SQL for a substring that may match a segment of a similar string of the given ``length``.

    The length is null if strings of that length are split into a different number of segments.
    """

    length: str
    segment: int
    start: str
    size: str
    is_own: bool


class EditThreshold(NamedTuple):
    """A limit of ``max_edits`` and, if set, one edit per ``chars_per_edit`` of the shorter text."""

    max_edits: int
    chars_per_edit: int | None = None

    def edits(self, shorter_length: str) -> str:
        """Return SQL for the number of edits allowed, given the length of the shorter string."""
        if not self.chars_per_edit:
            return str(self.max_edits)
        return f"least({self.max_edits}, {shorter_length} DIV {self.chars_per_edit})"

    def keys(self, text: str, length: str) -> str:
        """Return SQL for an array of a string's index and probe keys, with nulls for unused keys.

        A string is indexed by its length and by one more segment than it is allowed edits, so at
        least one segment is left unchanged. It only probes for similar strings of equal or shorter
        length. ``length`` should be a column, because recomputing it for each key would be slow.
        """
        keys = (
            f"xxhash64({probe.segment}, substr({text}, {probe.start}, {probe.size})) ^ {probe.length}"
            for probe in self._substrings(length)
        )
        return f"cast(array({', '.join(keys)}) AS array<bigint>)"

    def is_indexed(self, position: str) -> str:
        """Return SQL testing whether the key at ``position`` is an index key, not just a probe."""
        index_positions = (
            i for i, probe in enumerate(self._substrings("")) if probe.is_own
        )
        return f"({position} IN ({', '.join(map(str, index_positions)) or -1}))"

    def remainder(self, text: str, position: str) -> str:
        """Return SQL that removes the substring hashed by the key at ``position`` from ``text``.

        Two similar strings share a key for which their remainders are also similar. If the
        remainder is too short to segment again, the result is null for every string with that key.
        """
        cases = " ".join(
            f"WHEN {i} THEN if({probe.length} - {probe.size} > {2 * self.max_edits + 1},"
            f" overlay({text} PLACING '' FROM {probe.start} FOR {probe.size}), NULL)"
            for i, probe in enumerate(self._substrings(f"length({text})"))
        )
        return f"CASE {position} {cases} END" if cases else "string(NULL)"

    def _substrings(self, text_length: str) -> Iterator[_SegmentProbe]:
        """Yield the substrings to probe for each edit limit that can apply.

        Some unchanged segment ``i`` has at most ``i`` edits before it and ``edits - i`` after it,
        which bounds its shift for each length difference (Li, Deng, Wang and Feng, 2011).
        """
        for edits in (
            range(self.max_edits, 0, -1) if self.chars_per_edit else [self.max_edits]
        ):
            segments = range(edits + 1)
            for length_diff, shift, segment in product(
                segments, range(-edits, edits + 1), segments
            ):
                if (
                    abs(shift) <= segment
                    and abs(length_diff - shift) <= edits - segment
                ):
                    length = f"({text_length} - {length_diff})"
                    length = f"if({self.edits(length)} = {edits}, {length}, NULL)"
                    split_points = (
                        f"int({length} * {i}L DIV {edits + 1})" for i in segments[1:]
                    )
                    left, right = ["0", *split_points, length][segment : segment + 2]
                    start = f"({left} + {shift + 1})"
                    size = f"({right} - {left})"
                    yield _SegmentProbe(
                        length, segment, start, size, length_diff == shift == 0
                    )


def parity_signature_sql(characters: str, width: int) -> str:
    """Return SQL for the parity of a character array's ``width``-gram counts in 64 hash buckets.

    An edit flips at most ``2 * width`` bits, so two signatures give a lower bound on edit distance.
    """
    ngram = ", ".join(f"get({characters}, i - {offset})" for offset in range(width))
    return f"""aggregate(
        sequence(0, size({characters}) + {width - 2}), 0L,
        (bits, i) -> bits ^ shiftleft(1L, hash({ngram}) & 63))"""


def common_affix_length_sql(a: str, b: str, side: str) -> str:
    """Return SQL that binary-searches the common prefix (``left``) or suffix (``right``) length."""
    min_length = f"least(length({a}), length({b}))"
    next_length = "n + shiftleft(1, bit)"
    return f"""least({min_length}, aggregate(
        sequence(int(log2({min_length} + 1)), 0, -1), 0,
        (n, bit) -> if({side}({a}, {next_length}) = {side}({b}, {next_length}), {next_length}, n)))"""


def banded_edit_distance_sql(a: str, b: str, max_edits: int) -> str:
    """Return SQL for the edit distance between two character arrays, capped at ``max_edits + 1``.

    Uses the bit-parallel recurrence of Myers (1999) on a diagonal band (Hyyrö, 2003). Each step
    computes one column of the distance matrix: bit ``t`` of ``up`` and ``down`` indicates whether
    the cell ``t - max_edits`` rows below the main diagonal is one more or one less than the cell
    above it. The distance is tracked along the diagonal ending in the last cell, where it never
    decreases.
    """
    if not 0 <= max_edits <= 30:
        raise ValueError("edits must be between 0 and 30")
    band_mask = f"{(1 << 2 * max_edits + 1) - 1}L"
    above_first_row = f"{(1 << max_edits) - 1}L"
    length_diff = f"(size({a}) - size({b}))"
    match_mask = " | ".join(
        f"if(get({a}, j + {t - max_edits}) = character, {1 << t}L, 0L)"
        for t in range(2 * max_edits + 1)
    )
    diag_zero = f"((((equal & s.up) + s.up) ^ s.up | equal | s.down) & {band_mask})"
    horiz_pos = f"(s.down | ~({diag_zero} | s.up))"
    horiz_neg = f"({diag_zero} & s.up)"
    return f"""if(abs({length_diff}) > {max_edits}, {max_edits + 1}, aggregate(
        transform({b}, (character, j) -> {match_mask}),
        named_struct(
            'up', {band_mask} ^ {above_first_row}, 'down', {above_first_row}, 'distance', abs({length_diff})),
        (s, equal) -> if(s.distance > {max_edits}, s, named_struct(
            'up', ({horiz_neg} | ~(shiftright({diag_zero}, 1) | {horiz_pos})) & {band_mask},
            'down', shiftright({diag_zero}, 1) & {horiz_pos},
            'distance', s.distance + 1 - bit_get({diag_zero}, {max_edits} + {length_diff}))),
        s -> s.distance))"""
