"""A byte-level BPE tokenizer as a deterministic transducer that emits token counts."""

import json
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from nestcensus.llm.byte_bpe import CONTRACTIONS, OTHER, SPACE, classify_character
from nestcensus.llm.slabs import GOLDEN_RATIO_64

START_STATE = 0

# Surrogates never occur in decoded text, so they are safe to use as sentinel input symbols.
END_OF_TEXT = "\ud800"
SPECIAL_TOKEN = "\ud801"

_IDLE, _APOSTROPHE = 0, SPACE + 1
_INITIAL_STATE = (_IDLE, "", "")
_SLOT_BITS = 21
_MAX_STATES = 400_000

State = tuple[int, str, str]


class CountingTransducer:
    """Transducer that consumes one character per transition and emits the count of finalized tokens.

    A state consists of the kind of the current pre-token, its pending bytes whose merges can still
    change, and the buffered characters not yet assigned to a pre-token. BPE needs only bounded
    lookahead (Berglund and van der Merwe, 2023), so the state space is finite, but far too large to
    enumerate. Transitions are therefore compiled lazily and cached in a fixed-size hash table that
    is cleared when it fills up.
    """

    MAX_LANES = 1 << 15

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        vocabulary = json.loads(definition)["model"]["vocab"]
        self._token_prefixes = {
            token[:n] for token in vocabulary for n in range(1, len(token))
        }
        self._token_ends = lru_cache(1 << 16)(self._token_ends)
        self._classify = lru_cache(1 << 16)(self._classify)
        self._keys = np.zeros(1 << _SLOT_BITS, np.int64)
        self._moves = np.zeros(1 << _SLOT_BITS, np.int64)
        self._forget_states()

    def trim(self) -> None:
        """Clear the state cache if it is too large. Do not reuse earlier state ids after this call."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply up to ``MAX_LANES`` transitions at once and return next states and token counts."""
        if self._compiled > len(self._keys) // 2:
            self._forget_moves()
        keys = states << 21 | symbols
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        probing = np.flatnonzero(self._keys[slots] != keys)
        while probing.size:
            misses = probing[self._keys[slots[probing]] < 0]
            for slot, key in dict(
                zip(slots[misses].tolist(), keys[misses].tolist())
            ).items():
                self._moves[slot], self._keys[slot] = self._compile(key), key
            probing = probing[self._keys[slots[probing]] != keys[probing]]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        transitions = self._moves[slots]
        return transitions >> 24, transitions & 0xFFFFFF

    def _forget_states(self) -> None:
        self._states, self._numbers = [_INITIAL_STATE], {_INITIAL_STATE: START_STATE}
        self._forget_moves()

    def _forget_moves(self) -> None:
        self._keys[:], self._compiled = -1, 0

    def _compile(self, key: int) -> int:
        next_state, emitted = self._read(self._states[key >> 21], chr(key & 0x1FFFFF))
        state_id = self._numbers.setdefault(next_state, len(self._states))
        if state_id == len(self._states):
            self._states.append(next_state)
        self._compiled += 1
        return state_id << 24 | emitted

    def _read(self, state: State, character: str) -> tuple[State, int]:
        """Return the next state and token count, following the pre-tokenizer's split pattern."""
        current_kind, pending, buffered = state
        if current_kind == _APOSTROPHE:
            return self._read_after_apostrophe(buffered + character)
        if character in (END_OF_TEXT, SPECIAL_TOKEN):
            remaining = pending + (buffered and self._classify(buffered)[1])
            return _INITIAL_STATE, self._count(remaining) + (character == SPECIAL_TOKEN)

        kind, encoded = self._classify(character)
        if current_kind == SPACE:
            # The last whitespace character is split off; if it is a space, it joins the next pre-token.
            last_whitespace = self._classify(buffered)[1]
            if kind == SPACE:
                return self._settle(SPACE, pending + last_whitespace, character)
            if buffered == " ":
                return self._settle(
                    kind, last_whitespace + encoded, emitted=self._count(pending)
                )
            emitted = self._count(pending) + self._count(last_whitespace)
        elif current_kind == kind:
            return self._settle(kind, pending + encoded)
        else:
            emitted = self._count(pending)

        if kind == SPACE:
            return (SPACE, "", character), emitted
        if character == "'":
            return (_APOSTROPHE, "", character), emitted
        return self._settle(kind, encoded, emitted=emitted)

    def _read_after_apostrophe(self, buffered: str) -> tuple[State, int]:
        if buffered in CONTRACTIONS:
            return _INITIAL_STATE, self._count(buffered)
        if any(contraction.startswith(buffered) for contraction in CONTRACTIONS):
            return (_APOSTROPHE, "", buffered), 0
        state, total = (OTHER, "'", ""), 0
        for character in buffered[1:]:
            state, emitted = self._read(state, character)
            total += emitted
        return state, total

    def _settle(
        self, kind: int, encoded: str, buffered: str = "", emitted: int = 0
    ) -> tuple[State, int]:
        """Emit the tokens of an incomplete pre-token that further input cannot change.

        A token that extends past these bytes must start where the remaining suffix is a token
        prefix, and the bytes before it merge as they would in isolation. A token is therefore final
        if it is produced for every such start position.
        """
        final_ends = self._token_ends(encoded)
        for start in range(len(encoded)):
            if final_ends and encoded[start:] in self._token_prefixes:
                final_ends &= self._token_ends(encoded[:start])
        return (
            kind,
            encoded[final_ends.bit_length() :],
            buffered,
        ), emitted + final_ends.bit_count()

    def _count(self, encoded: str) -> int:
        return self._token_ends(encoded).bit_count()

    def _token_ends(self, encoded: str) -> int:
        """Apply the BPE merges and return a bitmask marking the last byte of each token."""
        ends = length = 0
        for token in self._merge(encoded):
            length += len(token.value)
            ends |= 1 << (length - 1)
        return ends

    def _classify(self, character: str) -> tuple[int, str]:
        """Return a character's kind and its byte-level encoding."""
        return (
            classify_character(self._tokenizer, character),
            self._split(character)[0][0],
        )
