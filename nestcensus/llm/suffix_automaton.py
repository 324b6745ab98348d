"""Suffix automaton over a sequence of words (Blumer et al., 1985)."""

import pickle
from itertools import chain

import numpy as np
import zstandard


def compile_automaton(words: list[bytes], window: int) -> bytes:
    """Build the automaton in linear time and serialize it for ``SuffixAutomaton`` in other tasks."""
    vocabulary: dict[bytes, int] = {}
    edges = [{}]
    link = [-1]
    length = [0]
    first_end = [0]
    last = 0
    for position, word in enumerate(words):
        symbol = vocabulary.setdefault(word, len(vocabulary))
        state, last = last, len(edges)
        edges.append({})
        link.append(0)
        length.append(position + 1)
        first_end.append(position)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        target = link[last] = edges[state][symbol]
        if length[target] > length[state] + 1:
            clone = len(edges)
            edges.append(edges[target].copy())
            link.append(link[target])
            length.append(length[state] + 1)
            first_end.append(first_end[target])
            link[target] = link[last] = clone
            while state >= 0 and edges[state].get(symbol) == target:
                edges[state][symbol] = clone
                state = link[state]

    link = np.maximum(link, 0)
    length = np.array(length)
    # Follow suffix links from each state to the state that represents its last ``window`` words.
    window_state = np.where(length[link] >= window, link, np.arange(len(link)))
    while (window_state != window_state[window_state]).any():
        window_state = window_state[window_state]
    tables = (
        link,
        length,
        np.array(first_end)[window_state],
        np.fromiter(map(len, edges), int),
        np.fromiter(chain.from_iterable(edges), int),
        np.fromiter(chain.from_iterable(map(dict.values, edges)), int),
    )
    downcast_tables = [table.astype(np.min_scalar_type(len(edges))) for table in tables]
    return zstandard.compress(pickle.dumps((list(vocabulary), downcast_tables)), 1)


class SuffixAutomaton:
    def __init__(self, serialized: bytes):
        vocabulary, tables = pickle.loads(zstandard.decompress(serialized))
        link, length, self._window_end, degree, symbol, target = (
            t.astype(int) for t in tables
        )
        self._link = link.tolist()
        self._length = length.tolist()
        # Edges are keyed by word key + source state.
        self._word_keys = dict(
            zip(vocabulary, range(0, len(link) * len(vocabulary), len(link)))
        )
        keys = symbol * len(link) + np.repeat(np.arange(len(link)), degree)
        self._edges = dict(zip(keys.tolist(), target.tolist()))

    def matching_statistics(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match with the reference that ends at each word.

        Also return the end position of the trailing window's first occurrence in the reference,
        which is only meaningful for matches at least one window long.
        """
        get_transition = self._edges.get
        link = self._link
        length = self._length
        match_lengths, states = [], []
        state = match_length = 0
        for key in map(self._word_keys.get, words):
            if key is None:
                state = match_length = 0
            else:
                while not (target := get_transition(key + state)):
                    state = link[state]
                    match_length = length[state]
                state, match_length = target, match_length + 1
            match_lengths.append(match_length)
            states.append(state)
        return np.array(match_lengths), self._window_end[states]
