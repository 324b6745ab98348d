"""Count tokens with a finite-state transducer, without materializing the tokens."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nestcensus.llm.byte_bpe import (
    read_tokenizer_definition,
    compile_special_token_pattern,
)
from nestcensus.llm.corpus import DOC_ID, TEXT
from nestcensus.llm.slabs import (
    to_code_points,
    map_chunks,
    offsets,
    broadcast_with_worker_cache,
    expand_segments,
    to_utf8_bytes,
)
from nestcensus.llm.transducer import (
    END_OF_TEXT,
    SPECIAL_TOKEN,
    START_STATE,
    CountingTransducer,
)

_LOOKBACK = 16


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, chunk_length: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (byte-level BPE) for each row.

    Counts match the tokenizer exactly, with no extra tokens added; a special token in the text
    counts as one. Null and empty texts have zero tokens. No shuffle is required.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    special_pattern = compile_special_token_pattern(definition)
    get_transducer = broadcast_with_worker_cache(
        docs.sparkSession, definition, CountingTransducer
    )

    def count_batch(batch: pa.RecordBatch) -> list:
        raw_texts = to_utf8_bytes(batch["text"])
        texts = [
            special_pattern.sub(SPECIAL_TOKEN, text.decode(errors="replace"))
            for text in raw_texts
        ]
        return [
            batch["doc_id"],
            list(map(len, raw_texts)),
            scan_token_counts(get_transducer(), texts, chunk_length),
        ]

    texts = docs.selectExpr(DOC_ID, TEXT)
    return map_chunks(
        texts,
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
        slab_bytes=4 << 20,
    )


def scan_token_counts(
    transducer: CountingTransducer, texts: list[str], chunk_length: int
) -> np.ndarray:
    """Return the number of tokens the transducer emits for each text.

    Texts are split into chunks and processed in a vectorized pass, which maps each chunk's entry
    states to an exit state and a token count. A parallel scan (Hillis and Steele, 1986) then
    composes the maps: each pass composes every map with its successor, doubling the chunks covered.
    """
    transducer.trim()
    chunk_counts = np.array([len(text) // chunk_length + 1 for text in texts])
    padded = (
        text.ljust(n * chunk_length, END_OF_TEXT)
        for text, n in zip(texts, chunk_counts)
    )
    chunks = to_code_points("".join(padded)).reshape(-1, chunk_length)
    chunk_offsets = offsets(chunk_counts)
    entries, exits, emitted = _compute_state_maps(
        transducer, chunks, np.repeat(chunk_offsets[1:], chunk_counts)
    )

    sentinel = len(entries)
    successors = np.append(
        np.where(exits < 0, sentinel, np.searchsorted(entries, exits)), sentinel
    )
    emitted = np.append(emitted, 0)
    while (successors != sentinel).any():
        emitted = emitted + emitted[successors]
        successors = successors[successors]
    return emitted[np.searchsorted(entries, chunk_offsets[:-1] << 32 | START_STATE)]


def _compute_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, text_stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each chunk's state map, covering every exit state of the previous chunk's map.

    Entries and exits are encoded as ``chunk << 32 | state`` and sorted by entry; the last chunk of
    a text exits to -1. Each chunk's entry state is first guessed from the few preceding characters.
    No other state is needed unless they continue a long run, such as a horizontal rule. Missing
    states are then evaluated speculatively on twice as many chunks in each pass, so even very long
    runs need few passes.
    """
    chunk_ids = np.arange(len(chunks))
    states = np.full(len(chunks), START_STATE)
    continuation_ids = np.flatnonzero(text_stop[1:] == text_stop[:-1]) + 1
    states[continuation_ids] = _run(
        transducer,
        chunks[:, -_LOOKBACK:],
        continuation_ids - 1,
        states[continuation_ids],
    )[0]

    state_maps = np.empty((3, 0), np.int64)
    lookahead = 1
    while chunk_ids.size:
        exit_states, emitted = _run(transducer, chunks, chunk_ids, states)
        exits = np.where(
            chunk_ids + 1 < text_stop[chunk_ids],
            (chunk_ids + 1) << 32 | exit_states,
            -1,
        )
        state_maps = np.hstack([state_maps, [chunk_ids << 32 | states, exits, emitted]])
        missing = np.setdiff1d(exits[exits >= 0], state_maps[0])
        source_idx, chunk_deltas = expand_segments(
            np.minimum(lookahead, text_stop[missing >> 32] - (missing >> 32))
        )
        candidates = np.setdiff1d(
            missing[source_idx] + (chunk_deltas << 32), state_maps[0]
        )
        chunk_ids = candidates >> 32
        states = candidates & 0xFFFFFFFF
        lookahead = min(2 * lookahead, len(chunks))
    return tuple(state_maps[:, np.argsort(state_maps[0])])


def _run(
    transducer: CountingTransducer,
    chunks: np.ndarray,
    chunk_ids: np.ndarray,
    states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Process the selected chunks in lockstep and return their exit states and token counts."""
    states = states.copy()
    totals = np.zeros(len(chunk_ids), np.int64)
    for start in range(0, len(chunk_ids), transducer.MAX_LANES):
        lanes = slice(start, start + transducer.MAX_LANES)
        for symbols in chunks[chunk_ids[lanes]].T:
            states[lanes], emitted = transducer.step(states[lanes], symbols)
            totals[lanes] += emitted
    return states, totals
