"""Test the transducer and the fragment encoder against the tokenizer library."""

import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nestcensus.llm import transducer as compiler
from nestcensus.llm.byte_bpe import FragmentEncoder, read_tokenizer_definition
from nestcensus.llm.token_counts import count_tokens, scan_token_counts
from tests.llm.corpora import documents, make_edge_case_rows, make_prose

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'stlerdvm1!.=é巣 \u0085 　\x1c\x00",
    "  ",
    "'ll",
    "'re",
    " the",
    "ing",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
    ).map("".join),
    min_size=1,
    max_size=20,
)


@pytest.fixture(scope="module")
def transducer():
    return compiler.CountingTransducer(read_tokenizer_definition())


@pytest.fixture(scope="module")
def encoder():
    return FragmentEncoder(read_tokenizer_definition())


@settings(deadline=None, max_examples=150)
@given(texts=TEXTS, chunk_length=st.sampled_from([1, 2, 5, 32]))
def test_counts_match_tokenizer_for_any_chunk_length(
    transducer, encode, texts, chunk_length
):
    assert scan_token_counts(transducer, texts, chunk_length).tolist() == [
        len(encode(t)) for t in texts
    ]


@pytest.mark.parametrize("unit", ["a", "=", "-", "\n", " ", "0", "abc", "ÃÂ", "🐣"])
def test_counts_long_runs_whose_chunks_never_synchronise(transducer, encode, unit):
    texts = [f"{'Go' * shift} {unit * 5001} end" for shift in range(3)]
    assert scan_token_counts(transducer, texts, 64).tolist() == [
        len(encode(text)) for text in texts
    ]


def test_resetting_full_state_table_preserves_counts(monkeypatch, encode):
    monkeypatch.setattr(compiler, "_SLOT_BITS", 9)
    monkeypatch.setattr(compiler, "_MAX_STATES", 50)
    small_transducer = compiler.CountingTransducer(read_tokenizer_definition())
    for text in (make_prose(1, 400), make_prose(2, 400, "bb")):
        assert scan_token_counts(small_transducer, [text], 128).tolist() == [
            len(encode(text))
        ]


@settings(deadline=None, max_examples=150)
@given(texts=TEXTS)
def test_fragment_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


@pytest.mark.parametrize(
    "texts",
    [
        [""],
        ["it'", "s", "we'l", "l ", "", "go", "'s't''d 's\n's'llama"],
        [
            "a  <|endoftext|>'s<|endoftext|><|endoftext\n\n<|endoftext|> !",
            "<|endof",
            "text|>",
        ],
        [
            f"x {unit * n} y"
            for unit in ("a", "=", " ", "0", "é", "🐣")
            for n in (47, 48, 49, 5001)
        ],
        [make_prose(seed, 2000, lang) for seed, lang in enumerate(("aa", "bb", "cc"))],
    ],
    ids=["empty", "contractions", "special strings", "long runs", "prose"],
)
def test_encoder_handles_text_boundaries_and_any_fragment_length(
    encoder, encode, texts
):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        read_tokenizer_definition(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_handles_edge_case_rows_and_special_tokens(spark, encode):
    rows = [
        *make_edge_case_rows(),
        (1, "a  <|endoftext|>'s<|endoftext|><|endoftext\n\n<|endoftext|>"),
    ]
    expected = [
        (row[0], len((row[1] or "").encode()), len(encode(row[1]))) for row in rows
    ]
    assert Counter(count_tokens(documents(spark, rows)).collect()) == Counter(expected)


def test_handles_empty_input(spark):
    assert count_tokens(documents(spark, [])).collect() == []
