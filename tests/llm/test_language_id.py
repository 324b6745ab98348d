"""Tests for language identification against reference n-gram counts and held-out documents."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nestcensus.llm import queries
from nestcensus.llm.language_id import (
    count_char_ngrams,
    identify_languages,
    train_language_profiles,
)
from nestcensus.llm.slabs import all_characters
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    make_prose,
    write_corpus,
)

IS_LETTER = np.strings.isalpha(all_characters())


def count_ngrams(text):
    padded_words = [
        f" {w} "
        for w in "".join(c if c.isalpha() else " " for c in text.lower()).split()
    ]
    ngrams = (
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3)
        for i in range(len(w) - n + 1)
    )
    return Counter(
        sum(ord(c) << 21 * i for i, c in enumerate(g[::-1])) for g in ngrams if g != " "
    )


def rank_ngrams(text, top_k):
    counts = count_ngrams(text)
    return dict(
        zip(sorted(counts, key=lambda ngram: (-counts[ngram], ngram)), range(top_k))
    )


@given(st.text("abBé巣𐐀 1.\n"))
def test_counts_ngrams_of_padded_words(text):
    assert list(zip(*count_char_ngrams(text.encode(), IS_LETTER))) == sorted(
        count_ngrams(text).items()
    )


def test_profiles_and_predictions_match_reference_implementation(spark, tmp_path):
    held_out = [crc32(b"%d" % n) % 4 == 2 for n in range(90)]
    languages = list(SYLLABLES) * 30
    texts = [
        f"{make_prose(n, 3 * n, languages[n])} {make_prose(n, 9, languages[n // 9])}"
        for n in range(90)
    ]
    # Label held-out rows with a sentinel language that must not leak into training.
    rows = [(n, texts[n], "zz" if held_out[n] else languages[n]) for n in range(90)]
    expected_profiles = {
        lang: rank_ngrams(" ".join(row[1] for row in rows if row[2] == lang), 1000)
        for lang in SYLLABLES
    }
    profiles = train_language_profiles(documents(spark, rows).where("lang != 'zz'"))
    assert expected_profiles == {
        name: dict(
            zip(
                profiles.gram[profiles.language == n],
                profiles.rank[profiles.language == n],
            )
        )
        for n, name in enumerate(profiles.names)
    }

    predictions = queries.document_languages(
        spark, write_corpus(tmp_path, rows)
    ).collect()
    for row, text in zip(sorted(predictions), texts, strict=True):
        doc_profile = rank_ngrams(text, 300)
        distance, lang = min(
            (
                sum(
                    abs(p[ngram] - rank) if ngram in p else 1000
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, p in expected_profiles.items()
        )
        expected_score = pytest.approx(1 - distance / (1000 * len(doc_profile)))
        assert row[1:] == (held_out[row.doc_id], lang, expected_score)


def test_score_uses_out_of_place_distance(spark):
    # Both profiles rank a, b, aa. The text ranks b, a, bb: two n-grams are off by one rank and one is missing.
    profiles = train_language_profiles(
        documents(spark, [(1, "aaabb", "y"), (2, "aaabb", "x")]), size=3
    )
    prediction = identify_languages(
        documents(spark, [(3, "bbbaa")]), profiles, size=3
    ).first()
    assert prediction == (3, "x", pytest.approx(1 - 5 / 9))


def test_edge_case_rows(spark):
    training_rows = [
        (n, make_prose(n, 200, lang), lang) for n, lang in enumerate(SYLLABLES)
    ]
    profiles = train_language_profiles(
        documents(spark, training_rows + make_edge_case_rows())
    )
    rows = [*make_edge_case_rows(), (1, make_prose(8, 12, "cc").upper(), "bb")]
    predictions = identify_languages(documents(spark, rows), profiles).collect()
    assert Counter(row.lang_pred for row in predictions) == {"und": 4, "aa": 7, "cc": 1}
    assert {row.doc_id for row in predictions if row.score == 0} == {
        901,
        902,
        903,
        -(2**63),
    }


def test_empty_input(spark):
    profiles = train_language_profiles(documents(spark, []))
    assert identify_languages(documents(spark, []), profiles).collect() == []
    assert identify_languages(documents(spark, [(1, "word")]), profiles).first() == (
        1,
        "und",
        0,
    )


def test_accuracy_on_held_out_documents(spark, sample):
    ground_truth = pq.read_table(f"{sample('0.01')}/documents.parquet").to_pandas()
    predictions = (
        queries.document_languages(spark, sample("0.01")).toPandas().merge(ground_truth)
    )
    assert predictions.held_out.tolist() == [
        crc32(b"%d" % n) % 4 == 2 for n in predictions.doc_id
    ]
    assert len(predictions) == len(ground_truth)
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
