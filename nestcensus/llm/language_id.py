"""Language identification by rank-order profiles of n-grams (Cavnar and Trenkle, 1994)."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.llm.corpus import DOC_ID, TEXT, store
from nestcensus.llm.slabs import (
    all_characters,
    to_code_points,
    map_chunks,
    find_run_bounds,
    expand_segments,
    to_utf8_bytes,
)
from nestcensus.sources.workspace import release_materialized

UNDETERMINED = "und"

MAX_PROFILE_ENTRIES = 5_000_000
"""Maximum total number of n-grams across all profiles, since they are sent to every task."""

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21


class LanguageProfiles(NamedTuple):
    """The ranks of each language's most frequent n-grams, as parallel arrays sorted by n-gram."""

    names: list[str]
    size: int
    gram: np.ndarray
    language: np.ndarray
    rank: np.ndarray


def train_language_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Rank the ``size`` most frequent n-grams of each ``lang``, counted over all its texts.

    Rows with a null ``lang`` or no letters are ignored. Ties are broken by n-gram code.
    """
    is_letter = np.strings.isalpha(all_characters())

    def count_ngrams_by_lang(chunk: pa.RecordBatch) -> list:
        texts_by_lang = defaultdict(list)
        for lang, text in zip(chunk["lang"].to_pylist(), to_utf8_bytes(chunk["text"])):
            texts_by_lang[lang].append(text)
        ngrams, counts = zip(
            *(
                count_char_ngrams(b" ".join(texts), is_letter)
                for texts in texts_by_lang.values()
            )
        )
        lang_indices = np.repeat(np.arange(len(texts_by_lang)), list(map(len, ngrams)))
        return [
            pa.array(texts_by_lang).take(lang_indices),
            np.concatenate(ngrams),
            np.concatenate(counts),
        ]

    examples = docs.filter("lang IS NOT NULL").selectExpr("string(lang) AS lang", TEXT)
    ranked = store(
        map_chunks(
            examples,
            count_ngrams_by_lang,
            "lang string, gram long, n long",
            slab_bytes=2 << 20,
        )
        .groupBy("lang", "gram")
        .agg(*exprs("sum(n) AS n"))
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram) AS place"
        )
        .filter(f"place <= {size}")
    )
    if ranked.count() > MAX_PROFILE_ENTRIES:
        raise ValueError(f"lang has too many values for profiles of {size} n-grams")
    table = ranked.toArrow().sort_by("gram")
    release_materialized(ranked)
    names, language = np.unique(table["lang"].to_numpy(), return_inverse=True)
    gram = table["gram"].to_numpy()
    rank = table["place"].to_numpy() - 1
    return LanguageProfiles(names.tolist(), size, gram, language, rank)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, size: int = 300
) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and a ``score`` from 0 to 1.

    Uses the out-of-place distance: each of a text's ``size`` most frequent n-grams adds its rank
    difference from the profile, or the profile size if it is absent. The score is
    ``1 - distance / max_distance``. Ties are broken by language name. The result is ``und`` with
    score 0 if the text is null or has no letters, or if there are no profiles.
    """
    is_letter = np.strings.isalpha(all_characters())

    def predict_language(text: bytes) -> tuple[str, float]:
        ngrams, counts = count_char_ngrams(text, is_letter)
        if not len(ngrams) or not profiles.names:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:size]]
        start = np.searchsorted(profiles.gram, top_ngrams)
        rank, offset = expand_segments(
            np.searchsorted(profiles.gram, top_ngrams, "right") - start
        )
        entry = start[rank] + offset
        similarity = np.maximum(profiles.size - np.abs(profiles.rank[entry] - rank), 0)
        max_distance = len(top_ngrams) * profiles.size
        distance = max_distance - np.bincount(
            profiles.language[entry], similarity, len(profiles.names)
        )
        return profiles.names[distance.argmin()], 1 - distance.min() / max_distance

    return map_chunks(
        docs.selectExpr(DOC_ID, TEXT),
        lambda chunk: [
            chunk["doc_id"],
            *zip(*map(predict_language, to_utf8_bytes(chunk["text"]))),
        ],
        "doc_id long, lang_pred string, score double",
    )


def count_char_ngrams(
    text: bytes, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted codes and counts of the 1- to 3-grams in a text's lowercased letter runs.

    Each run is padded with a space on both ends. A code packs an n-gram's 21-bit code points.
    """
    code_points = to_code_points(f" {text.decode(errors='replace').lower()}  ")
    code_points = np.where(
        is_letter[code_points], code_points, _SPACE_CODE_POINT
    ).astype(np.int64)
    trigrams = np.sort(
        code_points[:-2] << 2 * _CODE_POINT_BITS
        | code_points[1:-1] << _CODE_POINT_BITS
        | code_points[2:]
    )
    bounds = find_run_bounds(trigrams)
    trigrams = trigrams[bounds[:-1]]
    # Sorting trigrams also sorts their bigram and unigram prefixes, so one sort counts all three.
    bigram_bounds = find_run_bounds(trigrams >> _CODE_POINT_BITS)
    unigram_bounds = find_run_bounds(trigrams >> 2 * _CODE_POINT_BITS)
    bigrams = trigrams[bigram_bounds[:-1]] >> _CODE_POINT_BITS
    unigrams = trigrams[unigram_bounds[:-1]] >> 2 * _CODE_POINT_BITS
    middle = trigrams >> _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
    in_word = np.concatenate(
        [
            unigrams != _SPACE_CODE_POINT,
            bigrams != _SPACE_CODE_POINT << _CODE_POINT_BITS | _SPACE_CODE_POINT,
            middle != _SPACE_CODE_POINT,
        ]
    )
    counts = [
        np.diff(edges)
        for edges in (bounds[unigram_bounds], bounds[bigram_bounds], bounds)
    ]
    return (
        np.concatenate([unigrams, bigrams, trigrams])[in_word],
        np.concatenate(counts)[in_word],
    )
