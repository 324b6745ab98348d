"""Tests for response parsing, code suggestions and synonym resolution against Python references."""

import random
from collections import Counter, defaultdict

from nestcensus.operators.species_matching import (
    resolve_accepted_keys,
    suggest_species_codes,
)
from nestcensus.operators.taxon_responses import (
    extract_response_candidates,
    parse_valid_responses,
)
from tests.networks import records, make_input_df


def make_responses_df(spark, bodies):
    rows = [
        {"response_id": i, "query_name": "Alba", "body": body}
        for i, body in enumerate(bodies)
    ]
    return make_input_df(spark, "taxon_responses", rows)


def test_accepts_only_well_formed_json_arrays_of_objects(spark):
    valid = ["[]", " [ {} ]\n", '[{"usagekey": 1, "other": {"deep": [1, null]}}]']
    # Synthetic response bodies that are deliberately invalid.
    invalid = [
        None,
        "",
        "null",
        "{}",
        '"[]"',
        "[1]",
        "[null]",
        "[[]]",
        "[{},]",
        "[{}",
        "[{}]]",
    ]
    invalid += [
        "[{}] x",
        "[{}],[{}]",
        '[{}],"a":1',
        "[{}]}",
        "[{'a': 1}]",
        '[{"a": NaN}]',
    ]
    invalid += [
        '[{"a": 01}]',
        '[{"a": "\\q"}]',
        '[{"a": "line\nbreak"}]',
        "Gateway timed out",
    ]
    parsed_df = parse_valid_responses(
        make_responses_df(spark, valid + invalid), ["usagekey"]
    ).select("response_id")
    assert sorted(parsed_df.collect()) == [(0,), (1,), (2,)]


def test_extracts_only_fields_with_exact_key_and_expected_type(spark):
    body = r"""[{"class": "Aves", "order": 5, "Genus": "x", "family": "", "kingdom": ["a"],
                 "usagekey": 9223372036854775807, "specieskey": 9223372036854775808,
                 "acceptedusagekey": 2.0, "query_name": "other", "status": true}]"""
    (row,) = extract_response_candidates(make_responses_df(spark, [body])).collect()
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "response_id": 0,
        "query_name": "Alba",
        "usagekey": 2**63 - 1,
        "taxon_class": "Aves",
        "family": "",
    }


def edit_distance(a, b):
    a, b = (
        "".join(c.upper() if c.isascii() else c for c in code.strip(" "))
        for code in (a, b)
    )
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_suggestions_match_brute_force_search(spark):
    rng = random.Random(2)
    codes = ["".join(rng.choices("ABCab éÉ🐣", k=rng.randrange(9))) for _ in range(700)]
    known_codes = {*codes[:60], "LONG" * 40}
    counts = Counter([*rng.choices(codes, k=1500), "xLONG" + "LONG" * 39 + "y"])
    expected = {}
    for code in counts.keys() - known_codes:
        distance, _, best_match = min(
            (edit_distance(code, other), -counts[other], other) for other in known_codes
        )
        expected[code] = (
            (counts[code], best_match, distance)
            if distance <= 2
            else (counts[code], None, None)
        )

    suggestions_df = suggest_species_codes(
        make_input_df(
            spark, "broods", [{"species": code} for code in [*counts.elements(), None]]
        ),
        make_input_df(
            spark, "species_codes", [{"species": code} for code in known_codes]
        ),
    )
    assert {row.species: row[1:] for row in suggestions_df.collect()} == expected


def test_synonym_resolution_matches_breadth_first_search(spark):
    rng = random.Random(3)
    accepted_keys = {*rng.sample(range(300), 12), 1070}
    edges = [(rng.randrange(300), rng.randrange(320)) for _ in range(380)]
    edges += [(key, key + 1) for key in range(1000, 1070)] + [
        (2000, 2001),
        (2001, 2000),
        (5, None),
    ]
    adjacency = defaultdict(set)
    for key, target in edges:
        adjacency[key].add(target)
    expected = {}
    for start in accepted_keys | set(adjacency):
        visited, frontier, distance = set(), {start}, 0
        while frontier and not frontier & accepted_keys:
            visited |= frontier
            frontier, distance = {
                t for key in frontier for t in adjacency[key]
            } - visited, distance + 1
        if frontier:
            expected[start] = (min(frontier & accepted_keys), distance)

    rows = [(key, "SYNONYM", target) for key, target in edges]
    rows += [(key, "ACCEPTED", None) for key in accepted_keys] + [
        (2000, "DOUBTFUL", 1070)
    ]
    candidates = records("usagekey status acceptedusagekey", *rows)
    resolved = resolve_accepted_keys(
        make_input_df(spark, "taxon_candidates", candidates)
    ).collect()
    assert sorted(resolved) == sorted(
        (key, *resolution) for key, resolution in expected.items()
    )
    assert expected[1000] == (1070, 70)
