"""Tests comparing survival estimates with a fine grid search over per-bird capture histories."""

import random
from collections import defaultdict

import numpy as np
import pytest

from nestcensus.models.survival import estimate_adult_survival
from nestcensus.plans import estimates
from nestcensus.sources.tables import Tables

SCHEMA = (
    "popid string, breedingseason int, species string, femaleid string, maleid string"
)


def build_capture_histories(rows):
    """Return each bird's capture seasons by population, and the monitored seasons by site."""
    histories = defaultdict(lambda: defaultdict(set))
    monitored_seasons = defaultdict(set)
    for site, season, species, *ring_ids in rows:
        if site is not None and season is not None:
            monitored_seasons[site].add(season)
            for sex, ring_id in zip(("female", "male"), ring_ids):
                if species is not None and ring_id is not None:
                    histories[site, species, sex][ring_id].add(season)
    return histories, monitored_seasons


def log_likelihood(histories, monitored_seasons, survival, detection):
    total = 0
    for history in histories.values():
        p_alive, p_dead, previous_season = 1, 0, min(history)
        for season in sorted(s for s in monitored_seasons if s > previous_season):
            p_survive, previous_season = survival ** (season - previous_season), season
            if season in history:
                p_alive = p_alive * p_survive * detection
                p_dead = 0
            else:
                p_alive, p_dead = p_alive * p_survive * (
                    1 - detection
                ), p_dead + p_alive * (1 - p_survive)
        with np.errstate(divide="ignore"):
            total = total + np.log(p_alive + p_dead)
    return total


def assert_maximum_likelihood(result_rows, input_rows):
    histories, monitored_seasons = build_capture_histories(input_rows)
    assert sorted(row[:3] for row in result_rows) == sorted(histories)
    grid = np.meshgrid(*[np.linspace(0, 1, 101)] * 2)
    for row in result_rows:
        group_histories, seasons = histories[row[:3]], monitored_seasons[row.popid]
        assert row[3:5] == (
            len(group_histories),
            sum(len(history) - 1 for history in group_histories.values()),
        )
        if not row.resightings:
            assert row[5:] == (None, None, None)
            continue
        assert 0 <= row.survival <= 1 and 0 <= row.detection <= 1
        fitted_loglik = log_likelihood(
            group_histories, seasons, row.survival, row.detection
        )
        assert row.log_likelihood == pytest.approx(fitted_loglik, abs=1e-5)
        local_grid = [
            np.clip(value + (axis - 0.5) / 50, 0, 1)
            for value, axis in zip(row[5:], grid)
        ]
        for points in (grid, local_grid):
            assert (
                np.max(log_likelihood(group_histories, seasons, *points))
                < fitted_loglik + 1e-4
            )


def simulate_broods(rng, site, num_birds, seasons, survival, detection):
    rows = [(site, season, None, None, None) for season in seasons]
    for bird_id in range(num_birds):
        first_season = season = rng.choice(seasons)
        while season <= max(seasons) and (
            season == first_season or rng.random() < survival
        ):
            if season in seasons and (
                season == first_season or rng.random() < detection
            ):
                rows.append((site, season, "TIT", f"ring{bird_id}", None))
            season += 1
    return rows


def test_maximises_likelihood_for_random_and_edge_case_histories(spark):
    rng, rows = random.Random(0), []
    for site in range(150):
        seasons = rng.sample(range(2000, 2000 + rng.choice([7, 30])), rng.randint(1, 7))
        rates = rng.choices([0.1, 0.5, 0.9, 0.97, 1], k=2)
        rows += simulate_broods(
            rng, f"s{site}", rng.choice([1, 3, 10, 40]), seasons, *rates
        )
    rows += rows[::7] + [
        *(("far", season, "TIT", "a", "a") for season in (-(2**31), 2020, 2**31 - 1)),
        ("far", 2020, "TIT", "b", "A"),
        ("far", None, "TIT", "c", None),
        (None, 2020, "TIT", "a", None),
        ("", 0, "", "", ""),
    ]
    assert_maximum_likelihood(
        estimate_adult_survival(spark.createDataFrame(rows, SCHEMA)).collect(), rows
    )


def test_maximises_likelihood_for_sample_data(spark, sample):
    broods_df = Tables(spark, sample("0.001")).broods
    rows = broods_df.select(
        "popid", "breedingseason", "species", "femaleid", "maleid"
    ).collect()
    assert_maximum_likelihood(
        estimates.adult_survival(spark, sample("0.001")).collect(), rows
    )


def test_recovers_known_rates_despite_unmonitored_seasons(spark):
    seasons = [2000, 2001, 2002, 2005, 2006, 2008, 2009]
    rows = simulate_broods(
        random.Random(1), "A", 30_000, seasons, survival=0.6, detection=0.7
    )
    (result,) = estimate_adult_survival(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (result.survival, result.detection) == pytest.approx((0.6, 0.7), abs=0.015)


def test_empty_input_returns_no_rows(spark):
    assert estimate_adult_survival(spark.createDataFrame([], SCHEMA)).collect() == []
