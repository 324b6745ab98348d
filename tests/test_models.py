"""Tests comparing estimates with reference calculations and predictions with held-out records."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from nestcensus.models import bootstrap, clutch_type, forecast, presence
from nestcensus.models.population_index import compute_population_index
from nestcensus.operators import totals
from nestcensus.operators.abundance import (
    HAS_CLUTCH_TYPE,
    breeding_pairs,
    count_monitored_records,
)
from nestcensus.operators.joins import null_safe_join
from nestcensus.operators.populations import zero_filled_counts
from nestcensus.plans import estimates
from nestcensus.schemas import EVENT_KEY
from nestcensus.sources.tables import Tables
from nestcensus.statements import load_statement
from tests.comparing import assert_tables_equal, run_sql
from tests.networks import make_brood, write_tables
from tests.shuffles import estimate_shuffled_rows

SPECIES_SEASON_KEYS = ["species", "breedingseason"]


def query_to_pandas(query_name, folder):
    return run_sql(load_statement(query_name), folder).to_pandas()


def reference_cell_fit(cells, iterations):
    site_keys = [cells.species, cells.popid]
    season_keys = [cells.species, cells.breedingseason]
    effect = pd.Series(1.0, cells.index)
    for group_keys in [site_keys, season_keys] * iterations:
        effect = cells.n.groupby(group_keys).transform("sum") / effect.groupby(
            group_keys
        ).transform("sum")
    fitted = cells.assign(effect=effect).groupby(SPECIES_SEASON_KEYS)
    fitted = fitted.agg(
        sites=("n", "size"), pairs=("n", "sum"), abundance_index=("effect", "first")
    )
    fitted.abundance_index /= fitted.abundance_index.groupby("species").transform(
        "mean"
    )
    return fitted


def test_population_index_matches_reference_fit(spark, sample):
    folder = sample("0.01")
    actual = (
        estimates.population_index(spark, folder)
        .toPandas()
        .set_index(SPECIES_SEASON_KEYS)
        .sort_index()
    )
    expected = reference_cell_fit(query_to_pandas("zero_filled_counts", folder), 25)
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-10)


def exact_bootstrap_quantiles(counts, quantile_levels):
    pmf = np.ones(1)
    for _ in counts:
        pmf = np.convolve(pmf, np.bincount(counts) / len(counts))
    return np.searchsorted(pmf.cumsum(), quantile_levels) / len(counts)


@pytest.mark.parametrize("top", [1, 10**6])
def test_bootstrap_interval_matches_normal_approximation_for_many_sites(top):
    num_sites = 10**9
    lower, upper = bootstrap.bootstrap_mean_bounds(
        np.array([0, top]), np.array([num_sites // 2] * 2)
    )
    half_width = 1.96 * top / 2 / num_sites**0.5
    assert (top / 2 - lower, upper - top / 2) == pytest.approx(
        (half_width,) * 2, rel=0.07
    )


def test_bootstrap_interval_has_zero_width_for_constant_counts():
    assert bootstrap.bootstrap_mean_bounds(np.array([3]), np.array([7])) == [3, 3]


def test_clutch_type_model_beats_baseline_on_test_set(spark, sample):
    predictions = estimates.clutch_type_model(spark, sample("0.01")).toPandas()
    train = predictions[predictions.subset == "train"]
    test = predictions[predictions.subset == "test"]
    assert len(predictions) == Tables(spark, sample("0.01")).broods.count()
    assert predictions.p_first.between(0, 1).all()
    baseline_brier_score = ((train.label.mean() - test.label) ** 2).mean()
    assert ((test.p_first - test.label) ** 2).mean() < 0.25 * baseline_brier_score


def test_pair_counts_are_recovered_when_clutch_types_are_masked(spark, sample):
    broods_df = Tables(spark, sample("0.01")).broods
    mask_condition = "breedingseason % 4 = 0"
    masked_df = broods_df.selectExpr(
        "* EXCEPT (clutchtype_calculated)",
        f"IF({mask_condition}, NULL, clutchtype_calculated) AS clutchtype_calculated",
        f"{HAS_CLUTCH_TYPE} AS was_typed",
    ).where("was_typed")
    estimated_df = clutch_type.expected_pairs(
        clutch_type.predict_first_clutch_probability(masked_df)
    )
    ground_truth_df = breeding_pairs(broods_df).withColumnRenamed("n", "truth")
    joined = (
        null_safe_join(estimated_df, ground_truth_df, EVENT_KEY, "full")
        .fillna(0, "truth")
        .toPandas()
    )
    typed = joined[joined.untyped == 0]
    untyped = joined[joined.untyped != 0]
    assert (typed.n == typed.truth).all() and (
        typed.expected_pairs == typed.truth
    ).all()
    assert untyped.expected_pairs.sum() == pytest.approx(untyped.truth.sum(), rel=0.01)
    baseline_mae = (untyped.untyped - untyped.truth).abs().mean()
    assert (untyped.expected_pairs - untyped.truth).abs().mean(
        skipna=False
    ) < 0.25 * baseline_mae


def test_lay_date_model_beats_baseline_on_test_set(spark, sample):
    predictions = estimates.lay_date_model(spark, sample("0.01")).toPandas()
    train = predictions[predictions.subset == "train"]
    test = predictions[predictions.subset == "test"]
    assert len(predictions) == len(query_to_pandas("event_id", sample("0.01")))
    assert predictions.predicted_day.between(1, 366).all()
    baseline = test.species.map(train.groupby("species").lay_day.mean()).fillna(
        train.lay_day.mean()
    )
    model_mae = (test.predicted_day - test.lay_day).abs().mean()
    assert model_mae < 0.8 * (baseline - test.lay_day).abs().mean()


def test_forecast_beats_previous_count_baseline(spark, sample):
    key_cols = ["popid", "species", "breedingseason"]
    actual = (
        estimates.abundance_forecast(spark, sample("0.01"))
        .toPandas()
        .sort_values(key_cols)
    )
    counts = query_to_pandas("zero_filled_counts", sample("0.01")).sort_values(key_cols)
    series = counts.groupby(["popid", "species"]).n
    counts = counts.assign(
        previous_n=series.shift(), earlier=series.cumsum() - counts.n
    )
    expected = counts.query("breedingseason >= 2020 and earlier > 0")
    compare_cols = [*key_cols, "n", "previous_n"]
    assert (
        actual[compare_cols].to_numpy().tolist()
        == expected[compare_cols].to_numpy().tolist()
    )
    msle = (
        np.log1p(actual[["forecast", "previous_n"]])
        .sub(np.log1p(actual.n), axis=0)
        .pow(2)
        .mean()
    )
    assert (actual.forecast >= 0).all()
    assert msle.forecast < 0.9 * msle.previous_n


def test_old_counts_still_affect_forecast(spark):
    rows = [
        (site, "ALBALB", season, initial_count if season == 1990 else 5)
        for site, initial_count in (("LOW", 5), ("HIGH", 500))
        for season in range(1990, 2021)
    ]
    counts_df = spark.createDataFrame(
        rows, "popid string, species string, breedingseason int, n long"
    )
    forecast_df = forecast.forecast_counts(counts_df, 1991).where(
        "breedingseason = 2010"
    )
    forecasts = dict(forecast_df.select("popid", "forecast").collect())
    assert forecasts["LOW"] == pytest.approx(5)
    assert forecasts["HIGH"] > 5.0001


def site_species_matrix(folder):
    """Pivot first-clutch counts to one row per site and one column per listed species."""
    pairs = query_to_pandas("breeding_pairs", folder)
    pairs = pairs[
        pairs.species.isin(pd.read_parquet(f"{folder}/species_codes.parquet").species)
    ]
    return pairs.pivot_table("n", "popid", "species", "sum", fill_value=0)


def test_broods_from_held_out_sites_do_not_leak_into_predictions(spark, sample):
    tables = Tables(spark, sample("0.001"))

    def predict(broods_df):
        return presence.predict_regular_breeder_probability(
            broods_df, tables.pop_codes, tables.species_codes
        )

    before_df = predict(tables.broods)
    test_sites_df = before_df.where("subset = 'test'").select("popid")
    extra_broods_df = null_safe_join(
        tables.broods, test_sites_df, ["popid"], "semi"
    ).selectExpr("* EXCEPT (species)", f"'{before_df.first().species}' AS species")
    after_df = predict(tables.broods.unionByName(extra_broods_df))
    assert_tables_equal(before_df.drop("label"), after_df.drop("label"))
    assert not before_df.exceptAll(after_df).isEmpty()


def test_sites_are_assigned_to_nearest_community_centroid(spark, sample):
    assignments = (
        estimates.site_community_types(spark, sample("0.01"))
        .toPandas()
        .set_index("popid")
    )
    pairs = site_species_matrix(sample("0.01"))
    assert assignments.pairs.to_dict() == pairs.sum(axis=1).to_dict()
    profiles = pairs.div(pairs.sum(axis=1), axis=0).loc[assignments.index]
    centroids = profiles.groupby(assignments.community).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert set(assignments.community) <= set(range(8))
    assert assignments.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (assignments.distance**2).sum() < 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_approx_distinct_box_count_is_accurate_and_ignores_duplicates(spark):
    broods_df = spark.range(300_000).selectExpr(
        "'ALBALB' AS species",
        "int(2010 + id % 10) AS breedingseason",
        "'first' AS clutchtype_calculated",
        "string(id DIV 3) AS locationid",
        "string(NULL) AS femaleid",
    )
    original_totals, duplicated_totals = (
        totals.merge_sketches(totals.build_season_sketches(df))
        .where("decade = 2010")
        .first()
        for df in (broods_df, broods_df.union(broods_df).repartition(5))
    )
    assert (
        original_totals.boxes
        == duplicated_totals.boxes
        == pytest.approx(100_000, rel=0.04)
    )
    assert (original_totals.females, duplicated_totals.pairs) == (0, 600_000)


def test_records_with_null_female_id_are_not_ranked_as_one_female(spark, tmp_path):
    rows = [
        make_brood(brood_id, femaleid=female_id, laydate_observed=lay_date)
        for brood_id, female_id in enumerate([None, "F1"])
        for lay_date in ("2020-04-10", "2020-06-01")
    ]
    broods_df = Tables(spark, write_tables(tmp_path, broods=rows)).broods
    positions = (
        clutch_type._with_features(broods_df)
        .select("broodid", "place_for_female")
        .collect()
    )
    assert set(positions) == {(0, None), (1, "earliest"), (1, "later")}


def test_records_with_null_female_id_are_shuffled_once(spark, tmp_path):
    rows = [make_brood(i, femaleid=f"F{i}" if i < 10 else None) for i in range(50)]
    broods_df = Tables(spark, write_tables(tmp_path, broods=rows)).broods
    assert estimate_shuffled_rows(clutch_type._with_features(broods_df)) == 10 + 50


def test_pack_unpack_round_trips_all_feature_combinations(spark):
    positions = [None, "only", "earliest", "later"]
    combinations = product(
        [None, 0, 1], [None, False, True], positions, [None, *range(1, 367)]
    )
    rows = [(brood_id, *values) for brood_id, values in enumerate(combinations)]
    input_df = spark.createDataFrame(
        rows,
        "broodid long, label int, judged_first boolean, place_for_female string, lay_day int",
    )
    unpacked_df = clutch_type._unpack(clutch_type._pack(input_df))
    assert unpacked_df.dtypes == input_df.dtypes
    assert sorted(unpacked_df.collect()) == rows
