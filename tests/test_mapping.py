"""Tests for mapping records to events and occurrences, using hand-calculated expected results."""

from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nestcensus.operators import abundance, coverage, sites, taxonomy
from nestcensus.operators.archive import ArchiveInputs, Publisher, map_to_archive
from nestcensus.schemas import EVENT, OCCURRENCE, TAXON_TERMS
from tests.networks import NAN, make_brood, records, make_input_df
from tests.worked_example import TABLES

PUBLISHER = Publisher(
    "It's \\ weekly", "TEST-FS", "https://registry.example/test", "nl"
)


@pytest.fixture(scope="module")
def inputs(spark):
    return ArchiveInputs(
        **{name: make_input_df(spark, name, rows) for name, rows in TABLES.items()}
    )


@pytest.fixture(scope="module")
def archive(inputs):
    return map_to_archive(inputs, PUBLISHER, "nests", "Africa")


@pytest.fixture(scope="module")
def events(archive):
    return {row.eventID: row for row in archive.event.collect()}


@pytest.fixture(scope="module")
def occurrences(archive):
    return {row.occurrenceID: row for row in archive.occurrence.collect()}


def test_output_schemas_match_archive_column_order(archive):
    assert archive.event.dtypes == list(EVENT.columns.items())
    assert archive.occurrence.dtypes == list(OCCURRENCE.columns.items())
    assert (len(EVENT.columns), len(OCCURRENCE.columns)) == (20, 18)


def test_events_have_sample_size_and_laying_dates(events):
    actual = {
        key: (row.sampleSizeValue, row.eventDate, row.startDayOfYear, row.endDayOfYear)
        for key, row in events.items()
    }
    assert actual == {
        "AAA-2020-ALBALB": (2, "2020-04-08/2020-04-23", 99, 114),
        "AAA-2021-HOMONY": (1, "2021-04-08/2021-04-08", 98, 98),
        "AAA-2021-UNKNWN": (1, "2021-05-01/2021-05-01", 121, 121),
        "AAA-2021-NA": (1, "2021-05-02/2021-05-02", 122, 122),
        "FIX-2021-CAECAE": (1, "2021-04-12/2021-04-12", 102, 102),
        "NOC-2021-ALBALB": (1, "2021-04-18/2021-04-18", 108, 108),
        "NOL-2021-ALBALB": (1, "2021-04-19/2021-04-19", 109, 109),
        "ZER-2021-MISSPT": (1, "2021-12-30/2022-01-02", 364, 2),
    }


def test_events_include_site_and_publisher_fields(events):
    listed = events["AAA-2020-ALBALB"]
    unlisted = events["NOC-2021-ALBALB"]
    assert (listed.decimalLatitude, listed.decimalLongitude) == (52.0, 5.00001)
    assert (listed.samplingProtocol, listed.language) == (PUBLISHER.protocol, "nl")
    assert (unlisted.country, unlisted.decimalLatitude) == (None, None)
    assert (unlisted.continent, unlisted.geodeticDatum) == ("Africa", "EPSG:4326")


def test_each_homonym_taxon_gets_full_count(occurrences):
    assert {
        key: (row.organismQuantity, row.scientificName)
        for key, row in occurrences.items()
    } == {
        "AAA-2020-ALBALB_1": (3, "Alba alba Author, 9"),
        "AAA-2021-HOMONY_1": (1, "Exempla duplex Author, 2"),
        "AAA-2021-HOMONY_2": (1, "Exempla duplex Author, 3"),
        "AAA-2021-UNKNWN_1": (1, None),
        "AAA-2021-NA_1": (1, None),
        "FIX-2021-CAECAE_1": (1, "Caerula caerula Author, 7"),
        "NOC-2021-ALBALB_1": (1, "Alba alba Author, 9"),
        "NOL-2021-ALBALB_1": (1, "Alba alba Author, 9"),
        "ZER-2021-MISSPT_1": (1, None),
    }


def test_all_taxon_terms_are_null_for_unmatched_species_code(occurrences):
    unmatched = occurrences["ZER-2021-MISSPT_1"]
    assert [unmatched[term] for term in TAXON_TERMS] == [None] * 12
    assert unmatched.organismQuantityType == "nests"


def test_radius_rounds_up_to_next_hundred_and_is_null_when_zero_or_unknown(archive):
    assert dict(archive.sites.select("popid", sites.RADIUS_COLUMN).collect()) == {
        "AAA": 500,
        "FIX": 900,
        "SEC": 1200,
        "ZER": None,
        "NOC": None,
        "NOL": None,
    }


def test_margins_include_shared_and_null_location_ids(inputs):
    extent_df = sites.compute_site_extent(
        sites.filter_used_locations(inputs.nest_locations, inputs.broods)
    )
    with_centres_df = sites.join_site_centres(
        extent_df, sites.get_site_centres(inputs.pop_codes)
    )
    margins = {
        row.popid: row[-4:]
        for row in sites.compute_margin_distances(with_centres_df).collect()
    }
    assert margins["AAA"] == pytest.approx((411.62, 68.12, 110.87, 223.08), abs=0.005)
    assert margins["SEC"] == pytest.approx((0, 66.99, 1113.19, 0), abs=0.005)


def test_radius_is_null_when_all_longitudes_are_missing(spark, inputs):
    rows = records("locationid popid latitude longitude", ("A1", "AAA", 52.1, NAN))
    locations_df = make_input_df(spark, "nest_locations", rows)
    radii_df = sites.compute_coordinate_uncertainty(
        inputs.broods, locations_df, inputs.pop_codes
    )
    assert radii_df.collect() == [("AAA", None)]


def test_site_points_can_be_filtered_by_site(inputs):
    points_df = sites.get_site_points(inputs.broods, inputs.nest_locations, "SEC")
    assert Counter(row.locationid for row in points_df.collect()) == {
        "S1": 1,
        "A1": 1,
        None: 1,
    }


def test_event_without_end_date_keeps_start_day(spark, inputs):
    broods_df = make_input_df(
        spark,
        "broods",
        [make_brood(1, laydate_observed="2020", laydate_min="2020-02-01")],
    )
    (event,) = map_to_archive(
        inputs._replace(broods=broods_df), PUBLISHER
    ).event.collect()
    assert (event.eventDate, event.startDayOfYear, event.endDayOfYear) == (
        None,
        32,
        None,
    )


def test_computes_coverage_for_single_dataset(inputs, archive):
    bounding_box = coverage.geographic_coverage(archive.sites).first()
    date_range = coverage.temporal_coverage(
        abundance.aggregate_lay_date_range(inputs.broods)
    ).first()
    taxa = coverage.taxonomic_coverage(archive.taxa).first().taxonomicClassification
    assert bounding_box == ("0.00007", "6", "53", "50", 6, 1)
    assert date_range == (date(2020, 4, 8), date(2022, 1, 2))
    assert [taxon.taxonId for taxon in taxa] == [9, 7, 2, 3]


def test_candidate_tables_are_unioned_by_name(spark):
    first_df = spark.sql("SELECT 1 AS a, 'x' AS b")
    second_df = spark.sql("SELECT 'y' AS c, 2 AS a")
    union_df = taxonomy.union_candidates(first_df, second_df, first_df)
    assert union_df.collect() == [(1, "x", None), (2, None, "y"), (1, "x", None)]


_BROODS = st.lists(
    st.fixed_dictionaries(
        {
            "popid": st.sampled_from(["AAA", "NA", "AAA-2020", None]),
            "breedingseason": st.sampled_from([2020, None]),
            "species": st.sampled_from(["HOMONY", "NA", "2020-NA", None]),
            "locationid": st.sampled_from(["A1", "A2", None]),
            "clutchtype_calculated": st.sampled_from(
                ["first", "first", "first ", None]
            ),
        }
    ),
    min_size=20,
    max_size=60,
)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(rows=_BROODS)
def test_archive_is_consistent_for_arbitrary_records(spark, inputs, rows):
    broods_df = make_input_df(spark, "broods", rows)
    measures = abundance.event_measures(broods_df).collect()
    assert sum(m.n for m in measures) == sum(
        r["clutchtype_calculated"] == "first" for r in rows
    )
    assert all(1 <= m.sample_size <= m.n for m in measures)

    archive = map_to_archive(inputs._replace(broods=broods_df), PUBLISHER)
    occurrences = archive.occurrence.collect()
    assert len({row.occurrenceID for row in occurrences}) == len(occurrences)
    assert {row.eventID for row in occurrences} == {
        row.eventID for row in archive.event.collect()
    }
