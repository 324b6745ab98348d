"""Tests for coordinate error detection, proposed extent overrides and the site map layer."""

import json

import pytest

from nestcensus.plans import geography
from nestcensus.schemas import EXTENT_OVERRIDES
from tests.networks import NAN, make_brood, records, write_tables

INVALID_COORDINATES = {
    "missing": (52.0, NAN),
    "zero": (0.0, 0.0),
    "out_of_range": (520.0, 5.0),
    "swapped": (5.001, 52.001),
    "far": (-52.0, 5.0),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    locations = {
        f"good{n}": (52 + n / 1000, 5 + n / 1000) for n in range(7)
    } | INVALID_COORDINATES
    rows = (
        (name, site, *coords)
        for site in ("AAA", "FIX")
        for name, coords in locations.items()
    )
    return write_tables(
        tmp_path_factory.mktemp("boxes"),
        broods=[
            make_brood(brood_id, locationid=name)
            for brood_id, name in enumerate(locations)
        ],
        nest_locations=records("locationid popid latitude longitude", *rows),
        extent_overrides=records(
            " ".join(EXTENT_OVERRIDES), ("FIX", 51.0, 53.0, 4.0, 6.0)
        ),
    )


def test_classifies_each_coordinate_error_type(spark, folder):
    errors_df = geography.coordinate_errors(spark, folder).filter("popid = 'AAA'")
    assert dict(errors_df.select("locationid", "problem").collect()) == {
        name: name for name in INVALID_COORDINATES
    }


def test_writes_bounding_box_only_for_site_without_override(spark, folder, tmp_path):
    proposals_df = geography.proposed_overrides(spark, folder, str(tmp_path))
    assert dict(proposals_df.select("popid", "has_override").collect()) == {
        "AAA": False,
        "FIX": True,
    }
    stored_df = spark.read.parquet(str(tmp_path / "proposed_overrides.parquet"))
    assert stored_df.dtypes == list(EXTENT_OVERRIDES.items())
    assert stored_df.collect() == [("AAA", 52.0, 52.006, 5.0, 5.006)]


def test_site_map_layer_writes_geojson_features(spark, folder, tmp_path):
    geography.site_map_layer(spark, folder, str(tmp_path), site="AAA")
    files = tmp_path.glob("nest_boxes.geojsonl/*.json")
    features = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(features) == 10
    assert {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [5.0, -52.0]},
        "properties": {"popid": "AAA", "locationid": "far", "problem": "far"},
    } in features
