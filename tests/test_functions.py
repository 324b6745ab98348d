"""Tests for row-level SQL expressions on edge cases that a naive implementation gets wrong."""

import math
from datetime import date

import pytest

from nestcensus.functions import dates, geo, text

NULL = "double(NULL)"
HALF_EQUATOR = pytest.approx(math.pi * geo.EARTH_RADIUS_M)


@pytest.mark.parametrize(
    "function, arguments, expected",
    [
        (dates.iso_date, ["'2020-02-29'"], date(2020, 2, 29)),
        (dates.iso_date, ["date'2020-02-29'"], date(2020, 2, 29)),
        (dates.iso_date, ["'2021-02-29'"], None),
        (dates.iso_date, ["'2021'"], None),
        (dates.iso_date, ["'2021-4-1'"], None),
        (dates.iso_date, ["'2021-04-01T00'"], None),
        (dates.iso_date, [r"'2021-04-01\n'"], None),
        (dates.iso_date, ["'0000-01-01'"], None),
        (dates.event_date, ["date'2020-04-01'"] * 2, "2020-04-01/2020-04-01"),
        (dates.event_date, ["date'2020-04-01'", "date(NULL)"], None),
        (dates.day_in_season, ["date'2020-12-31'", "2020"], 366),
        (dates.day_in_season, ["date'2020-12-31'", "2021"], None),
        (dates.decade, ["2019"], 2010),
        (dates.decade, ["-1"], -10),
        (dates.utc_date, ["timestamp'2022-12-31 23:59:59.999Z'"], date(2022, 12, 31)),
        (dates.utc_date, ["timestamp'1969-12-31 23:59:59.999Z'"], date(1969, 12, 31)),
        (geo.finite, ["double('-Infinity')"], None),
        (geo.finite, ["double('NaN')"], None),
        (geo.valid_position, ["0D", "-0D"], False),
        (geo.valid_position, ["double('NaN')", "1D"], False),
        (geo.valid_position, ["-90D", "180D"], True),
        (geo.haversine, ["10D", "0D", "-10D", "180D"], HALF_EQUATOR),
        (geo.haversine, ["0D", "179.5D", "0D", "-179.5D"], pytest.approx(111319.49)),
        (geo.haversine, ["0D", NULL, "1D", "1D"], None),
        (geo.haversine, ["0D", "double('Infinity')", "1D", "1D"], None),
        (geo.uncertainty_radius, ["0D", "100D", "3D", "0D"], 100),
        (geo.uncertainty_radius, ["0D", "100.01D", "3D", "0D"], 200),
        (geo.uncertainty_radius, ["0D"] * 4, None),
        (geo.uncertainty_radius, ["500D", "500D", "500D", NULL], None),
        (geo.published_coordinate, ["0.015625D"], 0.01562),
        (geo.published_coordinate, ["0.046875D"], 0.04688),
        (geo.coordinate_text, ["7e-5"], "0.00007"),
        (geo.coordinate_text, ["-0D"], "0"),
        (geo.coordinate_text, ["-1234.50D"], "-1234.5"),
        (text.event_id, ["'A'", "int(NULL)", "''"], "A-NA-"),
        (text.specific_epithet, ["'Vetus c-album'"], "c"),
        (text.specific_epithet, ["'Alba  ñandú minor'"], "ñandú"),
        (text.specific_epithet, ["' Alba alba'"], "Alba"),
        (text.specific_epithet, ["'Alba.'"], ""),
        (text.specific_epithet, ["'Alba'"], None),
        (text.is_blank, [r"' \t\r\n'"], True),
        (text.is_blank, ["char(160)"], False),
        (text.xml_text, ["concat('a', char(0), char(27), '🐣', char(9))"], "a🐣\t"),
        (text.folder_name, ["'d1-a.b'"], "d1-a.b"),
    ],
)
def test_expression_returns_expected_value(spark, function, arguments, expected):
    assert spark.sql(f"SELECT {function(*arguments)}").first()[0] == expected


def test_unsafe_identifiers_are_hashed_to_distinct_folder_names(spark):
    unsafe_ids = ["''", "'..'", "'a/b'", "'Upper'", "'_hidden'", "repeat('a', 300)"]
    folder_names = spark.sql(
        f"SELECT {', '.join(map(text.folder_name, unsafe_ids))}"
    ).first()
    assert len(set(folder_names)) == len(unsafe_ids)
    assert all(name.startswith("sha256-") and len(name) == 71 for name in folder_names)
