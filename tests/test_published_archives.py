"""Tests for harvesting and packaging external archives, using synthetic data and corruption."""

import csv
import io
import json
import re
import zlib
from collections import Counter
from unittest.mock import Mock
from zipfile import BadZipFile, ZipFile, is_zipfile

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from nestcensus.plans import packaging
from nestcensus.plans.packaging import package_archives
from nestcensus.schemas import EVENT, OCCURRENCE
from nestcensus.sources import zip_files

EDGE_CASE_PLACES = [' Liège, "north" ', "two\r\nlines\n", "NA", "", "巣🐣"]


def records(site, num_events=5, localities=EDGE_CASE_PLACES):
    """Build a site's event and occurrence rows in archive column order.

    Events alternate between one and two occurrences.
    """
    event_rows, occurrence_rows = [], []
    for event_index in range(num_events):
        terms = {
            "eventID": f"{site}-{event_index}",
            "year": "2020",
            "verbatimLocality": localities[event_index % len(localities)],
            "countryCode": "NA",
            "organismQuantity": str(event_index),
        }
        event_rows.append([terms.get(term, "") for term in EVENT.columns])
        for taxon_index in range(1 + event_index % 2):
            terms["occurrenceID"] = f"{site}-{event_index}_{taxon_index}"
            occurrence_rows.append([terms.get(term, "") for term in OCCURRENCE.columns])
    return event_rows, occurrence_rows


def replace_in_file(file, old, new):
    assert old.encode() in file.read_bytes()
    file.write_bytes(file.read_bytes().replace(old.encode(), new.encode()))


def expected_joined_rows(valid_archives):
    locality_index = list(EVENT.columns).index("verbatimLocality")
    for package_id, (events, occurrences) in valid_archives.items():
        localities = {event[0]: event[locality_index] or None for event in events}
        yield from (
            (package_id, row[1], localities[row[0]], "NA", int(row[2]))
            for row in occurrences
        )


def count_result_rows(result_df):
    columns = [
        "packageid",
        "occurrenceID",
        "verbatimLocality",
        "countryCode",
        "organismQuantity",
    ]
    return Counter(result_df.select(columns).collect())


def snapshot_files(folder):
    return {
        f: (f.stat().st_mtime_ns, f.read_bytes())
        for f in folder.rglob("*")
        if f.is_file()
    }


def test_empty_input_directory_returns_no_rows(spark, tmp_path):
    assert package_archives(spark, str(tmp_path)).collect() == []


def test_storage_error_is_not_reported_as_corrupt_zip(tmp_path):
    class TimeoutStream(io.BytesIO):
        def read(self, size=-1):
            raise TimeoutError

    failing_fs = Mock(**{"open_input_file.return_value": TimeoutStream(bytes(100))})
    with pytest.raises(TimeoutError), zip_files.open_zip(failing_fs, "a.zip"):
        pass
    (tmp_path / "a.zip").write_bytes(b"")
    with pytest.raises(BadZipFile), zip_files.open_zip(
        LocalFileSystem(), f"{tmp_path}/a.zip"
    ):
        pass


@given(first=st.binary(), second=st.binary(), repeats=st.integers(0, 3000))
def test_crc32_combine_matches_checksum_of_concatenation(first, second, repeats):
    second *= repeats
    combined_crc = zip_files.crc32_combine(
        zlib.crc32(first), zlib.crc32(second), len(second)
    )
    assert combined_crc == zlib.crc32(first + second)


def test_zip_entry_can_exceed_four_gigabytes(spark, tmp_path):
    chunks_df = spark.range(0, 1030, 1, 103).selectExpr(
        "'a.zip' AS folder",
        "'x' AS entry",
        "id AS part",
        "repeat(chr(id % 9), 1 << 22) AS content",
    )
    zip_files.replace_zip_files(chunks_df, str(tmp_path))
    assert is_zipfile(tmp_path / "a.zip")
    with ZipFile(tmp_path / "a.zip") as zip_file:
        assert (
            zip_file.getinfo("x").file_size == 1030 << 22 and zip_file.testzip() is None
        )
