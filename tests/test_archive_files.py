"""Test CSV reads and writes, the archive descriptor, and the main job end to end."""

import csv
import gzip
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from nestcensus.operators.reconciliation import BrokenArchiveError, check_integrity
from nestcensus.plans import archive
from nestcensus.plans.archive import EXAMPLE_PUBLISHER, InputPaths
from nestcensus.schemas import MissingColumnError
from nestcensus.sources.csv_files import csv_sink
from nestcensus.sources.csv_input import csv_scan, lookup_scan
from nestcensus.sources.csv_problems import CsvOptions
from tests.comparing import assert_tables_equal
from tests.networks import write_tables
from tests.worked_example import TABLES


def write_csv(path: Path, rows: list[dict], columns: list[str] | None = None) -> str:
    columns = columns or list(rows[0])
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        values = (["NA" if row[c] is None else row[c] for c in columns] for row in rows)
        csv.writer(file).writerows([[column.title() for column in columns], *values])
    return str(path)


def read_csv(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file, strict=True))


@pytest.fixture
def tables(spark, tmp_path):
    return write_tables(tmp_path / "tables", **TABLES)


@pytest.fixture
def paths(tmp_path, tables):
    broods = TABLES["broods"]
    write_csv(tmp_path / "broods" / "one.csv", broods[:5])
    write_csv(tmp_path / "broods" / "two.csv", broods[5:], list(broods[0])[::-1])
    lookup_tables = ("nest_locations", "pop_codes", "species_codes")
    return InputPaths(
        str(tmp_path / "broods"),
        *(write_csv(tmp_path / f"{name}.csv", TABLES[name]) for name in lookup_tables),
        f"{tables}/taxon_candidates.parquet",
        write_csv(tmp_path / "overrides.csv", TABLES["extent_overrides"]),
    )


def test_edge_case_strings_round_trip_through_multiple_csv_files(spark, tmp_path):
    texts = [
        " a ",
        "a,b",
        'a"b',
        '"',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#a",
        "巣🐣",
        None,
    ]
    texts.append("long " * 20_000)
    df = spark.createDataFrame(
        [(t, i) for i, t in enumerate(texts)], "text string, id int"
    )
    path = csv_sink(df.repartition(3), str(tmp_path), "test", "texts")
    assert_tables_equal(csv_scan(spark, path, {"text": "string", "id": "int"}), df)
    stdlib_rows = [
        row for file in Path(path).glob("*.csv") for row in read_csv(file)[1:]
    ]
    assert sorted(stdlib_rows) == sorted([t or "", str(i)] for i, t in enumerate(texts))


def test_null_can_be_written_as_na(spark, tmp_path):
    df = spark.sql("SELECT 1 AS id, string(NULL) AS note")
    (file,) = Path(csv_sink(df, str(tmp_path), "test", "notes", null_value="NA")).glob(
        "*.csv"
    )
    assert file.read_text() == "id,note\n1,NA\n"


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "a [1] 100%.csv").write_text(
        "\N{BYTE ORDER MARK}Year,Site\r\n2020,A\r\n", "utf-8"
    )
    (tmp_path / "b.csv").write_text('\n"site",note,note,year\nB,x,y,late\n"NA",,,NA\n')
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"site,year\nC,2021\n"))
    (tmp_path / "empty.csv").write_text("")
    rows = csv_scan(spark, str(tmp_path), {"site": "string", "year": "int"}).collect()
    assert sorted(rows, key=str) == [
        ("A", 2020),
        ("B", None),
        ("C", 2021),
        (None, None),
    ]


def test_rejects_input_without_header(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("\n")
    with pytest.raises(MissingColumnError, match="no header line to name site"):
        csv_scan(spark, str(tmp_path), {"site": "string"})


def test_rejects_duplicate_required_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Site,site\nA,B\n")
    with pytest.raises(ValueError, match="repeats required columns: site"):
        csv_scan(spark, str(tmp_path), {"site": "string"})


def test_lookup_scan_preserves_country_code_na_and_drops_null_keys(spark, tmp_path):
    (tmp_path / "sites.csv").write_text(
        'PopID,PopName,CountryCode\nA,NA,NA\nB,Birch,""\n,,\n'
    )
    schema = dict.fromkeys(["popid", "popname", "countrycode"], "string")
    sites_df = lookup_scan(spark, str(tmp_path), schema)
    assert sites_df.collect() == [("A", None, "NA"), ("B", "Birch", None)]


def test_build_archive_reports_missing_column_before_writing(spark, tmp_path, paths):
    incomplete_csv = write_csv(
        tmp_path / "short.csv", TABLES["species_codes"], ["species", "commonname"]
    )
    with pytest.raises(
        MissingColumnError, match="short.csv lacks required columns: binomialname"
    ):
        archive.build_archive(
            spark,
            replace(paths, species_codes=incomplete_csv),
            EXAMPLE_PUBLISHER,
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_build_archive_decodes_latin1_and_reports_unparseable_values(
    spark, tmp_path, paths
):
    seasons = ["2020.0", "2.02e3", "late"]
    broods = [
        TABLES["broods"][0] | {"popid": "LIE", "breedingseason": s} for s in seasons
    ]
    sites_csv = "PopID,PopName,Country,CountryCode,Latitude,Longitude\nLIE,Liège,,BE,50°38,5.5\n"
    (tmp_path / "sites.csv").write_bytes(sites_csv.encode("latin-1"))
    paths = replace(
        paths,
        broods=write_csv(tmp_path / "seasons.csv", broods),
        pop_codes=str(tmp_path / "sites.csv"),
        extent_overrides=None,
    )
    build = partial(
        archive.build_archive, spark, paths, EXAMPLE_PUBLISHER, str(tmp_path / "out")
    )
    with pytest.raises(ValueError, match="sites.csv has bytes that are not UTF-8"):
        build()
    with pytest.raises(ValueError, match="1 value of breedingseason cannot be read"):
        build(options=CsvOptions("latin-1", tolerate="nothing"))
    assert not (tmp_path / "out").exists()

    events = build(options=CsvOptions("latin-1")).collect()
    actual = {(row.year, row.verbatimLocality, row.organismQuantity) for row in events}
    assert actual == {(2020, "Liège", 2), (None, "Liège", 1)}
    parse_errors = sorted(
        spark.read.parquet(str(tmp_path / "out" / "input_problems.parquet")).collect()
    )
    assert [
        (Path(row.file).name, row.line, row.column, row.text) for row in parse_errors
    ] == [
        ("seasons.csv", 4, "breedingseason", "late"),
        ("sites.csv", 2, "latitude", "50°38"),
    ]
    assert (
        archive.check_csv(spark, paths.pop_codes, "pop_codes", "latin-1").collect()
        == parse_errors[1:]
    )


def test_csv_sink_does_not_overwrite_user_files(spark, tmp_path):
    (tmp_path / "census_event").mkdir()
    (tmp_path / "census_event" / "mine.txt").write_text("not the job's")
    with pytest.raises(FileExistsError, match="census_event"):
        csv_sink(spark.range(1), str(tmp_path), "census", "event")
    assert (tmp_path / "census_event" / "mine.txt").exists()


@pytest.mark.parametrize(
    "rows, message",
    [
        ("('E', 'E_1'), ('F', 'F_1')", "F_1 has no event"),
        ("('E', 'E_1'), ('E', 'E_1')", "E_1 is repeated"),
    ],
)
def test_integrity_check_rejects_orphaned_and_duplicate_occurrences(
    spark, rows, message
):
    occurrences_df = spark.sql(f"VALUES {rows} AS t (eventID, occurrenceID)")
    with pytest.raises(BrokenArchiveError, match=message):
        check_integrity(spark.sql("SELECT 'E' AS eventID"), occurrences_df)
