"""Tests for reading external CSV input. All files, including malformed ones, are synthetic."""

import csv
import gzip
import random
import re
from pathlib import Path

import pytest

from nestcensus.session import settings
from nestcensus.sources import csv_input
from nestcensus.sources.csv_input import csv_scan, lookup_scan, read_records
from nestcensus.sources.csv_problems import CsvOptions, MalformedCsvError

COLUMNS = {"id": "int", "name": "string"}
SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "200"}


def scan_csv_content(spark, input_dir, content, **options):
    (input_dir / "field team.csv").write_bytes(content)
    return csv_scan(spark, str(input_dir), COLUMNS, **options)


@pytest.mark.parametrize(
    ("content", "names"),
    [
        (b'id,name\r\n1,"x\r\ny"\r\n2,"z\r"\r\n', ["x\r\ny", "z\r"]),
        (b"id,name\n1,first\r\n2,first\n3,first\r\n", ["first"] * 3),
        (b"id,name\r\n1,a\n2,b\r\n3,c", ["a", "b", "c"]),
        (b'"field\nnote",id,name\n"""\n\n,",1,a\n,2,"b\n""\nc"\n', ["a", 'b\n"\nc']),
    ],
    ids=["quoted CRLF", "CRLF under LF", "LF under CRLF", "line break in header"],
)
def test_reads_mixed_and_quoted_line_endings_without_data_loss(
    spark, tmp_path, content, names
):
    assert sorted(scan_csv_content(spark, tmp_path, content).collect()) == list(
        enumerate(names, 1)
    )


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        (b'id,name\n1,"a\n2,b\n3,c\n', "a quote that is never closed"),
        (b'id,name\n1,5" box\n2,b\n3,6" box\n', "bad quoting"),
        (b'id,name\n1,"a"b\n', "bad quoting"),
        (b"id,name\n1,a\n2\n", "a record without the 2 fields"),
        (b"id,name\n1,a\n2,b,\n", "a record without the 2 fields"),
        (b"id,name,note\r1,a,b\r", "an unreadable header"),
    ],
    ids=["unclosed", "stray quotes", "text after quotes", "short", "long", "bare CR"],
)
def test_malformed_file_raises_error_with_filename(spark, tmp_path, content, fault):
    with pytest.raises(MalformedCsvError, match=f"team.csv has {fault}"):
        scan_csv_content(spark, tmp_path, content)


@pytest.mark.parametrize("name", ["a, b", "a\n7,b\n\nc"], ids=["plain", "wrapped"])
def test_single_file_is_split_across_tasks(spark, tmp_path, name):
    content = "id,name\n" + "".join(f'{row_id},"{name}"\n' for row_id in range(2000))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_split_conf):
        df = scan_csv_content(spark, tmp_path, content.encode())
    assert sorted(df.collect()) == [(row_id, name) for row_id in range(2000)]
    assert len(df.inputFiles()) >= 8


@pytest.mark.parametrize("files_per_scan", [3, 100])
def test_random_files_with_mixed_formats_round_trip(
    spark, tmp_path, monkeypatch, files_per_scan
):
    rng, expected = random.Random(files_per_scan), []

    def random_text():
        fragments = [
            "a",
            "é",
            ",",
            '"',
            "\n",
            "\r\n",
            " ",
            "\n1,2,3\n",
            "\nid,name,text\n",
        ]
        return "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 5, 60])))

    for file_index in range(5):
        rows = [
            {"id": 100 * file_index + n, "name": random_text(), "text": random_text()}
            for n in range(25)
        ]
        encoding = ["utf-8", "cp1252", "utf-8-sig"][file_index % 3]
        with (tmp_path / f"{file_index}.csv").open(
            "w", newline="", encoding=encoding
        ) as file:
            writer = csv.DictWriter(
                file,
                rng.sample(
                    [*rows[0], "extra"][: 3 + file_index % 2], 3 + file_index % 2
                ),
                lineterminator=rng.choice(["\n", "\r\n"]),
                quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            )
            writer.writeheader()
            writer.writerows(rows)
        expected += [
            (row["id"], row["name"] or None, row["text"] or None) for row in rows
        ]
    monkeypatch.setattr(csv_input, "FILES_PER_SCAN", files_per_scan)
    with settings(spark, SMALL_PARTITION_CONF):
        columns = COLUMNS | {"text": "string"}
        rows = csv_scan(
            spark, str(tmp_path), columns, encoding="cp1252", tolerate="nothing"
        )
    assert sorted(rows.collect()) == expected


def test_reads_gzipped_cp1252_file_with_multiline_records(spark, tmp_path):
    content = 'id,name\n1,"Liège\n2,€\n"\n3,b\n'.encode("cp1252")
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(content))
    df = csv_scan(
        spark, f"{tmp_path}/*.gz", COLUMNS, encoding="cp1252", tolerate="nothing"
    )
    assert sorted(df.collect()) == [(1, "Liège\n2,€\n"), (3, "b")]


def test_materializes_raw_text_only_for_multiline_records(spark, tmp_path, monkeypatch):
    materialized_rows = []
    original_materialize = csv_input.materialize

    def materialize_spy(df):
        df = original_materialize(df)
        materialized_rows.extend(map(str, df.collect()))
        return df

    monkeypatch.setattr(csv_input, "materialize", materialize_spy)
    single_line_records = "".join(
        f"{row_id},a,unwanted remark\n" for row_id in range(500)
    )
    content = f'id,name,remarks\n{single_line_records}500,"b\n7,c,d\ne",f\n{single_line_records}'
    rows = scan_csv_content(spark, tmp_path, content.encode()).collect()
    assert len(rows) == 1001 and (500, "b\n7,c,d\ne") in rows
    assert not any("unwanted" in row for row in materialized_rows)


def test_error_reports_correct_line_number_across_blocks(spark, tmp_path):
    content = b"id,name\n" + b'1,"a\nb"\n\n' * 100 + b"2,too,long\n3\n"
    with settings(spark, SMALL_PARTITION_CONF), pytest.raises(
        ValueError, match="line 302: 2,too,long"
    ):
        scan_csv_content(spark, tmp_path, content)


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        (b"id,name\n" + b"1,a\n" * 300 + b"2,\xe8\n", "has bytes that are not UTF-8"),
        (b"\n" * 300 + b"id,name\n1,a\n", "lacks required columns"),
    ],
    ids=["late bytes", "late header"],
)
def test_detects_errors_beyond_first_block(spark, tmp_path, content, fault):
    with settings(spark, SMALL_PARTITION_CONF), pytest.raises(
        ValueError, match=f"team.csv {fault}"
    ):
        scan_csv_content(spark, tmp_path, content)


def test_record_over_line_limit_is_reported_as_unclosed_quote(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_input, "RECORD_LINES", 3)
    with pytest.raises(MalformedCsvError, match='never closed in line 2: 1,"a\nb\nb$'):
        scan_csv_content(spark, tmp_path, b'id,name\n1,"a\n' + b"b\n" * 50 + b'c"\n')


@pytest.mark.parametrize(
    ("content", "encoding", "fault"),
    [
        (
            b"id,name\n1,Li\xe8ge\n",
            "utf-8",
            r"team.csv has bytes that are not UTF-8.*Li\\xe8ge",
        ),
        (b"id,name,note\n1,a,\xc3", "UTF8", "team.csv has bytes that are not UTF-8"),
        (
            b"id,name\n1,\x81\n",
            "cp1252",
            "team.csv has bytes that are not cp1252 in line 2",
        ),
        (
            "id,name\n1,a\n".encode("utf-16"),
            "cp1252",
            "team.csv has zero bytes, as UTF-16 does",
        ),
        (b"id,name\n", "shift_jis", "neither UTF-8 nor a single-byte code page"),
    ],
    ids=[
        "Latin-1",
        "cut inside a character",
        "undefined byte",
        "UTF-16",
        "several bytes",
    ],
)
def test_rejects_undecodable_bytes(spark, tmp_path, content, encoding, fault):
    with pytest.raises(MalformedCsvError, match=fault):
        scan_csv_content(spark, tmp_path, content, encoding=encoding)


@pytest.mark.parametrize(
    ("encoding", "names"),
    [
        ("latin-1", ["Liège", "Liége"]),
        ("cp1252", ["Cœur – 5 €", "’t Zand"]),
        ("cp1250", ["Łódź"]),
    ],
)
def test_lookup_scan_reads_mixed_code_page_and_utf8_files(
    spark, tmp_path, encoding, names
):
    content = "PopID,PopName,Höhe\r\n" + "".join(f'A,"{name}",1\r\n' for name in names)
    (tmp_path / "old.csv").write_bytes(content.encode(encoding))
    (tmp_path / "new.csv").write_bytes(content.encode())
    columns = {"popid": "string", "popname": "string"}
    sites_df = lookup_scan(spark, str(tmp_path), columns, encoding=encoding)
    assert sorted(row.popname for row in sites_df.collect()) == sorted(2 * names)


def test_every_value_is_parsed_or_reported(spark, tmp_path):
    valid_ints = {
        "2020.0": 2020,
        "1e+05": 100_000,
        "-7.": -7,
        " 12 ": 12,
        '"3"': 3,
        "2.5E1": 25,
    }
    null_values = ["", "NA", " NA", " "]
    invalid_ints = ["2020.5", "3e9", "1e999", "late", "1.2.3", "0x10"]
    lines = [
        f"{n},{value},1.5,"
        for n, value in enumerate([*valid_ints, *null_values, *invalid_ints], 2)
    ]
    lines += ['18,x,52d,"wrapped', "19,inside,quotes,", '"', "21,,north,"]
    (tmp_path / "a.csv").write_text("\n".join(["line,year,latitude,remarks", *lines]))
    with settings(spark, SMALL_PARTITION_CONF):
        columns = {"line": "bigint", "year": "int", "latitude": "double"}
        result = read_records(spark, str(tmp_path), columns)
    assert [row.year for row in sorted(result.rows.collect())] == [
        *valid_ints.values()
    ] + [None] * 12
    assert sorted(
        result.problems.select("line", "lost", "column", "text").collect()
    ) == [
        *(
            (line, "value", "year", value)
            for line, value in enumerate(invalid_ints, 12)
        ),
        (18, "value", "latitude", "52d"),
        (18, "value", "year", "x"),
        (21, "value", "latitude", "north"),
    ]


def test_unparseable_values_warn_or_raise_depending_on_tolerance(
    spark, tmp_path, caplog
):
    content = b"id,name\n1,a\nx,b\ny,c\n"
    message_pattern = "2 values of id cannot be read.*team.csv has a value that is no int in line 3: x"
    assert scan_csv_content(spark, tmp_path, content).count() == 3
    assert re.search(message_pattern, caplog.text)
    with pytest.raises(MalformedCsvError, match=message_pattern):
        scan_csv_content(spark, tmp_path, content, tolerate="nothing")


def test_tolerated_malformed_records_and_files_are_dropped_and_reported(
    spark, tmp_path
):
    files = {
        "bytes": b"id,name\n1,\xe8\n",
        "header": b"id,title\n2,a\n",
        "quotes": b'id,name\n3,a\nx,b\n4,5" box\n5,c\n6,7" box\n7\n',
        "ragged": b'id,name\n8,a\n9\n10,"b\n11,c\nd",e\ny,"f\n12,g\nh"\n',
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    result = read_records(spark, str(tmp_path), COLUMNS, CsvOptions(tolerate="file"))
    assert set(result.rows.collect()) == {(8, "a"), (None, "f\n12,g\nh")}
    problems = sorted(result.problems.collect())
    assert [(Path(p.file).name, p.line, p.lost, p.text) for p in problems] == [
        ("bytes", None, "file", None),
        ("header", None, "file", None),
        ("quotes", 4, "file", '4,5" box\n6,7" box'),
        ("ragged", 3, "record", "9"),
        ("ragged", 4, "record", '10,"b\n11,c\nd",e'),
        ("ragged", 7, "value", "y"),
    ]
    assert problems[1].problem == "lacks required columns: name"
    assert (
        csv_scan(spark, str(tmp_path / "header"), COLUMNS, tolerate="file").collect()
        == []
    )
    with pytest.raises(
        MalformedCsvError, match="^1 file .*quotes has bad quoting in line 4"
    ):
        csv_scan(spark, f"{tmp_path}/{{quotes,ragged}}", COLUMNS, tolerate="record")


def test_file_modified_between_passes_raises_error_with_filename(
    spark, tmp_path, monkeypatch
):
    content = b'id,name\n1,"a\n7,b\nc"\n'
    original_blocks = csv_input._blocks

    def blocks_with_concurrent_write(lines):
        (tmp_path / "field team.csv").write_bytes(content.replace(b"7,b", b"8,b"))
        return original_blocks(lines)

    monkeypatch.setattr(csv_input, "_blocks", blocks_with_concurrent_write)
    with pytest.raises(MalformedCsvError, match="team.csv or a file beside it changed"):
        scan_csv_content(spark, tmp_path, content)


def test_many_file_scan_does_not_collect_all_names_and_headers_to_driver(
    spark, tmp_path, monkeypatch
):
    # Synthetic edge cases: a multiline header, a record-like line in quotes, and a missing column.
    for i in range(20):
        (tmp_path / f"a{i}").write_text(f'id,name,"x\ny"\n{i},"a\n7,b,c\nd",e\n')
        (tmp_path / f"b{i}").write_text("id\n1\n")
    dataframe_cls = type(spark.range(0))
    collected_counts = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        collected_counts.append(len(rows := original_collect(df)))
        return rows

    with monkeypatch.context() as patch:
        patch.setattr(csv_input, "FILES_PER_SCAN", 3)
        patch.setattr(dataframe_cls, "collect", collect_spy)
        result = read_records(
            spark, str(tmp_path), COLUMNS, CsvOptions(tolerate="file")
        )
    assert max(collected_counts) <= 4
    assert sorted(result.rows.collect()) == [(i, "a\n7,b,c\nd") for i in range(20)]
    assert [p.problem for p in result.problems.collect()] == [
        "lacks required columns: name"
    ] * 20


def test_materialized_records_use_little_space_beyond_checksums(spark, tmp_path):
    lines = "".join(f"{row_id},box {row_id}\n" for row_id in range(50_000))
    files = scan_csv_content(spark, tmp_path, f"id,name\n{lines}".encode()).inputFiles()
    assert (
        sum(Path(file.removeprefix("file://")).stat().st_size for file in files)
        < 16 * 50_000
    )
