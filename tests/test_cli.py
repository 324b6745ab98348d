"""Tests for the command-line interface."""

import pytest

from nestcensus.catalog import JOBS
from nestcensus.cli import main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert {"build_archive", *JOBS} <= set(capsys.readouterr().out.split())


def test_publisher_options_are_required(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["archive_descriptor", "--data-dir", "tables"])
    assert (
        "required: --protocol, --institution, --institution-id"
        in capsys.readouterr().err
    )


def test_missing_parquet_column_logs_warning(spark, tmp_path, caplog):
    spark.sql("SELECT 'AAA' AS PopID").write.parquet(str(tmp_path / "broods.parquet"))
    main(["distinct_sites", "--data-dir", str(tmp_path)])
    assert "broods.species is missing" in caplog.text
    assert "broods.popid" not in caplog.text


def test_build_archive_exits_with_error_on_missing_csv_column(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text("PopID\nAAA\n")
    inputs = (
        "broods",
        "nest-locations",
        "pop-codes",
        "species-codes",
        "taxon-candidates",
    )
    options = [f"--{name}={tmp_path / 'in.csv'}" for name in inputs]
    options += [
        "--protocol=p",
        "--institution=i",
        "--institution-id=r",
        f"--output-dir={tmp_path}",
    ]
    with pytest.raises(SystemExit, match="1"):
        main(["build_archive", *options])
    assert "lacks required columns: breedingseason, species" in capsys.readouterr().err


def test_check_csv_reports_all_problems_without_failing(spark, tmp_path):
    csv_path = tmp_path / "boxes.csv"
    result_path = str(tmp_path / "result")
    csv_path.write_bytes(
        "LocationID,PopID,Latitude,Longitude\nA1,É,52°,5\nA2\n".encode("cp1252")
    )
    options = ["--table=nest_locations", "--encoding=cp1252", f"--result={result_path}"]
    main(["check_csv", f"--path={csv_path}", *options])
    problems = spark.read.parquet(result_path).select("line", "lost", "text").collect()
    assert sorted(problems) == [(2, "value", "52°"), (3, "record", "A2")]
