"""Builders for small test input tables. All sites, species, people and malformed files are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from nestcensus.schemas import INPUT_TABLES, to_ddl

NAN, INF = float("nan"), float("inf")
BASE_TIMESTAMP = datetime(2023, 1, 1, tzinfo=timezone.utc)


@cache
def _schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_TABLES[name])))


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; omitted columns are null."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, _schema(name)))


def append_table_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, _schema(name)), path)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables and return the folder path; omitted tables are written empty."""
    for name in INPUT_TABLES:
        append_table_file(folder, name, rows.get(name, []))
    return str(folder)


def read_rows(folder: str, name: str, *columns: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(
        f"{folder}/{name}.parquet", columns=list(columns) or None
    ).to_pylist()


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_brood(broodid: int, **overrides: object) -> dict:
    """Build a default first-clutch brood record with optional field overrides."""
    return {
        "broodid": broodid,
        "popid": "AAA",
        "breedingseason": 2020,
        "species": "ALBALB",
        "locationid": "A1",
        "clutchtype_calculated": "first",
        "laydate_observed": "2020-04-10",
        "received_at": BASE_TIMESTAMP,
        **overrides,
    }


def update(update_id: int, day_offset: int, record: dict, op: str = "upsert") -> dict:
    """Build a change record timestamped `day_offset` days after BASE_TIMESTAMP."""
    return {
        "update_id": update_id,
        "op": op,
        "changed_at": BASE_TIMESTAMP + timedelta(day_offset),
        **record,
    }


def make_person(surname: str | None = "Fenwick", **overrides: object) -> dict:
    return {"individualname": {"givenname": "Ada", "surname": surname}, **overrides}


def make_dataset(packageid: str, **overrides: object) -> dict:
    """Build minimal valid dataset metadata with optional field overrides."""
    return {
        "packageid": packageid,
        "title": "Yearly nest counts",
        "creator": [make_person()],
        "contact": make_person(),
        "geographicdescription": "Woods",
        "protocol": "Weekly checks",
        "institution": "TEST-FS",
        **overrides,
    }


def make_taxon_candidate(name: str, usagekey: int, **overrides: object) -> dict:
    """Build an accepted, exact-match taxon candidate with optional field overrides."""
    return {
        "query_name": name,
        "usagekey": usagekey,
        "scientificname": f"{name} Author, {usagekey}",
        "canonicalname": name,
        "status": "ACCEPTED",
        "matchtype": "EXACT",
        "kingdom": "Animalia",
        "taxon_class": "Aves",
        "taxon_order": "Exempliformes",
        "family": "Exemplidae",
        "genus": name.split()[0],
        "species": name,
        "specieskey": usagekey,
        **overrides,
    }


_SITES = [
    "AAA",
    "AAA",
    "AAA",
    "BBB",
    "BBB",
    "CCC",
    "POLE",
    "NA",
    "aaa",
    "",
    "Ünlisted",
    None,
]
_SPECIES_CODES = ["ALBALB"] * 6 + [
    "ALIAS",
    "HOMONY",
    "OLDNAM",
    "NONAME",
    " albalb",
    "ALBAL",
    "NA",
    None,
]
_CLUTCH_TYPES = ["first"] * 12 + ["second", "replacement", "First", None]
_LOCATION_IDS = [f"L{number}" for number in range(24)] + ["", "NA", None]
_SITE_CENTRES = {
    "AAA": (52.000004, 5.000006),
    "BBB": (-17.5, 179.9995),
    "POLE": (89.9995, 10.0),
}


def _random_dirty_brood(rng: random.Random, broodid: int) -> dict:
    season = rng.choice([*range(2011, 2024), 2003, None])

    def generate_date() -> str | None:
        valid_date = f"{season or 2015}-0{rng.choice('45')}-{rng.randint(10, 30)}"
        edge_cases = [
            None,
            None,
            "",
            "2015",
            "2015-04-31",
            "2015-4-01 ",
            "1999-12-31",
            f"{valid_date}\n",
        ]
        return valid_date if rng.random() < 0.7 else rng.choice(edge_cases)

    offset_hours = rng.choice([-9000, -12, 0, 12, 25, 36, 8760, 8759])
    return {
        "broodid": broodid,
        "popid": rng.choice(_SITES),
        "breedingseason": season,
        "species": rng.choice(_SPECIES_CODES),
        "locationid": rng.choice(_LOCATION_IDS + ["unknown"]),
        "femaleid": rng.choice([None, "", *(f"F{number}" for number in range(20))]),
        "clutchtype_observed": rng.choice(["first", "second", None]),
        "clutchtype_calculated": rng.choice(_CLUTCH_TYPES),
        "laydate_observed": generate_date(),
        "laydate_min": rng.choice([None, generate_date()]),
        "laydate_max": rng.choice([None, generate_date()]),
        "clutchsize_observed": rng.choice([None, -1, 0, 7, 2**31 - 1]),
        "numberfledged_observed": rng.choice([None, -3, 0, 5]),
        "remarks": rng.choice([None, "", 'said "odd",\nthen left']),
        "received_at": BASE_TIMESTAMP
        + timedelta(hours=offset_hours, microseconds=rng.choice([0, 0, 1])),
    }


def _random_dirty_location(rng: random.Random) -> dict:
    site = rng.choice(_SITES)
    centre = _SITE_CENTRES.get(site, (10.0, -10.0))
    lat = min(centre[0] + rng.randint(-4, 4) * 0.00061, 90.0)
    lon = (centre[1] + rng.randint(-4, 4) * 0.00083 + 180) % 360 - 180
    edge_cases = [
        (None, lon),
        (lat, NAN),
        (INF, lon),
        (0.0, 0.0),
        (lon, lat),
        (-lat, lon),
        (lat, 190.0),
    ]
    lat, lon = (lat, lon) if rng.random() < 0.8 else rng.choice(edge_cases)
    return {
        "locationid": rng.choice(_LOCATION_IDS + ["unused"]),
        "popid": site,
        "latitude": lat,
        "longitude": lon,
        "locationtype": rng.choice(["box", "box", "box", "net", None]),
        "startseason": rng.choice([None, 2000, 2012, 2015, 2019]),
        "endseason": rng.choice([None, 2011, 2014, 2018, 2**31 - 1]),
    }


def _random_dirty_response(rng: random.Random, response_id: int, name: str) -> dict:
    matches = [
        {
            "usagekey": rng.choice([10, 11, 9, "10", 1.5, 2**63, None]),
            "status": rng.choice(["ACCEPTED", "ACCEPTED", "SYNONYM", 1]),
            "matchtype": "EXACT",
            rng.choice(["class", "order", "Class", "canonicalname"]): rng.choice(
                ['é "a"', ["x"]]
            ),
        }
        for _ in range(rng.randrange(4))
    ]
    valid_json = json.dumps(matches)
    return {
        "response_id": response_id,
        "query_name": name,
        "fetched_at": BASE_TIMESTAMP + timedelta(rng.randrange(3)),
        "body": rng.choice(
            [valid_json] * 5
            + [valid_json[:-1], valid_json + "]", "[1]", '{"error": 1}', None]
        ),
    }
