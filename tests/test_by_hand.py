"""Job tests with hand-computed expected rows, covering boundary values, ties and null keys."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import count
from math import hypot, log

import pytest

from nestcensus.catalog import JOBS
from tests.networks import (
    NAN,
    BASE_TIMESTAMP,
    make_brood,
    records,
    update,
    write_tables,
)

# Along the equator or a meridian, a thousandth of a degree is this many metres.
METRES_PER_MILLIDEGREE = 111.319491
A, B = "ALBALB", "BETBET"
_brood_ids = count(100)


def make_broods(num_broods=1, **overrides):
    return [make_brood(next(_brood_ids), **overrides) for _ in range(num_broods)]


def make_broods_by_season(counts, first=2011, **overrides):
    """Build the given number of first clutches per consecutive season, starting at `first`."""
    seasons = enumerate(counts, first)
    return [
        row
        for year, n in seasons
        for row in make_broods(n, breedingseason=year, **overrides)
    ]


def make_broods_by_lay_date(*lay_dates, **overrides):
    """Build one first clutch per lay date string, using its year prefix as the season."""
    return [
        make_broods(breedingseason=int(d[:4]), laydate_observed=d, **overrides)[0]
        for d in lay_dates
    ]


def boxes(*rows):
    return records("locationid popid latitude longitude", *rows)


def make_dataset_sites(*rows):
    return records("packageid popid", *rows)


def make_taxon(name, usage_key, genus="Alba", status="ACCEPTED"):
    ranks = {"taxon_order": "O", "family": "F", "genus": genus}
    match = {"usagekey": usage_key, "status": status, "matchtype": "EXACT"}
    return {"query_name": name, "canonicalname": name, **match, **ranks}


def make_taxon_response(response_id, name, day_offset, *usage_keys, cut=None):
    body = json.dumps([make_taxon(name, key) for key in usage_keys])[:cut]
    fetched_at = BASE_TIMESTAMP + timedelta(day_offset)
    return {
        "response_id": response_id,
        "query_name": name,
        "fetched_at": fetched_at,
        "body": body,
    }


def april_date(day):
    return date(2020, 4, day)


SECOND_CLUTCH = {"clutchtype_calculated": "second"}
SITES = records(
    "popid popname countrycode latitude longitude",
    ("AAA", "Alder", "NA", 0.0, 10.0),
    ("BBB", "Birch", "nl", 0.001, 10.0),
)
SPECIES_CODES = records(
    "species binomialname",
    (A, "Alba"),
    (B, "Beta"),
    ("C", "Cera"),
    ("D", "Dura"),
    ("E", None),
)
TAXA = [
    make_taxon("Alba", 1),
    make_taxon("Beta", 2),
    make_taxon("Beta", 3, "Beta"),
    make_taxon("Cera", 4, status="X"),
]
LOCATION_COLUMNS = (
    "locationid popid locationtype startseason endseason latitude longitude"
)

CASES = {
    "abundance_rollup": (
        {
            "broods": make_broods(2)
            + make_broods(popid=None)
            + make_broods(**SECOND_CLUTCH)
        },
        [
            ("total", None, None, None, 3, 1, 2),
            ("species", None, A, None, 3, 1, 2),
            ("breedingseason", None, None, 2020, 3, 1, 2),
            ("species,breedingseason", None, A, 2020, 3, 1, 2),
            ("countrycode", "NA", None, None, 2, 1, 1),
            ("countrycode", None, None, None, 1, 0, 1),
            ("countrycode,species", "NA", A, None, 2, 1, 1),
            ("countrycode,species", None, A, None, 1, 0, 1),
            ("countrycode,breedingseason", "NA", None, 2020, 2, 1, 1),
            ("countrycode,breedingseason", None, None, 2020, 1, 0, 1),
            ("countrycode,species,breedingseason", "NA", A, 2020, 2, 1, 1),
            ("countrycode,species,breedingseason", None, A, 2020, 1, 0, 1),
        ],
    ),
    "laying_windows": (
        {
            "broods": make_broods_by_lay_date(
                "2010-01-03", "2019-01-05", "2015-02-01", "2020-03-01", "2020-02-30"
            )
            + make_broods_by_lay_date("2010-01-01", species=None)
            + make_broods(breedingseason=2011)
        },
        [(A, 2010, 3, 3, 5, 32), (A, 2020, 1, 61, 61, 61)],
    ),
    "box_occupancy": (
        {
            "broods": make_broods(2)
            + make_broods(locationid="A3")
            + make_broods(locationid=None)
            + make_broods(popid="BBB", **SECOND_CLUTCH),
            "nest_locations": records(
                LOCATION_COLUMNS,
                ("A1", "AAA", "box", 2020, 2020, None, None),
                ("A1", "AAA", "box", None, None, None, None),
                ("A2", "AAA", "box", None, 2020, None, None),
                ("A3", "AAA", "box", 2021, None, None, None),
                ("A4", "AAA", "net", None, None, None, None),
            ),
        },
        [("AAA", 2020, 4, 2, 1, 1, 0.5), ("BBB", 2020, 0, 0, 0, 0, None)],
    ),
    "brood_georeference": (
        {
            "broods": [
                make_brood(1),
                make_brood(1),
                make_brood(2, breedingseason=None),
                make_brood(3, popid=None),
            ],
            "nest_locations": records(
                LOCATION_COLUMNS,
                ("A1", "AAA", "box", None, None, 1.0, 1.0),
                ("A1", "AAA", "box", 2019, 2020, 3.0, 1.0),
                ("A1", "AAA", "box", 2019, None, 2.0, 9.0),
                ("A1", "AAA", "box", 2020, None, 0.0, 0.0),
            ),
        },
        [
            (1, "AAA", 2020, "A1", 2.0, 9.0, "box"),
            (2, "AAA", None, "A1", 0.0, 10.0, "site"),
            (3, None, 2020, "A1", None, None, "none"),
        ],
    ),
    "clutch_type_audit": (
        {
            "broods": [
                make_brood(1, femaleid="F"),
                make_brood(2, femaleid="F", clutchtype_calculated=None),
                *[
                    make_brood(
                        3, femaleid="F", popid="BBB", laydate_observed="2020-04-11"
                    )
                ]
                * 2,
                make_brood(
                    4, femaleid="F", laydate_observed="2020-05-11", **SECOND_CLUTCH
                ),
                make_brood(5, femaleid="F", laydate_observed="2020-4-1"),
                make_brood(6, **SECOND_CLUTCH),
            ]
        },
        [
            (2, "F", 2020, april_date(10), "earliest_not_first", april_date(10)),
            (3, "F", 2020, april_date(11), "later_marked_first", april_date(10)),
        ],
    ),
    "community_diversity": (
        {
            "broods": make_broods_by_season([2, 0, 0, 1])
            + make_broods_by_season([2, 3], species=B)
            + make_broods_by_season([9], species=None)
        },
        [
            ("AAA", 2011, 4, 2, log(2), A, None, None),
            ("AAA", 2012, 3, 1, 0.0, B, 0, 1),
            ("AAA", 2014, 1, 1, 0.0, A, None, None),
        ],
    ),
    "count_anomalies": (
        {
            "broods": make_broods_by_season([5, 5, 5, 10])
            + make_broods_by_season([9, 11, 9, 11, 0, 5], species=B)
            + make_broods_by_season([4, 4, 4, 8], species="C")
            + make_broods_by_season([1, 1, 1, 0, 0, 0, 9], species="D")
        },
        [("AAA", 2014, A, 10, 3, 5.0, "up"), ("AAA", 2016, B, 5, 4, 10.0, "down")],
    ),
    "dataset_overlap": (
        {
            "broods": make_broods(2)
            + make_broods(species=None)
            + make_broods(popid="BBB"),
            "datasets": [{"packageid": name} for name in "aZc"],
            "dataset_sites": make_dataset_sites(
                *((name, "AAA") for name in "aaZx"), ("a", "BBB"), ("c", "C")
            ),
        },
        [("Z", "a", 1, 2, 3, 1.0, 2 / 3)],
    ),
    "event_term_issues": (
        {
            "broods": make_broods(laydate_max="2020-10-10")
            + make_broods(popid="BBB")
            + make_broods(popid=None, laydate_max="2020-10-11")
            + make_broods(breedingseason=2021),
            "nest_locations": boxes(
                ("A1", "AAA", 4.491, 10.0), ("A1", "BBB", 4.493, 10.0)
            ),
        },
        [
            (
                "BBB-2020-ALBALB",
                "2020-04-10/2020-04-10",
                500_100,
                "vast_radius,country_code",
            ),
            ("NA-2020-ALBALB", "2020-04-10/2020-10-11", None, "long_period"),
            ("AAA-2021-ALBALB", "2020-04-10/2020-04-10", 500_000, "other_year"),
        ],
    ),
    "grid_atlas": (
        {
            "broods": make_broods_by_season([1, 1, 2], 2019)
            + make_broods(locationid="A9")
            + make_broods(popid=None),
            "nest_locations": boxes(("A1", "AAA", -0.01, 0.25)),
        },
        [
            (-1, 1, A, 2010, 1, 0, 1, 1),
            (-1, 1, A, 2020, 3, 0, 1, 2),
            (0, 40, A, 2020, 1, 1, 1, 1),
        ],
    ),
    "lay_date_distribution": (
        {
            "broods": make_broods_by_lay_date(
                "2020-01-01", "2020-01-11", "2020-01-30", "2020-1-2"
            )
            + make_broods_by_lay_date("2020-01-07", popid=None)
        },
        [
            ("NA", A, 2020, 3, 14.0, 3.0, 11.0, 26.2),
            (None, A, 2020, 1, 7.0, 7.0, 7.0, 7.0),
        ],
    ),
    "location_id_collisions": (
        {
            "broods": make_broods()
            + make_broods(**SECOND_CLUTCH)
            + make_broods(popid="BBB"),
            "nest_locations": records(
                "locationid popid",
                *[
                    ("A1", "AAA"),
                    ("A1", "AAA"),
                    ("A1", None),
                    ("A2", "AAA"),
                    ("A2", "AAA"),
                ],
                *[(None, "AAA"), (None, "BBB")],
            ),
        },
        [("A1", "AAA", 2, 2, 2, 1, False), ("A1", None, 2, 1, 0, 3, True)],
    ),
    "measurement_extension": (
        {
            "broods": make_broods(
                species=None, clutchsize_observed=6, numberfledged_observed=0
            )
            + make_broods(
                species=None, clutchsize_observed=-1, numberfledged_observed=5
            )
            + make_broods(clutchsize_observed=0)
        },
        [
            ("AAA-2020-NA", "clutch size", 6.0, "eggs", 1),
            ("AAA-2020-NA", "fledglings", 2.5, "young", 2),
            ("AAA-2020-NA", "nest success", 0.5, "proportion", 2),
            ("AAA-2020-ALBALB", "clutch size", 0.0, "eggs", 1),
        ],
    ),
    "monitoring_runs": (
        {
            "broods": make_broods_by_season([2, 1, 0, 1])
            + make_broods(**SECOND_CLUTCH)
            + make_broods(breedingseason=None)
        },
        [
            ("AAA", 2011, 2012, 2, None, 3),
            ("AAA", 2014, 2014, 1, 1, 1),
            ("AAA", 2020, 2020, 1, 5, 0),
        ],
    ),
    "orphan_references": (
        {
            "broods": make_broods(2, popid="aaa", species=" E")
            + make_broods(species=None, locationid=None),
            "nest_locations": records("locationid popid", (None, "X"), ("A2", None)),
            "extent_overrides": [{"popid": "X"}, {"popid": "Y"}],
            "dataset_sites": make_dataset_sites(("p", "AAA"), ("p", "BBB")),
        },
        [
            ("brood_site", "aaa", 2),
            ("brood_species", " E", 2),
            ("brood_location", "A1", 2),
            ("brood_dataset", "aaa", 2),
            ("location_site", "X", 1),
            ("override_site", "Y", 1),
            ("link_site", "BBB", 1),
            ("link_dataset", "p", 2),
        ],
    ),
    "override_impact": (
        {
            "broods": make_broods(),
            "nest_locations": boxes(
                *(("A1", "AAA", latitude, 10.0) for latitude in (0.002, 0.01, NAN)),
                ("A1", "BBB", 0.002, 10.0),
            ),
            "extent_overrides": records(
                "popid minlat maxlat minlon maxlon",
                *((site, 0.0, 0.002, 10.0, 10.0) for site in ("AAA", "BBB", "CCC")),
            ),
        },
        [
            ("AAA", 2, 1, 300, 1200, "needed"),
            ("BBB", 1, 0, 200, 200, "redundant"),
            ("CCC", 0, 0, None, None, "unused"),
        ],
    ),
    "pair_count_inflation": (
        {
            "broods": [
                make_brood(brood_id, species=None, femaleid=female_id)
                for brood_id, female_id in (
                    (1, "G"),
                    (1, "F"),
                    (2, "F"),
                    (3, None),
                    (4, None),
                )
            ]
            + make_broods(2)
        },
        [("AAA", 2020, None, 5, 4, 3)],
    ),
    "phenology_trends": (
        {
            "broods": make_broods_by_lay_date(
                "2011-01-19", "2011-01-21", "2012-01-18", "2013-01-16", "2014-01-14"
            )
            + make_broods_by_lay_date("2015-01-12")
            + make_broods_by_lay_date(
                *(f"{year}-01-10" for year in range(2011, 2015)), species=B
            )
        },
        [("AAA", A, 5, 6, 16.0, -20.0)],
    ),
    "points_outside_radius": (
        {
            "broods": make_broods() + make_broods(locationid=None),
            "nest_locations": boxes(
                *[(None, "AAA", 0.003, 10.004)] * 2,
                ("A1", "AAA", 0.0, 10.004),
                ("A9", "AAA", 1.0, 11.0),
            ),
        },
        [("AAA", None, 0.003, 10.004, hypot(3, 4) * METRES_PER_MILLIDEGREE, 500)],
    ),
    "population_synchrony": (
        {
            "broods": make_broods_by_season([1, 2] * 4 + [9])
            + make_broods_by_season([3, 1] * 4, popid="BBB")
            + make_broods_by_season([1] * 8, popid="CCC")
            + make_broods_by_season([1, 2] * 3 + [1], popid="DDD"),
            "dataset_sites": make_dataset_sites(
                *(("p", site) for site in ("AAA", "BBB", "DDD")),
                ("q", "AAA"),
                ("q", "CCC"),
            ),
        },
        [
            ("AAA", "BBB", A, 8, -1.0, METRES_PER_MILLIDEGREE),
            ("AAA", "CCC", A, 8, None, None),
        ],
    ),
    "population_trends": (
        {
            "broods": make_broods_by_season([1, 2, 4, 0, 16, 32])
            + make_broods_by_season([1, 2, 4, 0, 16, 32], popid="BBB") * 2
            + make_broods_by_season([1] * 4, species=B)
            + make_broods_by_season([1] * 5, species=None)
        },
        [
            ("AAA", A, 5, 2011, 2016, 11.0, 2.0, 32.0),
            ("BBB", A, 5, 2011, 2016, 22.0, 2.0, 64.0),
        ],
    ),
    "release_diff": (
        {
            "broods": [
                make_brood(1),
                make_brood(1),
                make_brood(2, species=None),
                make_brood(3, species="C"),
            ],
            "brood_updates": [
                update(1, 1, make_brood(1)),
                update(2, 1, make_brood(2), "delete"),
                update(3, 1, make_brood(2, species=B, laydate_observed=None)),
                update(4, 1, make_brood(3, species="C", remarks="no effect")),
            ],
        },
        [
            ("AAA", 2020, A, "changed", 2, 1, 1, 1, *[april_date(10)] * 4),
            (
                "AAA",
                2020,
                None,
                "removed",
                1,
                None,
                1,
                None,
                april_date(10),
                None,
                april_date(10),
                None,
            ),
            ("AAA", 2020, B, "added", None, 1, None, 1, None, None, None, None),
        ],
    ),
    "seasonal_uncertainty": (
        {
            "broods": make_broods_by_season([1, 1])
            + make_broods_by_season([0, 1], locationid="A2", **SECOND_CLUTCH)
            + make_broods(locationid=None),
            "nest_locations": boxes(
                ("A1", "AAA", 0.0, 10.0),
                ("A2", "AAA", 0.001, 9.998),
                ("A2", "BBB", 5.0, 5.0),
                (None, "AAA", 5.0, 5.0),
            ),
        },
        [("AAA", 2011, 1, None), ("AAA", 2012, 2, 300), ("AAA", 2020, 0, None)],
    ),
    "site_completeness": (
        {
            "broods": make_broods_by_season([1, 1], 2022)
            + make_broods(
                breedingseason=2022,
                clutchtype_calculated="First",
                laydate_observed="2022",
            )
            + make_broods(breedingseason=None, popid=None, species="X"),
            "nest_locations": boxes(
                *[("A1", "AAA", 1.0, 1.0)] * 2, ("A1", None, 1.0, 1.0)
            ),
        },
        [
            ("AAA", 2022, 2, 1, 2, 1, 2, 2),
            ("AAA", 2023, 1, 1, 1, 1, 1, 0),
            (None, None, 1, 1, 0, 1, 0, 0),
        ],
    ),
    "site_point_bounds": (
        {
            "broods": make_broods(**SECOND_CLUTCH),
            "nest_locations": boxes(
                ("A1", "AAA", 95.0, NAN),
                ("A1", "AAA", 0.0, 0.0),
                ("A2", "AAA", -5.0, -5.0),
                ("A1", None, None, 3.0),
            ),
        },
        [("AAA", 0.0, 0.0, 0.0, 95.0, 2, 1), (None, 3.0, 3.0, None, None, 1, 1)],
    ),
    "species_match_report": (
        {"broods": [make_broods(species=code)[0] for code in (A, A, B, *"CDEX", None)]},
        [
            (A, 2, "Alba", None, 1, 1, "matched"),
            (B, 1, "Beta", None, 2, 2, "ambiguous"),
            ("C", 1, "Cera", None, 1, 0, "not_accepted"),
            ("D", 1, "Dura", None, 0, 0, "no_candidates"),
            ("E", 1, None, None, 0, 0, "no_name"),
            ("X", 1, None, None, 0, 0, "unlisted"),
            (None, 1, None, None, 0, 0, "no_code"),
        ],
    ),
    "taxon_rollup": (
        {
            "broods": make_broods(2)
            + make_broods(species=B)
            + make_broods(species=None),
            "taxon_candidates": TAXA * 2,
        },
        [
            (2020, "order", "O", None, None, 2, 1, 0.5),
            (2020, "family", "O", "F", None, 2, 1, 0.5),
            (2020, "genus", "O", "F", "Alba", 2, 1, 0.5),
            *(
                (2020, rank, None, None, None, 2, 1, 0.5)
                for rank in ("order", "family", "genus")
            ),
        ],
    ),
    "taxonomy_drift": (
        {
            "broods": [make_broods(species=code)[0] for code in (A, B, *"CDE")],
            "taxon_responses": [
                make_taxon_response(1, "Alba", 1, 7),
                make_taxon_response(2, "Alba", 1, 1),
                make_taxon_response(3, "Beta", 1),
                make_taxon_response(4, "Cera", 1, 10, 9, 9),
                make_taxon_response(5, "Cera", 2, 4, cut=-1),
            ],
        },
        [
            (A, "Alba", 1, 2, "1", "1", "same"),
            (B, "Beta", 1, 3, "2,3", "", "lost"),
            ("C", "Cera", 1, 4, "", "9,10", "changed"),
            ("D", "Dura", 1, None, "", None, "unchecked"),
        ],
    ),
    "top_sites_per_species": (
        {
            "broods": make_broods(2)
            + [make_broods(popid=f"S{n}")[0] for n in range(10)]
            + make_broods(3, popid=None)
        },
        [
            (A, 2020, 1, "AAA", "Alder", 2, 2 / 12),
            *((A, 2020, n + 2, f"S{n}", None, 1, 1 / 12) for n in range(9)),
        ],
    ),
    "zero_filled_counts": (
        {
            "broods": make_broods_by_season([2])
            + make_broods_by_season([0, 0, 1], species=None)
            + make_broods(species=B, **SECOND_CLUTCH)
            + make_broods(breedingseason=None, species="C")
        },
        [
            ("AAA", 2011, A, 2, "present"),
            ("AAA", 2013, A, 0, "absent"),
            ("AAA", 2020, A, 0, "absent"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected job. Jobs run concurrently, as one leaves most cores idle."""
    shared_tables = {
        "pop_codes": SITES,
        "species_codes": SPECIES_CODES,
        "taxon_candidates": TAXA,
    }
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    jobs = [item.callspec.params["job"] for item in selected_tests]

    def run_job(job, data_dir):
        return JOBS[job](
            spark, write_tables(data_dir, **shared_tables | CASES[job][0])
        ).collect()

    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, job, tmp_path_factory.mktemp(job)) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(job, results):
    actual = sorted(map(tuple, results[job].result()), key=str)
    assert actual == [pytest.approx(row) for row in sorted(CASES[job][1], key=str)]
