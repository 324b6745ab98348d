"""Test dataset of 13 synthetic broods with a manually computed expected archive."""

from tests.networks import BASE_TIMESTAMP, make_taxon_candidate, records

_BROODS = records(
    "popid breedingseason species locationid clutchtype_calculated"
    " laydate_observed laydate_min laydate_max",
    ("AAA", 2020, "ALBALB", "A1", "first", "2020-04-10", "2020-04-08", None),
    ("AAA", 2020, "ALBALB", "A1", "first", "2020-04-20", None, "2020-04-23"),
    ("AAA", 2020, "ALBALB", None, "first", "2020-04-15", None, None),
    ("AAA", 2020, "ALBALB", "A2", "second", "2020-06-01", None, None),
    ("AAA", 2020, "CAECAE", "A1", None, "2020-04-01", None, None),
    ("AAA", 2021, "HOMONY", "A1", "first", "2021-04-08", None, None),
    ("AAA", 2021, "UNKNWN", "A1", "first", "2021-05-01", None, None),
    ("AAA", 2021, None, "A1", "first", "2021-05-02", None, None),
    ("FIX", 2021, "CAECAE", "F1", "first", "2021-04-12", None, None),
    ("ZER", 2021, "MISSPT", "Z1", "first", "2021-12-30", None, "2022-01-02"),
    ("NOC", 2021, "ALBALB", "N1", "first", "2021-04-18", None, None),
    ("NOL", 2021, "ALBALB", "X9", "first", "2021-04-19", None, None),
    ("SEC", 2021, "ALBALB", "S1", "replacement", "2021-05-20", None, None),
)

TABLES = {
    "broods": [
        {"broodid": brood_id, "received_at": BASE_TIMESTAMP, **row}
        for brood_id, row in enumerate(_BROODS)
    ],
    "nest_locations": records(
        "locationid popid latitude longitude",
        ("A1", "AAA", 52.001, 5.001),
        ("A1", "AAA", None, None),
        ("A2", "AAA", 51.998, 4.994),
        ("A3", "AAA", 53.0, 6.0),
        ("F1", "FIX", 0.0, 0.0),
        ("Z1", "ZER", 50.0, 4.0),
        ("N1", "NOC", 48.0, 2.0),
        ("S1", "SEC", 53.0, 6.0),
        ("A1", "SEC", 53.01, 6.0),
        (None, "SEC", 53.0, 6.001),
    ),
    "pop_codes": records(
        "popid popname country countrycode latitude longitude",
        ("AAA", ' Alpha, "north"\n🐣 ', "Namibia", "NA", 52.000004, 5.000006),
        ("FIX", "Corrected by hand", "Nordland", "XN", 51.5, 4.7),
        ("ZER", "Zero extent", "Nordland", "XN", 50.0, 4.0),
        ("NOL", "No locations", "Nordland", "XN", 50.5, 0.00007),
        ("SEC", "No first clutch", "Nordland", "XN", 53.0, 6.0),
        ("UNU", "Unused", "Nordland", "XN", 40.0, -3.0),
    ),
    "extent_overrides": records(
        "popid minlat maxlat minlon maxlon",
        ("FIX", 51.499, 51.508, 4.699, 4.701),
        ("GONE", 1.0, 2.0, 1.0, 2.0),
    ),
    "species_codes": records(
        "species binomialname commonname",
        ("ALBALB", "Alba alba", "White bird"),
        ("CAECAE", "Caerula caerula", "Blue bird"),
        ("HOMONY", "Exempla duplex", "Twice-named bird"),
        ("MISSPT", "Erata erata", "Misspelt bird"),
        ("UNUSED", "Rara avis", "Rare bird"),
    ),
    "taxon_candidates": [
        make_taxon_candidate("Alba alba", 9),
        make_taxon_candidate("Alba alba", 1, status="SYNONYM"),
        make_taxon_candidate("Caerula caerula", 7),
        make_taxon_candidate("Exempla duplex", 3, kingdom="Plantae"),
        make_taxon_candidate("Exempla duplex", 2),
        make_taxon_candidate(
            "Erata erata", 5, canonicalname="Errata errata", matchtype="FUZZY"
        ),
        make_taxon_candidate("Rara avis", 6),
    ],
}
