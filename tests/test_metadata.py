"""Tests for metadata documents, using an independent XML parser. Names and IDs are fictional."""

import json
from datetime import date
from xml.etree import ElementTree

import pytest
from nestcensus.plans import archive, metadata, packaging
from nestcensus.statements import load_statement
from tests.comparing import assert_tables_equal, run_sql
from tests.networks import (
    make_brood,
    make_dataset,
    make_person,
    read_rows,
    make_input_df,
    write_tables,
)
from tests.worked_example import TABLES

# Edge-case text that deliberately includes a control character not allowed in XML.
SPECIAL_CHARS_TITLE = ' Tits & <others>\r\n    <in> "巣箱" 🐣\x01 '
FULL_DATASET = make_dataset(
    "full",
    title=SPECIAL_CHARS_TITLE,
    creator=[
        make_person(userid="9999-0001", address={"city": "Alderby"}),
        {"organizationname": "Alder Field Station"},
    ],
    metadataprovider=make_person(
        "Marsh", electronicmailaddress="marsh@station.example"
    ),
    language="en",
    abstract="word " * 20_000,
    keywordset=[{"keyword": ["nest", None, "box"], "keywordthesaurus": "n/a"}, None],
    licensed={"licensename": "Open", "url": "https://terms.example/?a=1&b=2"},
    maintenance={"description": "Yearly", "maintenanceupdatefrequency": "annually"},
    methods=["Look.", "Count."],
    project={
        "title": "Study",
        "personnel": [make_person(userid="9999-0002", role="adviser")],
    },
)
DATASETS = [
    FULL_DATASET,
    make_dataset("bare", methods=[None], keywordset=[]),
    make_dataset("no-role", project={"title": "Study", "personnel": [make_person()]}),
    make_dataset("no-surname", contact=make_person(None, positionname="Warden")),
    make_dataset(
        "odd-frequency",
        maintenance={"description": "", "maintenanceupdatefrequency": "soon"},
    ),
    make_dataset("untitled", title=None),
]


def write_network_tables(folder, datasets):
    dataset_sites = [
        {"packageid": d["packageid"], "popid": p}
        for d in datasets
        for p in ("AAA", "NOL")
    ]
    return write_tables(
        folder, **TABLES, datasets=datasets, dataset_sites=dataset_sites
    )


def extract_strings(value):
    """Recursively collect all non-empty strings from nested dicts and lists."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return [text for item in value for text in extract_strings(item)]
    return [value] if value else []


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_network_tables(tmp_path_factory.mktemp("described"), DATASETS)


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {
        row.packageid: row for row in metadata.dataset_metadata(spark, folder).collect()
    }


def test_omits_elements_for_nulls_and_empty_lists(documents):
    assert documents["bare"].children == "title,creator,coverage,contact"


def test_sample_documents_contain_descriptions_and_coverage(spark, sample):
    folder = sample("0.01")
    rows_by_package = {
        row.packageid: row for row in metadata.dataset_metadata(spark, folder).collect()
    }
    validation_results, bounding_boxes, date_ranges, taxa = (
        run_sql(load_statement(name), folder).to_pylist()
        for name in (
            "metadata_validation",
            "geographic_coverage",
            "temporal_coverage",
            "taxonomic_coverage",
        )
    )
    assert set(rows_by_package) == {
        result["packageid"] for result in validation_results if result["valid"]
    }
    for coverage in bounding_boxes + date_ranges:
        if row := rows_by_package.get(coverage["packageid"]):
            assert all(
                row[name] == value for name, value in coverage.items() if name in row
            )
    for dataset in read_rows(folder, "datasets"):
        if row := rows_by_package.get(dataset.pop("packageid")):
            root = ElementTree.fromstring(row.eml)
            metadata_values = [
                v for k, v in dataset.items() if not k.startswith(("prot", "inst"))
            ]
            assert set(extract_strings(metadata_values)) <= {
                node.text for node in root.iter()
            }
            assert row.title == dataset["title"]
            assert (row.title_lang, row.id_system) == ("en", "uuid")
            assert row.children == ",".join(child.tag for child in root[0])
            assert row.user_ids == len(root.findall(".//userId"))
            taxon_ids = [
                taxon["taxonId"]
                for taxon in taxa
                if taxon["packageid"] == row.packageid
            ]
            assert (row.taxa, row.taxon_ids) == (
                len(taxon_ids),
                len(taxon_ids) - taxon_ids.count(None),
            )


def test_rerun_removes_document_when_dataset_becomes_invalid(spark, folder, tmp_path):
    output_dir = tmp_path / "out"
    metadata.dataset_metadata(spark, folder, str(output_dir))
    updated_datasets = [
        make_dataset("full", title="New"),
        make_dataset("bare", contact=None),
    ]
    updated_dir = write_network_tables(tmp_path / "later", updated_datasets)
    rerun_df = metadata.dataset_metadata(spark, updated_dir, str(output_dir))
    assert rerun_df.select("packageid", "title").collect() == [("full", "New")]
    files = [
        file for file in (output_dir / "documents").rglob("[!._]*") if file.is_file()
    ]
    assert [ElementTree.parse(file).findtext("dataset/title") for file in files] == [
        "New"
    ]
    invalid_df = spark.read.parquet(str(output_dir / "invalid_datasets.parquet"))
    assert invalid_df.collect() == [("bare", "contact")]


def test_documents_failing_schema_validation_are_withheld(spark, folder, tmp_path):
    validation_results = metadata.metadata_schema_validation(
        spark, folder, str(tmp_path)
    ).collect()
    assert {
        row.packageid: (row.status, row.incomplete) for row in validation_results
    } == {
        "full": ("released", ""),
        "bare": ("released", ""),
        "no-role": ("withheld", "project"),
        "no-surname": ("withheld", "contact"),
        "odd-frequency": ("withheld", ""),
    }
    files = [file for file in (tmp_path / "released").rglob("[!._]*") if file.is_file()]
    released_ids = [
        ElementTree.parse(file).getroot().get("packageId") for file in files
    ]
    assert sorted(released_ids) == ["bare", "full"]


@pytest.fixture
def described(spark, folder, tmp_path):
    """Build an archive with a metadata document and return its directory."""
    archive_dir = tmp_path / "archive"
    archive.archive_descriptor(spark, folder, str(archive_dir))
    metadata.describe_archive(
        spark, str(archive_dir), make_input_df(spark, "datasets", [FULL_DATASET])
    )
    assert has_metadata(archive_dir)
    return archive_dir


def has_metadata(archive_dir):
    metadata_filename = (
        ElementTree.parse(archive_dir / "meta.xml").getroot().get("metadata")
    )
    eml_files = [
        file for file in archive_dir.rglob("eml.xml") if file.parent.name != "_outputs"
    ]
    assert eml_files == ([archive_dir / metadata_filename] if metadata_filename else [])
    assert (archive_dir / "FINISHED").exists() == bool(metadata_filename)
    return bool(metadata_filename)


def test_archive_is_packaged_only_when_it_has_metadata(
    spark, folder, described, tmp_path
):
    result_df = packaging.package_archives(spark, str(described), str(tmp_path / "zip"))
    expected = run_sql(load_statement("exported_archive"), folder).select(
        result_df.columns[2:]
    )
    assert_tables_equal(
        result_df.filter("packageid = 'full'").select(result_df.columns[2:]), expected
    )
    assert [file.name for file in tmp_path.glob("zip/packages/*")] == ["archive.zip"]
    archive.archive_descriptor(spark, folder, str(described))
    assert packaging.package_archives(
        spark, str(described), str(tmp_path / "zip")
    ).isEmpty()
    assert not list(tmp_path.glob("zip/packages/*"))


def test_invalid_metadata_removes_previous_document(spark, described):
    csv_mtimes = {file: file.stat().st_mtime_ns for file in described.rglob("*.csv")}
    untitled_df, minimal_df = (
        make_input_df(spark, "datasets", [DATASETS[index]]) for index in (-1, 1)
    )
    assert metadata.describe_archive(
        spark, str(described), untitled_df, strict=False
    ).isEmpty()
    assert not has_metadata(described)
    for _ in range(2):
        metadata.describe_archive(spark, str(described), minimal_df)
    assert has_metadata(described)
    assert ElementTree.parse(described / "eml.xml").getroot().get("packageId") == "bare"
    assert {
        file: file.stat().st_mtime_ns for file in described.rglob("*.csv")
    } == csv_mtimes


def test_rebuild_fails_on_unmanaged_document_without_deleting_it(
    spark, folder, tmp_path
):
    archive.archive_descriptor(spark, folder, str(tmp_path))
    (tmp_path / "eml.xml").write_text("<written-by-hand/>")
    with pytest.raises(FileExistsError, match="eml.xml"):
        archive.archive_descriptor(spark, folder, str(tmp_path))
    assert sorted(file.name for file in tmp_path.glob("*.xml")) == [
        "eml.xml",
        "meta.xml",
    ]


def test_temporal_coverage_includes_open_ended_events(spark, tmp_path, caplog):
    open_ended_broods = [
        make_brood(
            98, breedingseason=1990, laydate_observed=None, laydate_min="1990-04-01"
        ),
        make_brood(99, popid=None, laydate_observed=None, laydate_max="2030-05-01"),
    ]
    folder = write_tables(
        tmp_path / "in", **{**TABLES, "broods": TABLES["broods"] + open_ended_broods}
    )
    archive_dir = str(tmp_path / "archive")
    archive.archive_descriptor(spark, folder, archive_dir)
    untitled_df, minimal_df = (
        make_input_df(spark, "datasets", [DATASETS[index]]) for index in (-1, 1)
    )
    assert (
        metadata.describe_archive(
            spark, archive_dir, untitled_df, strict=False
        ).collect()
        == []
    )
    assert "lacks: title" in caplog.text
    row = metadata.describe_archive(spark, archive_dir, minimal_df).first()
    assert (row.beginDate, row.endDate) == (date(1990, 4, 1), date(2030, 5, 1))


def test_custom_schema_supports_imports_and_is_reported_in_result(spark, tmp_path):
    schema_template = '<schema xmlns="http://www.w3.org/2001/XMLSchema" {}</schema>'
    parts_xsd = 'targetNamespace="urn:parts"><element name="count" type="int"/>'
    main_xsd = (
        'xmlns:p="urn:parts"><import namespace="urn:parts" schemaLocation="parts.xsd"/>'
        '<element name="doc"><complexType><sequence><element ref="p:count"/></sequence>'
        "</complexType></element>"
    )
    (tmp_path / "parts.xsd").write_text(schema_template.format(parts_xsd))
    (path := tmp_path / "main.xsd").write_text(schema_template.format(main_xsd))
    xml_docs = [
        f'<doc><count xmlns="urn:parts">{value}</count></doc>' for value in (7, "seven")
    ]
    validated_df = metadata.with_schema_validation(
        spark.createDataFrame(zip(xml_docs), ["eml"]), str(path)
    )
    assert validated_df.collect() == [
        (xml_docs[0], True, str(path)),
        (xml_docs[1], False, str(path)),
    ]
