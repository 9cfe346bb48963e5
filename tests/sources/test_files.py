import json
import random

import pytest

from kerbside.operators.sites import clean_sites
from kerbside.plans.acquisition.answers import ingest_response_files, poi_json_ingest
from kerbside.sources import answer_files
from kerbside.sources.files import load_table, save_and_load, save_table
from kerbside.sources.register import read_register_csv
from tests.support import assert_same_rows, session_settings

# Synthetic edge-case values that CSV writers and readers often corrupt.
EDGE_CASE_STRINGS = [
    "01067",
    " pad ",
    "",
    'a "b", c',
    "back\\",
    '\\"',
    "a\r\nb",
    "a\rb",
    "\n",
    "#x",
    "null",
    "ü☕",
    None,
]


@pytest.mark.parametrize("name", ["table.csv", "table.parquet"])
def test_save_round_trips_values_and_overwrites_existing_data(spark, tmp_path, name):
    rows = [
        (text, 0.1 + index / 7, index % 2 == 0, text)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = spark.createDataFrame(
        rows, "first string, number double, flag boolean, last string"
    )
    save_table(df.union(df).repartition(3), f"{tmp_path}/{name}")
    assert set(save_and_load(df, f"{tmp_path}/{name}").collect()) == set(rows)
    assert save_and_load(df, f"{tmp_path}/{name}").count() == len(rows)
    assert_same_rows(load_table(spark, f"{tmp_path}/{name}", df.schema), rows)


@pytest.mark.parametrize("name", ["table.json", "csv", "table.csv.bak", "my.csv/table"])
def test_rejects_unsupported_file_extensions(spark, tmp_path, name):
    with pytest.raises(ValueError, match=r"\.csv or \.parquet"):
        save_table(spark.range(1), f"{tmp_path}/{name}")


def test_register_resolves_columns_by_name_or_camel_case_alias(spark, tmp_path):
    lines = [
        "﻿geoCoordinates,extra.note,operatorName,operatorId,state,postalCode,locality,id",
        '"[10.5, 53.5]","two\r\nlines","Amp ""Mobil""",A,,01067,Aburg,-x_1',
    ]
    (tmp_path / "sites.csv").write_bytes("\r\n".join(lines).encode())
    sites = clean_sites(read_register_csv(spark, f"{tmp_path}/sites.csv"))
    assert_same_rows(
        sites, [("-x_1", "Aburg", "01067", None, "A", 'Amp "Mobil"', 10.5, 53.5)]
    )


def test_rejects_register_with_missing_required_column(spark, tmp_path):
    (tmp_path / "sites.csv").write_text("id,locality\n1,Aburg\n")
    with pytest.raises(ValueError, match="geo_coordinates"):
        read_register_csv(spark, f"{tmp_path}/sites.csv")


@pytest.fixture(params=["whole", "in parts"])
def either_way(request, spark, monkeypatch):
    """Exercise both response read paths: whole files, and large files split into chunks across tasks."""
    is_chunked = request.param == "in parts"
    if is_chunked:
        monkeypatch.setattr(answer_files, "LARGEST_WHOLE_FILE_BYTES", 0)
        monkeypatch.setattr(answer_files, "OBJECTS_PER_PART", 3)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1000"} if is_chunked else {}
    ):
        yield is_chunked


def test_ingest_preserves_entry_positions_in_response_file(spark, tmp_path, either_way):
    # Synthetic names containing JSON syntax, and a string entry containing a JSON-encoded element.
    names = ['}, {"', "\\", '\\"{', "ü{{[", "]}"]
    entries = [
        {"type": "node", "id": n, "tags": {"name": names[n % 5]}} for n in range(60)
    ]
    entries[7:7] = [json.dumps(entries[0]), [entries[1]], 5]
    body = json.dumps(entries, indent=1, ensure_ascii=False)
    malformed = {
        "cut": body[:-1],
        "twice": body + body,
        "brace": body + "{",
        "comma": body.replace("},\n {", "}\n {"),
    }
    (tmp_path / "in").mkdir()
    for name, text in {"good": body, **malformed}.items():
        (tmp_path / "in" / f"{name}.json").write_text(text, encoding="utf-8")

    elements = poi_json_ingest(
        spark, "", f"{tmp_path}/out", answers_dir=f"{tmp_path}/in"
    )
    expected = [
        ("good", index, entry["tags"]["name"])
        for index, entry in enumerate(entries)
        if isinstance(entry, dict)
    ]
    assert_same_rows(elements.select("area_id", "file_pos", "name"), expected)
    quarantine_dir = f"{tmp_path}/out/quarantine"
    skipped, failed = (
        spark.read.parquet(f"{quarantine_dir}/{table}.parquet")
        for table in ("entries", "responses")
    )
    assert {row.file_pos: json.loads(row.raw) for row in skipped.collect()} == {
        n: entries[n] for n in (7, 8, 9)
    }
    assert {row.area_id for row in failed.collect()} == set(malformed)
    chunks = answer_files.read_response_files(spark, f"{tmp_path}/in").collect()
    assert (max(len(chunk.body) for chunk in chunks) < len(body) / 5) == either_way


def test_ingests_response_directory_and_quarantines_malformed_input(
    spark, tmp_path, either_way
):
    responses = {
        "boxes/cluster_0.json": '[{"type": "node"},\n {"type": "way", "id": 7, "center": {"lat": 1, "lon": 2}}]',
        "circles/site_-a_b +ü%41.json": '[{"type": "node", "id": 8}]',
        "circles/site_empty.json": "[]",
        "circles/site_cut.json": '[{"type": "node", "id": 9}, {"ty',
        "circles/notes.txt": "not an answer",
    }
    for name, body in responses.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(body)

    elements = poi_json_ingest(
        spark, "", f"{tmp_path}/out", answers_dir=f"{tmp_path}/in"
    )
    expected = [("cluster", "0", 1, 7, 1.0), ("site", "-a_b +ü%41", 0, 8, None)]
    assert_same_rows(
        elements.select("scope", "scope_id", "file_pos", "poi_id", "center_lat"),
        expected,
    )
    for table, expected_row in (
        ("responses", ("site_cut", "broken_body")),
        ("entries", ("cluster_0", "no_id")),
    ):
        quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/{table}.parquet")
        assert_same_rows(quarantine_df.select("area_id", "problem"), [expected_row])


def random_response_body(rng: random.Random) -> str:
    """Generate a JSON array of valid and invalid entries, deliberately corrupting the text half of the time."""
    invalid_entries = [
        "plain",
        " {",
        '{"type": "node", "id": 1}',
        "",
        5,
        -2.5,
        None,
        True,
        [],
        [{"id": 2}],
        {},
        {"type": "way"},
    ]
    names = ['}, {"', "\\", "ü{{[", "\ufeff", "Zap"]
    entries = [
        (
            {"type": "node", "id": n, "tags": {"name": rng.choice(names)}}
            if rng.random() < 0.7
            else rng.choice(invalid_entries)
        )
        for n in range(rng.randint(0, 14))
    ]
    body = json.dumps(entries, indent=rng.choice([None, 1]), ensure_ascii=False)
    body = body.replace("\n", "\r\n", rng.randint(0, 9))
    if rng.random() < 0.5:
        offset = rng.choice(
            [
                0,
                len(body),
                rng.randrange(len(body)),
                max(body.find("{", rng.randrange(len(body))), 0),
            ]
        )
        body = (
            body[:offset]
            + rng.choice(["", *'{}[]",7-\\'])
            + body[offset + rng.randint(0, 1) :]
        )
    return body or " "


def test_whole_and_chunked_reads_produce_same_elements_and_quarantine(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    node = '{"type": "node", "id": 1}'
    bodies = [random_response_body(rng) for _ in range(150)] + [
        f"[{node}]{{",
        f"[{node}, 7{node}]",
        f"[{node}]",
        node,
    ] * 2
    (tmp_path / "in").mkdir()
    for index, body in enumerate(bodies):
        bom = "\ufeff" if index % 8 < 4 else ""
        (tmp_path / "in" / f"site_{index}.json").write_bytes((bom + body).encode())

    def run_ingest(name: str) -> list[list[str]]:
        elements = ingest_response_files(spark, f"{tmp_path}/in", f"{tmp_path}/{name}")
        quarantine_dir = f"{tmp_path}/{name}/quarantine"
        quarantine_dfs = (
            spark.read.parquet(f"{quarantine_dir}/{table}.parquet")
            for table in ("entries", "responses")
        )
        return [sorted(map(repr, df.collect())) for df in (elements, *quarantine_dfs)]

    whole_file_results = run_ingest("whole")
    monkeypatch.setattr(answer_files, "LARGEST_WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(answer_files, "OBJECTS_PER_PART", 2)
    assert run_ingest("parts") == whole_file_results and all(
        len(rows) > 30 for rows in whole_file_results
    )

    def is_json_array(body: str) -> bool:
        try:
            return isinstance(json.loads(body), list)
        except ValueError:
            return False

    failed = spark.read.parquet(
        f"{tmp_path}/parts/quarantine/responses.parquet"
    ).select("area_id")
    assert_same_rows(
        failed,
        [
            (f"site_{index}",)
            for index, body in enumerate(bodies)
            if not is_json_array(body)
        ],
    )
