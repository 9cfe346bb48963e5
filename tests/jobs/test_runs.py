"""Tests for the CLI and the output that job runs write to disk."""

import csv
import json
from datetime import date

import pytest

from kerbside.cli import main
from kerbside.jobs import JOBS, parse_job_options
from kerbside.plans.inputs import Inputs
from kerbside.plans.layers import steps
from kerbside.settings import ClusterOptions
from kerbside.sources.files import load_table
from kerbside.sources.layers import Bronze, Silver
from tests import odd_tables
from tests.odd_tables import FUEL, at, change, node, site, write_table
from tests.support import assert_same_rows, collect_reference_rows, get_physical_plan


def test_enrich_builds_mart_from_fetched_responses_with_custom_bounds(spark, tmp_path):
    header = "id,locality,postalCode,state,operatorId,operatorName,geoCoordinates"
    (tmp_path / "sites.csv").write_text(
        f'{header}\nnorth,,,,,,"[25, 60]"\ngerman,,,,,,"[10, 50]"\n'
    )
    (tmp_path / "site_north.json").write_text(
        json.dumps([odd_tables.way(1, {"lat": 60, "lon": 25}, [], FUEL)])
    )
    dir_args = [f"--{flag}={tmp_path}" for flag in ("answers", "staging", "mart")]
    main(
        [
            "enrich",
            f"--sites={tmp_path}/sites.csv",
            *dir_args,
            "--bounds",
            "59",
            "71",
            "19",
            "32",
        ]
    )
    mart = spark.read.csv(f"{tmp_path}/{steps.MART_NAME}", header=True)
    assert_same_rows(mart.select("site_id", "closest_category"), [("north", "fuel")])


def test_cli_fails_fast_on_invalid_options(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "enrich",
                "--sites=a",
                "--map=b",
                "--staging=c",
                "--mart=d",
                "--min-samples=0",
            ]
        )
    assert "min_samples must be" in capsys.readouterr().err


def test_staging_reports_rejected_and_duplicate_counts(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    silver = Silver(spark, str(tmp_path))
    assert steps.store_sites(inputs.table("charging_sites"), silver) == len(
        collect_reference_rows(odd_dir, "site_outliers")
    )

    invalid_axes = [
        row.axis for row in collect_reference_rows(odd_dir, "invalid_poi_coordinates")
    ]
    assert steps.store_pois(inputs.table("fetched_pois"), silver) == {
        **{
            f"surplus_{row.category}_copies": row.surplus_copies
            for row in collect_reference_rows(odd_dir, "poi_duplicate_counts")
        },
        **{f"invalid_{axis}": invalid_axes.count(axis) for axis in ("lat", "lon")},
    }


def test_each_category_table_is_readable_even_when_empty(spark, odd_dir, tmp_path):
    silver = Silver(spark, str(tmp_path))
    steps.store_pois(
        Inputs(spark, odd_dir).table("fetched_pois").filter("type = 'way' AND id = 3"),
        silver,
    )
    stored = spark.read.parquet(silver.tables["fast_food"]).first()
    assert (stored.nodes, stored.tags) == (
        odd_tables.POIS[3]["nodes"],
        odd_tables.POIS[3]["tags"],
    )
    assert spark.read.parquet(silver.tables["fuel"]).count() == 0


def test_type_checks_route_every_row_to_exactly_one_table(spark, odd_dir, tmp_path):
    failed_ids = {
        row.site_id
        for row in JOBS["site_type_checks"](spark, odd_dir, str(tmp_path)).collect()
    }
    typed_df = spark.read.parquet(f"{tmp_path}/typed_sites.parquet")
    assert sorted([*failed_ids, *(row.id for row in typed_df.collect())]) == sorted(
        row["id"] for row in odd_tables.SITES
    )
    assert {
        ("charge_points", "int"),
        ("max_power_kw", "double"),
        ("opened_on", "date"),
    } < set(typed_df.dtypes)


def test_resume_acquisition_records_every_area_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    JOBS["resume_acquisition"](spark, odd_dir, str(tmp_path))
    rerun_df = JOBS["resume_acquisition"](spark, odd_dir, str(tmp_path))
    assert_same_rows(rerun_df, collect_reference_rows(odd_dir, "resume_acquisition"))
    origins = dict(
        Bronze(spark, f"{tmp_path}/bronze")
        .areas()
        .select("area_id", "origin")
        .collect()
    )
    assert len(origins) == len(odd_tables.FETCH_AREAS)
    assert {area for area, origin in origins.items() if origin == "response"} == {
        "cluster_1",
        "site_-first_",
    }


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    assert "ReadSchema: struct<geo_coordinates:string>" in get_physical_plan(
        inputs.sites().select("lat", "lon")
    )
    candidates_plan = get_physical_plan(inputs.candidates())
    assert "In(type, [node,way])" in candidates_plan and "nodes" not in candidates_plan


def test_cli_merge_resumes_from_previous_run(spark, tmp_path):
    write_table(tmp_path, "charging_sites", [site("old", at(0))])
    for index, site_id in enumerate(("monday", "tuesday")):
        write_table(
            tmp_path,
            "site_changes",
            [change(index, index, "upsert", site(site_id, at(5)))],
        )
        paths = {
            "data": tmp_path,
            "output-dir": tmp_path / "kept",
            "save-as": tmp_path / "live.parquet",
        }
        main(
            [
                "run",
                "site_register_merge",
                *(f"--{flag}={path}" for flag, path in paths.items()),
            ]
        )
    active_sites = spark.read.parquet(f"{tmp_path}/live.parquet").collect()
    assert {row.site_id for row in active_sites} == {"old", "monday", "tuesday"}


def test_job_options_are_parsed_by_type():
    assert parse_job_options("cluster_sites", ["eps_km=0.5", "min_samples=2"]) == {
        "options": ClusterOptions(0.5, 5, 2)
    }
    assert parse_job_options("cluster_parameter_sweep", ["settings=[[1, 2, 3]]"]) == {
        "settings": [ClusterOptions(1, 2, 3)]
    }
    assert parse_job_options("opening_hours_calendar", ["last_date=2025-12-31"]) == {
        "last_date": date(2025, 12, 31)
    }
    assert parse_job_options("radius_sensitivity", ["radii_m=[10, 20]"]) == {
        "radii_m": [10, 20]
    }
    for invalid_option in ("output_dir=out", "min_samples=0"):
        with pytest.raises(ValueError, match=invalid_option.partition("=")[0]):
            parse_job_options("cluster_sites", [invalid_option])


def test_cli_builds_mart_from_five_flat_tables(spark, tmp_path):
    tables = {
        "sites": "lat,lon,site_id,locality,postal_code,state,operator_id,operator_name\n"
        '50,10,a," Two\nlines, ""quoted""",01067,,,\n51,11,lone,,,,,\n',
        "fuel": "tags.Brand,poi_id,tags.toilets,tags.brand\nwrong,1,yes,Node\nwrong,1,,Way\n",
        "fast-food": "poi_id\n2\n",
        "supermarket": "",
        "pairs": "site_id,poi_id,distance_m,category\n"
        "a,1,5000,fuel\na,2,7,fast_food\na,9,3,supermarket\ngone,1,1,fuel\n",
    }
    for name, text in tables.items():
        (tmp_path / f"{name}.csv").write_text(text)
    main(
        [
            "mart",
            f"--mart={tmp_path}",
            *(f"--{name}={tmp_path}/{name}.csv" for name in tables),
        ]
    )

    mart = load_table(spark, f"{tmp_path}/{steps.MART_NAME}")
    site_values = (' Two\nlines, "quoted"', "01067", "3", "supermarket")
    features = [("true", "Node"), ("false", "Way"), ("false", None), (None, None)]
    assert_same_rows(
        mart.select(
            "locality",
            "postal_code",
            "total_num_pois",
            "closest_category",
            "has_toilet",
            "brand",
        ),
        [
            *((*site_values, *poi_features) for poi_features in features),
            (None, None, "0", None, None, None),
        ],
    )
