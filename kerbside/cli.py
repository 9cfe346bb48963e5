"""Command-line interface. Run with ``python -m kerbside`` or ``spark-submit kerbside/__main__.py``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbside.jobs import JOBS, parse_job_options
from kerbside.plans.acquisition.answers import ingest_response_files
from kerbside.plans.layers import steps
from kerbside.session import start_session
from kerbside.settings import (
    CATEGORY_NAMES,
    DEFAULT_CLUSTERING,
    GERMANY_BOUNDS,
    SEARCH_RADIUS_M,
    Bounds,
    ClusterOptions,
)
from kerbside.sources.files import save_table, infer_table_format
from kerbside.sources.flat_silver import FlatSilver
from kerbside.sources.register import read_register_csv
from kerbside.sources.schemas import ELEMENT_SCHEMA


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, validating its options before starting Spark."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if args.command == "enrich":
            args.clustering = ClusterOptions(
                args.eps_km, args.min_cluster_size, args.min_samples
            )
        elif args.command == "mart":
            for path in (
                args.sites,
                args.pairs,
                *(getattr(args, category) for category in CATEGORY_NAMES),
            ):
                infer_table_format(path)
        elif args.command == "run":
            output_options = (
                [f"output_dir={args.output_dir}"] if args.output_dir else []
            )
            args.options = parse_job_options(args.job, [*args.set, *output_options])
            if args.save_as:
                infer_table_format(args.save_as)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    args.action(args)


def _run_enrich(args: argparse.Namespace) -> None:
    spark = _get_or_create_session()
    bounds = Bounds(*args.bounds) if args.bounds else GERMANY_BOUNDS
    if args.answers:
        elements_df = ingest_response_files(
            spark, args.answers, f"{args.staging}/ingest"
        )
        silver = steps.build_silver(
            read_register_csv(spark, args.sites),
            elements_df,
            args.staging,
            args.radius_m,
            bounds,
        )
    else:
        extract_df = spark.read.schema(ELEMENT_SCHEMA).parquet(args.map)
        silver = steps.run_etl(
            spark,
            args.sites,
            extract_df,
            args.staging,
            args.clustering,
            args.radius_m,
            bounds,
            args.box_capacity,
        )
    steps.preview_mart(steps.write_mart(silver, args.mart)).show(truncate=False)


def _run_mart(args: argparse.Namespace) -> None:
    silver = FlatSilver(
        args.sites,
        {category: getattr(args, category) for category in CATEGORY_NAMES},
        args.pairs,
    )
    steps.preview_mart(
        steps.write_mart_from_flat_silver(_get_or_create_session(), silver, args.mart)
    ).show(truncate=False)


def _run(args: argparse.Namespace) -> None:
    result_df = JOBS[args.job](_get_or_create_session(), args.data, **args.options)
    if args.save_as:
        save_table(result_df, args.save_as)
    else:
        result_df.show(truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(JOBS.items()):
        print(f"{name:33}{job.__doc__.splitlines()[0]}")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or start_session()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside", description="Find out what lies around charging sites."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    enrich = subparsers.add_parser(
        "enrich", help="go from a site CSV and a map extract to the enriched mart"
    )
    enrich.set_defaults(action=_run_enrich)
    enrich.add_argument(
        "--sites",
        required=True,
        help="the site register: a CSV file or a folder of them",
    )
    source_group = enrich.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--map", help="the map extract to search, as Parquet")
    source_group.add_argument(
        "--answers", help="a folder of <area_id>.json files that were fetched already"
    )
    enrich.add_argument(
        "--staging", required=True, help="folder for the bronze and silver layers"
    )
    enrich.add_argument("--mart", required=True, help=f"folder for {steps.MART_NAME}")
    for flag, default, help_text in (
        (
            "--eps-km",
            DEFAULT_CLUSTERING.eps_km,
            "clusters closer than this stay together",
        ),
        (
            "--min-cluster-size",
            DEFAULT_CLUSTERING.min_cluster_size,
            "the fewest sites in a cluster",
        ),
        (
            "--min-samples",
            DEFAULT_CLUSTERING.min_samples,
            "how many sites define the density at a site",
        ),
        ("--radius-m", SEARCH_RADIUS_M, "how far a POI may be from a site"),
    ):
        enrich.add_argument(
            flag,
            type=type(default),
            default=default,
            help=f"{help_text} (default: {default})",
        )
    enrich.add_argument(
        "--bounds",
        type=float,
        nargs=4,
        metavar=("SOUTH", "NORTH", "WEST", "EAST"),
        help="sites outside these degrees are dropped (default: Germany)",
    )
    enrich.add_argument(
        "--box-capacity",
        type=int,
        help="cut search boxes until none holds more elements",
    )

    mart = subparsers.add_parser(
        "mart", help="build only the mart, from five silver tables in .csv or .parquet"
    )
    mart.set_defaults(action=_run_mart)
    mart.add_argument("--sites", required=True, help="the clean sites")
    for category in CATEGORY_NAMES:
        mart.add_argument(
            f"--{category.replace('_', '-')}",
            required=True,
            help="poi_id and tags.<key> columns",
        )
    mart.add_argument(
        "--pairs", required=True, help="site_id, poi_id, distance_m and category"
    )
    mart.add_argument("--mart", required=True, help=f"folder for {steps.MART_NAME}")

    run = subparsers.add_parser("run", help="run one job on a folder of input tables")
    run.set_defaults(action=_run)
    run.add_argument(
        "job",
        choices=sorted(JOBS),
        metavar="JOB",
        help="a name that the jobs command lists",
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--save-as",
        help="a .csv or .parquet path for the result, which is otherwise shown",
    )
    run.add_argument(
        "--output-dir",
        help="folder for the job's own tables; merges and streams continue from it",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(action=_list_jobs)
    return parser
