"""Command-line interface: ``python -m placegrid --help``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession

from placegrid.operators.containment import INDEXED_METHODS
from placegrid.operators.countries import index_countries
from placegrid.plans.catalog import discover_jobs
from placegrid.plans.store import build_store, read_borders, reconcile_stores
from placegrid.runtime import CHECKPOINT_DIR_KEY, create_session
from placegrid.sources import live_tables
from placegrid.sources.node_xml import convert_node_xml
from placegrid.sources.payloads import fetch_payload, stream_selection
from placegrid.sources.poi_store import read_selection
from placegrid.sources.tables import SCHEMAS, read_nodes
from placegrid.sources.versioned import VersionedTables, updating
from placegrid.vocabulary import CATEGORIES, COUNTRIES, SELECTION


def _create_session(options: argparse.Namespace) -> SparkSession:
    return create_session(
        options.master, {CHECKPOINT_DIR_KEY: options.scratch} if options.scratch else {}
    )


def _import_xml(options: argparse.Namespace) -> None:
    convert_node_xml(_create_session(options), options.xml, options.nodes)


def _build_store(options: argparse.Namespace) -> None:
    build_store(
        _create_session(options),
        options.nodes,
        options.shapes,
        options.country_info,
        options.store,
        countries=options.countries,
        categories=options.categories,
        method=options.method,
        holes=options.holes,
    )


def _refresh_store(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    countries = index_countries(
        read_borders(spark, options.shapes, options.country_info, options.countries)
    )
    with updating(spark, options.store) as tables:
        live_tables.load_store(tables, read_nodes(spark, options.nodes), countries)
    with updating(spark, options.store) as tables:
        changes = spark.read.schema(SCHEMAS["node_changes"]).parquet(options.changes)
        live_tables.apply_releases(tables, changes, countries)


def _reconcile(options: argparse.Namespace) -> None:
    report = reconcile_stores(
        _create_session(options), options.old, options.new, options.unmatched
    )
    print(*report.columns, sep="\t")
    for row in report.orderBy(*SELECTION).toLocalIterator():
        print(*row, sep="\t")


def _query_selection(options: argparse.Namespace) -> Iterator[str]:
    spark = _create_session(options)
    lookup_key = (options.country, options.category)
    if options.payloads:
        return fetch_payload(spark, options.payloads, *lookup_key)
    if (tables := VersionedTables(spark, options.store)).version:
        return stream_selection(live_tables.current_selection(tables, *lookup_key))
    return stream_selection(read_selection(spark, options.store, *lookup_key))


def _select(options: argparse.Namespace) -> None:
    sys.stdout.writelines(_query_selection(options))
    print()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    if options.output and "output" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{options.job} stores nothing of its own; use --result to keep its rows."
        )
    job_kwargs = {"output": options.output} if options.output else {}
    result = job(_create_session(options), options.tables, **job_kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()


def _add_store_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--nodes", required=True, help="the node snapshot, as Parquet")
    parser.add_argument("--shapes", required=True, help="the tab-separated shape file")
    parser.add_argument(
        "--country-info", required=True, help="the tab-separated country file"
    )
    parser.add_argument("--store", required=True, help="where the store is written")
    parser.add_argument(
        "--countries",
        nargs="+",
        default=COUNTRIES,
        metavar="NAME",
        help="lower-case names",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="placegrid", description="Point-of-interest analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    parser.add_argument(
        "--scratch",
        help=f"a folder that all executors share, unless {CHECKPOINT_DIR_KEY} is set",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    convert = subparsers.add_parser(
        "import-xml", help="convert raw map XML into node Parquet"
    )
    convert.add_argument(
        "--xml",
        required=True,
        help="an XML file or a folder of them, compressed or not",
    )
    convert.add_argument("--nodes", required=True, help="a new location for the nodes")
    convert.set_defaults(command=_import_xml)

    build = subparsers.add_parser(
        "build-store", help="build the POI store, replacing any earlier one"
    )
    _add_store_arguments(build)
    build.add_argument("--categories", nargs="+", default=CATEGORIES, metavar="VALUE")
    build.add_argument(
        "--method",
        choices=INDEXED_METHODS,
        default="winding",
        help="the containment method",
    )
    build.add_argument(
        "--holes", choices=("subtract", "fill", "join"), default="subtract"
    )
    build.set_defaults(command=_build_store)

    refresh = subparsers.add_parser(
        "refresh-store", help="start a refreshable store, or apply new releases to it"
    )
    _add_store_arguments(refresh)
    refresh.add_argument(
        "--changes", required=True, help="the published edits, as Parquet"
    )
    refresh.set_defaults(command=_refresh_store)

    reconcile = subparsers.add_parser(
        "reconcile", help="print what each selection loses and gains between two stores"
    )
    reconcile.add_argument("--old", required=True, help="the store in use")
    reconcile.add_argument(
        "--new", required=True, help="the store that is to replace it"
    )
    reconcile.add_argument(
        "--unmatched", required=True, help="a new location for the lost and gained rows"
    )
    reconcile.set_defaults(command=_reconcile)

    select = subparsers.add_parser(
        "select", help="print one selection as JSON: [[latitude, longitude], ...]"
    )
    source_group = select.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help="a plain or refreshable POI store")
    source_group.add_argument(
        "--payloads", help="ready-made answers, as export_selection_pages stores them"
    )
    select.add_argument("country")
    select.add_argument("category")
    select.set_defaults(command=_select)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run a job on a folder of tables")
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--tables",
        required=True,
        help="the folder with nodes.parquet and the other tables",
    )
    run.add_argument(
        "--output", help="where the job keeps its store, tiles, tables or models"
    )
    run.add_argument(
        "--result",
        help="a new location for the job's rows; without it the first ones are shown",
    )
    run.set_defaults(command=_run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid input, exit with an error message instead of a traceback."""
    parser = _parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except ValueError as error:
        parser.exit(2, f"placegrid: {error}\n")
