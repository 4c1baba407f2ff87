"""Build a data warehouse, reports and chart datasets from animal intake and outcome feeds."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from pawledger.feeds import FEEDS, INTAKES, OUTCOMES, Feed
from pawledger.jobs import comparing, landing, loading, reporting, stages, updating
from pawledger.jobs.cleaning import FILE_ORDER, clean_feeds, clean_files
from pawledger.operators.ordering import with_line_numbers
from pawledger.operators.relational import create_local_df, union_by_name
from pawledger.queries import (
    analyses,
    cleaning,
    ingestion,
    models,
    quality,
    reports,
    streams,
    warehouse,
)
from pawledger.reports_sql import load_statements
from pawledger.session import start_session
from pawledger.sources.csv_files import read_files, read_uniform_files
from pawledger.sources.portal import Paging, http_get
from pawledger.sources.tables import read_feed, read_table
from pawledger.storage.store import Store

MAX_DISPLAY_ROWS = 100


def _discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "data_dir" in function.__annotations__
        and name[0] != "_"
    }


QUERIES = _discover_queries(
    ingestion, cleaning, warehouse, reports, quality, analyses, models, streams
)
STREAMS = _discover_queries(streams)

# CLI options are derived from each command's function signature; parameters without a default are required.
OPTIONS = {
    "store": {"help": "the folder that holds the datasets"},
    "data": {"help": "the folder with the input tables"},
    "intakes": {"help": "where the intake feed is"},
    "outcomes": {"help": "where the outcome feed is"},
    "uniform": {
        "help": "a feed's files share one header, and may be of any size",
        "action": "store_true",
    },
    "record_cap": {
        "help": "end each feed at the page that reaches this many records",
        "type": int,
    },
    "run_id": {"help": "names the run; give the same again to go on after a stop"},
    "exports": {"help": "a folder of report files, if not the store's own"},
    "files": {"help": "files with one SQL query each, named after it", "nargs": "+"},
    "query": {
        "help": "one of the names that 'list' shows",
        "choices": QUERIES,
        "metavar": "NAME",
    },
    "stream": {"choices": STREAMS},
    "interval": {"help": "keep looking for new files this often, such as '5 minutes'"},
}


def fetch(
    store: Store, intakes: str, outcomes: str, record_cap: int | None = None
) -> None:
    """Download a portal's intake and outcome feeds from their URLs."""
    endpoint_rows = [(0, INTAKES.name, intakes), (0, OUTCOMES.name, outcomes)]
    endpoints_df = create_local_df(
        store.spark, endpoint_rows, "portal_id bigint, feed string, url string"
    )
    landing.download_feeds(store, endpoints_df, Paging(record_cap=record_cap), http_get)


def land(store: Store, data: str | None = None, record_cap: int | None = None) -> None:
    """Land pages as raw CSV, from a data directory or, by default, from the output of 'fetch' or 'resume'."""
    landing.land_feeds(store, _read_pages(store, data), record_cap)


def resume(store: Store, data: str) -> DataFrame:
    """Ingest additional pages for incomplete feeds and show where each feed must resume."""
    return landing.resume_landing(store, _read_pages(store, data)).filter(
        "state != 'complete'"
    )


def clean(store: Store) -> None:
    """Clean the landed feeds and match intakes to outcomes to build stays."""
    stages.clean_landed(store)


def clean_csv(store: Store, intakes: str, outcomes: str, uniform: bool = False) -> None:
    """Clean raw CSV files, build stays and write the results as CSV."""
    paths = {INTAKES: intakes, OUTCOMES: outcomes}
    if uniform:
        clean_feeds(
            store,
            {feed: read_uniform_files(store.spark, paths[feed]) for feed in FEEDS},
            FILE_ORDER,
            csv=True,
        )
    else:
        clean_files(
            store,
            union_by_name(
                read_files(store.spark, paths[feed], feed.name) for feed in FEEDS
            ),
        )


def load(store: Store) -> None:
    """Load the fact and summary tables from the clean tables."""
    loading.load_cleaned(store)


def export(store: Store) -> DataFrame:
    """Export the standard reports as CSV files and print the output directory."""
    export_result = reporting.export_reports(store)
    print(store.folder(reporting.EXPORTS))
    return export_result.summary(store.spark)


def dashboard(store: Store, exports: str | None = None) -> DataFrame:
    """Build the chart datasets from exported reports."""
    return reporting.build_dashboard(store, exports)


def run(
    store: Store, run_id: str, data: str | None = None, record_cap: int | None = None
) -> None:
    """Land, clean, load, export and build the chart datasets. The record cap from 'fetch', if any, carries over."""
    stages.run_stages(store, _read_pages(store, data), run_id, record_cap)
    print(store.folder(reporting.EXPORTS))


def refresh(store: Store, data: str) -> DataFrame:
    """Clean and load the raw feed tables from a data directory."""
    raw_dfs = {feed: read_feed(store.spark, data, feed) for feed in FEEDS}
    # The rebuilt warehouse has no changes applied, so reset tracking to make the next update reapply them all.
    for feed in FEEDS:
        if store.exists(updating.tracked_table_name(feed)):
            updating.init_tracked_feed(store, feed, raw_dfs[feed], afresh=True)
    return loading.refresh_warehouse(store, raw_dfs)


def update(store: Store, data: str) -> None:
    """Merge feed changes from a data directory into a warehouse previously refreshed from that directory."""
    updating.apply_incremental_update(store, _changes(store, data))


def republish(store: Store, data: str, run_id: str) -> DataFrame:
    """Update a previously exported warehouse, re-export it and show the report lines that changed."""
    stages.run_update(store, _changes(store, data), run_id)
    return store.read(stages.REPORT_CHANGES).filter("action != 'unchanged'")


def compare(store: Store) -> DataFrame:
    """Compare shelters across all landed portals."""
    return comparing.compare_portals(store).orderBy("animal_type", "position")


def dimensions(store: Store) -> None:
    """Update the dimension tables from the fact table."""
    loading.load_dimensions(store)


def audit(store: Store) -> DataFrame:
    """Count warehouse rows that violate a uniqueness, not-null or foreign key constraint."""
    return loading.audit_constraints(store)


def findings(store: Store) -> DataFrame:
    """Show the key findings."""
    return reporting.key_findings(store)


def sql(store: Store, files: Sequence[str] | None = None) -> DataFrame:
    """Run SQL files (default: the standard reports) and save each result as line-numbered CSV in 'result_<name>'."""

    def write_result(name: str, df: DataFrame) -> DataFrame:
        return store.replace(
            f"result_{name}", with_line_numbers(df).orderBy("line_no"), csv=True
        )

    statements = (
        {Path(file).stem: Path(file).read_text(encoding="utf-8") for file in files}
        if files
        else load_statements()
    )
    return reporting.run_queries(store, statements, write_result).summary(store.spark)


def follow(store: Store, data: str, stream: str, interval: str | None = None) -> None:
    """Run a streaming query over a data directory, resuming from its last checkpoint."""
    STREAMS[stream](store.spark, data, store, interval)


def superseded(store: Store) -> None:
    """List the directories that are no longer referenced by any dataset."""
    for dataset in store.datasets():
        for folder in store.superseded(dataset):
            print(folder)


def ask(spark: SparkSession, data: str, query: str) -> DataFrame:
    """Run a named query against a data directory."""
    return QUERIES[query](spark, data)


def list_queries() -> None:
    """List the available queries."""
    for name, function in QUERIES.items():
        print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")


COMMANDS = {
    "fetch": fetch,
    "land": land,
    "resume": resume,
    "clean": clean,
    "clean-csv": clean_csv,
    "load": load,
    "export": export,
    "dashboard": dashboard,
    "run": run,
    "refresh": refresh,
    "update": update,
    "republish": republish,
    "compare": compare,
    "dimensions": dimensions,
    "audit": audit,
    "findings": findings,
    "sql": sql,
    "follow": follow,
    "superseded": superseded,
    "ask": ask,
    "list": list_queries,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    master = options.pop("master")
    output = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    if "store" in options:
        options["store"] = Store(start_session(master), options["store"])
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = start_session(master)
    result = command(**options)
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pawledger", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        if function.__annotations__["return"] is DataFrame:
            subparser.add_argument(
                "--output",
                help="a new folder for the whole result as Parquet, instead of a preview",
            )
        for option, parameter in inspect.signature(function).parameters.items():
            if option in OPTIONS:
                flag = f"--{option.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    required=parameter.default is parameter.empty,
                    **OPTIONS[option],
                )
    return parser


def _read_pages(store: Store, data: str | None) -> DataFrame:
    if data:
        return read_table(store.spark, data, "feed_pages")
    use_landed_pages = store.exists(landing.LANDED_PAGES) and not store.exists(
        landing.DOWNLOADED_PAGES
    )
    return store.read(
        landing.LANDED_PAGES if use_landed_pages else landing.DOWNLOADED_PAGES
    )


def _changes(store: Store, data: str) -> dict[Feed, DataFrame]:
    """Initialize change tracking if needed and return each feed's change table from the data directory."""
    for feed in FEEDS:
        updating.init_tracked_feed(
            store, feed, read_table(store.spark, data, feed.raw_table)
        )
    return {feed: read_table(store.spark, data, feed.changes_table) for feed in FEEDS}
