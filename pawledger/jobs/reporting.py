"""Reporting stages: named queries, CSV exports for BI tools, dashboard datasets and key findings."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pawledger.functions.quoting import identifier, literal
from pawledger.operators.columns import with_columns
from pawledger.operators.ordering import materialize_in_order, union_with_line_numbers
from pawledger.operators.relational import (
    create_local_df,
    parse_sort_keys,
    union_by_name,
)
from pawledger.plans import dashboard, findings
from pawledger.plans.reports import REPORTS, Report
from pawledger.session import map_concurrently
from pawledger.sources.csv_files import explode_lines, read_files
from pawledger.storage.csv_format import read_csv, write_csv_file
from pawledger.storage.files import HadoopFileSystem
from pawledger.storage.store import Store

log = logging.getLogger(__name__)

EXPORTS = "exports"


@dataclass
class QueryRun:
    """Results of successful queries and errors of failed queries, keyed by query name."""

    results: dict[str, DataFrame] = field(default_factory=dict)
    failures: dict[str, Exception] = field(default_factory=dict)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per query with its row count or error message."""
        failed_df = create_local_df(
            spark,
            [
                (name, False, None, _format_error(error))
                for name, error in self.failures.items()
            ],
            "query_name string, succeeded boolean, row_count bigint, error_message string",
        )
        succeeded_dfs = [
            result.selectExpr(
                f"{literal(name)} AS query_name",
                "true AS succeeded",
                "count(*) AS row_count",
            )
            for name, result in self.results.items()
        ]
        return union_by_name([failed_df, *succeeded_dfs])

    def lines(self, spark: SparkSession) -> DataFrame:
        """Return the results as text (``report``, ``line_no``, ``cells``), with the header as line 0."""

        def to_cells(df: DataFrame) -> DataFrame:
            formatted_df = _format_doubles(
                df.toDF(*(f"cell_{index}" for index in range(len(df.columns))))
            )
            cell_exprs = (
                f"coalesce(string({column}), '')" for column in formatted_df.columns
            )
            return formatted_df.selectExpr(f"array({', '.join(cell_exprs)}) AS cells")

        header_rows = [(name, 0, df.columns) for name, df in self.results.items()]
        headers_df = create_local_df(
            spark, header_rows, "report string, line_no int, cells array<string>"
        )
        if not self.results:
            return headers_df
        lines_df = union_with_line_numbers(
            {name: to_cells(df) for name, df in self.results.items()}
        )
        return headers_df.union(with_columns(lines_df, line_no="int(line_no)"))


def run_queries(
    store: Store,
    queries: Mapping[str, str | Report],
    materialize_result: Callable[
        [str, DataFrame], DataFrame
    ] = lambda name, df: materialize_in_order(df),
) -> QueryRun:
    """Run SQL queries or reports concurrently on the stored tables, isolating failures per query.

    Spark evaluates lazily, so ``materialize_result`` computes each result here, where its errors
    can be caught. The default preserves the query's row order.
    """

    def try_run_query(name: str) -> DataFrame | Exception:
        query = queries[name]
        try:
            if isinstance(query, str):
                return materialize_result(name, store.spark.sql(query))
            return materialize_result(name, query.build(store.read(query.table)))
        except Exception as error:
            log.error("the query %s failed: %s", name, _format_error(error))
            return error

    uses_sql = any(isinstance(query, str) for query in queries.values())
    with _temp_views(store, store.tables() if uses_sql else []):
        outcomes = map_concurrently(store.spark, try_run_query, queries)
    run = QueryRun()
    for name, outcome in zip(queries, outcomes):
        (run.failures if isinstance(outcome, Exception) else run.results)[
            name
        ] = outcome
    return run


def export_reports(store: Store, reports: Mapping[str, Report] = REPORTS) -> QueryRun:
    """Overwrite ``EXPORTS`` with one sorted ``<name>.csv`` file per successful report."""
    with store.publish(EXPORTS) as (folder, _):

        def export_report(name: str, df: DataFrame) -> DataFrame:
            write_csv_file(
                _format_doubles(df),
                parse_sort_keys(reports[name].order),
                f"{folder}/{name}.csv",
            )
            return read_csv(store.spark, f"{folder}/{name}.csv", reports[name].schema)

        return run_queries(store, reports, export_report)


def exported_lines(store: Store) -> DataFrame:
    """Read the exported CSV files as ``report``, zero-based ``line_no`` and ``cells``."""
    files_df = read_files(store.spark, store.folder(EXPORTS))
    return explode_lines(files_df, ["file_id"]).selectExpr(
        "regexp_extract(file_id, '([^/]*)[.]csv$') AS report",
        "int(record_no) AS line_no",
        "values AS cells",
    )


def build_dashboard(store: Store, exports: str | None = None) -> DataFrame:
    """Rebuild the dashboard datasets from a folder of exported reports and return each one's status.

    A dataset is skipped if its report file is missing. An unreadable file fails the job.
    """
    spark = store.spark
    folder = exports or store.folder(EXPORTS)
    file_names = HadoopFileSystem(spark, folder).names(folder)

    def build_dataset(name: str) -> tuple:
        report, transform = dashboard.DATASETS[name]
        if f"{report}.csv" not in file_names:
            log.warning("skipped %s: there is no %s.csv in %s", name, report, folder)
            return name, report, "skipped", None
        report_df = read_csv(spark, f"{folder}/{report}.csv", REPORTS[report].schema)
        return name, report, "built", store.replace(name, transform(report_df)).count()

    statuses = map_concurrently(spark, build_dataset, dashboard.DATASETS)
    return create_local_df(
        spark,
        statuses,
        "dataset string, source_report string, status string, row_count bigint",
    )


def key_findings(store: Store) -> DataFrame:
    """Compute key findings from the warehouse, omitting sections whose report fails."""
    required_reports = {
        section.report: REPORTS[section.report]
        for section in findings.SECTIONS.values()
    }
    return findings.key_findings(
        store.spark, run_queries(store, required_reports).results
    )


def _format_doubles(df: DataFrame) -> DataFrame:
    """Cast doubles to decimals with scale 1, so large values are written without scientific notation."""
    double_columns = [column for column, dtype in df.dtypes if dtype == "double"]
    return with_columns(
        df,
        **{
            column: f"cast({identifier(column)} AS decimal(30, 1))"
            for column in double_columns
        },
    )


@contextmanager
def _temp_views(store: Store, tables: list[str]) -> Iterator[None]:
    """Register the tables as temp views and drop them on exit, so no view outlives its source table."""
    try:
        for table in tables:
            store.read(table).createOrReplaceTempView(table)
        yield
    finally:
        for table in tables:
            store.spark.catalog.dropTempView(table)


def _format_error(error: Exception) -> str:
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"
