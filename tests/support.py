"""Test helpers for building input data and comparing results."""

import math
import tempfile
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pawledger.operators.relational import create_local_df
from pawledger.plans import warehouse
from pawledger.sources.tables import SCHEMAS
from pawledger.storage.store import Store

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def event(source_seq, animal_id, event_time, **fields):
    """Build a raw intake or outcome record. ``animal_type`` defaults to "Dog"; other omitted columns are null."""
    return {
        "source_seq": source_seq,
        "animal_id": animal_id,
        "datetime": event_time,
        "animal_type": "Dog",
        **fields,
    }


def make_change_record(change_id, day, row, deleted=False):
    return {
        "change_id": change_id,
        "changed_at": datetime(2026, 4, day),
        "is_deleted": deleted,
        **row,
    }


def table(spark, table_name, records):
    """Create a DataFrame from dicts using the schema of the named input table."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return create_local_df(
        spark,
        [[record.get(column) for column in schema.names] for record in records],
        schema,
    )


def append_parquet_file(data_dir, table_name, records):
    """Append dict records to an input table as a single Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(list(records), schema),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(records):
    def non_floats_first(row):
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(map(tuple, records), key=non_floats_first)


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"\n{got} is not\n{wanted}"
    assert len(actual) == len(expected)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return the (column, type) pairs and the rows."""
    with tempfile.TemporaryDirectory() as spill_dir:
        with duckdb.connect(
            config={"temp_directory": spill_dir, "max_temp_directory_size": "1GB"}
        ) as conn:
            for path in Path(data_dir).glob("*.parquet"):
                conn.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
            result = conn.sql(query)
            return list(zip(result.columns, map(str, result.types))), result.fetchall()


def assert_matches_sql(df, data_dir, query):
    expected_schema, expected_rows = run_sql(data_dir, query)
    assert [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes] == expected_schema
    assert_same_rows(df.collect(), expected_rows)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def inject_failure_before_commit(dataset):
    """Make the ``with`` block fail after it writes rows to ``dataset`` but before it commits them, and expect the error."""
    return _inject_commit_failure(dataset, commit=False)


def inject_failure_after_commit(dataset):
    """Make the ``with`` block fail immediately after it commits new rows to ``dataset``, and expect the error."""
    return _inject_commit_failure(dataset, commit=True)


@contextmanager
def _inject_commit_failure(dataset, commit):
    original_commit = Store._commit

    def failing_commit(store, name, version, written):
        should_fail = name == dataset and not (
            version.number == 1 and store.read(name, version).isEmpty()
        )
        if commit or not should_fail:
            original_commit(store, name, version, written)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Store, "_commit", failing_commit)
        yield


def make_stay_fact(spark, stays):
    """Build a fact table with one row per dict in ``stays``, each overriding the defaults for an adopted stray dog."""
    defaults = {
        "animal_type": "Dog",
        "primary_breed": "Fen Hound",
        "has_name": 1,
        "age_group": "1-3 years",
        "age_days_intake": 365.0,
        "intake_type": "Found Stray",
        "intake_year": 2020,
        "outcome_year": 2020,
        "outcome_category": "Adoption",
        "is_live_outcome": 1,
        "length_of_stay_days": 1,
    }
    records = [defaults | {"animal_id": f"A{i}"} | stay for i, stay in enumerate(stays)]
    values = [
        [stay.get(column) for column in warehouse.FACT_COLUMNS] for stay in records
    ]
    return create_local_df(spark, values, warehouse.SCHEMAS[warehouse.FACT])


def brute_force_connected_components(nodes, has_edge):
    """Find connected components by breadth-first search, testing pairs of nodes with ``has_edge``."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {node for node in unvisited if has_edge(member, node)}
            unvisited -= neighbors
            component.extend(neighbors)
        components.append(component)
    return components
