"""Test the table store, the scratch folder and the CSV dialect."""

import csv
import os
import random
from datetime import date, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from pawledger.operators.relational import create_local_df
from pawledger.storage import store as store_module
from pawledger.storage.partitions import PartitionedTable, hash_bucket_expr
from pawledger.storage.scratch import materialize, get_shared_folder
from pawledger.storage.store import DatasetNotFoundError, Store
from pawledger.streaming.running import make_idempotent
from tests.support import (
    sort_rows,
    get_physical_plan,
    rows,
    inject_failure_before_commit,
)


def test_replace_can_change_schema_and_read_from_previous_version(spark, store):
    store.replace("t", spark.range(3))
    store.replace("t", store.read("t").selectExpr("string(id + 1) AS word"))
    store.create("t", "ignored int")
    assert rows(Store(spark, store.root).read("t"), "word") == [("1",), ("2",), ("3",)]


def test_reading_missing_dataset_raises(store):
    with pytest.raises(DatasetNotFoundError):
        store.read("t")


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, store):
    store.replace("t", spark.range(2))
    with pytest.raises(Exception, match="broken row"):
        store.replace(
            "t",
            spark.range(9).selectExpr(
                "IF(id = 8, raise_error('broken row'), id) AS id"
            ),
        )
    with inject_failure_before_commit("t"):
        store.merge("t", spark.range(9), ["id"])
    assert rows(store.read("t")) == [(0,), (1,)]


@pytest.mark.parametrize("partitioned", [False, True])
def test_merge_matches_dict_reference_and_writes_plain_parquet(
    spark, store, partitioned
):
    rng = random.Random(4)
    keys = [None, *range(9)]
    schema = "key int, value int"
    bucket_expr = hash_bucket_expr(4, "key")
    merge = (
        PartitionedTable(store, "t", schema, bucket_expr).merge
        if partitioned
        else partial(store.merge, "t")
    )
    store.create("t", schema)
    expected = {key: [0] for key in keys}
    merge(create_local_df(spark, [(key, 0) for key in keys], schema), ["key"])
    for step in range(1, 7):
        updates = {key: [step] * rng.randrange(3) for key in rng.sample(keys, 3)}
        change_rows = [
            (key, value)
            for key, values in updates.items()
            for value in values or [None]
        ]
        merge(
            create_local_df(spark, change_rows, schema),
            ["key"],
            delete_when="value IS NULL",
        )
        expected |= updates
        assert rows(store.read("t")) == sort_rows(
            (key, value) for key in keys for value in expected[key]
        )
    assert rows(spark.read.parquet(*store.folders("t"))) == rows(store.read("t"))
    assert "Join" not in get_physical_plan(store.read("t"))


def test_empty_table_is_readable_as_plain_parquet(spark, store):
    store.create("t", "id bigint")
    assert spark.read.parquet(store.folder("t")).dtypes == [("id", "bigint")]


def test_replayed_batch_is_skipped(spark, store):
    table = PartitionedTable(store, "t", "id bigint", "id % 2")
    merge = make_idempotent(
        table, lambda batch, batch_id: table.merge(batch, ["id"], batch_id=batch_id)
    )
    merge(spark.range(1), 0)
    merge(spark.range(5), 0)
    assert rows(store.read("t")) == [(0,)]


def test_store_deletes_only_expired_versions_it_wrote(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "GRACE_VERSIONS", 1)
    Store(spark, store.root).replace("t", spark.range(1))
    folders = [store.folder("t")]
    for _ in range(3):
        store.replace("t", spark.range(1))
        folders.append(store.folder("t"))
    assert list(map(os.path.exists, folders)) == [True, False, True, True]
    assert set(store.superseded("t")) == {folders[0], folders[2]}


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_arbitrary_text_round_trips_through_csv_with_spark_and_python_readers(
    spark, store
):
    # Generate random text from characters that CSV writers commonly mishandle.
    rng = random.Random(6)
    tokens = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "NULL",
        "é",
        "\ufeff",
        "\x00",
    ]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(400)),
    ]
    records = [tuple(rng.choices(texts, k=3)) for _ in range(4000)] + [
        (None, None, None)
    ]
    header = ["plain", ' with "quotes", and more ', "two\nlines"]
    stored_df = store.replace(
        "t",
        create_local_df(spark, records, "a string, b string, c string").toDF(*header),
        csv=True,
    )
    assert rows(stored_df) == sort_rows(records)

    parsed_rows = []
    for part_path in Path(store.folder("t")).glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as file:
            header_row, *data_rows = csv.reader(file)
        assert header_row == header
        parsed_rows += data_rows
    assert sorted(parsed_rows) == sorted(
        [text or "" for text in record] for record in records
    )


def test_typed_values_round_trip_through_csv(spark, store):
    records = [
        (
            datetime(2019, 3, 10, 0, 30, 0, 123456),
            date(1678, 1, 1),
            0.1 + 0.2,
            True,
            2**40,
        ),
        (datetime(1677, 12, 31, 23), date(2019, 3, 10), float("inf"), False, -1),
        (None,) * 5,
    ]
    df = create_local_df(
        spark, records, "a timestamp_ntz, b date, c double, d boolean, e bigint"
    )
    assert rows(store.replace("t", df, csv=True)) == sort_rows(records)
