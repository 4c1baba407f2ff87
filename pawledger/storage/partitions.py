"""Partitioned tables for streaming updates, where each micro-batch reads and overwrites only the affected partitions."""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pawledger.operators.relational import upsert
from pawledger.storage.store import Store

# Bucket count for tables partitioned by key rather than by time. It must not change once a table exists.
DEFAULT_BUCKETS = 32


class PartitionedTable:
    """A ``Store`` table with one Parquet directory per value of ``partition_expr``, an integer SQL expression.

    An empty table is created if none exists. Use ``Store.read`` to read all partitions.
    """

    def __init__(
        self, store: Store, name: str, schema: StructType | str, partition_expr: str
    ):
        self._store = store
        self._name = name
        self._partition = f"bigint({partition_expr}) AS part"
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not store.exists(name):
            with store.publish(name, self._schema) as (_, version):
                version.folders = []

    @property
    def last_batch(self) -> int | None:
        """The ``batch_id`` recorded by the most recent write."""
        return self._store.version(self._name).batch_id

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return {row.part for row in df.selectExpr(self._partition).distinct().collect()}

    def read(self, partitions: Collection[int]) -> DataFrame:
        version = self._store.version(self._name)
        folders = [
            folder
            for folder in version.folders
            if _parse_partition_value(folder) in partitions
        ]
        return self._store.read(self._name, replace(version, folders=folders))

    def replace(
        self, partitions: Collection[int], df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Atomically overwrite ``partitions`` with the rows in ``df``."""
        unchanged_folders = [
            folder
            for folder in self._store.version(self._name).folders
            if _parse_partition_value(folder) not in partitions
        ]
        output_df = df.select(self._schema.names).selectExpr("*", self._partition)
        with self._store.publish(self._name, self._schema) as (path, version):
            output_df.hint("rebalance", "part").write.partitionBy("part").parquet(path)
            written_folders = [
                name
                for name in self._store.files.names(path)
                if name.startswith("part=")
            ]
            version.folders = [
                *unchanged_folders,
                *(f"{version.folders[0]}/{name}" for name in written_folders),
            ]
            version.batch_id = batch_id

    def merge(
        self,
        changes: DataFrame,
        key: Sequence[str],
        delete_when: str = "false",
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``changes`` into the affected partitions. ``changes`` should be materialized or cached."""
        if partitions := self.parts_of(changes):
            self.replace(
                partitions,
                upsert(self.read(partitions), changes, key, delete_when),
                batch_id,
            )


def hash_bucket_expr(num_buckets: int, *key_exprs: str) -> str:
    """Build a partition expression that hashes a key evenly across ``num_buckets`` buckets."""
    return f"pmod(xxhash64({', '.join(key_exprs)}), {num_buckets})"


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
