"""Versioned datasets under one root directory, with atomic overwrites.

Spark's overwrite mode deletes a table before writing the new one, so a failure in between loses
the data, and a job cannot overwrite a table it reads. Here every write goes to a new directory of plain
Parquet or CSV and is committed by a numbered JSON manifest pointing to it. Readers use the latest version::

    fact_animal/_versions/00000002.json
    fact_animal/data-5f0c.../part-*.parquet

Each dataset supports one writer at a time. A store deletes only obsolete directories that it wrote itself;
``superseded`` lists those left by earlier runs so that an external retention policy can handle them.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pawledger.operators.relational import create_local_df, upsert
from pawledger.storage.csv_format import read_csv, write_csv
from pawledger.storage.files import HadoopFileSystem, OwnedPath
from pawledger.storage.scratch import new_scratch_path

# Obsolete directories are retained for this many further versions so in-flight reads can finish.
GRACE_VERSIONS = 3


class DatasetNotFoundError(LookupError):
    """Raised when the store has no dataset with the requested name."""


@dataclass
class DatasetVersion:
    """Manifest for one dataset version: its directories, its schema (tables only) and the micro-batch that wrote it."""

    number: int
    folders: list[str]
    schema: dict | None = None
    csv: bool = False
    batch_id: int | None = None

    @property
    def top_folders(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders}


class Store:
    """Manages the datasets under ``root``, a directory on any file system accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self._last_used: dict[str, dict[OwnedPath, int]] = defaultdict(dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared directory that is deleted when the application exits."""
        return cls(spark, new_scratch_path(spark))

    def exists(self, name: str) -> bool:
        return self._last_number(name) > 0

    def datasets(self) -> list[str]:
        return [name for name in self.files.names(self.root) if self.exists(name)]

    def tables(self) -> list[str]:
        """List the datasets that have a schema and can be loaded with ``read``."""
        return [name for name in self.datasets() if self.version(name).schema]

    def version(self, name: str) -> DatasetVersion:
        number = self._last_number(name)
        if not number:
            raise DatasetNotFoundError(f"there is no dataset {name} in {self.root}")
        return DatasetVersion(
            **json.loads(self.files.read_text(self._version_file(name, number)))
        )

    def folders(self, name: str) -> list[str]:
        """Return the directories that make up the current version, for external tools to read."""
        return [f"{self.root}/{name}/{folder}" for folder in self.version(name).folders]

    def folder(self, name: str) -> str:
        """Return the single directory of an unpartitioned dataset."""
        (folder,) = self.folders(name)
        return folder

    def superseded(self, name: str) -> list[str]:
        """List the dataset's directories that the current version does not reference."""
        in_use = {"_versions", *self.version(name).top_folders}
        all_folders = self.files.names(f"{self.root}/{name}")
        return [
            f"{self.root}/{name}/{folder}"
            for folder in all_folders
            if folder not in in_use
        ]

    def read(self, name: str, version: DatasetVersion | None = None) -> DataFrame:
        """Read a snapshot of the table at ``version`` (default: latest). Later writes do not change the result."""
        version = version or self.version(name)
        schema = StructType.fromJson(version.schema)
        paths = [f"{self.root}/{name}/{folder}" for folder in version.folders]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return (
            read_csv(self.spark, paths, schema)
            if version.csv
            else self.spark.read.schema(schema).parquet(*paths)
        )

    @contextmanager
    def publish(
        self, name: str, schema: StructType | None = None
    ) -> Iterator[tuple[str, DatasetVersion]]:
        """Yield a new output path and its pending version, then commit the version if the block succeeds."""
        folder = self.files.new_folder(f"{self.root}/{name}", "data")
        version = DatasetVersion(
            self._last_number(name) + 1,
            [folder.name],
            schema and schema.toNullable().jsonValue(),
        )
        yield folder.path, version
        self._commit(name, version, folder)

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists(name):
            self.replace(name, create_local_df(self.spark, [], schema))

    def replace(self, name: str, df: DataFrame, csv: bool = False) -> DataFrame:
        """Overwrite a table's data and schema, as Parquet or CSV, and return the stored table."""
        with self.publish(name, df.schema) as (path, version):
            version.csv = csv
            if csv:
                write_csv(df, path)
            else:
                df.write.parquet(path)
        return self.read(name, version)

    def merge(
        self,
        name: str,
        changes: DataFrame,
        key: Sequence[str],
        delete_when: str = "false",
    ) -> DataFrame:
        """Upsert ``changes`` by rewriting the table, and return the stored table. ``changes`` is read twice."""
        return self.replace(name, upsert(self.read(name), changes, key, delete_when))

    def _version_file(self, name: str, number: int) -> str:
        return f"{self.root}/{name}/_versions/{number:08d}.json"

    def _last_number(self, name: str) -> int:
        filenames = self.files.names(f"{self.root}/{name}/_versions")
        return max(
            (
                int(filename.removesuffix(".json"))
                for filename in filenames
                if filename.endswith(".json")
            ),
            default=0,
        )

    def _commit(
        self, name: str, version: DatasetVersion, data_folder: OwnedPath
    ) -> None:
        """Commit a version and delete expired files. Fails if another writer already committed that version number."""
        manifest = self.files.write_text(
            self._version_file(name, version.number), json.dumps(asdict(version))
        )
        last_used = self._last_used[name]
        in_use = version.top_folders
        last_used.update(dict.fromkeys((manifest, data_folder), version.number))
        for owned_path in list(last_used):
            if owned_path.name in in_use:
                last_used[owned_path] = version.number
            elif version.number - last_used[owned_path] > GRACE_VERSIONS:
                owned_path.remove()
                del last_used[owned_path]
