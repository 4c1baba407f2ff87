"""Intermediate tables that survive executor loss and are deleted when the application exits."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pawledger.storage.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    folder = HadoopFileSystem(spark, parent).new_folder(parent, "pawledger")
    folder.remove_at_exit()
    return folder.path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return (
        f"{_get_application_folder(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics: a join broadcasts the
    table only if it is small, and otherwise reshuffles it, which lets Spark split skewed join keys.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
