"""Read and write CSV that is compatible with other tools and round-trips losslessly."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pawledger.storage.files import HadoopFileSystem

# Multiline CSV files cannot be split across tasks, so limit their size.
MAX_RECORDS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files to a new directory. Nulls become empty fields and empty strings are quoted.

    The ``partition_by`` columns are encoded in directory names and omitted from the files.
    """
    df.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
    ).csv(path)


def write_csv_file(df: DataFrame, order_by: Sequence[Column], path: str) -> None:
    """Write a single new, sorted CSV file. This runs in one task, so use it for aggregated results."""
    fs = HadoopFileSystem(df.sparkSession, path)
    staging_dir = fs.new_folder(path.rpartition("/")[0], "_staging")
    try:
        sorted_df = df.repartition(1).sortWithinPartitions(*order_by)
        sorted_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(
            staging_dir.path
        )
        (part_file,) = (
            name for name in fs.names(staging_dir.path) if name.endswith(".csv")
        )
        fs.rename(f"{staging_dir.path}/{part_file}", path)
    finally:
        staging_dir.remove()


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV written by this module. A header or value that does not match the schema raises an error."""
    # Spark reads quoted empty strings as null unless nullValue is set to a token absent from the data.
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            recursiveFileLookup=True,
        )
        .csv(path, nullValue=uuid.uuid4().hex)
    )
