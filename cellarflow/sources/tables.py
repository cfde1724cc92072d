"""Reading the raw-area tables of a data folder.

A data folder holds one Parquet table per raw source: `sales_raw`, `legacy_sales_raw`,
`channel_raw` (text exactly as written in the export files, plus `input_file`, the path
each line came from) and `landing_objects` (the listing of the raw file area).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SALES_RAW = "sales_raw"
LEGACY_SALES_RAW = "legacy_sales_raw"
CHANNEL_RAW = "channel_raw"
LANDING_OBJECTS = "landing_objects"

# Column holding the path of the file a line came from.
INPUT_FILE = "input_file"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored_or_empty(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """A job's own Parquet table, without rows if its folder does not exist yet. Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path, **options)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def sales_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES_RAW)


def legacy_sales_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEGACY_SALES_RAW)


def channel_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHANNEL_RAW)


def landing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_OBJECTS)
