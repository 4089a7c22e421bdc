"""Load the landed tables of one data root with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from ladderlake.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema (never inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stream_source(root: str, name: str) -> str:
    """A path pattern the streaming file source can follow for table ``name``.

    A streaming file source watches a folder or a glob; the pattern matches the
    table whether it is stored as one file or as a folder of part files.
    """
    return table_path(root, name) + "*"
