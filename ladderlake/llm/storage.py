"""Input tables, intermediate results that several steps read, and joins on id lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.session import fresh_dir
from ladderlake.tables import table_path

#: Largest number of ids that is sent to every task; longer lists are joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps then start from the stored table, also when an executor is lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_ids(df: DataFrame, ids: DataFrame, *keys: str, how: str = "left_semi") -> DataFrame:
    """``df`` joined to the stored table ``ids`` of short rows, by default to see which rows are in it.

    Short id lists are broadcast, so that wide rows need not be shuffled.
    """
    small = ids.count() <= MAX_BROADCAST_IDS
    return df.join(F.broadcast(ids) if small else ids, list(keys), how)
