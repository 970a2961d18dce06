"""Reading the exported tables, and storing intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.config import new_workspace, table_path


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one exported table."""
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back, so that later
    steps neither recompute it nor lose it with an executor."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text"):
    """The text column with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put after it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


# Text sent to a Python worker at a time.  Texts have no longest length, so a count of rows bounds nothing.
BATCH_BYTES = 4 << 20


def small_batches() -> None:
    """Lets the session send text to Python workers in batches of a few megabytes."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
