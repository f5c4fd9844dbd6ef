"""Reading document tables and writing intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillwave.session import checkpoint_root


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def with_row(rows: DataFrame, others: str) -> StructType:
    """The schema of ``row`` as in ``rows``, whatever the names in it, followed by the columns ``others``."""
    return StructType([StructField("row", rows.schema["row"].dataType), *StructType.fromDDL(others)])


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for this run below the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from the shared folder.

    Cuts the lineage: lost executors cost a reread, not the work before it,
    and values that depend on how rows were dealt stay as they are.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
