"""Topic tables read as streams of files.

A topic archive is a folder of installments, ``<name>`` or ``<name>.parquet``,
or a single file ``<name>.parquet`` among those of other tables.  The schema is
taken from the files already present, as a stream needs it up front.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def stream_table(spark: SparkSession, tables_dir: str, name: str, *,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of topic table ``name``, be it a folder or a single file."""
    base = tables_dir.rstrip("/")
    try:
        schema, path = spark.read.parquet(f"{base}/{name}").schema, f"{base}/{name}"
    except AnalysisException:
        # A pattern finds a file as well as a folder; a plain path would have to be a folder.
        schema, path = spark.read.parquet(f"{base}/{name}.parquet").schema, f"{base}/{name}.parque[t]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
