"""The strict promotion decoder on the promotion stream, resumable.

Each micro-batch writes the promotions of records not received before, the
quarantined ones (with their raw value and reasons) and the labelled audit table
to folders of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.plans.promotions import strict_promotions
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.streaming.ledger import each_record_once
from tillwave.streaming.sources import stream_table

RECORD = ["msg_partition", "msg_offset"]


def _write_batch(out: Outputs):
    def write(new: DataFrame, number: int) -> None:
        split = strict_promotions(new)
        for label, rows in (("promotions_upper", split.valid), ("quarantine", split.rejected)):
            rows.write.mode("overwrite").parquet(out.path(f"{label}/batch_id={number}"))
            written = out.spark.read.schema(rows.schema).parquet(out.path(f"{label}/batch_id={number}"))
            written.withColumn("audit_label", F.lit(label)).write.mode("overwrite").parquet(
                out.path(f"audit/label={label}/batch_id={number}"))
    return write


def promotion_code_upper_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode and publish promotions from the arriving records; returns what was published."""
    use_utc(spark)
    out = Outputs(spark, "promotion_code_upper_stream", out_dir)
    records = stream_table(spark, tables_dir, "promo_records", max_files_per_trigger=max_files_per_trigger)
    each_record_once(out, records, _write_batch(out))
    return out.read("promotions_upper").select(*RECORD, "promotion_code", "value")
