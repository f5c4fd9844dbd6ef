"""The flash-sale and design-vote tallies maintained on streams, with retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.operators.quarantine import nulls, split_by_checks
from tillwave.plans.votes import COLOR_TOPIC, gate
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import record_identity
from tillwave.streaming.sources import stream_table
from tillwave.streaming.tally import keep_tally

ARRIVAL = ["msg_time", "msg_partition", "msg_offset"]


def _item_votes(votes: DataFrame, _: int) -> DataFrame:
    return votes.select(F.lit("item_name").alias("group"), F.col("customer_id").alias("voter"),
                        F.col("item_name").alias("choice"), *ARRIVAL)


def design_votes(out: Outputs):
    """Each user's colours and layouts; votes without a time go to the quarantine of their batch."""
    def split(votes: DataFrame, number: int) -> DataFrame:
        dated = split_by_checks(votes, nulls("vote_date_time"))
        dated.rejected.dropDuplicates(record_identity(votes)).write.mode("overwrite").parquet(
            out.path(f"quarantine/batch_id={number}"))
        is_color = F.col("msg_topic") == F.lit(COLOR_TOPIC)
        return dated.valid.select(F.when(is_color, F.lit("color")).otherwise(F.lit("layout")).alias("group"),
                                  F.col("msg_key").alias("voter"),
                                  F.when(is_color, F.col("color")).otherwise(F.col("layout")).alias("choice"), *ARRIVAL)
    return split


def flash_sale_tally_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Customers whose last vote is each item, for every item ever voted for."""
    use_utc(spark)
    votes = stream_table(spark, tables_dir, "flash_votes", max_files_per_trigger=max_files_per_trigger)
    tally = keep_tally(Outputs(spark, "flash_sale_tally_stream", out_dir), votes, _item_votes)
    return tally.select(F.col("choice").alias("item_name"), F.col("voters").alias("votes"))


def design_vote_tally_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Users whose last vote is each colour and each layout, for all ever voted for."""
    use_utc(spark)
    out = Outputs(spark, "design_vote_tally_stream", out_dir)
    votes = stream_table(spark, tables_dir, "design_votes", max_files_per_trigger=max_files_per_trigger)
    tally = keep_tally(out, votes, design_votes(out))
    return tally.select(F.col("group").alias("dimension"), "choice", F.col("voters").alias("users"))


def flash_sale_gated_tally_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The flash-sale tally over votes cast in the sale period."""
    use_utc(spark)
    votes = gate(stream_table(spark, tables_dir, "flash_votes", max_files_per_trigger=max_files_per_trigger))
    tally = keep_tally(Outputs(spark, "flash_sale_gated_tally_stream", out_dir), votes, _item_votes)
    return tally.select(F.col("choice").alias("item_name"), F.col("voters").alias("votes"))
