"""Tables kept from a stream whose changes are published.

A micro-batch reads only its own records and the rows of the keys they concern.
What it stores is what changed, so the changes of each batch are the stream of
updates, and the table is the last row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.operators.quarantine import nulls, split_by_checks
from tillwave.plans.feedback import located_sentiment_words, sentiment_counts
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sinks.versions import POSITION, VersionedTable
from tillwave.sources.topics import arrival_order
from tillwave.streaming.ledger import each_record_once
from tillwave.streaming.runner import run_to_end
from tillwave.streaming.sources import stream_table
from tillwave.streaming.votes import design_votes


def inventory_gross_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Total quantity moved per item, each new total published under its item."""
    use_utc(spark)
    out = Outputs(spark, "inventory_gross_stream", out_dir)
    totals = VersionedTable(out, "totals", "item string, total_quantity long", ["item"])

    def take(moves: DataFrame, number: int) -> None:
        totals.add(moves.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("quantity").alias("total_quantity")), number)

    each_record_once(out, stream_table(spark, tables_dir, "stock_moves", max_files_per_trigger=max_files_per_trigger), take)
    return totals.current()


def feedback_sentiment_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Good and bad words to their own outputs, and their counts per location and per word published."""
    use_utc(spark)
    out = Outputs(spark, "feedback_sentiment_stream", out_dir)
    keys = ["counted_by", "sentiment", "value"]
    counts = VersionedTable(out, "counts", "counted_by string, sentiment string, value string, hits long", keys)

    def take(posts: DataFrame, number: int) -> None:
        split = split_by_checks(posts, nulls("feedback"))
        split.rejected.write.mode("overwrite").parquet(out.path(f"quarantine/batch_id={number}"))
        counts.add(sentiment_counts(out.routes(located_sentiment_words(split.valid), f"words/batch_id={number}", "sentiment")), number)

    each_record_once(out, stream_table(spark, tables_dir, "feedback_posts", max_files_per_trigger=max_files_per_trigger), take)
    return counts.current()


def design_vote_changelog_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's colour and layout, published when the pair changes and as a deletion when both are withdrawn."""
    use_utc(spark)
    out = Outputs(spark, "design_vote_changelog_stream", out_dir)
    choices = VersionedTable(out, "choices", f"username string, side string, choice string, {POSITION}", ["username", "side"])
    pairs = VersionedTable(out, "changelog", "username string, color string, layout string, deleted boolean", ["username"])
    votes_of, at = design_votes(out), F.struct(*arrival_order())

    def take(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        votes = votes_of(batch, number).where(F.col("voter").isNotNull()).withColumnsRenamed({"voter": "username", "group": "side"})
        choices.upsert(votes.groupBy("username", "side").agg(F.max_by("choice", at).alias("choice"), F.max(at).alias("position")), number)
        users = votes.groupBy("username").agg(F.max(F.col("choice").isNotNull()).alias("chose"))
        sides = users.select("username", F.explode(F.array(F.lit("color"), F.lit("layout"))).alias("side"))
        now = choices.as_of(number, sides).groupBy("username").agg(*[
            F.max(F.when(F.col("side") == side, F.col("choice"))).alias(side) for side in ("color", "layout")])
        pair = F.struct("color", "layout", (F.col("color").isNull() & F.col("layout").isNull()).alias("deleted"))
        known = pairs.as_of(number - 1, users).select("username", F.struct("color", "layout", "deleted").alias("known"))
        changed = (now.select("username", pair.alias("pair")).join(users, "username").join(known, "username", "left")
                   # Who never chose anything has nothing to delete.
                   .where(F.when(F.col("known").isNull(), F.col("chose") | ~F.col("pair.deleted"))
                          .otherwise(~F.col("pair").eqNullSafe(F.col("known")))))
        pairs.put(changed.select("username", "pair.*"), number)
        batch.unpersist()

    records = stream_table(spark, tables_dir, "vote_changes", max_files_per_trigger=max_files_per_trigger)
    run_to_end(records, out.path("_checkpoint"), foreach_batch=take)
    return pairs.current()
