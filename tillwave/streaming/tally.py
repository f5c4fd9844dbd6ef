"""Retracting tallies on a stream: counts of current choices that follow changes.

Each voter has one current choice in a group: the value of their last record in
arrival order, where a null value withdraws it.  A micro-batch is first reduced
to the last record of each voter, within each task before the shuffle, so a
voter with most of the records costs one row a task.  Where that record is later
than the one known, the choice moves from ``a`` to ``b``: the batch publishes
``(a, -1)`` and ``(b, +1)`` and adds them to the tally.

The result does not depend on how the input was cut into batches, and repeated
records change nothing.  Every choice ever named stays in the tally, with zero
if nobody has it, as a downstream table needs that to take it back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwave.sinks.outputs import Outputs
from tillwave.sinks.versions import POSITION, VersionedTable
from tillwave.sources.topics import arrival_order
from tillwave.streaming.runner import run_to_end


def keep_tally(out: Outputs, records: DataFrame, votes_of: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Takes up the new records of a stream; the tally as ``group``, ``choice`` and ``voters``.

    ``votes_of`` turns a micro-batch and its number into ``group``, ``voter`` and
    ``choice`` with the columns of the order of arrival.
    """
    current = VersionedTable(out, "current_votes", f"group string, voter string, choice string, replaced string, {POSITION}",
                             ["group", "voter"])
    tally = VersionedTable(out, "tally", "group string, choice string, voters long", ["group", "choice"])

    def take(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        votes, at = votes_of(batch, number).where(F.col("voter").isNotNull()), F.struct(*arrival_order())
        last = votes.groupBy("group", "voter").agg(F.max_by("choice", at).alias("choice"), F.max(at).alias("position"))
        moved = current.upsert(last, number, replaced={"replaced": "choice"}).where(~F.col("choice").eqNullSafe(F.col("replaced")))
        moves = moved.select("group", "voter", F.inline(F.array(
            F.struct(F.col("replaced").alias("choice"), F.lit(-1).alias("change")),
            F.struct(F.col("choice"), F.lit(1).alias("change"))))).where(F.col("choice").isNotNull())
        moves.write.mode("overwrite").parquet(out.path(f"changes/batch_id={number}"))
        written = out.spark.read.schema(moves.schema).parquet(out.path(f"changes/batch_id={number}"))
        named = votes.where(F.col("choice").isNotNull()).select("group", "choice", F.lit(0).alias("change"))
        tally.add(written.drop("voter").unionByName(named).groupBy("group", "choice")
                  .agg(F.sum("change").alias("voters")), number)
        batch.unpersist()

    run_to_end(records, out.path("_checkpoint"), foreach_batch=take)
    return tally.current()
