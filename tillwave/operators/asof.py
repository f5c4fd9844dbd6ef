"""Stream-table joins: each event meets the table as it stood when it arrived.

Joining events with the final snapshot of a table is wrong for a stream: a
purchase made while a user was gold must keep gold after a later downgrade.
The batch form puts table records and events in one ordered sequence per key
and carries the latest table record forward to every event (an as-of join),
using :func:`tillwave.operators.prefix.running_fold` so a hot key is spread
over many tasks.  On equal record times the table record goes first.

The carried state is a non-null struct even for tombstones (with a
``deleted`` flag), so a deletion replaces the earlier value instead of being
skipped as a null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwave.operators.prefix import Fold, running_fold, time_bucket

TABLE_FIRST, EVENT_SECOND = 0, 1


def asof_join(events: DataFrame, event_key: Column, table: DataFrame, table_key: Column,
              state: list[Column], *, bucket_seconds: int = 60) -> DataFrame:
    """Every event with ``asof_state``: the state struct of its key's last
    earlier table record (null when there is none).

    Both inputs carry ``msg_time``, ``msg_partition`` and ``msg_offset``.
    Events with a null key get a null state; table records with a null key are
    ignored.
    """
    state_struct = F.struct(*state)
    t = (table.where(table_key.isNotNull())
         .select(table_key.alias("_k"), "msg_time", "msg_partition", "msg_offset",
                 F.lit(TABLE_FIRST).alias("_side"), state_struct.alias("_state")))
    state_type = t.schema["_state"].dataType
    e = events.select(event_key.alias("_k"), "msg_time", "msg_partition", "msg_offset",
                      F.lit(EVENT_SECOND).alias("_side"), F.lit(None).cast(state_type).alias("_state"),
                      F.struct(*[F.col(c) for c in events.columns]).alias("_event"))
    keyed_events = e.where(F.col("_k").isNotNull())
    keyless = e.where(F.col("_k").isNull()).withColumn("asof_state", F.lit(None).cast(state_type))
    both = t.unionByName(keyed_events, allowMissingColumns=True)
    order = [F.col("msg_time"), F.col("_side"), F.col("msg_partition"), F.col("msg_offset")]
    folded = running_fold(both, ["_k"], order, time_bucket(F.col("msg_time"), bucket_seconds),
                          [Fold("asof_state", "last", F.col("_state"))])
    matched = folded.where(F.col("_side") == EVENT_SECOND).select("_event", "asof_state")
    rest = keyless.select("_event", "asof_state")
    return matched.unionByName(rest).select("_event.*", "asof_state")
