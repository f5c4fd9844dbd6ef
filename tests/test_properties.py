"""Properties on random inputs: the bucketed running fold equals a plain fold,
and tallies count each current voter once."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import table, ts
from tillwave.operators.prefix import Fold, running_fold, time_bucket
from tillwave.plans import votes

BASE = ts("2025-04-15 10:00:00")

records = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),  # a hot key
                             st.integers(0, 600), st.integers(-5, 5)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records, bucket_seconds=st.sampled_from([1, 7, 60, 3600]), inclusive=st.booleans())
def test_bucketed_fold_equals_plain_fold(spark, rows, bucket_seconds, inclusive):
    data = [{"msg_offset": i, "msg_partition": 0, "msg_time": BASE + dt.timedelta(seconds=s), "item": k,
             "quantity": q, "type": "ADD"} for i, (k, s, q) in enumerate(rows)]
    df = table(spark, "stock_moves", data)
    order = [F.col("msg_time"), F.col("msg_partition"), F.col("msg_offset")]
    folded = running_fold(df, ["item"], order, time_bucket(F.col("msg_time"), bucket_seconds),
                          [Fold("s", "sum", F.col("quantity")), Fold("m", "max", F.col("quantity")),
                           Fold("l", "last", F.when(F.col("quantity") > 0, F.col("quantity")))],
                          inclusive=inclusive)
    got = {r.msg_offset: (r.s, r.m, r.l) for r in folded.collect()}
    expected = {}
    for key in {k for k, _, _ in rows}:
        seen = sorted((s, i, q) for i, (k, s, q) in enumerate(rows) if k == key)
        for j, (_, i, _) in enumerate(seen):
            upto = seen[: j + 1] if inclusive else seen[:j]
            qs = [q for _, _, q in upto]
            positive = [q for q in qs if q > 0]
            expected[i] = (sum(qs) if qs else None, max(qs) if qs else None, positive[-1] if positive else None)
    assert got == expected


ballots = st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3", "c4"]),
                             st.sampled_from(["x", "y", "z", None])), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ballots)
def test_tally_counts_each_current_voter_once(spark, rows):
    data = [{"msg_offset": i, "msg_partition": i % 2, "msg_time": BASE + dt.timedelta(seconds=i // 2),
             "customer_id": c, "item_name": v} for i, (c, v) in enumerate(rows)]
    got = {r.item_name: r.votes for r in votes.tally(table(spark, "flash_votes", data)).collect()}
    last = {}
    for _, i, c, v in sorted((i // 2, i % 2, c, v) for i, (c, v) in enumerate(rows)):
        last[c] = v
    expected = {}
    for v in last.values():
        if v is not None:
            expected[v] = expected.get(v, 0) + 1
    assert got == expected
