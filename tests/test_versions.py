"""Keyed tables with snapshots, and the streams that keep them.

All records are made up for the tests.
"""

import random

import pytest

from tests.helpers import assert_matches_sql, table
from tests.test_streaming import add_installment, rec
from tillwave.plans import inventory, votes
from tillwave.sinks.outputs import Outputs
from tillwave.sinks.versions import VersionedTable
from tillwave.streaming import inventory as stream_inventory
from tillwave.streaming import updates
from tillwave.streaming import votes as stream_votes


def test_reading_costs_the_same_after_many_steps(spark, tmp_path):
    kept = VersionedTable(Outputs(spark, "job", str(tmp_path)), "sums", "k string, n long", ["k"], every=3)
    expected = {}
    for step in range(8):
        keys = [f"k{step % 3}", "always", f"only{step}"]
        kept.add(spark.createDataFrame([(key, step + 1) for key in keys], "k string, n long"), step)
        for key in keys:
            expected[key] = expected.get(key, 0) + step + 1
        assert dict(map(tuple, kept.current().collect())) == expected
        assert len(kept.current().inputFiles()) <= 3 * 4
    # The last step runs again after a stop, half-way through a snapshot: it replaces what it wrote.
    again = spark.createDataFrame([("always", 100)], "k string, n long")
    for _ in range(2):
        kept.add(again, 8)
    assert dict(map(tuple, kept.current().collect())) == expected | {"always": expected["always"] + 100}


def test_an_older_row_replaces_nothing(spark, tmp_path):
    schema = "k string, v string, was string, position int"
    kept = VersionedTable(Outputs(spark, "job", str(tmp_path)), "rows", schema, ["k"], every=2)
    for step, row in enumerate([("a", "x", 5), ("a", "old", 3), ("a", None, 7), ("a", "y", 8)]):
        written = kept.upsert(spark.createDataFrame([row], "k string, v string, position int"), step, {"was": "v"}).collect()
        assert len(written) == (step != 1)
    assert [tuple(r) for r in kept.current().collect()] == [("a", "y", None, 8)]


@pytest.mark.parametrize("job, sql", [
    (stream_votes.flash_sale_tally_stream, votes.FLASH_TALLY_WITH_ZEROS_SQL),
    (stream_votes.flash_sale_gated_tally_stream, votes.FLASH_GATED_TALLY_WITH_ZEROS_SQL)])
def test_tallies_in_any_order_of_arrival(spark, tmp_path, job, sql):
    draw, tables = random.Random(5), str(tmp_path / "tables")
    cast = [rec(i, partition=i % 2, customer_id=draw.choice(["hot", "hot", "a", "b", None]),
                item_name=draw.choice(["x", "y", "z", None])) for i in range(60)]
    draw.shuffle(cast)
    for part in (cast[:25], cast[25:45] + cast[:3], cast[45:]):
        add_installment(table(spark, "flash_votes", part), tables, "flash_votes.parquet")
        got = job(spark, tables, out_dir=str(tmp_path / "out"))
    assert_matches_sql(got, tables, sql)
    changes = spark.read.parquet(f"{tmp_path}/out/changes")
    assert changes.where("change = -1").count() > 0
    summed = {r.choice: r.n for r in changes.groupBy("choice").agg({"change": "sum"}).toDF("choice", "n").collect()}
    assert summed == {r.item_name: r.votes for r in got.collect() if r.item_name in summed}


def test_changelog_of_votes_in_any_order_of_arrival(spark, tmp_path):
    draw, tables = random.Random(6), str(tmp_path / "tables")
    cast = []
    for i in range(60):
        side = draw.choice(["color", "layout"])
        vote = rec(i, partition=i % 2, msg_topic=f"web-vote-{side}", msg_key=draw.choice(["hot", "hot", "a", "b", "c", None]))
        cast.append(vote | {side: draw.choice(["x", "y", None, None]), "vote_date_time": vote["msg_time"] if i % 9 else None})
    never = rec(90, msg_topic="web-vote-color", msg_key="never", color=None)
    cast.append(never | {"vote_date_time": never["msg_time"]})
    draw.shuffle(cast)
    for part in (cast[:25], cast[25:45] + cast[:3], cast[45:]):
        add_installment(table(spark, "design_votes", part), tables, "vote_changes.parquet")
        got = updates.design_vote_changelog_stream(spark, tables, out_dir=str(tmp_path / "out"))
    assert_matches_sql(got, tables, votes.DESIGN_CHANGELOG_SQL)


@pytest.mark.parametrize("job, sql", [
    (stream_inventory.inventory_tumbling_stream, inventory.TUMBLING_NET_SQL),
    (stream_inventory.inventory_hopping_stream, inventory.HOPPING_NET_SQL)])
def test_windows_cost_the_offsets_touched(spark, tmp_path, monkeypatch, job, sql):
    monkeypatch.setattr(stream_inventory, "RANGE_SIZE", 10)
    draw, tables, out = random.Random(7), str(tmp_path / "tables"), tmp_path / "out"
    moves = []
    for i in range(80):
        at = rec(i)["msg_time"] + draw.choice([0, 0, 1, -1, -2]) * (rec(90)["msg_time"] - rec(0)["msg_time"])
        moves.append(rec(i // 2, partition=i % 2, item=draw.choice(["hot", "hot", "a", None]), quantity=i,
                         type=draw.choice(["ADD", "add", "REMOVE", None]), transaction_time=at if i % 11 else None))
    # A whole partition comes last, and the first offsets of the other come after its later ones.
    first = [m for m in moves if not m["msg_partition"]]
    slow = [m for m in moves if m["msg_partition"]]
    for part in (first[15:], first[:15] + first[20:22], slow):
        add_installment(table(spark, "stock_moves", part), tables, "stock_moves.parquet")
        got = job(spark, tables, out_dir=str(out))
    assert_matches_sql(got, tables, sql)
    before = set(out.glob("sums/rows/batch=*/offset_range=*"))
    add_installment(table(spark, "stock_moves", [rec(45, item="a", quantity=1, type="ADD", transaction_time=rec(200)["msg_time"])]),
                    tables, "stock_moves.parquet")
    got = job(spark, tables, out_dir=str(out))
    assert_matches_sql(got, tables, sql)
    assert {path.name for path in set(out.glob("sums/rows/batch=*/offset_range=*")) - before} == {"offset_range=4"}
    assert spark.read.parquet(f"{out}/quarantine").count() > 0
