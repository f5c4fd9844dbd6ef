"""Records counted once from runs of received offsets.  All records are made up for the tests."""

import random

from tests.helpers import table
from tests.test_streaming import add_installment, rec
from tillwave.operators import offsets
from tillwave.streaming import inventory, ledger


def test_runs_hold_what_was_received(spark, monkeypatch):
    monkeypatch.setattr(offsets, "RANGE", 8)
    draw = random.Random(2)
    received = [(topic, partition, draw.randrange(120)) for topic in ("a", None) for partition in (0, 1) for _ in range(90)]
    rows = spark.createDataFrame(received, "msg_topic string, msg_partition int, msg_offset long")
    keys = ["msg_topic", "msg_partition"]
    runs = offsets.offset_runs(rows, keys).collect()
    covered = {(r.msg_topic, r.msg_partition, i) for r in runs for i in range(r.first_offset, r.last_offset + 1)}
    assert covered == set(received) and sum(r.deliveries for r in runs) == len(received)
    assert not any((r.msg_topic, r.msg_partition, r.last_offset + 1) in covered for r in runs)
    every = spark.createDataFrame([(t, p, i) for t in ("a", None) for p in (0, 1) for i in range(130)], rows.schema)
    new = offsets.not_in_runs(every, offsets.offset_runs(rows, keys), keys)
    assert {tuple(r) for r in new.collect()} == {tuple(r) for r in every.collect()} - covered


def test_a_copy_many_batches_later_adds_nothing(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    moves = [rec(i, item="I", type=None if i == 4 else "ADD", quantity=1) for i in range(30)]
    for i in range(0, 30, 5):
        add_installment(table(spark, "stock_moves", moves[i:i + 5]), tables, "stock_moves")
    inventory.resumable_stock_totals(spark, tables, out_dir=out, max_files_per_trigger=1)
    add_installment(table(spark, "stock_moves", moves[2:12]), tables, "stock_moves")
    got = inventory.resumable_stock_totals(spark, tables, out_dir=out, max_files_per_trigger=1)
    assert [tuple(r) for r in got.collect()] == [("I", 29)]
    assert [(r.msg_offset, r.reasons) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [(4, ["type_missing"])]
    assert spark.read.parquet(f"{out}/ledger").where("batch_id = 6").count() == 1  # one run, whatever the number of records


def test_ledger_joins_runs_as_gaps_are_filled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "TOPIC_TABLES", ("stock_moves", "member_log"))
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    add_installment(table(spark, "member_log", [rec(7, msg_topic="t", tombstone=False)]), tables, "member_log")
    for received, runs in (([5, 0, 1, 1, 2], [(0, 2, 4), (5, 5, 1)]), ([3, 4], [(0, 5, 7)])):
        add_installment(table(spark, "stock_moves", [rec(i, quantity=1) for i in received]), tables, "stock_moves")
        got = ledger.delivery_ledger_stream(spark, tables, out_dir=out).collect()
        assert sorted(map(tuple, got), key=str) == sorted(
            [("member_log", "t", 0, 7, 7, 1), *(("stock_moves", None, 0, *run) for run in runs)], key=str)
