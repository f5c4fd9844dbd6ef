"""Streaming jobs: independent of batch cuts, exact across restarts.

Inputs arrive as installment files in a table folder and are read one file
per micro-batch.  All values are made up for the tests.
"""

import datetime as dt
import os

from tests.conftest import tables_root
from tests.helpers import table, ts
from tillwave.plans import inventory, votes
from tillwave.streaming import inventory as stream_inventory
from tillwave.streaming import payments as stream_payments
from tillwave.streaming import votes as stream_votes


def rec(i, partition=0, **fields):
    t = fields.pop("t", None) or ts("2025-04-15 10:00:00") + dt.timedelta(minutes=i)
    return {"msg_offset": i, "msg_partition": partition, "msg_time": t, **fields}


def add_installment(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def test_flash_tally_stream_retracts_to_zero(spark, tmp_path):
    tables = str(tmp_path / "tables")
    for i, (customer, item) in enumerate([("a", "x"), ("b", "x"), ("a", "y"), ("b", "y")]):
        add_installment(table(spark, "flash_votes", [rec(i, customer_id=customer, item_name=item)]), tables,
                        "flash_votes")
    got = stream_votes.flash_sale_tally_stream(spark, tables, out_dir=str(tmp_path / "out"),
                                               max_files_per_trigger=1)
    assert {r.item_name: r.votes for r in got.collect()} == {"x": 0, "y": 2}


def test_flash_tally_stream_ignores_older_and_repeated_records(spark, tmp_path):
    tables = str(tmp_path / "tables")
    # Newest vote first; then an older vote and a redelivered copy arrive in later files.
    add_installment(table(spark, "flash_votes", [rec(5, customer_id="a", item_name="z")]), tables, "flash_votes")
    add_installment(table(spark, "flash_votes", [rec(1, customer_id="a", item_name="x"),
                                                 rec(5, customer_id="a", item_name="z")]), tables, "flash_votes")
    add_installment(table(spark, "flash_votes", [rec(6, customer_id="a", item_name=None),
                                                 rec(7, customer_id="b", item_name="z")]), tables, "flash_votes")
    got = stream_votes.flash_sale_tally_stream(spark, tables, out_dir=str(tmp_path / "out"),
                                               max_files_per_trigger=1)
    assert {r.item_name: r.votes for r in got.collect()} == {"x": 0, "z": 1}


def test_design_tally_stream_equals_batch_whatever_the_cuts(spark, tmp_path):
    source = os.path.join(tables_root(), "sf0.001")
    dv = spark.read.parquet(f"{source}/design_votes.parquet")
    tables = str(tmp_path / "tables")
    for part in range(4):
        add_installment(dv.where((dv.msg_offset % 4) == part), tables, "design_votes")
    got = stream_votes.design_vote_tally_stream(spark, tables, out_dir=str(tmp_path / "out"),
                                                max_files_per_trigger=1)
    streamed = {(r.dimension, r.choice): r.users for r in got.collect() if r.users}
    batch = {(r.dimension, r.choice): r.users for r in votes.design_tally(dv).collect()}
    assert streamed == batch


def test_resumable_totals_count_each_move_once_across_restarts(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    first = [rec(i, item=f"I{i % 3}", type="ADD" if i % 2 else "remove", quantity=i + 1) for i in range(10)]
    add_installment(table(spark, "stock_moves", first), tables, "stock_moves")
    stream_inventory.resumable_stock_totals(spark, tables, out_dir=out).collect()
    # Second installment: new moves, a redelivered copy and a move with no type.
    second = [rec(i, item=f"I{i % 3}", type="ADD", quantity=100) for i in range(10, 14)]
    second += [first[3], rec(14, item="I0", type=None, quantity=1000)]
    add_installment(table(spark, "stock_moves", second), tables, "stock_moves")
    stream_inventory.resumable_stock_totals(spark, tables, out_dir=out).collect()
    # A restart with nothing new changes nothing.
    got = {r.item: r.net_quantity for r in stream_inventory.resumable_stock_totals(spark, tables,
                                                                                   out_dir=out).collect()}
    everything = table(spark, "stock_moves", first + second)
    assert got == {r.item: r.net_quantity for r in inventory.net_by_item(everything).collect()}


def test_tumbling_stream_drops_a_move_for_a_closed_window(spark, tmp_path):
    tables = str(tmp_path / "tables")
    moves = [rec(0, item="I", type="ADD", quantity=1, transaction_time=ts("2025-04-15 10:10:00")),
             rec(1, item="I", type="ADD", quantity=2, transaction_time=ts("2025-04-15 11:30:00")),
             rec(2, item="I", type="ADD", quantity=4, transaction_time=ts("2025-04-15 12:40:00")),
             rec(3, item="I", type="ADD", quantity=8, transaction_time=ts("2025-04-15 10:20:00"))]
    for m in moves:
        add_installment(table(spark, "stock_moves", [m]), tables, "stock_moves")
    got = {r.window_start.hour: r.net_quantity for r in stream_inventory.inventory_tumbling_stream(
        spark, tables, out_dir=str(tmp_path / "out"), max_files_per_trigger=1).collect()}
    assert got == {10: 1, 11: 2, 12: 4}


def test_outer_stream_join_emits_unmatched_rows_once_the_band_closes(spark, tmp_path):
    tables = str(tmp_path / "tables")
    add_installment(table(spark, "web_orders", [
        rec(0, online_order_number="OL-1", order_date_time=ts("2025-04-15 10:00:00"), total_amount=5),
        rec(1, online_order_number="OL-2", order_date_time=ts("2025-04-15 10:00:00"), total_amount=7)]),
        tables, "web_orders")
    add_installment(table(spark, "web_payments", [
        rec(0, online_order_number="OL-1", payment_date_time=ts("2025-04-15 10:30:00"), payment_number="P1"),
        rec(1, online_order_number="OL-9", payment_date_time=ts("2025-04-15 10:40:00"), payment_number="P9")]),
        tables, "web_payments")
    # Far-future events on both sides move the watermarks past every band above.
    add_installment(table(spark, "web_orders", [
        rec(2, online_order_number="OL-F", order_date_time=ts("2025-04-16 10:00:00"), total_amount=1)]),
        tables, "web_orders")
    add_installment(table(spark, "web_payments", [
        rec(2, online_order_number="OL-G", payment_date_time=ts("2025-04-16 10:00:00"), payment_number="PG")]),
        tables, "web_payments")
    got = stream_payments.order_payment_outer_stream(spark, tables, out_dir=str(tmp_path / "out"),
                                                     max_files_per_trigger=1)
    rows = {(r.msg_key, r.payment_number, r.total_amount) for r in got.collect()}
    assert {("OL-1", "P1", 5), ("OL-2", None, 7), ("OL-9", "P9", 0)} <= rows


def test_rating_stream_equals_batch_across_installments_and_restarts(spark, tmp_path):
    from tillwave.plans import feedback
    from tillwave.streaming import ratings

    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    posts = [rec(i, location="L" if i % 3 else "M", rating=(i * 7) % 6, feedback="x") for i in range(30)]
    add_installment(table(spark, "feedback_posts", posts[:12]), tables, "feedback_posts")
    ratings.feedback_rating_histogram_stream(spark, tables, out_dir=out).collect()
    # The next installment repeats a record already folded in.
    add_installment(table(spark, "feedback_posts", posts[12:] + [posts[5]]), tables, "feedback_posts")
    got = ratings.feedback_rating_histogram_stream(spark, tables, out_dir=out)
    expected = feedback.running_histogram(table(spark, "feedback_posts", posts))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_offer_stream_answers_each_purchase_from_the_table_as_it_stood(spark, tmp_path):
    from tillwave.streaming import offers

    tables = str(tmp_path / "tables")
    log = [rec(0, msg_topic="premium-purchase", msg_key="p0", tombstone=False, username="u", purchase_number="p0"),
           rec(1, msg_topic="premium-user", msg_key="u", tombstone=False, username="u", level="Gold"),
           rec(2, msg_topic="premium-purchase", msg_key="p1", tombstone=False, username="u", purchase_number="p1"),
           rec(3, msg_topic="premium-user", msg_key="u", tombstone=False, username="u", level="silver"),
           rec(4, msg_topic="premium-purchase", msg_key="p2", tombstone=False, username="u", purchase_number="p2")]
    for r in log:
        add_installment(table(spark, "member_log", [r]), tables, "member_log")
    got = offers.premium_offer_stream(spark, tables, out_dir=str(tmp_path / "out"), max_files_per_trigger=1)
    assert [tuple(r) for r in got.collect()] == [("u", "Gold", "p1")]


def test_upserted_table_deletes_on_tombstone_across_batches(spark, tmp_path):
    from tillwave.streaming import tables as table_streams

    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    first = [rec(0, msg_topic="subscription-user", msg_key="a", tombstone=False, duration="annual"),
             rec(1, msg_topic="subscription-user", msg_key="b", tombstone=False, duration="3 months")]
    add_installment(table(spark, "member_log", first), tables, "member_log")
    table_streams.subscription_user_table_stream(spark, tables, out_dir=out).collect()
    second = [rec(2, msg_topic="subscription-user", msg_key="b", tombstone=True),
              rec(3, msg_topic="subscription-user", msg_key="a", tombstone=False, duration=None), first[0]]
    add_installment(table(spark, "member_log", second), tables, "member_log")
    got = table_streams.subscription_user_table_stream(spark, tables, out_dir=out)
    assert [tuple(r) for r in got.collect()] == [("a", None)]


def test_promotion_stream_publishes_once_and_quarantines_across_restarts(spark, tmp_path):
    from tillwave.streaming import promotions as stream_promotions

    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    # Promotion texts are made up for the test; one is deliberately broken JSON.
    first = [rec(0, value='{"promotionCode":"ab"}', headers=[]), rec(1, value="{bad", headers=[])]
    add_installment(table(spark, "promo_records", first), tables, "promo_records")
    stream_promotions.promotion_code_upper_stream(spark, tables, out_dir=out).collect()
    second = [rec(2, value='{"promotionCode":"cd"}', headers=[]), first[0]]
    add_installment(table(spark, "promo_records", second), tables, "promo_records")
    got = stream_promotions.promotion_code_upper_stream(spark, tables, out_dir=out)
    assert sorted((r.msg_offset, r.value) for r in got.collect()) == [
        (0, '{"promotionCode":"AB"}'), (2, '{"promotionCode":"CD"}')]
    quarantined = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.msg_offset, r.raw_value) for r in quarantined] == [(1, "{bad")]


def test_preference_stream_keeps_last_arrival_across_batches(spark, tmp_path):
    from tillwave.streaming import tables as table_streams

    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    cart, wish = "customer-preference-shopping-cart", "customer-preference-wishlist"
    add_installment(table(spark, "pref_events", [
        rec(0, msg_topic=cart, customer_id="C1", item_name="pen", event_date_time=ts("2025-04-15 10:00:00")),
        rec(1, msg_topic=wish, customer_id="C1", item_name=None, event_date_time=ts("2025-04-15 10:00:00"))]),
        tables, "pref_events")
    table_streams.customer_preferences_stream(spark, tables, out_dir=out).collect()
    add_installment(table(spark, "pref_events", [
        rec(2, msg_topic=cart, customer_id="C1", item_name="pen", event_date_time=ts("2025-04-15 09:00:00")),
        rec(3, msg_topic=wish, customer_id="C2", item_name="cup", event_date_time=ts("2025-04-15 08:00:00"))]),
        tables, "pref_events")
    got = {r.customer_id: r for r in table_streams.customer_preferences_stream(spark, tables, out_dir=out).collect()}
    assert got["C1"].shopping_cart_items == {"pen": "2025-04-15T09:00:00"} and got["C1"].wishlist_items == {}
    assert got["C2"].wishlist_items == {"cup": "2025-04-15T08:00:00"} and got["C2"].shopping_cart_items == {}
    assert [r.msg_offset for r in spark.read.parquet(f"{out}/quarantine").collect()] == [1]


def test_subscription_offer_stream_keeps_earlier_offers_after_a_restart(spark, tmp_path):
    from tillwave.streaming import offers

    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    first = [rec(0, msg_topic="subscription-user", msg_key="u", tombstone=False, username="u", duration="annual"),
             rec(1, msg_topic="subscription-purchase", msg_key="u", tombstone=False, username="u",
                 subscription_number="S1")]
    add_installment(table(spark, "member_log", first), tables, "member_log")
    offers.subscription_offer_stream(spark, tables, out_dir=out).collect()
    second = [rec(2, msg_topic="subscription-user", msg_key="u", tombstone=False, username="u", duration="monthly"),
              rec(3, msg_topic="subscription-purchase", msg_key="u", tombstone=False, username="u",
                  subscription_number="S2"),
              first[1],
              rec(4, msg_topic="subscription-user", msg_key="u", tombstone=True),
              rec(5, msg_topic="subscription-purchase", msg_key="u", tombstone=False, username="u",
                  subscription_number="S3")]
    add_installment(table(spark, "member_log", second), tables, "member_log")
    got = offers.subscription_offer_stream(spark, tables, out_dir=out)
    assert sorted(tuple(r) for r in got.collect()) == [("u", "annual", "S1"), ("u", "monthly", "S2")]


def test_records_of_a_slower_partition_count_whenever_they_arrive(spark, tmp_path):
    from tillwave.plans import feedback
    from tillwave.streaming import ratings

    # A table folder named as a file, as large tables are stored; the second installment holds earlier records.
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    posts = [rec(i, partition=i % 2, location="L", rating=i % 6, feedback="x") for i in range(12)]
    moves = [rec(0, item="I", type="ADD", quantity=1, transaction_time=ts("2025-04-15 10:55:00")),
             rec(0, partition=1, item="I", type="ADD", quantity=2, transaction_time=ts("2025-04-15 10:50:00"))]
    for part in (1, 0):
        add_installment(table(spark, "feedback_posts", posts[part::2]), tables, "feedback_posts.parquet")
        add_installment(table(spark, "stock_moves", [moves[part]]), tables, "stock_moves.parquet")
        got = ratings.rating_running_average_stream(spark, tables, out_dir=f"{out}/ratings")
        windows = stream_inventory.inventory_tumbling_stream(spark, tables, out_dir=f"{out}/windows").collect()
    expected = feedback.running_average(table(spark, "feedback_posts", posts))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert [row.net_quantity for row in windows] == [3]
