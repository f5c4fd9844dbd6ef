"""Boundary and quirk cases on small hand-built topic tables.

All names, numbers, cards and texts below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, table, ts, write_tables
from tillwave.plans import commodity, customers, feedback, inventory, members, orders, payments, promotions, votes


def rec(i, **fields):
    """An envelope in partition 0 at offset ``i`` with record time ``t`` (default minute i)."""
    t = fields.pop("t", None) or ts("2025-04-15 10:00:00") + dt.timedelta(minutes=i)
    return {"msg_offset": i, "msg_partition": fields.pop("partition", 0), "msg_time": t, **fields}


def test_latest_by_key_last_arrival_wins_and_tombstone_deletes(spark):
    log = table(spark, "member_log", [
        rec(0, msg_topic="premium-user", msg_key="a", tombstone=False, level="1"),
        rec(1, msg_topic="premium-user", msg_key="b", tombstone=False, level="2"),
        rec(2, msg_topic="premium-user", msg_key="a", tombstone=False, level="3"),
        rec(3, msg_topic="premium-user", msg_key="b", tombstone=True),
    ])
    assert [tuple(r) for r in members.premium_table(log).collect()] == [("a", "3")]


def _orders(spark):
    return table(spark, "order_events", [
        rec(0, msg_key="N1", order_number="ABCDEFGH", order_location="cairo", credit_card_number="1234567890123456",
            item_name="PLASTIC cup", price=100, quantity=200, order_date_time=ts("2025-04-15 10:00:00")),
        rec(1, msg_key="N1", order_number="ABCDEFGH", order_location="Çelmar", credit_card_number="4111-1111-1111-1111",
            item_name="red plastic", price=99, quantity=201, order_date_time=ts("2025-04-15 10:00:00")),
        rec(2, msg_key="N1", order_number="ABCDEFGH", order_location=" Corran", credit_card_number="",
            item_name=None, price=100, quantity=201, order_date_time=ts("2025-04-15 10:00:00")),
        rec(3, msg_key="N2", order_number="N2", order_location=None, credit_card_number="999988887777",
            item_name="Lamp", price=50_000, quantity=50_000, order_date_time=ts("2025-04-15 10:00:00")),
        rec(4, msg_key="N3", order_number="N3", order_location="Austin", credit_card_number=None,
            item_name="Lamp", price=3, quantity=4, order_date_time=ts("2025-04-15 10:00:00")),
        rec(4, msg_key="N3", order_number="N3", order_location="Austin", credit_card_number=None,
            item_name="Lamp", price=3, quantity=4, order_date_time=ts("2025-04-15 10:00:00")),
    ])


def test_routing_golden_cases(spark):
    routed = commodity.full_routing(_orders(spark))
    got = {(r.route, r.msg_offset): r for r in routed.collect()}
    # Null card (offset 4) and null location (offset 3) are quarantined.
    assert {o for _, o in got} == {0, 1, 2}
    assert got[("plastic", 0)].total_item_amount == 20_000
    assert ("not_plastic", 1) in got and ("not_plastic", 2) in got
    # Reward: quantity > 200 and not price < 100.
    assert {o for r, o in got if r == "reward"} == {2}
    assert got[("storage", 0)].out_key == "QUJDREVGR0g="
    assert got[("storage", 0)].credit_card_number == "************3456"
    assert got[("storage", 1)].credit_card_number == "4111-1111-1111-1111"
    # Fraud: Unicode upper-case starts with C ('Çelmar' and ' Corran' do not).
    assert {o for r, o in got if r == "fraud"} == {0}
    assert got[("fraud", 0)].out_key == "C****"


def test_branches_partition_the_masked_records(spark):
    routed = commodity.plastic_split(_orders(spark))
    split = routed.where(F.col("route").isin("plastic", "not_plastic")).groupBy("msg_offset").count()
    assert all(r["count"] == 1 for r in split.collect())
    assert split.count() == commodity.masked_orders(_orders(spark)).valid.count()


def test_line_total_does_not_wrap(spark):
    got = {r.msg_offset: r.total_item_amount for r in commodity.order_pattern(_orders(spark)).collect()}
    assert got[3] == 2_500_000_000


def test_routing_matches_reference_sql_on_odd_rows(spark, out_dir):
    write_tables(spark, out_dir, {"order_events": _orders(spark)})
    assert_matches_sql(commodity.commodity_routing(spark, out_dir), out_dir, commodity.FULL_ROUTING_SQL)
    assert_matches_sql(commodity.commodity_three_outputs(spark, out_dir), out_dir, commodity.THREE_OUTPUTS_SQL)


def test_bonus_from_last_header(spark):
    events = table(spark, "order_events", [
        rec(0, order_number="A", item_name="x", price=200, quantity=2, order_location="austin",
            headers=[("surpriseBonus", b"15"), ("surpriseBonus", b"25")]),
        rec(1, order_number="B", item_name="y", price=200, quantity=2, order_location="Berlin",
            headers=[("surpriseBonus", b"15"), ("traceId", b"t-1")]),
        rec(2, order_number=None, item_name=None, price=200, quantity=2, headers=[]),
    ])
    got = {r.msg_offset: r for r in orders.bonus_reply(events).collect()}
    assert (got[0].bonus_percent, got[0].bonus_amount) == (25, 100.0)
    assert (got[1].bonus_percent, got[1].bonus_amount) == (15, 60.0)
    assert (got[2].bonus_percent, got[2].bonus_amount) == (0, 0.0)
    assert got[2].reply == "Order null, item null processed"


def test_intake_lines_numbers_and_bonus(spark):
    reqs = table(spark, "order_requests", [
        {"request_id": 7, "received_at": ts("2025-04-15 10:00:00"), "order_location": "amsterdam",
         "credit_card_number": "1234567890123456", "items": [("a", 1, 2), None, ("c", 3, 4)]},
        {"request_id": 7, "received_at": ts("2025-04-15 10:00:00"), "order_location": "amsterdam",
         "credit_card_number": "1234567890123456", "items": [("a", 1, 2), None, ("c", 3, 4)]},
        {"request_id": 8, "received_at": ts("2025-04-15 10:00:00"), "order_location": " Athens",
         "credit_card_number": None, "items": []},
        {"request_id": 9, "received_at": ts("2025-04-15 10:00:00"), "order_location": None,
         "credit_card_number": None, "items": [("z", 1, 1)]},
    ])
    lines = orders.intake(reqs).collect()
    assert sorted((r.request_id, r.line_no) for r in lines) == [(7, 0), (7, 2)]
    assert {r.surprise_bonus for r in lines} == {25}
    assert len({r.order_number for r in lines}) == 1
    assert orders.accepted_requests(reqs).rejected.count() == 1


def test_promotion_decoding(spark):
    values = ['{"promotionCode":"ab"}', '{bad', '{}', '{"promotionCode":"a","x":1}', '{"promotionCode":null}',
              ' { "promotionCode" : " vip 1 " } ', '{"discountCode":"D","discountPercentage":12}', None, "",
              '{"promotionCode":"a","promotionCode":"b"}']
    recs = table(spark, "promo_records", [rec(i, value=v, headers=[]) for i, v in enumerate(values)])
    strict = {r.msg_offset: r for r in promotions.strict_promotions(recs).valid.collect()}
    assert set(strict) == {0, 5}
    assert strict[0].value == '{"promotionCode":"AB"}'
    assert strict[5].promotion_code == " VIP 1 "
    lenient = {r.msg_offset: r.value for r in promotions.upper_lenient(recs).collect()}
    assert lenient[1] == lenient[2] == lenient[3] == lenient[4] == lenient[7] == ""
    raw = {r.msg_offset: r.value for r in promotions.upper_raw(recs).valid.collect()}
    assert raw[0] == '{"PROMOTIONCODE":"AB"}' and raw[8] == "" and 7 not in raw
    kinds = {r.msg_offset: r.kind for r in promotions.dispatch(recs).collect()}
    assert kinds[0] == "promotion" and kinds[6] == "discount" and kinds[2] == "reject"
    assert kinds[1] == kinds[3] == kinds[7] == "reject"


def test_type_header_decides_the_kind(spark):
    recs = table(spark, "promo_records", [
        rec(0, value='{"promotionCode":"a"}', headers=[("__TypeId__", b"discount")]),
        rec(1, value='{"discountCode":"D"}', headers=[("__TypeId__", b"discount")]),
        rec(2, value='{}', headers=[("__TypeId__", b"promotion")]),
        rec(3, value='{"discountPercentage":12.5}', headers=[]),
        rec(4, value='{"discountPercentage":99999999999}', headers=[]),
    ])
    got = {r.msg_offset: r for r in promotions.dispatch(recs).collect()}
    assert [got[i].kind for i in range(5)] == ["reject", "discount", "promotion", "reject", "reject"]
    assert got[1].discount_code == "D" and got[1].discount_percentage is None


def test_sentiment_words(spark):
    posts = table(spark, "feedback_posts", [
        rec(0, feedback="Good, good staff. HAPPY!", location="x", rating=5),
        rec(1, feedback="not-bad", location="x", rating=3),
        rec(2, feedback="not good", location=None, rating=3),
        rec(3, feedback=None, location="x", rating=1),
    ])
    got = sorted((r.msg_offset, r.sentiment, r.word) for r in feedback.sentiment_words(posts).collect())
    assert got == [(0, "good", "good"), (0, "good", "happy"), (2, "good", "good")]
    by_loc = {(r.sentiment, r.location): r.hits for r in feedback.sentiment_by_location(posts).collect()}
    assert by_loc == {("good", "x"): 2}


def test_running_average_and_histogram(spark):
    posts = table(spark, "feedback_posts", [
        rec(i, location="L", rating=r, feedback="x") for i, r in enumerate([5, 4, 4, 4])
    ] + [rec(10, location="M", rating=0, feedback="x"), rec(11, location=None, rating=5, feedback="x")])
    avg = {r.msg_offset: r.average_rating for r in feedback.running_average(posts).collect()}
    assert [avg[i] for i in range(4)] == [5.0, 4.5, 4.3, 4.3]
    assert avg[10] == 0.0 and 11 not in avg
    hist = {r.msg_offset: r for r in feedback.running_histogram(posts).collect()}
    assert hist[2].rating_map == {4: 2, 5: 1} and hist[2].average_rating == 4.3
    assert hist[3].rating_map == {4: 3, 5: 1}


def test_running_fold_is_exact_across_buckets(spark):
    # Records one second apart with one-second buckets: every record is its own bucket.
    posts = table(spark, "feedback_posts", [
        rec(i, t=ts(f"2025-04-15 10:00:{i:02d}"), location="L", rating=(i % 5) + 1, feedback="x")
        for i in range(40)])
    one_bucket = {r.msg_offset: r.average_rating for r in feedback.running_average(posts).collect()}
    many = {r.msg_offset: r.average_rating for r in feedback.running_average(posts, bucket_seconds=1).collect()}
    assert one_bucket == many


def test_inventory_totals_and_windows(spark):
    moves = table(spark, "stock_moves", [
        rec(0, item="I", type="ADD", quantity=10, transaction_time=ts("2025-04-15 10:10:00")),
        rec(1, item="I", type="REMOVE", quantity=3, transaction_time=ts("2025-04-15 11:30:00")),
        rec(2, item="I", type="add", quantity=1, transaction_time=ts("2025-04-15 10:20:00")),
        rec(3, item="I", type="other", quantity=2, transaction_time=ts("2025-04-15 11:05:00")),
        rec(4, item="I", type=None, quantity=100, transaction_time=ts("2025-04-15 11:05:00")),
        rec(5, item=None, type="ADD", quantity=100, transaction_time=ts("2025-04-15 11:06:00")),
    ])
    assert inventory.gross_by_item(moves).collect()[0].total_quantity == 116
    assert inventory.net_by_item(moves).collect()[0].net_quantity == 6
    late = inventory.late_moves(moves).collect()
    assert [(r.msg_offset, r.stream_time) for r in late] == [(2, ts("2025-04-15 11:30:00").replace(tzinfo=None))]
    tumbling = {r.window_start.hour: r.net_quantity for r in inventory.windowed_net(moves).collect()}
    assert tumbling == {10: 10, 11: -5}
    one = table(spark, "stock_moves", [rec(0, item="I", type="ADD", quantity=1,
                                           transaction_time=ts("2025-04-15 10:00:00"))])
    starts = sorted(r.window_start.strftime("%H:%M") for r in inventory.windowed_net(one, "1 hour", "20 minutes")
                    .collect())
    assert starts == ["09:20", "09:40", "10:00"]


def test_hopping_totals_are_three_times_tumbling_without_late_moves(spark):
    moves = table(spark, "stock_moves", [
        rec(i, item=f"I{i % 3}", type="ADD" if i % 2 else "REMOVE", quantity=i + 1,
            transaction_time=ts(f"2025-04-15 {10 + i // 60:02d}:{i % 60:02d}:00")) for i in range(90)])
    tumbling = inventory.windowed_net(moves).agg(F.sum("net_quantity")).first()[0]
    hopping = inventory.windowed_net(moves, "1 hour", "20 minutes").agg(F.sum("net_quantity")).first()[0]
    assert hopping == 3 * tumbling


def _payments(spark):
    web_orders = table(spark, "web_orders", [
        rec(0, online_order_number="OL-1", order_date_time=ts("2025-04-15 10:00:00"), total_amount=5, username="U"),
        rec(1, online_order_number="OL-2", order_date_time=None, total_amount=5, username="V"),
    ])
    web_payments = table(spark, "web_payments", [
        rec(0, online_order_number="OL-1", payment_date_time=ts("2025-04-15 09:00:00"), payment_number="P0"),
        rec(1, online_order_number="OL-1", payment_date_time=ts("2025-04-15 11:00:00"), payment_number="P1"),
        rec(2, online_order_number="OL-1", payment_date_time=ts("2025-04-15 11:00:01"), payment_number="P2"),
    ])
    return web_orders, web_payments


def test_order_payment_band_ends_included(spark):
    o, p = _payments(spark)
    inner = sorted(r.payment_number for r in payments.match_payments(o, p, "inner").collect())
    assert inner == ["P0", "P1"]
    full = payments.match_payments(o, p, "full").collect()
    orphan = [r for r in full if r.payment_number == "P2"][0]
    assert orphan.online_order_number is None and orphan.total_amount == 0 and orphan.msg_key == "OL-1"
    inner_n, left_n = payments.match_payments(o, p, "inner").count(), payments.match_payments(o, p, "left").count()
    assert inner_n <= left_n <= len(full)


def _premium_log(spark):
    return table(spark, "member_log", [
        rec(0, msg_topic="premium-purchase", msg_key="p0", tombstone=False, username="u", purchase_number="p0"),
        rec(1, msg_topic="premium-user", msg_key="u", tombstone=False, username="u", level="Gold"),
        rec(2, msg_topic="premium-purchase", msg_key="p1", tombstone=False, username="u", purchase_number="p1"),
        rec(3, msg_topic="premium-user", msg_key="u", tombstone=False, username="u", level="silver"),
        rec(4, msg_topic="premium-purchase", msg_key="p2", tombstone=False, username="u", purchase_number="p2"),
        rec(5, msg_topic="premium-user", msg_key="n", tombstone=False, username="n", level=None),
        rec(6, msg_topic="premium-purchase", msg_key="p3", tombstone=False, username="n", purchase_number="p3"),
        # Same record time as the purchase below: the table record goes first.
        rec(7, msg_topic="premium-user", msg_key="t", tombstone=False, username="t", level="diamond",
            t=ts("2025-04-15 11:00:00")),
        rec(8, msg_topic="premium-purchase", msg_key="p4", tombstone=False, username="t", purchase_number="p4",
            t=ts("2025-04-15 11:00:00")),
    ])


def test_premium_offers_as_of_purchase_time(spark):
    log = _premium_log(spark)
    inner = {r.purchase_number: r.level for r in members.premium_offers_inner(log).collect()}
    assert inner == {"p1": "Gold", "p4": "diamond"}
    left = {r.purchase_number: r.level for r in members.premium_offers_left(log).collect()}
    assert left == {"p0": "Free", "p1": "Gold", "p2": "Free", "p3": None, "p4": "diamond"}
    glob = {r.purchase_number: r.level for r in members.premium_offers_global(log).collect()}
    assert glob == {"p1": "Gold", "p2": "Gold", "p4": "diamond"}


def test_premium_offers_match_reference_sql(spark, out_dir):
    write_tables(spark, out_dir, {"member_log": _premium_log(spark)})
    assert_matches_sql(members.premium_offer_left(spark, out_dir), out_dir, members.OFFER_LEFT_SQL)
    assert_matches_sql(members.premium_offer_global(spark, out_dir), out_dir, members.OFFER_GLOBAL_SQL)


def test_asof_join_spreads_a_hot_key_over_buckets(spark):
    rows = []
    for i in range(120):
        if i % 10 == 0:
            rows.append(rec(i, msg_topic="premium-user", msg_key="hot", tombstone=False, username="hot",
                            level="gold" if i % 20 == 0 else "silver", t=ts(f"2025-04-15 10:{i // 2:02d}:00")))
        else:
            rows.append(rec(i, msg_topic="premium-purchase", msg_key=f"p{i}", tombstone=False, username="hot",
                            purchase_number=f"p{i}", t=ts(f"2025-04-15 10:{i // 2:02d}:{i % 2:02d}")))
    log = table(spark, "member_log", rows)
    from tillwave.operators.asof import asof_join
    purchases = log.where(F.col("msg_topic") == "premium-purchase")
    users = log.where(F.col("msg_topic") == "premium-user")
    state = [F.col("tombstone").alias("deleted"), F.col("level")]
    wide = asof_join(purchases, F.col("username"), users, F.col("msg_key"), state, bucket_seconds=3600)
    narrow = asof_join(purchases, F.col("username"), users, F.col("msg_key"), state, bucket_seconds=1)
    a = {r.purchase_number: r.asof_state.level for r in wide.collect()}
    b = {r.purchase_number: r.asof_state.level for r in narrow.collect()}
    assert a == b and len(a) == 108


def test_design_vote_joins(spark):
    dv = table(spark, "design_votes", [
        rec(0, msg_topic="web-vote-color", msg_key="a", color="red", vote_date_time=ts("2025-04-15 10:00:00")),
        rec(1, msg_topic="web-vote-layout", msg_key="a", layout="grid", vote_date_time=ts("2025-04-15 10:00:00")),
        rec(2, msg_topic="web-vote-color", msg_key="a", color="blue", vote_date_time=ts("2025-04-15 10:00:00")),
        rec(3, msg_topic="web-vote-color", msg_key="b", color="red", vote_date_time=ts("2025-04-15 10:00:00")),
        rec(4, msg_topic="web-vote-layout", msg_key="c", layout="list", vote_date_time=ts("2025-04-15 10:00:00")),
        rec(5, msg_topic="web-vote-color", msg_key="d", color="green", vote_date_time=ts("2025-04-15 10:00:00")),
        rec(6, msg_topic="web-vote-color", msg_key="d", color=None, vote_date_time=ts("2025-04-15 10:00:00")),
        rec(7, msg_topic="web-vote-color", msg_key="c", color="pink", vote_date_time=None),
    ])
    inner = sorted(tuple(r) for r in votes.design_join(dv, "inner").collect())
    left = sorted(tuple(r) for r in votes.design_join(dv, "left").collect())
    outer = sorted(tuple(r) for r in votes.design_join(dv, "outer").collect())
    assert inner == [("a", "blue", "grid")]
    assert left == [("a", "blue", "grid"), ("b", "red", None)]
    assert outer == [("a", "blue", "grid"), ("b", "red", None), ("c", None, "list")]
    tally = {(r.dimension, r.choice): r.users for r in votes.design_tally(dv).collect()}
    assert tally == {("color", "blue"): 1, ("color", "red"): 1, ("layout", "grid"): 1, ("layout", "list"): 1}


def test_flash_sale_gate_ends_included(spark):
    fv = table(spark, "flash_votes", [
        rec(0, customer_id="a", item_name="x", t=ts("2025-04-15 10:29:59")),
        rec(1, customer_id="b", item_name="x", t=ts("2025-04-15 10:30:00")),
        rec(2, customer_id="c", item_name="y", t=ts("2025-04-15 20:30:00")),
        rec(3, customer_id="d", item_name="y", t=ts("2025-04-15 20:30:01")),
        rec(4, customer_id="b", item_name="y", t=ts("2025-04-15 20:30:02")),
    ])
    assert sorted(r.customer_id for r in votes.gate(fv).collect()) == ["b", "c"]
    assert {r.item_name: r.votes for r in votes.tally(votes.gate(fv)).collect()} == {"x": 1, "y": 1}
    assert {r.item_name: r.votes for r in votes.tally(fv).collect()} == {"x": 1, "y": 3}


def test_gate_needs_zoned_bounds(spark):
    fv = table(spark, "flash_votes", [])
    with pytest.raises(ValueError):
        votes.gate(fv, dt.datetime(2025, 4, 15, 10, 30), dt.datetime(2025, 4, 15, 20, 30))


def test_customer_preferences_last_arrival_wins(spark):
    pe = table(spark, "pref_events", [
        rec(0, msg_topic="customer-preference-shopping-cart", customer_id="C1", item_name="pen",
            event_date_time=ts("2025-04-15 10:00:00")),
        rec(1, msg_topic="customer-preference-shopping-cart", customer_id="C1", item_name="pen",
            event_date_time=ts("2025-04-15 09:00:00")),
        rec(2, msg_topic="customer-preference-wishlist", customer_id="C2", item_name="cup",
            event_date_time=ts("2025-04-15 08:00:00")),
        rec(3, msg_topic="customer-preference-wishlist", customer_id="C2", item_name=None,
            event_date_time=ts("2025-04-15 08:00:00")),
    ])
    got = {r.customer_id: r for r in customers.preferences(pe).collect()}
    assert got["C1"].shopping_cart_items == {"pen": "2025-04-15T09:00:00"}
    assert got["C1"].wishlist_items == {}
    assert got["C2"].wishlist_items == {"cup": "2025-04-15T08:00:00"} and got["C2"].shopping_cart_items == {}


def test_results_do_not_depend_on_partitioning(spark):
    moves = table(spark, "stock_moves", [
        rec(i, partition=i % 3, item=f"I{i % 4}", type="ADD", quantity=i,
            transaction_time=ts(f"2025-04-15 10:{i % 60:02d}:00")) for i in range(60)])
    a = sorted(inventory.net_updates(moves).collect())
    b = sorted(inventory.net_updates(moves.repartition(7)).collect())
    assert a == b


def test_stream_time_is_exact_across_offset_buckets(spark):
    from tillwave.operators.windows import with_stream_time

    minutes = [10, 90, 20, 65, 200, 5, 130, 131, 40, 300, 1, 2]
    moves = table(spark, "stock_moves", [
        rec(i, partition=i % 2, item="I", type="ADD", quantity=1,
            transaction_time=ts("2025-04-15 10:00:00") + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)])
    one = {(r.msg_partition, r.msg_offset): r.stream_time for r in with_stream_time(moves, "transaction_time").collect()}
    many = {(r.msg_partition, r.msg_offset): r.stream_time
            for r in with_stream_time(moves, "transaction_time", bucket_size=1).collect()}
    assert one == many
    assert one[(0, 0)] is None and one[(0, 2)].hour == 10 and one[(1, 3)].hour == 11


def test_jobs_write_routes_quarantine_and_audit(spark, tmp_path):
    import os

    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    write_tables(spark, tables, {"order_events": _orders(spark)})
    commodity.commodity_routing(spark, tables, out_dir=out).collect()
    routes = sorted(d for d in os.listdir(f"{out}/routes") if d.startswith("route="))
    assert routes == ["route=fraud", "route=not_plastic", "route=plastic", "route=quarantine", "route=reward",
                      "route=storage"]
    quarantined = spark.read.parquet(f"{out}/routes/route=quarantine").collect()
    # The null-card record arrives twice but is quarantined once; the null location once.
    assert sorted((r.msg_offset, tuple(r.reasons)) for r in quarantined) == [
        (3, ("location_missing",)), (4, ("card_missing",))]
    assert spark.read.parquet(f"{out}/audit/label=fraud").count() == 1
    # No written output holds an unmasked 12-digit run.
    for folder in ("routes", "audit"):
        cards = spark.read.parquet(f"{out}/{folder}").where(F.col("credit_card_number").rlike("[0-9]{12}"))
        assert cards.count() == 0


def test_quarantine_is_written_once_per_record(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    moves = [rec(0, item="I", type=None, quantity=1), rec(0, item="I", type=None, quantity=1),
             rec(1, item="I", type="ADD", quantity=5)]
    write_tables(spark, tables, {"stock_moves": table(spark, "stock_moves", moves)})
    got = inventory.inventory_net(spark, tables, out_dir=out).collect()
    assert [(r.item, r.net_quantity) for r in got] == [("I", 5)]
    q = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.msg_offset, list(r.reasons)) for r in q] == [(0, ["type_missing"])]


@pytest.mark.parametrize("job,sql", [(payments.order_payment_inner, payments.MATCHED_SQL),
                                     (payments.order_payment_left, payments.MATCHED_LEFT_SQL),
                                     (payments.order_payment_outer, payments.MATCHED_FULL_SQL)])
def test_interval_joins_on_a_hot_order_number(spark, tmp_path, job, sql):
    base = ts("2025-04-15 00:00:00")
    order_minutes = [0, 59, 60, 61, 119, 180, 300, 301, 600]
    pay_minutes = [0, 60, 120, 121, 179, 240, 359, 361, 660, 661, 900]
    web_orders = table(spark, "web_orders", [
        rec(i, online_order_number="OL-HOT", order_date_time=base + dt.timedelta(minutes=m), total_amount=i,
            username="u") for i, m in enumerate(order_minutes)] + [
        rec(50, online_order_number="OL-X", order_date_time=base, total_amount=1, username="x")])
    web_payments = table(spark, "web_payments", [
        rec(i, online_order_number="OL-HOT", payment_date_time=base + dt.timedelta(minutes=m),
            payment_method=None if i % 3 == 0 else "card", payment_number=f"P{i}")
        for i, m in enumerate(pay_minutes)] + [
        rec(50, online_order_number="OL-Y", payment_date_time=base, payment_method="card", payment_number="PY")])
    folder = str(tmp_path / "tables")
    write_tables(spark, folder, {"web_orders": web_orders, "web_payments": web_payments})
    assert_matches_sql(job(spark, folder, out_dir=str(tmp_path / "out")), folder, sql)


def test_histogram_does_not_depend_on_the_buckets(spark):
    posts = table(spark, "feedback_posts", [
        rec(i, location="L" if i % 4 else "M", rating=(i * 5) % 7 - 1, feedback="x") for i in range(40)])
    minutes, seconds = (sorted(map(tuple, feedback.running_histogram(posts, bucket_seconds=n).collect())) for n in (60, 1))
    assert minutes == seconds and len(minutes) == 40


def test_histogram_of_posts_without_rating(spark):
    posts = table(spark, "feedback_posts", [rec(0, location="L", rating=None), rec(1, location="L", rating=3),
                                            rec(2, location="M", rating=None)])
    got = {r.msg_offset: (r.average_rating, r.rating_map) for r in feedback.running_histogram(posts).collect()}
    assert got == {0: (None, {}), 1: (3.0, {3: 1}), 2: (None, {})}


def test_redelivery_report_tells_identical_copies_from_differing_rows(spark):
    from tillwave.plans import records

    moves = table(spark, "stock_moves", [
        rec(0, item="I", type="ADD", quantity=1), rec(0, item="I", type="ADD", quantity=1),
        rec(1, item="I", type="ADD", quantity=1), rec(1, item="I", type=None, quantity=1),
        rec(2, item="I", type="ADD", quantity=1)])
    votes_log = table(spark, "flash_votes", [rec(0, customer_id="c", item_name=None)] * 3)
    got = sorted(tuple(r) for r in records.redelivery_report_over({"stock_moves": moves,
                                                                  "flash_votes": votes_log}).collect())
    assert got == [("flash_votes", None, 0, 0, 3, True), ("stock_moves", None, 0, 0, 2, True),
                   ("stock_moves", None, 0, 1, 2, False)]
