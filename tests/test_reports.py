"""Reports at their boundaries.  All records are made up for the tests."""

import datetime as dt
import random

from tests.helpers import assert_matches_sql, table, ts, write_tables
from tests.test_kept_by_day import partition_filters
from tests.test_streaming import rec
from tillwave.plans import archive, customers, members, payments, records, sales
from tillwave.sinks.outputs import Outputs

NOON = ts("2025-04-15 12:00:00")


def test_payments_at_the_edges_of_the_hour(spark, tmp_path):
    draw = random.Random(2)
    minutes = [-121, -120, -61, -60, -59, -1, 0, 1, 59, 60, 61, 119, 120, None]

    def at(minute):
        return None if minute is None else NOON + dt.timedelta(minutes=minute, microseconds=draw.choice([0, 0, 1, -1]))

    orders = [rec(i, online_order_number=f"O{i % 25}", total_amount=i, order_date_time=at(draw.choice(minutes))) for i in range(40)]
    paid = [rec(i, online_order_number=f"O{i % 45 + 3}", payment_date_time=at(draw.choice(minutes))) for i in range(60)]
    folder = write_tables(spark, str(tmp_path), {"web_orders": table(spark, "web_orders", orders + orders[:2]),
                                                 "web_payments": table(spark, "web_payments", paid + paid[:2])})
    got = payments.payment_reconciliation(spark, folder, out_dir=str(tmp_path / "out"))
    assert {r.status for r in got.collect()} == {"no_order", "unpaid", "unmatched", "paid", "paid_again"}
    assert_matches_sql(got, folder, payments.SETTLEMENT_SQL)


def test_orders_see_the_stock_of_their_moment(spark):
    moves = table(spark, "stock_moves", [rec(0, item="pen", type="add", quantity=10, t=ts("2025-04-15 09:00:00")),
                                         rec(1, item="pen", type="REMOVE", quantity=4, t=ts("2025-04-15 11:00:00")),
                                         rec(2, item="pen", type=None, quantity=99, t=ts("2025-04-15 08:00:00"))])
    hours = {8: None, 9: 10, 10: 10, 11: 6, 12: 6}
    lines = [rec(hour, item_name="pen", quantity=8, t=ts(f"2025-04-15 {hour:02d}:00:00")) for hour in hours]
    got = sales.stock_at_order(table(spark, "order_events", lines + [rec(20, item_name=None, quantity=1)]), moves).collect()
    assert {r.msg_offset: r.stock for r in got} == hours | {20: None}
    assert {r.msg_offset: r.short for r in got} == {8: None, 9: False, 10: False, 11: True, 12: True, 20: None}


def test_sales_count_an_order_once_at_each_level(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 50)  # several tasks share the lines
    draw = random.Random(5)
    lines = [rec(i, partition=i % 3, order_number=f"N{draw.choice([0, i % 60])}", order_location=draw.choice(["Oslo", "Rome", None]),
                 item_name=draw.choice(["Plastic cup", " plastic", "pen", None]), price=2**31 - 1, quantity=draw.choice([1, -3, 2**31 - 1]),
                 order_date_time=NOON + dt.timedelta(hours=draw.randrange(60))) for i in range(400)]
    events = table(spark, "order_events", lines + lines[:90])
    folder = write_tables(spark, str(tmp_path), {"order_events": events})
    assert_matches_sql(sales.sales_report(spark, folder, out_dir=str(tmp_path / "out")), folder, sales.SALES_SQL)
    copied = [step for step in sales.sales(events)._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand [" in step]
    assert copied and not any("order_number" in step for step in copied)  # totals are copied for the levels, orders are not


def test_median_wait_of_wishes(spark):
    cart, wish, events = customers.CART_TOPIC, customers.WISHLIST_TOPIC, []
    for i, wait in enumerate([5, 5, 5, 70, 300, 4000, None, -10]):
        events.append(rec(2 * i, msg_topic=wish, customer_id=f"c{i}", item_name="pen", event_date_time=NOON))
        if wait is not None:
            events.append(rec(2 * i + 1, msg_topic=cart, customer_id=f"c{i}", item_name="pen",
                              event_date_time=NOON + dt.timedelta(seconds=wait)))
    events.append(rec(99, msg_topic=wish, customer_id="c", item_name="cup", event_date_time=NOON))
    got = customers.wish_conversion(table(spark, "pref_events", events)).collect()
    assert sorted(map(tuple, got)) == [("cup", 1, 0, None), ("pen", 8, 6, 37.5)]


def test_a_replay_opens_only_its_days_and_repeats_itself(spark, tmp_path):
    out = Outputs(spark, "archive", str(tmp_path))
    votes = [rec(i, partition=i % 2, customer_id="c", item_name="x", t=NOON + dt.timedelta(hours=7 * (i % 12))) for i in range(40)]
    kept = archive.archived(out, table(spark, "flash_votes", votes + votes[:5]), "flash_votes")
    day = dt.date(2025, 4, 16)
    first, again = (archive.replayed(kept, day, day) for _ in range(2))
    assert "archive_date" in partition_filters(first)
    order = [(r.msg_time, r.msg_partition, r.msg_offset) for r in sorted(first.collect(), key=lambda r: r.replay_no)]
    expected = sorted((v["msg_time"].replace(tzinfo=None), v["msg_partition"], v["msg_offset"]) for v in votes if v["msg_time"].date() == day)
    assert order == expected and sorted(first.collect()) == sorted(again.collect())
    assert archive.replayed(kept, dt.date(2025, 1, 1), dt.date(2026, 1, 1)).count() == 40


def test_periods_of_a_status(spark):
    user, bought = members.PREMIUM_USER, members.PREMIUM_PURCHASE
    hours = [(0, "gold"), (1, "gold"), (30, None), (60, "free"), (60, "gold"), (90, "deleted"), (91, "deleted"), (120, "gold")]
    log = [rec(i, msg_topic=user, msg_key="ann", tombstone=level == "deleted", level=None if level == "deleted" else level,
               t=NOON + dt.timedelta(hours=hour)) for i, (hour, level) in enumerate(hours)]
    log += [rec(i, msg_topic=bought, username="ann", tombstone=False, t=NOON + dt.timedelta(hours=hour))
            for i, hour in enumerate([-1, 0, 29, 30, 60, 89, 90, 119, 500])]
    got = members.status_periods(table(spark, "member_log", log + log[:3] + log[-3:])).collect()
    noon = NOON.replace(tzinfo=None)
    found = sorted(((r.valid_from - noon) // dt.timedelta(hours=1), r.valid_to and (r.valid_to - noon) // dt.timedelta(hours=1),
                    r.status, r.purchases) for r in got)
    assert found == [(0, 30, "gold", 2), (30, 60, None, 1), (60, 90, "gold", 2), (120, None, "gold", 1)]


def test_items_of_the_same_orders(spark):
    orders = {"1": ["y", "x", "x"], "2": ["x", "y", None], "3": ["z"], "4": [None]}
    lines = [(number, item) for number, items in orders.items() for item in items]
    events = table(spark, "order_events", [rec(i, order_number=n, item_name=item) for i, (n, item) in enumerate(lines)])
    assert [tuple(r) for r in sales.together(sales.basket_lines(events), 3).collect()] == [("x", "y", 2, 2, 2, 1.5)]


def test_failing_records_are_kept_for_repair(spark, tmp_path):
    texts = ['{"a": 1, "a": 2}', ' {} ', None, "", "[]", "{'a': 1}", '{"a": NaN}', '{"a": 1} x', '{"a": "\t"}']
    promos = table(spark, "promo_records", [rec(i, value=text) for i, text in enumerate(texts)])
    assert {r.msg_offset for r in records.failing_records(promos, "promo_records").collect()} == set(range(2, 9))
    card = "1234567890123456"  # made up for the test
    orders = table(spark, "order_events", [rec(0, credit_card_number=card), rec(0, credit_card_number=card),
                                           rec(1), rec(2, credit_card_number=card, order_location="Oslo")])
    found = {r.msg_offset: r for r in records.failing_records(orders, "order_events").collect()}
    assert found[0].failed_fields == ["order_location"] and found[0].credit_card_number == "*" * 12 + "3456"
    assert found[1].failed_fields == ["credit_card_number", "order_location"] and len(found) == 2
