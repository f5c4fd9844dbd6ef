"""Streams that keep results by day: equal to the batch job in any order of arrival, at the cost of the days touched.

All records are made up for the tests.
"""

import datetime as dt
import random
import re

import pytest

from tests.helpers import table, ts
from tests.test_streaming import add_installment
from tillwave.plans import feedback, members, payments
from tillwave.sinks.outputs import Outputs
from tillwave.streaming import offers, ratings
from tillwave.streaming import payments as stream_payments

START = ts("2025-04-10 00:00:00")


def post(i, day):
    time = START + dt.timedelta(days=day, seconds=i * 977 % 86400)
    return {"msg_partition": i % 3, "msg_offset": i, "msg_time": time, "feedback": "x",
            "location": None if i % 17 == 0 else "hot" if i % 3 else f"L{i % 4}", "rating": i * 7 % 6}


def files_by_day(folder):
    found = {}
    for path in folder.rglob("*.parquet"):
        if day := re.search(r"day=(\d+)", str(path)):
            found.setdefault(int(day[1]), set()).add(path)
    return found


def partition_filters(df):
    """The partition columns by which the scan chooses the folders to open."""
    plan = df._jdf.queryExecution().executedPlan().treeString()
    return set(re.findall(r"[a-z_]+(?=#)", re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plan)[1]))


@pytest.mark.parametrize("job, batch_job, kept", [
    (ratings.rating_running_average_stream, feedback.running_average, "ratings"),
    (ratings.feedback_rating_histogram_stream, feedback.running_histogram, "histograms")])
def test_running_ratings_cost_the_days_touched(spark, tmp_path, job, batch_job, kept):
    tables, out = str(tmp_path / "tables"), tmp_path / "out"
    days = [post(i, i % 6) for i in range(240)]
    random.Random(1).shuffle(days)
    late = [post(1000 + i, 2) for i in range(7)] + days[:3]  # one day again, and copies of delivered records
    late = [row for row in late if row["msg_time"].day == 12] + [days[0]]
    add_installment(table(spark, "feedback_posts", days), tables, "feedback_posts")
    job(spark, tables, out_dir=str(out)).collect()
    before = files_by_day(out / kept)
    add_installment(table(spark, "feedback_posts", late), tables, "feedback_posts")
    got = job(spark, tables, out_dir=str(out)).collect()
    after = files_by_day(out / kept)
    touched = {(row["msg_time"] - ts("1970-01-01 00:00:00")).days for row in late}
    assert 0 < len(touched) < 3 and {day for day in after if after[day] != before.get(day)} <= touched
    expected = batch_job(table(spark, "feedback_posts", days + late)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, expected), key=str)
    again = job(spark, tables, out_dir=str(out)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, expected), key=str)
    assert files_by_day(out / kept) == after


def test_only_the_days_asked_for_are_opened(spark, tmp_path):
    from tillwave.streaming.buckets import DayTable

    rows = spark.createDataFrame([(i, i % 5) for i in range(50)], "n int, day int")
    kept = DayTable(Outputs(spark, "job", str(tmp_path)), "kept", rows.schema)
    kept.put(rows, 0, range(5))
    kept.put(rows.where("day = 3").limit(2), 1, [3, 4])
    assert "day" in partition_filters(kept.of_days([1, 2])) and kept.of_days([1, 2]).count() == 20
    current = [row.day for row in kept.current().collect()]
    assert [current.count(day) for day in range(5)] == [10, 10, 10, 2, 0]
    assert {"day", "batch"} <= partition_filters(kept.current())


def test_late_payments_settle_unpaid_orders(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), tmp_path / "out"
    draw = random.Random(3)

    def order(i, number, time):
        return {"msg_partition": 0, "msg_offset": i, "msg_time": START, "online_order_number": number, "order_date_time": time, "total_amount": i}

    def paid(i, number, time):
        return {"msg_partition": 0, "msg_offset": i, "msg_time": START, "online_order_number": number, "payment_date_time": time,
                "payment_number": f"P{i}"}

    times = [START + dt.timedelta(days=i % 6, minutes=draw.choice([-50, -20, 0, 30, 600])) for i in range(60)]
    orders = [order(i, f"O{i % 40}", time) for i, time in enumerate(times)] + [order(90, None, START), order(91, "O1", None)]
    made = [paid(i, f"O{i % 45}", times[i % 60] + dt.timedelta(minutes=draw.choice([-61, -60, 0, 45, 60, 61]))) for i in range(60)]
    made += [paid(90, "O2", None), made[0]]
    parts = [(orders[:40], made[:5]), ([], made[5:30]), (orders[40:], []), (orders[3:4], made[30:])]
    for some_orders, some_payments in parts:
        if some_orders:
            add_installment(table(spark, "web_orders", some_orders), tables, "web_orders")
        if some_payments:
            add_installment(table(spark, "web_payments", some_payments), tables, "web_payments")
        got = stream_payments.order_payment_outer_stream(spark, tables, out_dir=str(out))
    expected = payments.match_payments(table(spark, "web_orders", orders), table(spark, "web_payments", made), how="full")
    assert got.columns == expected.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert spark.read.parquet(f"{out}/quarantine").count() == 2
    first = files_by_day(out / "matches")
    add_installment(table(spark, "web_payments", [paid(99, "O7", START + dt.timedelta(days=3, hours=12))]), tables, "web_payments")
    stream_payments.order_payment_outer_stream(spark, tables, out_dir=str(out)).collect()
    changed = [day for day, files in files_by_day(out / "matches").items() if files != first.get(day)]
    assert changed == [(START - ts("1970-01-01 00:00:00")).days + 3]


def member_records():
    """Users who change state within and across days, and buy before, between and after; one of them holds most records."""
    draw, rows = random.Random(9), []
    for i in range(300):
        kind = draw.choice(["premium", "subscription"])
        user = draw.choice(["hot", "hot", "u1", "u2", None])
        row = {"msg_partition": i % 2, "msg_offset": i, "msg_time": START + dt.timedelta(hours=draw.randrange(6 * 24)), "tombstone": False}
        if draw.random() < 0.4:
            row |= {"msg_topic": f"{kind}-user", "msg_key": user, "tombstone": draw.random() < 0.2}
            if not row["tombstone"]:
                row |= {"level": draw.choice(["Gold", "diamond", "silver", None])} if kind == "premium" else {"duration": draw.choice(["annual", None])}
        else:
            row |= {"msg_topic": f"{kind}-purchase", "username": user, "purchase_number": f"N{i}", "subscription_number": f"S{i}"}
        rows.append(row)
    return rows


@pytest.mark.parametrize("job, batch_job", [
    (offers.premium_offer_stream, members.premium_offers_inner), (offers.premium_offer_left_stream, members.premium_offers_left),
    (offers.premium_offer_global_stream, members.premium_offers_global), (offers.subscription_offer_stream, members.subscription_offers)])
def test_offers_in_any_order_of_arrival(spark, tmp_path, job, batch_job):
    tables, out, rows = str(tmp_path / "tables"), tmp_path / "out", member_records()
    late = [row for row in rows[:200] if row["msg_time"].day == 12]
    for part in ([row for row in rows[:200] if row not in late], rows[200:] + rows[:2], late):
        before = files_by_day(out / "purchases")
        add_installment(table(spark, "member_log", part), tables, "member_log")
        got = job(spark, tables, out_dir=str(out))
    expected = sorted(map(tuple, batch_job(table(spark, "member_log", rows)).collect()), key=str)
    assert len(expected) > 20 and sorted(map(tuple, got.collect()), key=str) == expected
    assert {day for day, files in files_by_day(out / "purchases").items() if files != before.get(day)} == {
        (ts("2025-04-12 00:00:00") - ts("1970-01-01 00:00:00")).days}
    assert spark.read.parquet(f"{out}/offers").count() == len(expected)


def test_subscription_states_are_a_table_of_ranges(spark, tmp_path):
    from tests.helpers import write_tables

    folder = write_tables(spark, str(tmp_path / "tables"), {"member_log": table(spark, "member_log", member_records())})
    got = members.subscription_offer(spark, folder, out_dir=str(tmp_path / "out"))
    expected = members.subscription_offers(table(spark, "member_log", member_records()))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    ranges = spark.read.parquet(f"{tmp_path}/out/user_states")
    assert ranges.where("to_day IS NULL").count() == ranges.select("username").distinct().count()
    assert ranges.groupBy("username", "after_day").count().where("count > 1").count() == 0
    plan = got._jdf.queryExecution().executedPlan().treeString()
    assert re.search(r"BroadcastHashJoin .*after_day", plan)  # every task has the user table
