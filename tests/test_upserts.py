"""Tables that keep what earlier runs wrote."""

from tests.helpers import table, ts, write_tables
from tillwave.plans import members, orders, votes


def rec(i, **fields):
    return {"msg_offset": i, "msg_partition": 0, "msg_time": ts(f"2025-04-15 10:00:{i:02d}"), **fields}


def test_flash_votes_of_two_runs_are_counted_together(spark, tmp_path):
    first, second, out = (str(tmp_path / name) for name in ("first", "second", "out"))
    write_tables(spark, first, {"flash_votes": table(spark, "flash_votes", [
        rec(1, customer_id="a", item_name="pen"), rec(2, customer_id="b", item_name="pen"),
        rec(5, customer_id="c", item_name="cup")])})
    write_tables(spark, second, {"flash_votes": table(spark, "flash_votes", [
        rec(3, customer_id="a", item_name=None), rec(4, customer_id="c", item_name="pen"),
        rec(6, customer_id="d", item_name="cup")])})

    def run(folder):
        return sorted(map(tuple, votes.flash_sale_tally(spark, folder, out_dir=out).collect()))

    assert run(first) == [("cup", 1), ("pen", 2)]
    assert run(second) == [("cup", 2), ("pen", 1)]
    written = spark.read.parquet(f"{out}/current_votes").count()
    assert run(first) == run(second) == [("cup", 2), ("pen", 1)]
    assert spark.read.parquet(f"{out}/current_votes").count() == written


def test_order_tables_keep_the_requests_of_earlier_runs(spark, tmp_path):
    out = str(tmp_path / "out")
    for request in (1, 2, 2):
        folder = str(tmp_path / str(request))
        write_tables(spark, folder, {"order_requests": table(spark, "order_requests", [
            {"request_id": request, "order_location": "Aden", "received_at": ts("2025-04-15 10:00:00"),
             "items": [{"item_name": "pen", "price": 1, "quantity": 2}] * 2},
            {"request_id": request + 10, "order_location": None, "items": []}])})
        lines = orders.order_intake(spark, folder, out_dir=out)
    assert sorted((r.request_id, r.line_no) for r in lines.collect()) == [(1, 0), (1, 1), (2, 0), (2, 1)]
    assert sorted(r.request_id for r in spark.read.parquet(f"{out}/order_headers").collect()) == [1, 2]
    assert spark.read.parquet(f"{out}/order_lines").count() == 4
    assert sorted(r.request_id for r in spark.read.parquet(f"{out}/quarantine").collect()) == [11, 12]


def test_joined_design_votes_publish_deletions(spark, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    at = ts("2025-04-15 10:00:00")
    color = {"msg_topic": votes.COLOR_TOPIC, "vote_date_time": at}
    write_tables(spark, folder, {"design_votes": table(spark, "design_votes", [
        rec(0, msg_key="a", color="red", **color), rec(1, msg_key="b", color="red", **color),
        rec(2, msg_key="b", color=None, **color), rec(3, msg_key="c", msg_topic=votes.COLOR_TOPIC, color="red")])})
    assert [r.username for r in votes.design_vote_left(spark, folder, out_dir=out).collect()] == ["a"]
    assert {r.key: r.value for r in spark.read.parquet(f"{out}/design_votes").collect()} == {
        "a": '{"color":"red","layout":null}', "b": None}
    votes.design_vote_tally(spark, folder, out_dir=out)
    assert [r.msg_offset for r in spark.read.parquet(f"{out}/quarantine").collect()] == [3]


def test_user_table_of_two_runs(spark, tmp_path):
    out = str(tmp_path / "out")
    user = {"msg_topic": members.PREMIUM_USER, "tombstone": False}
    for part, rows in enumerate([[rec(0, msg_key="a", level="gold", **user), rec(1, msg_key="b", level=None, **user)],
                                 [rec(2, msg_key="a", **(user | {"tombstone": True})), rec(3, msg_key="c", level="x", **user)]]):
        folder = write_tables(spark, str(tmp_path / str(part)), {"member_log": table(spark, "member_log", rows)})
        got = members.premium_user_table(spark, folder, out_dir=out)
    assert sorted(map(tuple, got.collect())) == [("b", None), ("c", "x")]
