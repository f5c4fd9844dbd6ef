"""What jobs add to their outputs when they run again with new records.

All records are made up for the tests.
"""

from tests.helpers import table, write_tables
from tests.test_streaming import add_installment, rec
from tillwave.plans import archive, customers, intake, inventory, votes
from tillwave.sinks.outputs import Outputs, by_folder
from tillwave.streaming import commodity, updates


def test_only_changed_totals_are_published(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    moves = [rec(1, item="a", quantity=5, type="ADD"), rec(2, item="b", quantity=1, type="ADD")]
    for new in (moves, [moves[0], rec(0, 1, item="a", quantity=2)], []):
        if new:
            add_installment(table(spark, "stock_moves", new), tables, "stock_moves")
        got = updates.inventory_gross_stream(spark, tables, out_dir=out)
    assert {tuple(r) for r in got.collect()} == {("a", 7), ("b", 1)}
    published = spark.read.parquet(f"{out}/totals/changes").collect()
    assert sorted((r.batch_id, r.item, r.total_quantity) for r in published) == [(0, "a", 5), (0, "b", 1), (1, "a", 7)]


def test_withdrawn_votes_are_published_as_a_deletion(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for i, color in enumerate(["red", None]):
        vote = rec(i, msg_topic="web-vote-color", msg_key="u", color=color)
        add_installment(table(spark, "design_votes", [vote | {"vote_date_time": vote["msg_time"]}]), tables, "vote_changes")
        got = updates.design_vote_changelog_stream(spark, tables, out_dir=out).collect()
        assert [tuple(r) for r in got] == [("u", color, None, color is None)]
    assert spark.read.parquet(f"{out}/changelog/changes").count() == 2


def test_orders_are_routed_once_across_restarts(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    order = {"credit_card_number": "1234567890123456", "order_location": "Oslo", "order_number": "N",
             "item_name": "Plastic Cup", "price": 1, "quantity": 1}
    for offsets in ([5], [5, 1]):
        add_installment(table(spark, "order_events", [rec(i, **order) for i in offsets]), tables, "order_events")
        got = commodity.commodity_routing_stream(spark, tables, out_dir=out)
    assert sorted((r.route, r.msg_offset) for r in got.collect()) == [
        ("plastic", 1), ("plastic", 5), ("storage", 1), ("storage", 5)]


def test_archive_takes_only_new_records(spark, tmp_path):
    out = Outputs(spark, "archive", str(tmp_path))
    for offsets in ([1, 2], [2, 3], []):
        records = table(spark, "design_votes", [rec(i, msg_topic=None if i == 2 else "t", color="c") for i in offsets])
        kept = archive.archived(out, records, "design_votes")
    assert sorted(r.msg_offset for r in kept.collect()) == [1, 2, 3]


def test_archive_writes_few_files_a_day(spark, tmp_path):
    out = Outputs(spark, "archive", str(tmp_path))
    records = table(spark, "flash_votes", [rec(i, customer_id="c") for i in range(200)]).repartition(40)
    assert archive.archived(out, records, "flash_votes").count() == 200
    assert len(list(tmp_path.glob("archive/flash_votes/archive_date=*/*.parquet"))) <= 8


def test_archive_drops_copies_in_the_shuffle_that_gathers_folders(spark, tmp_path):
    votes = [rec(i, part, msg_topic=topic, color="c") for i in range(20) for part in (0, None) for topic in ("t", None)]
    records = table(spark, "design_votes", votes + votes[:30]).repartition(5)
    assert archive.archived(Outputs(spark, "archive", str(tmp_path)), records, "design_votes").count() == 80
    once = by_folder(records, ["msg_topic", "msg_time"])
    assert once.count() == 80
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2  # one of them deals out the records of this test
    assert "Sort [msg_topic#" in plan  # by folder first, so that the writer need not sort again


def test_shop_requests_get_a_number_by_endpoint(spark, tmp_path):
    schema = ("request_id long, received_at timestamp, endpoint string, online_order_number string, "
              "payment_date_time timestamp, payment_method string, purchase_amount int, operating_system string, "
              "browser string, mobile_app_version string, location struct<latitude: double, longitude: double>")
    at = rec(0)["msg_time"].replace(microsecond=5)
    rows = [(1, at, "payment", "OL", None, "CARD", None, None, None, None, None)] * 2 + [
        (2, at, "purchase-web", None, None, None, 3, "os", "b", None, None),
        (3, at, "purchase-mobile", None, None, None, 3, "os", None, "v", (1.0, None)),
        (4, at, "purchase-mobile", None, None, None, 3, "os", None, "v", None),
        (5, at, None, None, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/shop_requests.parquet")
    got = {r.request_id: r for r in intake.shop_intake(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()}
    assert {i: r.number[:-6] for i, r in got.items()} == {1: "PAY-", 2: "CP-WEB-", 3: "CP-MOBILE-"}
    assert got[1].payment_date_time.microsecond == 0 and got[3].latitude == 1.0
    rejected = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert {r.request_id: r.reasons for r in rejected} == {4: ["location_missing"], 5: ["endpoint_unknown"]}
    assert [r.key for r in spark.read.parquet(f"{tmp_path}/out/online-payment").collect()] == ["OL"]


def test_batch_totals_publish_what_changed(spark, tmp_path):
    out = str(tmp_path / "out")

    def run(job, name, rows, part):
        folder = write_tables(spark, str(tmp_path / f"{name}{part}"), {name: table(spark, name, rows)})
        return job(spark, folder, out_dir=f"{out}/{name}").collect()

    def published(folder):
        return sorted(map(tuple, spark.read.parquet(f"{out}/{folder}").collect()))

    moves = [rec(0, item="a", quantity=5, type="ADD"), rec(1, item="b", quantity=1, type="ADD")]
    for part, rows in enumerate([moves, moves + [rec(2, item="a", quantity=2, type="x")], moves + [rec(2, item="a", quantity=2, type="x")]]):
        run(inventory.inventory_net, "stock_moves", rows, part)
    assert published("stock_moves/totals_updates") == [("a", 3, 2), ("a", 5, 1), ("b", 1, 1)]

    cast = [rec(45, customer_id="c", item_name="pen"), rec(46, customer_id="c", item_name="cup")]
    for part in (1, 2):
        got = run(votes.flash_sale_gated_tally, "flash_votes", cast[:part], part)
    assert [tuple(r) for r in got] == [("cup", 1)]
    assert published("flash_votes/tally_updates") == [("cup", 1, 2), ("pen", 0, 2), ("pen", 1, 1)]

    wishes = [rec(i, msg_topic=customers.WISHLIST_TOPIC, customer_id=c, item_name=item, event_date_time=rec(i)["msg_time"])
              for i, (c, item) in enumerate([("c1", "pen"), ("c2", "pen"), ("c1", "cup")])]
    for part, rows in enumerate([wishes[:2], wishes[2:], wishes[:1]]):
        got = run(customers.customer_preferences, "pref_events", rows, part)
    assert {r.customer_id: sorted(r.wishlist_items) for r in got} == {"c1": ["cup", "pen"], "c2": ["pen"]}
    assert [(c, step) for c, _, step in published("pref_events/preferences")] == [("c1", 2), ("c1", 1), ("c2", 1)]
