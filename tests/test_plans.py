"""Shape of the batch plans: no Python in the hot path, no cartesian products,
no window over a single partition, and filters pushed to the Parquet scan."""

import os

import pytest

from tests.conftest import tables_root
from tillwave.plans import commodity, customers, feedback, inventory, members, orders, payments, promotions
from tillwave.plans import records, votes

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "SinglePartition")

# The computation of each job, on the tables it reads.
TRANSFORMS = {
    "full_routing": (commodity.full_routing, ["order_events"]),
    "three_outputs": (commodity.three_outputs, ["order_events"]),
    "order_pattern": (commodity.order_pattern, ["order_events"]),
    "intake": (orders.intake, ["order_requests"]),
    "requests_to_routes": (orders.requests_to_routes, ["order_requests"]),
    "bonus_reply": (orders.bonus_reply, ["order_events"]),
    "validation_problems": (orders.validation_problems, ["order_events"]),
    "good_words": (feedback.good_words, ["feedback_posts"]),
    "sentiment_by_location": (feedback.sentiment_by_location, ["feedback_posts"]),
    "sentiment_by_word": (feedback.sentiment_by_word, ["feedback_posts"]),
    "running_average": (feedback.running_average, ["feedback_posts"]),
    "running_histogram": (feedback.running_histogram, ["feedback_posts"]),
    "gross_by_item": (inventory.gross_by_item, ["stock_moves"]),
    "net_by_item": (inventory.net_by_item, ["stock_moves"]),
    "windowed_net": (inventory.windowed_net, ["stock_moves"]),
    "hopping_net": (lambda m: inventory.windowed_net(m, "1 hour", "20 minutes"), ["stock_moves"]),
    "late_moves": (inventory.late_moves, ["stock_moves"]),
    "net_updates": (inventory.net_updates, ["stock_moves"]),
    "premium_table": (members.premium_table, ["member_log"]),
    "premium_offers_inner": (members.premium_offers_inner, ["member_log"]),
    "premium_offers_left": (members.premium_offers_left, ["member_log"]),
    "premium_offers_global": (members.premium_offers_global, ["member_log"]),
    "subscription_offers": (members.subscription_offers, ["member_log"]),
    "preferences": (customers.preferences, ["pref_events"]),
    "merged_purchases": (customers.merged_purchases, ["app_purchases"]),
    "match_inner": (lambda o, p: payments.match_payments(o, p, "inner"), ["web_orders", "web_payments"]),
    "match_full": (lambda o, p: payments.match_payments(o, p, "full"), ["web_orders", "web_payments"]),
    "strict_promotions": (lambda r: promotions.strict_promotions(r).valid, ["promo_records"]),
    "dispatch": (promotions.dispatch, ["promo_records"]),
    "design_outer": (lambda v: votes.design_join(v, "outer"), ["design_votes"]),
    "design_tally": (votes.design_tally, ["design_votes"]),
    "flash_tally": (votes.tally, ["flash_votes"]),
    "redeliveries": (lambda t: records.redeliveries(t, "stock_moves"), ["stock_moves"]),
}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def load(spark, names):
    folder = os.path.join(tables_root(), "sf0.001")
    return [spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in names]


@pytest.mark.parametrize("name", sorted(TRANSFORMS))
def test_batch_plan_stays_in_the_jvm_and_partitioned(spark, name):
    fn, tables = TRANSFORMS[name]
    plan = plan_of(fn(*load(spark, tables)))
    for word in FORBIDDEN:
        assert word not in plan, f"{word} in plan of {name}"


def test_filters_and_columns_reach_the_scan(spark):
    (flash,) = load(spark, ["flash_votes"])
    plan = plan_of(votes.tally(votes.gate(flash)))
    assert "PushedFilters: [IsNotNull(msg_time), GreaterThanOrEqual(msg_time" in plan
    assert "ReadSchema: struct<msg_offset:bigint,msg_partition:int,msg_time:timestamp,customer_id:string," \
           "item_name:string>" in plan


def test_routing_reads_the_topic_once(spark):
    (events,) = load(spark, ["order_events"])
    checked = commodity.checked_orders(events, require_location=True)
    routed = commodity.route_with_quarantine(
        checked, [*commodity.plastic_routes(), commodity.fraud_route()])
    plan = plan_of(routed)
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_redelivery_report_is_one_aggregation_without_a_join(spark):
    tables = dict(zip(records.TOPIC_TABLES, load(spark, list(records.TOPIC_TABLES))))
    plan = plan_of(records.redelivery_report_over(tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan


def test_interval_join_partitions_on_key_and_time_bucket(spark):
    orders, pays = load(spark, ["web_orders", "web_payments"])
    plan = plan_of(payments.match_payments(orders, pays, "inner"))
    assert "_ij_bucket" in plan
    for line in plan.splitlines():
        if "Exchange hashpartitioning(o_number" in line or "Exchange hashpartitioning(p_number" in line:
            assert "_ij_bucket" in line
