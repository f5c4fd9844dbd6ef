"""Every batch job, and streams with a fixed result, against its reference SQL, run by DuckDB on the same tables."""

import os

import pytest

from tests.conftest import tables_root
from tests.helpers import assert_matches_sql
from tillwave.plans import archive, intake
from tillwave.plans import commodity, customers, feedback, inventory, members, orders, payments, promotions
from tillwave.plans import records, sales, votes
from tillwave.streaming import commodity as commodity_stream
from tillwave.streaming import updates

JOBS = [
    (commodity.commodity_three_outputs, commodity.THREE_OUTPUTS_SQL),
    (commodity.commodity_plastic_split, commodity.PLASTIC_SPLIT_SQL),
    (commodity.commodity_reward_by_location, commodity.REWARD_BY_LOCATION_SQL),
    (commodity.commodity_fraud_report, commodity.FRAUD_REPORT_SQL),
    (commodity.commodity_routing, commodity.FULL_ROUTING_SQL),
    (commodity.mask_order_stream, commodity.MASKED_ORDERS_SQL),
    (commodity.order_pattern_job, commodity.LINE_TOTALS_SQL),
    (orders.order_intake, orders.ORDER_LINES_SQL),
    (orders.request_to_routes, orders.REQUEST_ROUTES_SQL),
    (orders.order_bonus_reply, orders.BONUS_REPLY_SQL),
    (orders.order_event_validation, orders.VALIDATION_SQL),
    (orders.online_order_normalize, orders.ONLINE_ORDERS_SQL),
    (orders.online_payment_normalize, orders.ONLINE_PAYMENTS_SQL),
    (feedback.feedback_good_words, feedback.GOOD_WORDS_SQL),
    (feedback.feedback_words_by_location, feedback.GOOD_WORDS_BY_LOCATION_SQL),
    (feedback.feedback_sentiment, feedback.SENTIMENT_WORDS_SQL),
    (feedback.sentiment_count_by_location, feedback.SENTIMENT_BY_LOCATION_SQL),
    (feedback.sentiment_count_by_word, feedback.SENTIMENT_BY_WORD_SQL),
    (feedback.rating_running_average, feedback.RUNNING_AVERAGE_SQL),
    (feedback.feedback_rating_histogram, feedback.RUNNING_HISTOGRAM_SQL),
    (inventory.inventory_gross, inventory.GROSS_BY_ITEM_SQL),
    (inventory.inventory_net, inventory.NET_BY_ITEM_SQL),
    (inventory.inventory_tumbling, inventory.TUMBLING_NET_SQL),
    (inventory.inventory_hopping, inventory.HOPPING_NET_SQL),
    (inventory.late_stock_moves, inventory.LATE_MOVES_SQL),
    (inventory.inventory_net_updates, inventory.NET_UPDATES_SQL),
    (inventory.inventory_hour_corrections, inventory.HOUR_CORRECTIONS_SQL),
    (archive.topic_archive, archive.ARCHIVE_SQL),
    (intake.order_line_trace, intake.LINE_TRACE_SQL),
    (members.member_profile, members.MEMBER_PROFILES_SQL),
    (commodity_stream.commodity_routing_stream, commodity.FULL_ROUTING_SQL),
    (updates.inventory_gross_stream, inventory.GROSS_BY_ITEM_SQL),
    (updates.feedback_sentiment_stream, feedback.SENTIMENT_COUNTS_SQL),
    (updates.design_vote_changelog_stream, votes.DESIGN_CHANGELOG_SQL),
    (inventory.keyed_sink, inventory.MOVE_MESSAGES_SQL),
    (records.event_time, records.EVENT_TIMES_SQL),
    (records.redelivery_report, records.REDELIVERIES_SQL),
    (members.premium_user_table, members.PREMIUM_TABLE_SQL),
    (members.premium_users_current, members.PREMIUM_CURRENT_SQL),
    (members.premium_offer_inner, members.OFFER_INNER_SQL),
    (members.premium_offer_left, members.OFFER_LEFT_SQL),
    (members.premium_offer_global, members.OFFER_GLOBAL_SQL),
    (members.subscription_offer, members.SUBSCRIPTION_OFFER_SQL),
    (members.subscription_user_table, members.SUBSCRIPTION_TABLE_SQL),
    (customers.customer_preferences, customers.PREFERENCES_SQL),
    (customers.purchase_merge, customers.MERGED_PURCHASES_SQL),
    (payments.order_payment_inner, payments.MATCHED_SQL),
    (payments.order_payment_left, payments.MATCHED_LEFT_SQL),
    (payments.order_payment_outer, payments.MATCHED_FULL_SQL),
    (payments.payment_delay_by_method, payments.PAYMENT_DELAYS_SQL),
    (promotions.promotion_code_upper, promotions.STRICT_PROMOTIONS_SQL),
    (promotions.promotion_upper_raw, promotions.UPPER_RAW_SQL),
    (promotions.promotion_upper_lenient, promotions.UPPER_LENIENT_SQL),
    (promotions.type_dispatch, promotions.DISPATCH_SQL),
    (votes.design_vote_inner, votes.DESIGN_INNER_SQL),
    (votes.design_vote_left, votes.DESIGN_LEFT_SQL),
    (votes.design_vote_outer, votes.DESIGN_OUTER_SQL),
    (votes.design_vote_tally, votes.DESIGN_TALLY_SQL),
    (votes.flash_sale_tally, votes.FLASH_TALLY_SQL),
    (votes.flash_sale_gated_tally, votes.FLASH_GATED_TALLY_SQL),
    (votes.flash_sale_standings, votes.STANDINGS_SQL),
    (archive.topic_replay, archive.REPLAY_SQL),
    (payments.payment_reconciliation, payments.SETTLEMENT_SQL),
    (customers.wishlist_conversion, customers.WISH_CONVERSION_SQL),
    (sales.sales_report, sales.SALES_SQL),
    (sales.order_stock_check, sales.STOCK_AT_ORDER_SQL),
    (sales.items_bought_together, sales.BOUGHT_TOGETHER_SQL),
    (members.member_status_periods, members.STATUS_PERIODS_SQL),
    (records.quarantine_report, records.FIELD_QUALITY_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, tables, job, sql):
    folder = os.path.join(tables_root(), tables)
    assert_matches_sql(job(spark, folder), folder, sql)
