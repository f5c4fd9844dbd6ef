"""Run one job from the command line.

    spark-submit --py-files tillwave.zip -m tillwave <job> <tables_dir> [--out DIR]
    python -m tillwave <job> <tables_dir> [--out DIR]

The job reads the topic tables in ``tables_dir``, writes its outputs below
``--out`` (or below a fresh folder under ``spark.checkpoint.dir``) and prints
the folder and the number of rows of its primary output.  ``--list`` prints
the job names.
"""

from __future__ import annotations

import argparse
import sys

from tillwave.plans import commodity, customers, feedback, inventory, members, orders, payments, promotions
from tillwave.plans import archive, intake, records, sales, votes
from tillwave.streaming import commodity as commodity_stream
from tillwave.streaming import inventory as inventory_stream
from tillwave.streaming import offers as offers_stream
from tillwave.streaming import payments as payments_stream
from tillwave.streaming import promotions as promotions_stream
from tillwave.streaming import ratings as ratings_stream
from tillwave.streaming import tables as tables_stream
from tillwave.streaming import updates as updates_stream
from tillwave.streaming import votes as votes_stream

# Jobs that take an output folder, by name.
JOBS = {
    "commodity_three_outputs": commodity.commodity_three_outputs,
    "commodity_plastic_split": commodity.commodity_plastic_split,
    "commodity_reward_by_location": commodity.commodity_reward_by_location,
    "commodity_fraud_report": commodity.commodity_fraud_report,
    "commodity_routing": commodity.commodity_routing,
    "mask_order_stream": commodity.mask_order_stream,
    "order_pattern": commodity.order_pattern_job,
    "order_intake": orders.order_intake,
    "request_to_routes": orders.request_to_routes,
    "order_bonus_reply": orders.order_bonus_reply,
    "order_event_validation": orders.order_event_validation,
    "feedback_good_words": feedback.feedback_good_words,
    "feedback_words_by_location": feedback.feedback_words_by_location,
    "feedback_sentiment": feedback.feedback_sentiment,
    "sentiment_count_by_location": feedback.sentiment_count_by_location,
    "sentiment_count_by_word": feedback.sentiment_count_by_word,
    "rating_running_average": feedback.rating_running_average,
    "feedback_rating_histogram": feedback.feedback_rating_histogram,
    "inventory_gross": inventory.inventory_gross,
    "inventory_net": inventory.inventory_net,
    "inventory_tumbling": inventory.inventory_tumbling,
    "inventory_hopping": inventory.inventory_hopping,
    "late_stock_moves": inventory.late_stock_moves,
    "inventory_net_updates": inventory.inventory_net_updates,
    "keyed_sink": inventory.keyed_sink,
    "event_time": records.event_time,
    "premium_user_table": members.premium_user_table,
    "premium_users_current": members.premium_users_current,
    "premium_offer_inner": members.premium_offer_inner,
    "premium_offer_left": members.premium_offer_left,
    "premium_offer_global": members.premium_offer_global,
    "subscription_offer": members.subscription_offer,
    "subscription_user_table": members.subscription_user_table,
    "customer_preferences": customers.customer_preferences,
    "purchase_merge": customers.purchase_merge,
    "order_payment_inner": payments.order_payment_inner,
    "order_payment_left": payments.order_payment_left,
    "order_payment_outer": payments.order_payment_outer,
    "payment_delay_by_method": payments.payment_delay_by_method,
    "promotion_code_upper": promotions.promotion_code_upper,
    "promotion_upper_raw": promotions.promotion_upper_raw,
    "promotion_upper_lenient": promotions.promotion_upper_lenient,
    "type_dispatch": promotions.type_dispatch,
    "design_vote_inner": votes.design_vote_inner,
    "design_vote_left": votes.design_vote_left,
    "design_vote_outer": votes.design_vote_outer,
    "design_vote_tally": votes.design_vote_tally,
    "flash_sale_tally": votes.flash_sale_tally,
    "flash_sale_gated_tally": votes.flash_sale_gated_tally,
    "inventory_tumbling_stream": inventory_stream.inventory_tumbling_stream,
    "inventory_hopping_stream": inventory_stream.inventory_hopping_stream,
    "resumable_stock_totals": inventory_stream.resumable_stock_totals,
    "order_payment_outer_stream": payments_stream.order_payment_outer_stream,
    "design_vote_tally_stream": votes_stream.design_vote_tally_stream,
    "flash_sale_tally_stream": votes_stream.flash_sale_tally_stream,
    "flash_sale_gated_tally_stream": votes_stream.flash_sale_gated_tally_stream,
    "rating_running_average_stream": ratings_stream.rating_running_average_stream,
    "feedback_rating_histogram_stream": ratings_stream.feedback_rating_histogram_stream,
    "premium_offer_stream": offers_stream.premium_offer_stream,
    "subscription_offer_stream": offers_stream.subscription_offer_stream,
    "premium_user_table_stream": tables_stream.premium_user_table_stream,
    "subscription_user_table_stream": tables_stream.subscription_user_table_stream,
    "customer_preferences_stream": tables_stream.customer_preferences_stream,
    "promotion_code_upper_stream": promotions_stream.promotion_code_upper_stream,
    "shop_intake": intake.shop_intake,
    "order_line_trace": intake.order_line_trace,
    "topic_archive": archive.topic_archive,
    "topic_replay": archive.topic_replay,
    "payment_reconciliation": payments.payment_reconciliation,
    "wishlist_conversion": customers.wishlist_conversion,
    "flash_sale_standings": votes.flash_sale_standings,
    "sales_report": sales.sales_report,
    "order_stock_check": sales.order_stock_check,
    "items_bought_together": sales.items_bought_together,
    "member_status_periods": members.member_status_periods,
    "quarantine_report": records.quarantine_report,
    "inventory_hour_corrections": inventory.inventory_hour_corrections,
    "member_profile": members.member_profile,
    "commodity_routing_stream": commodity_stream.commodity_routing_stream,
    "inventory_gross_stream": updates_stream.inventory_gross_stream,
    "feedback_sentiment_stream": updates_stream.feedback_sentiment_stream,
    "design_vote_changelog_stream": updates_stream.design_vote_changelog_stream,
}

# Jobs that only compute a result; ``--out`` writes it as one table.
REPORTS = {
    "online_order_normalize": orders.online_order_normalize,
    "online_payment_normalize": orders.online_payment_normalize,
    "redelivery_report": records.redelivery_report,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillwave", description="Run one retail event job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <topic>.parquet tables")
    parser.add_argument("--out", help="output folder (default: a new folder under spark.checkpoint.dir)")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted([*JOBS, *REPORTS])))
        return 0
    if not args.job or not args.tables_dir:
        parser.error("job and tables_dir are required")
    if args.job not in JOBS and args.job not in REPORTS:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tillwave-{args.job}").getOrCreate()
    if args.job in JOBS:
        result = JOBS[args.job](spark, args.tables_dir, out_dir=args.out)
    else:
        result = REPORTS[args.job](spark, args.tables_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            result = spark.read.parquet(args.out)
    print(f"{args.job}: {result.count()} rows" + (f", outputs in {args.out}" if args.out else ""))
    return 0


if __name__ == "__main__":
    sys.exit(main())
