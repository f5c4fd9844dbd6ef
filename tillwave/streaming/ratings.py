"""Running ratings per location on a stream.

The running value of a post is that within its day, which is kept, combined
with the totals of its location over all earlier days.  So new posts cost the
days they fall on, and a late one still counts in every later value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwave.functions.numbers import round_tenth_half_up
from tillwave.plans.feedback import rating_sums, running_histogram
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import distinct_records
from tillwave.streaming.buckets import DAY, Compute, kept_by_day
from tillwave.streaming.sources import stream_table


def _kept(spark: SparkSession, job: str, tables_dir: str, out_dir: str | None, max_files_per_trigger: int | None,
          tables: dict[str, Compute]) -> dict[str, DataFrame]:
    use_utc(spark)
    posts = stream_table(spark, tables_dir, "feedback_posts", max_files_per_trigger=max_files_per_trigger)
    return kept_by_day(Outputs(spark, job, out_dir), posts, F.col("msg_time"), tables,
                       checks={"location_missing": F.col("location").isNull()})


def _by_location_and_day(posts: DataFrame) -> DataFrame:
    """Posts whose location counts anew each day."""
    return posts.withColumn("location", F.struct("location", DAY))


def _sums_of_day(posts: DataFrame, _: Mapping[str, DataFrame]) -> DataFrame:
    return rating_sums(_by_location_and_day(posts)).select(
        "msg_partition", "msg_offset", "location.location", "rating_sum", "rating_count", f"location.{DAY}")


def _day_totals(_: DataFrame, done: Mapping[str, DataFrame]) -> DataFrame:
    return done["ratings"].groupBy("location", DAY).agg(
        F.max_by("rating_sum", "rating_count").alias("rating_sum"), F.max("rating_count").alias("rating_count"))


def rating_running_average_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The mean rating of each post's location up to that post, for all posts so far."""
    kept = _kept(spark, "rating_running_average_stream", tables_dir, out_dir, max_files_per_trigger,
                 {"ratings": _sums_of_day, "totals": _day_totals})
    earlier = Window.partitionBy("location").orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    before = kept["totals"].select("location", DAY, *[
        F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in ("rating_sum", "rating_count")])
    average = (F.coalesce("rating_sum", F.lit(0)) + F.col("rating_sum_before")) / (F.col("rating_count") + F.col("rating_count_before"))
    return kept["ratings"].join(before, ["location", DAY]).select(
        "msg_partition", "msg_offset", "location", round_tenth_half_up(average).alias("average_rating"))


def _histograms_of_day(posts: DataFrame, _: Mapping[str, DataFrame]) -> DataFrame:
    return running_histogram(_by_location_and_day(posts)).select(
        "msg_partition", "msg_offset", "location.location", "rating_map", f"location.{DAY}")


def _day_counts(posts: DataFrame, _: Mapping[str, DataFrame]) -> DataFrame:
    return (distinct_records(posts).where("location IS NOT NULL AND rating IS NOT NULL")
            .groupBy("location", DAY, "rating").agg(F.count("*").alias("posts")))


def feedback_rating_histogram_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """How often each rating was given at each post's location up to that post, with their mean."""
    kept = _kept(spark, "feedback_rating_histogram_stream", tables_dir, out_dir, max_files_per_trigger,
                 {"histograms": _histograms_of_day, "totals": _day_counts})
    counts = kept["totals"]
    # Every rating of a location on every day it has posts, so that a count carries over days without that rating.
    grid = (counts.select("location", DAY).distinct().join(counts.select("location", "rating").distinct(), "location")
            .join(counts, ["location", DAY, "rating"], "left"))
    earlier = Window.partitionBy("location", "rating").orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    before = (grid.withColumn("posts", F.sum("posts").over(earlier)).where("posts > 0").groupBy("location", DAY)
              .agg(F.map_from_entries(F.collect_list(F.struct("rating", "posts"))).alias("before")))
    both = F.expr("""map_from_entries(array_sort(map_entries(map_zip_with(
        rating_map, coalesce(before, map_from_entries(CAST(array() AS ARRAY<STRUCT<k: INT, v: BIGINT>>))),
        (rating, today, earlier) -> coalesce(today, 0L) + coalesce(earlier, 0L)))))""")
    merged = kept["histograms"].join(before, ["location", DAY], "left").withColumn("rating_map", both)
    weighted = F.expr("aggregate(map_entries(rating_map), 0L, (total, entry) -> total + entry.key * entry.value)")
    count = F.expr("aggregate(map_values(rating_map), 0L, (total, posts) -> total + posts)")
    return merged.select("msg_partition", "msg_offset", "location",
                         round_tenth_half_up(F.try_divide(weighted, count)).alias("average_rating"), "rating_map")
