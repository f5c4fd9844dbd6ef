"""Customer feedback: good and bad words, sentiment counts and running ratings.

Feedback is free text.  A message's words are found by deleting everything
but ASCII letters and spaces, lower-casing and splitting on blanks; each word
counts at most once per message.  Ratings are folded per location in arrival
order (record time, partition, offset) into a running average and a running
histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.functions.numbers import round_tenth_half_up
from tillwave.functions.text import BAD_WORDS, GOOD_WORDS, distinct_words_in
from tillwave.operators.prefix import Fold, running_fold, time_bucket
from tillwave.operators.quarantine import rejected_records, split_by_checks
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import arrival_order, distinct_records, read_table, record_identity

BUCKET_SECONDS = 60


def _texts(posts: DataFrame, *, need_location: bool) -> DataFrame:
    checks = {"feedback_missing": F.col("feedback").isNull()}
    if need_location:
        checks["location_missing"] = F.col("location").isNull()
    return split_by_checks(distinct_records(posts), checks).valid


def good_words(posts: DataFrame, words: tuple[str, ...] = GOOD_WORDS) -> DataFrame:
    """One row per (message, good word it contains)."""
    return _texts(posts, need_location=False).select(
        "msg_partition", "msg_offset", F.explode(distinct_words_in(F.col("feedback"), words)).alias("word"))


def good_words_by_location(posts: DataFrame, words: tuple[str, ...] = GOOD_WORDS) -> DataFrame:
    """Good words per message, keyed by the message's location."""
    return _texts(posts, need_location=True).select(
        "msg_partition", "msg_offset", "location",
        F.explode(distinct_words_in(F.col("feedback"), words)).alias("word"))


def _sentiment_rows(texts: DataFrame, extra: list[str], good: tuple[str, ...],
                    bad: tuple[str, ...]) -> DataFrame:
    words = texts.select("msg_partition", "msg_offset", *extra,
                         F.explode(distinct_words_in(F.col("feedback"), good + bad)).alias("word"))
    sentiment = F.when(F.col("word").isin(*good), F.lit("good")).when(F.col("word").isin(*bad), F.lit("bad"))
    return words.select("msg_partition", "msg_offset", sentiment.alias("sentiment"), *extra, "word")


def sentiment_words(posts: DataFrame, good: tuple[str, ...] = GOOD_WORDS,
                    bad: tuple[str, ...] = BAD_WORDS) -> DataFrame:
    """Distinct sentiment words per message, routed good or bad; others dropped."""
    return _sentiment_rows(_texts(posts, need_location=False), [], good, bad)


def sentiment_by_location(posts: DataFrame, good: tuple[str, ...] = GOOD_WORDS,
                          bad: tuple[str, ...] = BAD_WORDS) -> DataFrame:
    """Good and bad word hits per location (a (message, word) pair is one hit)."""
    rows = _sentiment_rows(_texts(posts, need_location=True), ["location"], good, bad)
    return rows.groupBy("sentiment", "location").agg(F.count(F.lit(1)).alias("hits"))


def sentiment_by_word(posts: DataFrame, good: tuple[str, ...] = GOOD_WORDS,
                      bad: tuple[str, ...] = BAD_WORDS) -> DataFrame:
    """Number of messages containing each good or bad word."""
    rows = _sentiment_rows(_texts(posts, need_location=False), [], good, bad)
    return rows.groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("messages"))


def located_sentiment_words(posts: DataFrame) -> DataFrame:
    """The sentiment words of each message with its location, which may be null."""
    return _sentiment_rows(_texts(posts, need_location=False), ["location"], GOOD_WORDS, BAD_WORDS)


def sentiment_counts(words: DataFrame) -> DataFrame:
    """Hits per location and per word, from the located words."""
    by = [F.struct(F.lit(name).alias("counted_by"), F.col(column).alias("value"))
          for name, column in (("location", "location"), ("word", "word"))]
    counted = words.select("sentiment", F.inline(F.array(*by))).where(F.col("value").isNotNull())
    return counted.groupBy("counted_by", "sentiment", "value").agg(F.count(F.lit(1)).alias("hits"))


def _located(posts: DataFrame) -> DataFrame:
    return split_by_checks(distinct_records(posts), {"location_missing": F.col("location").isNull()}).valid


def rating_sums(posts: DataFrame, *, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each located record with ``rating_sum`` and ``rating_count`` of its location so far."""
    return running_fold(_located(posts), ["location"], arrival_order(), time_bucket(F.col("msg_time"), bucket_seconds),
                        [Fold("rating_sum", "sum", F.col("rating").cast("long")),
                         Fold("rating_count", "sum", F.lit(1).cast("long"))])


def running_average(posts: DataFrame, *, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per record, the mean rating of its location so far, to one decimal (halves up)."""
    folded = rating_sums(posts, bucket_seconds=bucket_seconds)
    avg = round_tenth_half_up(F.col("rating_sum") / F.col("rating_count"))
    return folded.select("msg_partition", "msg_offset", "location", avg.alias("average_rating"))


def running_histogram(posts: DataFrame, *, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per record, its location's running count per rating value and their weighted mean.

    Each record is expanded over its location's distinct ratings - the keys
    its map can hold, so the rows grow with the output, not beyond it - and a
    bucketed running count per (location, rating) gives each entry.  The map
    is then assembled per record from at most that many entries.  A location
    without any rating gives empty maps and no mean.
    """
    recs = _located(posts).select("msg_time", "msg_partition", "msg_offset", "location", "rating")
    domain = recs.groupBy("location").agg(F.collect_set("rating").alias("_values"))
    expanded = (recs.join(domain, "location")
                .select("*", F.explode_outer("_values").alias("_value")).drop("_values"))
    counted = running_fold(expanded, ["location", "_value"], arrival_order(),
                           time_bucket(F.col("msg_time"), bucket_seconds),
                           [Fold("_n", "sum", F.when(F.col("rating") == F.col("_value"), F.lit(1))
                                 .otherwise(F.lit(0)).cast("long"))])
    entry = F.when(F.col("_n") > 0, F.struct(F.col("_value").alias("key"), F.col("_n").alias("value")))
    per_record = counted.groupBy("msg_partition", "msg_offset", "location").agg(
        F.array_sort(F.collect_list(entry)).alias("_entries"),
        F.sum(F.col("_value").cast("long") * F.col("_n")).alias("_weighted"),
        F.sum("_n").alias("_count"))
    avg = round_tenth_half_up(F.try_divide(F.col("_weighted"), F.col("_count")))
    return per_record.select("msg_partition", "msg_offset", "location", avg.alias("average_rating"),
                             F.map_from_entries("_entries").alias("rating_map"))


def _checks(need_location: bool, need_feedback: bool = True) -> dict:
    checks = {}
    if need_feedback:
        checks["feedback_missing"] = F.col("feedback").isNull()
    if need_location:
        checks["location_missing"] = F.col("location").isNull()
    return checks


# Jobs over a folder of topic tables.  Each writes the records it sets aside
# to its quarantine folder before it runs.

def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "feedback_posts")


def _quarantined(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None, *,
                 need_location: bool, need_feedback: bool = True) -> tuple[Outputs, DataFrame]:
    out = Outputs(spark, job, out_dir)
    posts = _posts(spark, tables_dir)
    rejected = rejected_records(posts, _checks(need_location, need_feedback), record_identity(posts))
    out.quarantine(rejected)
    return out, posts


def feedback_good_words(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out, posts = _quarantined(spark, tables_dir, "feedback_good_words", out_dir, need_location=False)
    return out.table(good_words(posts), "good_words")


def feedback_words_by_location(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Good words published keyed by location."""
    out, posts = _quarantined(spark, tables_dir, "feedback_words_by_location", out_dir, need_location=True)
    words = good_words_by_location(posts)
    out.keyed(words, "words_by_location", F.col("location"), {"word": F.col("word")})
    return words


def feedback_sentiment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Good and bad words, each sentiment to its own output folder."""
    out, posts = _quarantined(spark, tables_dir, "feedback_sentiment", out_dir, need_location=False)
    return out.routes(sentiment_words(posts), "words", route="sentiment")


def sentiment_count_by_location(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Routed words persisted keyed by location, then counted from what was written; changed counts published."""
    out, posts = _quarantined(spark, tables_dir, "sentiment_count_by_location", out_dir, need_location=True)
    words = out.through(_sentiment_rows(_texts(posts, need_location=True), ["location"], GOOD_WORDS, BAD_WORDS),
                        "words_by_location", "location")
    return out.totals(words.groupBy("sentiment", "location").agg(F.count(F.lit(1)).alias("hits")), "counts", ["sentiment", "location"])


def sentiment_count_by_word(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Routed words persisted keyed by word, then counted from what was written; changed counts published."""
    out, posts = _quarantined(spark, tables_dir, "sentiment_count_by_word", out_dir, need_location=False)
    words = out.through(_sentiment_rows(_texts(posts, need_location=False), [], GOOD_WORDS, BAD_WORDS),
                        "words", "word")
    return out.totals(words.groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("messages")), "counts", ["sentiment", "word"])


def rating_running_average(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out, posts = _quarantined(spark, tables_dir, "rating_running_average", out_dir, need_location=True,
                              need_feedback=False)
    return running_average(posts)


def feedback_rating_histogram(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out, posts = _quarantined(spark, tables_dir, "feedback_rating_histogram", out_dir, need_location=True,
                              need_feedback=False)
    return running_histogram(posts)


# Reference SQL (DuckDB dialect) over the topic tables registered as views.

_WORDS_SQL = """
WITH rec AS (
  SELECT * FROM feedback_posts QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset) = 1
), tok AS (
  SELECT msg_partition, msg_offset, location,
         unnest(list_distinct(string_split_regex(lower(regexp_replace(feedback, '[^A-Za-z ]', '', 'g')), ' +'))) AS word
  FROM rec WHERE feedback IS NOT NULL {extra}
), s AS (
  SELECT *, CASE WHEN word IN ('happy', 'good', 'helpful') THEN 'good'
                 WHEN word IN ('angry', 'sad', 'bad') THEN 'bad' END AS sentiment
  FROM tok
)
"""

SENTIMENT_COUNTS_SQL = """
WITH post AS (SELECT DISTINCT msg_partition, msg_offset, location, feedback FROM feedback_posts WHERE feedback IS NOT NULL),
word AS (SELECT location, unnest(list_distinct(string_split_regex(
  lower(regexp_replace(feedback, '[^A-Za-z ]', '', 'g')), ' +'))) AS word FROM post),
hit AS (SELECT location, word, CASE WHEN word IN ('happy', 'good', 'helpful') THEN 'good' ELSE 'bad' END AS sentiment
  FROM word WHERE word IN ('happy', 'good', 'helpful', 'angry', 'sad', 'bad'))
SELECT 'location' AS counted_by, sentiment, location AS value, count(*) AS hits FROM hit WHERE location IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'word', sentiment, word, count(*) FROM hit GROUP BY ALL
"""

GOOD_WORDS_SQL = _WORDS_SQL.format(extra="") + """
SELECT msg_partition, msg_offset, word FROM s WHERE word IN ('happy', 'good', 'helpful')
"""

GOOD_WORDS_BY_LOCATION_SQL = _WORDS_SQL.format(extra="AND location IS NOT NULL") + """
SELECT msg_partition, msg_offset, location, word FROM s WHERE word IN ('happy', 'good', 'helpful')
"""

SENTIMENT_WORDS_SQL = _WORDS_SQL.format(extra="") + """
SELECT msg_partition, msg_offset, sentiment, word FROM s WHERE sentiment IS NOT NULL
"""

SENTIMENT_BY_LOCATION_SQL = _WORDS_SQL.format(extra="AND location IS NOT NULL") + """
SELECT sentiment, location, count(*) AS hits FROM s WHERE sentiment IS NOT NULL GROUP BY sentiment, location
"""

SENTIMENT_BY_WORD_SQL = _WORDS_SQL.format(extra="") + """
SELECT sentiment, word, count(*) AS messages FROM s WHERE sentiment IS NOT NULL GROUP BY sentiment, word
"""

_RATED_SQL = """
WITH rec AS (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY msg_time, msg_partition, msg_offset) AS rn
  FROM (SELECT * FROM feedback_posts QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset) = 1)
  WHERE location IS NOT NULL
)
"""

RUNNING_AVERAGE_SQL = _RATED_SQL + """
SELECT msg_partition, msg_offset, location,
       floor(CAST(sum(rating) OVER w AS DOUBLE) / count(*) OVER w * CAST(10 AS DOUBLE) + 0.5) / 10 AS average_rating
FROM rec WINDOW w AS (PARTITION BY location ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Brute force: every record against all earlier-or-equal records of its location.
RUNNING_HISTOGRAM_SQL = _RATED_SQL + """
, pairs AS (
  SELECT a.msg_partition, a.msg_offset, a.location, b.rating, count(*) AS n
  FROM rec a JOIN rec b ON a.location = b.location AND b.rn <= a.rn
  GROUP BY a.msg_partition, a.msg_offset, a.location, b.rating
)
SELECT msg_partition, msg_offset, location,
       floor(CAST(sum(rating * n) AS DOUBLE) / sum(n) * CAST(10 AS DOUBLE) + 0.5) / 10 AS average_rating,
       map_from_entries(list({'k': rating, 'v': n} ORDER BY rating)) AS rating_map
FROM pairs GROUP BY msg_partition, msg_offset, location
"""
