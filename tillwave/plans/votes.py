"""Votes: the web design board (colour and layout) and the flash-sale tally.

Both are changelog tables read in arrival order: a user's latest vote
replaces the earlier one, and a vote whose value is null withdraws it.  The
batch forms are aggregations: one ``groupBy`` on the voter picks the latest
vote per side (a conditional ``max_by``, partially aggregated before the
shuffle, so a hot voter costs one row per map task), and a second counts the
current choices.  The continuous forms, which emit retractions, are in
:mod:`tillwave.streaming.tally`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwave.operators.changelog import latest_by_key
from tillwave.operators.quarantine import rejected_records, split_by_checks
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import arrival_order, read_table, record_identity

COLOR_TOPIC, LAYOUT_TOPIC = "web-vote-color", "web-vote-layout"
# Flash-sale period, both ends included (UTC).
SALE_START = dt.datetime(2025, 4, 15, 10, 30, 0, tzinfo=dt.timezone.utc)
SALE_END = dt.datetime(2025, 4, 15, 20, 30, 0, tzinfo=dt.timezone.utc)


# Design votes.

def timed_votes(votes: DataFrame) -> DataFrame:
    """Vote records with an event time and a key (others quarantined or ignored)."""
    split = split_by_checks(votes, {"vote_date_time_missing": F.col("vote_date_time").isNull()})
    return split.valid.where(F.col("msg_key").isNotNull())


def _latest_side(topic: str, value: str) -> Column:
    """The struct ``(present, value)`` of the key's latest record on one topic,
    or null when the key never voted there."""
    on_side = F.col("msg_topic") == F.lit(topic)
    seq = F.when(on_side, F.struct(*arrival_order()))
    return F.max_by(F.struct(F.col(value).isNotNull().alias("present"), F.col(value).alias("value")), seq)


def current_design_votes(votes: DataFrame) -> DataFrame:
    """Per user, the current colour and layout (null where none), with flags
    telling whether each side is current and whether any ever was.  One shuffle on the user."""
    recs = timed_votes(votes)
    chosen = F.when(F.col("msg_topic") == F.lit(COLOR_TOPIC), F.col("color")).when(
        F.col("msg_topic") == F.lit(LAYOUT_TOPIC), F.col("layout"))
    table = recs.groupBy("msg_key").agg(_latest_side(COLOR_TOPIC, "color").alias("c"),
                                        _latest_side(LAYOUT_TOPIC, "layout").alias("l"),
                                        F.max(chosen.isNotNull()).alias("ever_chose"))
    has_c = F.coalesce(F.col("c.present"), F.lit(False))
    has_l = F.coalesce(F.col("l.present"), F.lit(False))
    return table.select(F.col("msg_key").alias("username"),
                        F.when(has_c, F.col("c.value")).alias("color"),
                        F.when(has_l, F.col("l.value")).alias("layout"),
                        has_c.alias("has_color"), has_l.alias("has_layout"), "ever_chose")


def design_join(votes: DataFrame, how: str) -> DataFrame:
    """The colour table joined with the layout table: ``inner``, ``left`` or ``outer``."""
    return joined_changelog(votes, how).where(~F.col("deleted")).drop("deleted")


def joined_changelog(votes: DataFrame, how: str) -> DataFrame:
    """The joined table with a deletion for every other user who ever chose.

    A user who was never in the join may get one too, which deletes nothing.
    """
    keep = {"inner": F.col("has_color") & F.col("has_layout"),
            "left": F.col("has_color"),
            "outer": F.col("has_color") | F.col("has_layout")}[how]
    return current_design_votes(votes).where("ever_chose").select("username", "color", "layout", (~keep).alias("deleted"))


def chosen_changelog(votes: DataFrame) -> DataFrame:
    """Current colour and layout of every user who ever chose one; ``deleted`` where both are withdrawn."""
    return joined_changelog(votes, "outer")


DESIGN_CHANGELOG_SQL = """
WITH vote AS (SELECT *, CASE msg_topic WHEN 'web-vote-color' THEN color ELSE layout END AS choice
  FROM vote_changes WHERE vote_date_time IS NOT NULL AND msg_key IS NOT NULL),
last AS (SELECT * FROM vote QUALIFY row_number() OVER (
  PARTITION BY msg_topic, msg_key ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1)
SELECT msg_key AS username, max(choice) FILTER (msg_topic = 'web-vote-color') AS color,
  max(choice) FILTER (msg_topic = 'web-vote-layout') AS layout, max(choice) IS NULL AS deleted
FROM last WHERE msg_key IN (SELECT msg_key FROM vote WHERE choice IS NOT NULL) GROUP BY msg_key
"""


def design_tally(votes: DataFrame) -> DataFrame:
    """Users currently choosing each colour and each layout."""
    cur = current_design_votes(votes)
    sides = cur.select(F.inline(F.array(
        F.struct(F.lit("color").alias("dimension"), F.col("color").alias("choice")),
        F.struct(F.lit("layout").alias("dimension"), F.col("layout").alias("choice")))))
    return (sides.where(F.col("choice").isNotNull())
            .groupBy("dimension", "choice").agg(F.count(F.lit(1)).alias("users")))


# Flash-sale votes.

def gate(votes: DataFrame, start: dt.datetime = SALE_START, end: dt.datetime = SALE_END) -> DataFrame:
    """Votes whose record time lies in ``[start, end]``, both ends included.

    The bounds are instants: give them with a time zone.
    """
    if start.tzinfo is None or end.tzinfo is None:
        raise ValueError("sale period bounds need a time zone")
    return votes.where(F.col("msg_time").between(F.lit(start), F.lit(end)))


def current_votes(votes: DataFrame) -> DataFrame:
    """Each customer's current vote: the item of their last record (null withdraws)."""
    keyed = votes.where(F.col("customer_id").isNotNull())
    return latest_by_key(keyed, ["customer_id"], arrival_order(), ["item_name"],
                         deleted=F.col("item_name").isNull())


def last_votes(votes: DataFrame) -> DataFrame:
    """Each customer's last vote, null if withdrawn, with its ``position`` in the order of arrival."""
    at = F.struct(*arrival_order())
    return votes.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max_by("item_name", at).alias("item_name"), F.max(at).alias("position"))


def tally(votes: DataFrame) -> DataFrame:
    """Customers whose current vote is each item; items with no votes are omitted."""
    return current_votes(votes).groupBy("item_name").agg(F.count(F.lit(1)).alias("votes"))


def standings(votes: DataFrame, start: dt.datetime = SALE_START, end: dt.datetime = SALE_END,
              step: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Votes and place of every item at each ``step`` of the sale, by the customers' last votes until then.

    A customer is reduced to the last vote of each step, which then holds until
    the step of the next one.
    """
    seconds, at = int(step.total_seconds()), F.struct(*arrival_order())
    since = F.unix_micros("msg_time") - F.lit(int(start.timestamp()) * 1_000_000)
    moment = F.greatest(F.ceil(since / F.lit(seconds * 1_000_000)), F.lit(1)).cast("int")
    steps = int((end - start) / step)
    last = (gate(votes, start, start + steps * step).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", moment.alias("moment")).agg(F.max_by("item_name", at).alias("item_name")))
    until = F.coalesce(F.lead("moment").over(Window.partitionBy("customer_id").orderBy("moment")) - 1, F.lit(steps))
    held = last.withColumn("until", until).where(F.col("item_name").isNotNull()).select(
        "item_name", F.explode(F.sequence("moment", "until")).alias("moment"))
    counted = held.groupBy("moment", "item_name").agg(F.count(F.lit(1)).alias("votes"))
    place = F.rank().over(Window.partitionBy("moment").orderBy(F.desc("votes"))).cast("long")
    return counted.select(F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("moment") * seconds).alias("standing_time"),
                          "item_name", "votes", place.alias("place"))


# Jobs over a folder of topic tables.

def _design(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "design_votes")


def _flash(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "flash_votes")


def _design_job(spark: SparkSession, tables_dir: str, how: str, out_dir: str | None) -> DataFrame:
    out = Outputs(spark, f"design_vote_{how}", out_dir)
    votes = _design(spark, tables_dir)
    out.quarantine(rejected_records(votes, {"vote_date_time_missing": F.col("vote_date_time").isNull()},
                                    record_identity(votes)))
    users = out.table(joined_changelog(votes, how), "users")
    out.keyed(users, "design_votes", F.col("username"), {"color": F.col("color"), "layout": F.col("layout")},
              F.col("deleted"))
    return users.where(~F.col("deleted")).drop("deleted")


def design_vote_inner(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _design_job(spark, tables_dir, "inner", out_dir)


def design_vote_left(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _design_job(spark, tables_dir, "left", out_dir)


def design_vote_outer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _design_job(spark, tables_dir, "outer", out_dir)


def design_vote_tally(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The joined user table written as a changelog, then counted from it; the
    tally goes to the labelled audit table."""
    out = Outputs(spark, "design_vote_tally", out_dir)
    votes = _design(spark, tables_dir)
    out.quarantine(rejected_records(votes, {"vote_date_time_missing": F.col("vote_date_time").isNull()},
                                    record_identity(votes)))
    users = out.table(chosen_changelog(votes), "user_changelog")
    sides = users.where(~F.col("deleted")).select(F.inline(F.array(
        F.struct(F.lit("color").alias("dimension"), F.col("color").alias("choice")),
        F.struct(F.lit("layout").alias("dimension"), F.col("layout").alias("choice")))))
    counts = out.table(sides.where(F.col("choice").isNotNull())
                       .groupBy("dimension", "choice").agg(F.count(F.lit(1)).alias("users")), "tally")
    out.audit(counts, "tally")
    return counts


def _counted(out: Outputs, votes: DataFrame) -> DataFrame:
    """The votes taken up by the customer-to-item table, then the customers of each item."""
    current = out.upsert(last_votes(votes), "current_votes", ["customer_id"]).where(F.col("item_name").isNotNull())
    return out.table(current.groupBy("item_name").agg(F.count(F.lit(1)).alias("votes")), "tally")


def flash_sale_tally(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The customer-to-item table written first, then counted from it."""
    out = Outputs(spark, "flash_sale_tally", out_dir)
    return _counted(out, _flash(spark, tables_dir))


def flash_sale_gated_tally(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gated votes to an intermediate topic keyed by customer, the current
    votes table from it, then the counts; changed counts published, with zero
    for an item that has lost its last vote."""
    out = Outputs(spark, "flash_sale_gated_tally", out_dir)
    gated = out.through(gate(_flash(spark, tables_dir)), "gated_votes", "customer_id")
    counts = _counted(out, gated)
    ever = out.read("current_votes").where(F.col("item_name").isNotNull()).select("item_name").distinct()
    out.publish(ever.join(counts, "item_name", "left").fillna(0, ["votes"]), "tally_updates", ["item_name"])
    return counts


def flash_sale_standings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How the flash sale went, hour by hour."""
    return Outputs(spark, "flash_sale_standings", out_dir).table(standings(_flash(spark, tables_dir)), "standings")


# Reference SQL (DuckDB dialect) over the topic tables registered as views.

_DESIGN_SQL = f"""
WITH rec AS (
  SELECT * FROM design_votes WHERE vote_date_time IS NOT NULL AND msg_key IS NOT NULL
), last AS (
  SELECT msg_key, msg_topic, CASE WHEN msg_topic = '{COLOR_TOPIC}' THEN color ELSE layout END AS v
  FROM rec
  QUALIFY row_number() OVER (PARTITION BY msg_key, msg_topic
                             ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
), c AS (
  SELECT msg_key, v AS color FROM last WHERE msg_topic = '{COLOR_TOPIC}' AND v IS NOT NULL
), l AS (
  SELECT msg_key, v AS layout FROM last WHERE msg_topic = '{LAYOUT_TOPIC}' AND v IS NOT NULL
)
"""


def _design_join_sql(join: str) -> str:
    return _DESIGN_SQL + f"""
SELECT coalesce(c.msg_key, l.msg_key) AS username, c.color, l.layout FROM c {join} l ON c.msg_key = l.msg_key
"""


DESIGN_INNER_SQL = _design_join_sql("JOIN")
DESIGN_LEFT_SQL = _design_join_sql("LEFT JOIN")
DESIGN_OUTER_SQL = _design_join_sql("FULL JOIN")

DESIGN_TALLY_SQL = _DESIGN_SQL + """
SELECT 'color' AS dimension, color AS choice, count(*) AS users FROM c GROUP BY color
UNION ALL
SELECT 'layout' AS dimension, layout AS choice, count(*) AS users FROM l GROUP BY layout
"""


def _flash_sql(gate_sql: str) -> str:
    return f"""
WITH last AS (
  SELECT customer_id, item_name FROM flash_votes WHERE customer_id IS NOT NULL {gate_sql}
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT item_name, count(*) AS votes FROM last WHERE item_name IS NOT NULL GROUP BY item_name
"""


FLASH_TALLY_SQL = _flash_sql("")
FLASH_GATED_TALLY_SQL = _flash_sql(
    f"AND msg_time BETWEEN TIMESTAMPTZ '{SALE_START.isoformat()}' AND TIMESTAMPTZ '{SALE_END.isoformat()}'")

# The continuous tallies end with every choice ever named, zeros included.

def _flash_with_zeros_sql(gate_sql: str) -> str:
    return f"""
WITH rec AS (SELECT * FROM flash_votes WHERE customer_id IS NOT NULL {gate_sql}),
last AS (
  SELECT customer_id, item_name FROM rec
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
),
named AS (SELECT DISTINCT item_name FROM rec WHERE item_name IS NOT NULL)
SELECT n.item_name, count(l.customer_id) AS votes
FROM named n LEFT JOIN last l ON l.item_name = n.item_name GROUP BY n.item_name
"""


_GATE_SQL = f"AND msg_time BETWEEN TIMESTAMPTZ '{SALE_START.isoformat()}' AND TIMESTAMPTZ '{SALE_END.isoformat()}'"
FLASH_TALLY_WITH_ZEROS_SQL = _flash_with_zeros_sql("")
FLASH_GATED_TALLY_WITH_ZEROS_SQL = _flash_with_zeros_sql(_GATE_SQL)

DESIGN_TALLY_WITH_ZEROS_SQL = _DESIGN_SQL + f"""
, named AS (
  SELECT DISTINCT CASE WHEN msg_topic = '{COLOR_TOPIC}' THEN 'color' ELSE 'layout' END AS dimension,
         CASE WHEN msg_topic = '{COLOR_TOPIC}' THEN color ELSE layout END AS choice
  FROM rec WHERE CASE WHEN msg_topic = '{COLOR_TOPIC}' THEN color ELSE layout END IS NOT NULL
), cur AS (
  SELECT 'color' AS dimension, color AS choice FROM c UNION ALL SELECT 'layout', layout FROM l
)
SELECT n.dimension, n.choice, count(cur.choice) AS users
FROM named n LEFT JOIN cur ON cur.dimension = n.dimension AND cur.choice = n.choice
GROUP BY n.dimension, n.choice
"""

STANDINGS_SQL = f"""
WITH moment AS (SELECT unnest(generate_series(TIMESTAMPTZ '{SALE_START.isoformat()}' + INTERVAL 1 HOUR,
  TIMESTAMPTZ '{SALE_END.isoformat()}', INTERVAL 1 HOUR)) AS standing_time),
last AS (SELECT standing_time, item_name FROM moment JOIN flash_votes
  ON msg_time BETWEEN TIMESTAMPTZ '{SALE_START.isoformat()}' AND standing_time WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY standing_time, customer_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1)
SELECT standing_time, item_name, count(*) AS votes, rank() OVER (PARTITION BY standing_time ORDER BY count(*) DESC) AS place
FROM last WHERE item_name IS NOT NULL GROUP BY standing_time, item_name
"""
