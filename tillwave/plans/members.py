"""Membership: premium and subscription user tables and the offers joined to them.

``member_log`` holds four topics.  ``premium-user`` and ``subscription-user``
are changelogs keyed by username (last record wins, a tombstone deletes);
``premium-purchase`` and ``subscription-purchase`` are purchase events.  An
offer joins each purchase with the user table *as it stood when the purchase
arrived* (an as-of join), so later changes to the user never alter an offer
already made.  Order: record time, then changelog records before purchases,
then partition and offset.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwave.functions.timefmt import day_of
from tillwave.operators.asof import asof_join
from tillwave.operators.changelog import latest_by_key
from tillwave.operators.prefix import Fold, running_fold, time_bucket
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.operators.quarantine import rejected_records
from tillwave.sources.topics import arrival_order, distinct_records, read_table, record_identity

PREMIUM_USER, PREMIUM_PURCHASE = "premium-user", "premium-purchase"
SUBSCRIPTION_USER, SUBSCRIPTION_PURCHASE = "subscription-user", "subscription-purchase"
# Levels that earn a premium offer (compared lower-cased).
PREMIUM_LEVELS = ("gold", "diamond")
FREE_LEVEL = "Free"


def is_premium(level: Column) -> Column:
    return F.lower(level).isin(*PREMIUM_LEVELS)


def _topic(log: DataFrame, topic: str) -> DataFrame:
    return log.where(F.col("msg_topic") == F.lit(topic))


def user_table(log: DataFrame, topic: str, value: str) -> DataFrame:
    """A changelog topic read as a table: username and its current ``value``."""
    table = latest_by_key(_topic(log, topic).where(F.col("msg_key").isNotNull()), ["msg_key"],
                          arrival_order(), [value], deleted=F.col("tombstone"))
    return table.select(F.col("msg_key").alias("username"), value)


def premium_table(log: DataFrame) -> DataFrame:
    return user_table(log, PREMIUM_USER, "level")


def premium_current(log: DataFrame) -> DataFrame:
    """Users whose current level is premium; null levels are left for the report."""
    return premium_table(log).where(is_premium(F.col("level")))


def premium_null_levels(log: DataFrame) -> DataFrame:
    """Users whose current level is null: reported rather than offered."""
    return premium_table(log).where(F.col("level").isNull())


def subscription_table(log: DataFrame) -> DataFrame:
    return user_table(log, SUBSCRIPTION_USER, "duration")


def member_profiles(log: DataFrame, votes: DataFrame) -> DataFrame:
    """Each member's current level, subscription and design votes, and number of purchases.

    All sources are already one row per member, or counted before the shuffle, and meet in one aggregation.
    """
    dated = votes.where("vote_date_time IS NOT NULL AND msg_key IS NOT NULL")

    def choice(topic: str, value: str) -> DataFrame:
        return latest_by_key(_topic(dated, topic), ["msg_key"], arrival_order(), [value],
                             deleted=F.col(value).isNull()).withColumnRenamed("msg_key", "username")

    recs = distinct_records(log.where(F.col("msg_topic").isin(PREMIUM_PURCHASE, SUBSCRIPTION_PURCHASE)))
    bought = recs.where(F.col("username").isNotNull()).select("username", F.col("msg_topic").alias("bought"))
    parts = [premium_table(log), subscription_table(log), choice("web-vote-color", "color"),
             choice("web-vote-layout", "layout"), bought]
    every = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy("username").agg(
        *[F.max(c).alias(c) for c in ("level", "duration", "color", "layout")],
        F.count_if(F.col("bought") == F.lit(PREMIUM_PURCHASE)).alias("premium_purchases"),
        F.count_if(F.col("bought") == F.lit(SUBSCRIPTION_PURCHASE)).alias("subscription_purchases"))


def member_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    out = Outputs(spark, "member_profile", out_dir)
    votes = read_table(spark, tables_dir, "design_votes")
    out.quarantine(rejected_records(votes, {"vote_date_time_missing": F.col("vote_date_time").isNull()},
                                    record_identity(votes)))
    return out.table(member_profiles(read_table(spark, tables_dir, "member_log"), votes), "profiles")


MEMBER_PROFILES_SQL = """
WITH log AS (SELECT * FROM member_log QUALIFY row_number() OVER (PARTITION BY msg_topic, msg_partition, msg_offset) = 1),
latest AS (SELECT * FROM log WHERE msg_key IS NOT NULL AND msg_topic IN ('premium-user', 'subscription-user')
  QUALIFY row_number() OVER (PARTITION BY msg_topic, msg_key ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1),
votes AS (SELECT * FROM design_votes WHERE vote_date_time IS NOT NULL AND msg_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY msg_topic, msg_key ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1),
facts AS (
  SELECT msg_key AS username, msg_topic, coalesce(level, duration) AS value FROM latest WHERE NOT tombstone
  UNION ALL SELECT msg_key, msg_topic, CASE msg_topic WHEN 'web-vote-color' THEN color ELSE layout END AS vote
    FROM votes WHERE vote IS NOT NULL
  UNION ALL SELECT username, msg_topic, NULL FROM log
    WHERE username IS NOT NULL AND msg_topic IN ('premium-purchase', 'subscription-purchase'))
SELECT username, max(value) FILTER (msg_topic = 'premium-user') AS level,
  max(value) FILTER (msg_topic = 'subscription-user') AS duration,
  max(value) FILTER (msg_topic = 'web-vote-color') AS color,
  max(value) FILTER (msg_topic = 'web-vote-layout') AS layout,
  count(*) FILTER (msg_topic = 'premium-purchase') AS premium_purchases,
  count(*) FILTER (msg_topic = 'subscription-purchase') AS subscription_purchases
FROM facts GROUP BY username
"""


def status_periods(log: DataFrame) -> DataFrame:
    """From when to when each user held which status, and how many purchases fell into that time.

    ``valid_to`` is exclusive, and null while the status holds.  Of several user
    records at one moment the last counts; a record that repeats the status
    starts no new period, and a tombstone ends one.  What came before and after
    a record is folded over days, so a user with very many records is spread.
    """
    at, who = ["msg_partition", "msg_offset"], F.struct("kind", "username")
    log = log.withColumn("kind", F.substring_index("msg_topic", "-", 1))
    status = F.when(F.col("kind") == "premium", F.col("level")).otherwise(F.col("duration"))
    state = F.struct(F.col("tombstone").alias("deleted"), F.when(~F.col("tombstone"), status).alias("status"))
    users = (log.where(F.col("msg_topic").isin(PREMIUM_USER, SUBSCRIPTION_USER) & F.col("msg_key").isNotNull())
             .groupBy("kind", F.col("msg_key").alias("username"), "msg_time")
             .agg(F.max_by(F.struct(state.alias("state"), *at), F.struct(*at)).alias("last"))
             .select("kind", "username", "msg_time", "last.*"))
    day = time_bucket(F.col("msg_time"), 86400)
    before = running_fold(users, ["kind", "username"], [F.col("msg_time")], day, [Fold("before", "last", F.col("state"))], inclusive=False)
    changes = before.where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    periods = running_fold(changes, ["kind", "username"], [-F.unix_micros("msg_time")], -day,
                           [Fold("valid_to", "last", F.col("msg_time"))], inclusive=False).where("NOT state.deleted")
    bought = (distinct_records(log.where(F.col("msg_topic").isin(PREMIUM_PURCHASE, SUBSCRIPTION_PURCHASE)))
              .where("username IS NOT NULL").select("kind", "username", "msg_time", *at))
    counts = (asof_join(bought, who, changes, who, [F.col("msg_time").alias("valid_from")])
              .groupBy("kind", "username", "asof_state.valid_from").agg(F.count(F.lit(1)).alias("purchases")))
    return (periods.select("kind", "username", "state.status", F.col("msg_time").alias("valid_from"), "valid_to")
            .join(counts, ["kind", "username", "valid_from"], "left")
            .select("kind", "username", "status", "valid_from", "valid_to", F.coalesce("purchases", F.lit(0)).alias("purchases")))


def member_status_periods(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The membership history, written as a table."""
    use_utc(spark)
    return Outputs(spark, "member_status_periods", out_dir).table(status_periods(read_table(spark, tables_dir, "member_log")), "periods")


STATUS_PERIODS_SQL = """
WITH log AS (SELECT *, split_part(msg_topic, '-', 1) AS kind FROM member_log
  QUALIFY row_number() OVER (PARTITION BY msg_topic, msg_partition, msg_offset) = 1),
moment AS (SELECT kind, msg_key AS username, msg_time, tombstone,
    CASE WHEN tombstone THEN NULL WHEN kind = 'premium' THEN level ELSE duration END AS status
  FROM log WHERE msg_topic IN ('premium-user', 'subscription-user') AND msg_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kind, msg_key, msg_time ORDER BY msg_partition DESC, msg_offset DESC) = 1),
change AS (SELECT * FROM moment WINDOW w AS (PARTITION BY kind, username ORDER BY msg_time)
  QUALIFY row_number() OVER w = 1 OR tombstone <> lag(tombstone) OVER w OR status IS DISTINCT FROM lag(status) OVER w),
period AS (SELECT *, lead(msg_time) OVER (PARTITION BY kind, username ORDER BY msg_time) AS valid_to FROM change)
SELECT p.kind, p.username, p.status, p.msg_time AS valid_from, p.valid_to, count(b.msg_time) AS purchases
FROM period p LEFT JOIN log b ON b.msg_topic = p.kind || '-purchase' AND b.username = p.username
  AND b.msg_time >= p.msg_time AND (p.valid_to IS NULL OR b.msg_time < p.valid_to)
WHERE NOT p.tombstone GROUP BY ALL
"""


@dataclass(frozen=True)
class OfferRule:
    """Which purchases are answered, from which user records, and how.

    ``users`` picks the table's records among all, ``state`` is what the table
    holds of them, and ``answer`` turns purchases with the state in force
    (``asof_state``, null if none) into offers.  ``fields`` are those of a
    published offer.
    """

    purchases: str
    users: Callable[[DataFrame], DataFrame]
    state: tuple[str, ...]
    answer: Callable[[DataFrame], DataFrame]
    fields: dict[str, str]


def _premium_answer(joined: DataFrame) -> DataFrame:
    s = F.col("asof_state")
    return (joined.where(s.isNotNull() & ~s.deleted & is_premium(s.level))
            .select("username", s.level.alias("level"), "purchase_number"))


def _premium_or_free_answer(joined: DataFrame) -> DataFrame:
    s = F.col("asof_state")
    has_state = s.isNotNull() & ~s.deleted & (s.level.isNull() | is_premium(s.level))
    return joined.select("username", F.when(has_state, s.level).otherwise(F.lit(FREE_LEVEL)).alias("level"), "purchase_number")


def _last_level_answer(joined: DataFrame) -> DataFrame:
    s = F.col("asof_state")
    return joined.where(s.isNotNull()).select("username", s.level.alias("level"), "purchase_number")


def _subscription_answer(joined: DataFrame) -> DataFrame:
    s = F.col("asof_state")
    return joined.where(s.isNotNull() & ~s.deleted).select("username", s.duration.alias("duration"), "subscription_number")


_PREMIUM_FIELDS = {"username": "username", "level": "level", "purchaseNumber": "purchase_number"}
PREMIUM_OFFERS = OfferRule(PREMIUM_PURCHASE, lambda log: _topic(log, PREMIUM_USER).where("tombstone OR level IS NOT NULL"),
                           ("tombstone AS deleted", "level"), _premium_answer, _PREMIUM_FIELDS)
PREMIUM_OR_FREE_OFFERS = OfferRule(PREMIUM_PURCHASE, lambda log: _topic(log, PREMIUM_USER),
                                   ("tombstone AS deleted", "level"), _premium_or_free_answer, _PREMIUM_FIELDS)
LAST_PREMIUM_LEVEL_OFFERS = OfferRule(
    PREMIUM_PURCHASE, lambda log: _topic(log, PREMIUM_USER).where(~F.col("tombstone") & is_premium(F.col("level"))),
    ("level",), _last_level_answer, _PREMIUM_FIELDS)
SUBSCRIPTION_OFFERS = OfferRule(SUBSCRIPTION_PURCHASE, lambda log: _topic(log, SUBSCRIPTION_USER),
                                ("tombstone AS deleted", "duration"), _subscription_answer,
                                {"username": "username", "duration": "duration", "subscriptionNumber": "subscription_number"})


def _state(rule: OfferRule) -> list[Column]:
    return [F.expr(column) for column in rule.state]


def _purchases(records: DataFrame, rule: OfferRule) -> DataFrame:
    return _topic(records, rule.purchases).where(F.col("username").isNotNull())


def offers(log: DataFrame, rule: OfferRule, users: DataFrame | None = None) -> DataFrame:
    """Each purchase answered from the user table as it stood when the purchase arrived."""
    records = distinct_records(log)
    users = rule.users(records) if users is None else users
    return rule.answer(asof_join(_purchases(records, rule), F.col("username"), users, F.col("msg_key"), _state(rule)))


def premium_offers_inner(log: DataFrame) -> DataFrame:
    """Purchases by users who were premium when they bought."""
    return offers(log, PREMIUM_OFFERS)


def premium_offers_left(log: DataFrame) -> DataFrame:
    """Every purchase, with the premium level held when it was made, else ``Free``.

    A level that is null passes as null: it is neither premium nor known to
    be otherwise.
    """
    return offers(log, PREMIUM_OR_FREE_OFFERS)


def premium_updates(log: DataFrame) -> DataFrame:
    """The premium-user records the replicated table receives: gold and diamond only."""
    return LAST_PREMIUM_LEVEL_OFFERS.users(distinct_records(log))


def premium_offers_global(log: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Purchases joined with a table that only ever receives premium updates.

    Downgrades and deletions never reach that table, so a user's last premium
    level sticks.
    """
    return offers(log, LAST_PREMIUM_LEVEL_OFFERS, users)


def subscription_offers(log: DataFrame) -> DataFrame:
    """Subscription purchases with the buyer's duration at purchase time."""
    return offers(log, SUBSCRIPTION_OFFERS)


# The same join by day: the state in force at a purchase is the last of its day
# before it, or else that with which the day began.  The states at the ends of
# days are a small table with validity ranges, at most one row for each user and
# day however often the user changes.  Spark copies it to every task if it is
# small enough; if not, it meets the purchases by username.

def purchases_of_day(records: DataFrame, users: DataFrame, rule: OfferRule) -> DataFrame:
    """Purchases with ``asof_state`` after the user records of the same ``day`` alone."""
    return asof_join(_purchases(records, rule), F.struct("username", "day"),
                     users.where(F.col("msg_key").isNotNull()), F.struct(F.col("msg_key").alias("username"), "day"), _state(rule))


def day_end_states(users: DataFrame, rule: OfferRule) -> DataFrame:
    """What the table holds of each user at the end of each ``day`` with a record."""
    last = F.max_by(F.struct(*_state(rule)), F.struct(*arrival_order()))
    return users.where(F.col("msg_key").isNotNull()).groupBy(F.col("msg_key").alias("username"), "day").agg(last.alias("state"))


def state_ranges(states: DataFrame) -> DataFrame:
    """One row for each user state with ``after_day`` and ``to_day``: it is in force when the days between them begin."""
    following = F.lead("day").over(Window.partitionBy("username").orderBy("day"))
    return states.select("username", "state", F.col("day").alias("after_day"), following.alias("to_day"))


def answered(purchases: DataFrame, ranges: DataFrame, rule: OfferRule) -> DataFrame:
    """Offers from purchases with the state of their day, and the ranges of the states before it."""
    ranges = ranges.withColumnRenamed("username", "_username")
    in_force = ((F.col("username") == F.col("_username")) & (F.col("day") > F.col("after_day"))
                & (F.col("to_day").isNull() | (F.col("day") <= F.col("to_day"))))
    return rule.answer(purchases.join(ranges, in_force, "left").withColumn("asof_state", F.coalesce("asof_state", "state")))


def premium_changelog(log: DataFrame) -> DataFrame:
    """The filtered table as a changelog: per user, the premium level, or a
    deletion (null level, ``deleted``) when the user is no longer premium."""
    table = latest_by_key(_topic(log, PREMIUM_USER).where(F.col("msg_key").isNotNull()), ["msg_key"],
                          arrival_order(), ["level", "tombstone"])
    keep = ~F.col("tombstone") & F.coalesce(is_premium(F.col("level")), F.lit(False))
    return table.select(F.col("msg_key").alias("username"), F.when(keep, F.col("level")).alias("level"),
                        (~keep).alias("deleted"))


def publish_offers(out: Outputs, made: DataFrame, rule: OfferRule) -> DataFrame:
    """Writes the offers keyed by username and returns them unchanged."""
    out.keyed(made, "offers", F.col("username"), {name: F.col(column) for name, column in rule.fields.items()})
    return made


# Jobs over a folder of topic tables.

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "member_log")


def _upserted(out: Outputs, log: DataFrame, topic: str, value: str, name: str) -> DataFrame:
    """The written table ``name`` after the last record of each user; deleted users are kept as such and left out."""
    at = F.struct(*arrival_order())
    last = F.max_by(F.struct(F.coalesce("tombstone", F.lit(False)).alias("deleted"), value), at)
    changes = (_topic(log, topic).where(F.col("msg_key").isNotNull()).groupBy(F.col("msg_key").alias("username"))
               .agg(last.alias("_last"), F.max(at).alias("position")).select("username", "_last.*", "position"))
    return out.upsert(changes, name, ["username"]).where(~F.col("deleted")).select("username", value)


def premium_user_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The table of premium users, which takes up the changes of each run."""
    out = Outputs(spark, "premium_user_table", out_dir)
    return _upserted(out, _log(spark, tables_dir), PREMIUM_USER, "level", "premium_users")


def premium_users_current(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Premium users now; null levels reported; the filtered changelog published."""
    out = Outputs(spark, "premium_users_current", out_dir)
    log = _log(spark, tables_dir)
    out.audit(premium_null_levels(log), "null_level")
    changes = out.table(premium_changelog(log), "premium_changelog")
    return changes.where(~F.col("deleted")).select("username", "level")


def premium_offer_inner(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = Outputs(spark, "premium_offer_inner", out_dir)
    log = _log(spark, tables_dir)
    users = _topic(log, PREMIUM_USER)
    out.quarantine(rejected_records(users, {"level_missing": ~F.col("tombstone") & F.col("level").isNull()},
                                    record_identity(log)))
    return publish_offers(out, premium_offers_inner(log), PREMIUM_OFFERS)


def premium_offer_left(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = Outputs(spark, "premium_offer_left", out_dir)
    return publish_offers(out, premium_offers_left(_log(spark, tables_dir)), PREMIUM_OR_FREE_OFFERS)


def premium_offer_global(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The filtered user records go to an intermediate topic; the join reads them from there."""
    out = Outputs(spark, "premium_offer_global", out_dir)
    log = _log(spark, tables_dir)
    users = out.through(premium_updates(log), "premium_updates", "msg_key")
    return publish_offers(out, premium_offers_global(log, users), LAST_PREMIUM_LEVEL_OFFERS)


def subscription_offer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Offers from the written table of subscription states, which every task has while it is small."""
    out = Outputs(spark, "subscription_offer", out_dir)
    records = distinct_records(_log(spark, tables_dir)).withColumn("day", day_of(F.col("msg_time")))
    users = SUBSCRIPTION_OFFERS.users(records)
    ranges = out.through(state_ranges(day_end_states(users, SUBSCRIPTION_OFFERS)), "user_states", "username")
    made = answered(purchases_of_day(records, users, SUBSCRIPTION_OFFERS), ranges, SUBSCRIPTION_OFFERS)
    return publish_offers(out, made, SUBSCRIPTION_OFFERS)


def subscription_user_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The table of subscribers, which takes up the changes of each run."""
    out = Outputs(spark, "subscription_user_table", out_dir)
    return _upserted(out, _log(spark, tables_dir), SUBSCRIPTION_USER, "duration", "subscription_users")


# Reference SQL (DuckDB dialect) over the topic tables registered as views.
# As-of joins are stated with DuckDB's ASOF JOIN over one arrival sequence
# numbering changelog and purchase records together.

def _table_sql(topic: str, value: str, where: str = "true") -> str:
    return f"""
WITH rec AS (
  SELECT * FROM member_log WHERE msg_topic = '{topic}' AND msg_key IS NOT NULL
), last AS (
  SELECT * FROM rec
  QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT msg_key AS username, {value} FROM last WHERE NOT tombstone AND {where}
"""


PREMIUM_TABLE_SQL = _table_sql(PREMIUM_USER, "level")
PREMIUM_CURRENT_SQL = _table_sql(PREMIUM_USER, "level", "lower(level) IN ('gold', 'diamond')")
SUBSCRIPTION_TABLE_SQL = _table_sql(SUBSCRIPTION_USER, "duration")


def _asof_sql(user_topic: str, purchase_topic: str, user_filter: str, select: str, where: str) -> str:
    return f"""
WITH rec AS (
  SELECT * FROM member_log QUALIFY row_number() OVER (PARTITION BY msg_topic, msg_partition, msg_offset) = 1
), seq AS (
  SELECT *, row_number() OVER (ORDER BY msg_time, CASE WHEN msg_topic = '{user_topic}' THEN 0 ELSE 1 END,
                               msg_partition, msg_offset) AS s
  FROM rec WHERE msg_topic IN ('{user_topic}', '{purchase_topic}')
), u AS (
  SELECT msg_key, s, tombstone, level, duration FROM seq WHERE msg_topic = '{user_topic}' AND {user_filter}
), p AS (
  SELECT * FROM seq WHERE msg_topic = '{purchase_topic}' AND username IS NOT NULL
)
SELECT {select} FROM p ASOF LEFT JOIN u ON p.username = u.msg_key AND p.s >= u.s WHERE {where}
"""


OFFER_INNER_SQL = _asof_sql(
    PREMIUM_USER, PREMIUM_PURCHASE, "(tombstone OR level IS NOT NULL)",
    "p.username, u.level, p.purchase_number",
    "u.s IS NOT NULL AND NOT u.tombstone AND lower(u.level) IN ('gold', 'diamond')")

OFFER_LEFT_SQL = _asof_sql(
    PREMIUM_USER, PREMIUM_PURCHASE, "true",
    "p.username, CASE WHEN u.s IS NOT NULL AND NOT u.tombstone "
    "AND (u.level IS NULL OR lower(u.level) IN ('gold', 'diamond')) THEN u.level ELSE 'Free' END AS level, "
    "p.purchase_number",
    "true")

OFFER_GLOBAL_SQL = _asof_sql(
    PREMIUM_USER, PREMIUM_PURCHASE, "NOT tombstone AND lower(level) IN ('gold', 'diamond')",
    "p.username, u.level, p.purchase_number", "u.s IS NOT NULL")

SUBSCRIPTION_OFFER_SQL = _asof_sql(
    SUBSCRIPTION_USER, SUBSCRIPTION_PURCHASE, "true",
    "p.username, u.duration, p.subscription_number", "u.s IS NOT NULL AND NOT u.tombstone")
