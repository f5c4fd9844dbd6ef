"""Promotion topic: upper-cased codes, strict and lenient decoding, type dispatch.

One topic carries both promotions (``{"promotionCode": ...}``) and discounts
(``{"discountCode": ..., "discountPercentage": ...}``) as raw JSON text, with
an optional ``__TypeId__`` header naming the kind.  Decoding is strict: a
record is a promotion only when its text is a JSON object whose fields all
belong to the promotion payload, with the declared JSON types.  The text is
parsed once into a VARIANT, which keeps the JSON types, so the check is a
comparison of the document's shape, done inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.functions.headers import TYPE_HEADER, header_text
from tillwave.functions.jsontext import is_object, parse
from tillwave.operators.quarantine import Split, split_by_checks
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import distinct_records, read_table

PROMOTION, DISCOUNT, REJECT = "promotion", "discount", "reject"

# JSON types each payload field may have (VOID is JSON null).
PROMOTION_FIELDS = {"promotionCode": ("STRING", "VOID")}
DISCOUNT_FIELDS = {"discountCode": ("STRING", "VOID"), "discountPercentage": ("BIGINT", "VOID")}


def _field_type(doc: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, f"$.{field}", "variant"))


def fits(doc: Column, text: Column, fields: dict[str, tuple[str, ...]]) -> Column:
    """The text is a JSON object whose fields are all in ``fields``, each with
    an allowed JSON type.  Missing fields are allowed."""
    allowed = F.array(*[F.lit(f) for f in fields])
    only_known = F.size(F.array_except(F.json_object_keys(text), allowed)) == 0
    typed = F.lit(True)
    for field, types in fields.items():
        t = _field_type(doc, field)
        typed = typed & (t.isNull() | t.isin(*types))
    return F.coalesce(is_object(doc) & only_known & typed, F.lit(False))


def is_clean_promotion(value: Column) -> Column:
    """A JSON object whose only field is ``promotionCode`` holding a string."""
    doc = parse(value)
    return F.coalesce(fits(doc, value, {"promotionCode": ("STRING",)})
                      & (_field_type(doc, "promotionCode") == F.lit("STRING")), F.lit(False))


def promotion_code(value: Column) -> Column:
    return F.try_variant_get(parse(value), "$.promotionCode", "string")


def promotion_json(code: Column) -> Column:
    """``{"promotionCode":"CODE"}`` with no spaces; the code JSON-escaped."""
    return F.to_json(F.struct(code.alias("promotionCode")))


def strict_promotions(records: DataFrame) -> Split:
    """Clean promotions with the code upper-cased, and the records set aside."""
    recs = distinct_records(records)
    checks = {"value_missing": F.col("value").isNull(),
              "not_a_promotion": ~is_clean_promotion(F.col("value"))}
    split = split_by_checks(recs, checks)
    code = F.upper(promotion_code(F.col("value")))
    valid = split.valid.select("msg_partition", "msg_offset", code.alias("promotion_code"),
                               promotion_json(code).alias("value"))
    rejected = split.rejected.select("msg_partition", "msg_offset", "msg_time",
                                     F.col("value").alias("raw_value"), "reasons")
    return Split(valid, rejected)


def upper_raw(records: DataFrame) -> Split:
    """The whole raw text upper-cased, field names and broken JSON included."""
    split = split_by_checks(distinct_records(records), {"value_missing": F.col("value").isNull()})
    return Split(split.valid.select("msg_partition", "msg_offset", F.upper("value").alias("value")),
                 split.rejected.select("msg_partition", "msg_offset", "msg_time", "reasons"))


def upper_lenient(records: DataFrame) -> DataFrame:
    """Every record: the upper-cased promotion JSON, or ``""`` when not a clean promotion."""
    recs = distinct_records(records)
    value = F.when(is_clean_promotion(F.col("value")),
                   promotion_json(F.upper(promotion_code(F.col("value"))))).otherwise(F.lit(""))
    return recs.select("msg_partition", "msg_offset", value.alias("value"))


def record_kind(headers: Column, value: Column) -> Column:
    """The kind a record claims: its last ``__TypeId__`` header, else guessed
    from the fields present, else null."""
    named = header_text(headers, TYPE_HEADER)
    keys = F.json_object_keys(value)
    guessed = (F.when(F.array_contains(keys, "promotionCode"), F.lit(PROMOTION))
               .when(F.array_contains(keys, "discountCode") | F.array_contains(keys, "discountPercentage"),
                     F.lit(DISCOUNT)))
    return F.coalesce(named, guessed)


def dispatch(records: DataFrame) -> DataFrame:
    """One row per record with its kind (promotion, discount or reject) and
    the payload decoded as that kind; rejects keep their raw value."""
    recs = distinct_records(records)
    doc = parse(F.col("value"))
    claimed = record_kind(F.col("headers"), F.col("value"))
    kind = (F.when((claimed == F.lit(PROMOTION)) & fits(doc, F.col("value"), PROMOTION_FIELDS), F.lit(PROMOTION))
            .when((claimed == F.lit(DISCOUNT)) & fits(doc, F.col("value"), DISCOUNT_FIELDS), F.lit(DISCOUNT))
            .otherwise(F.lit(REJECT)))
    pct = F.try_variant_get(doc, "$.discountPercentage", "int")
    typed = recs.select("msg_partition", "msg_offset", "value", kind.alias("kind"), pct.alias("_pct"),
                        F.try_variant_get(doc, "$.discountPercentage", "bigint").alias("_pct_wide"),
                        F.try_variant_get(doc, "$.promotionCode", "string").alias("_promo"),
                        F.try_variant_get(doc, "$.discountCode", "string").alias("_disc"))
    # A percentage outside the int range cannot be stored: reject it.
    kind = F.when((F.col("kind") == F.lit(DISCOUNT)) & F.col("_pct").isNull() & F.col("_pct_wide").isNotNull(),
                  F.lit(REJECT)).otherwise(F.col("kind"))
    typed = typed.withColumn("kind", kind)
    is_p, is_d = F.col("kind") == F.lit(PROMOTION), F.col("kind") == F.lit(DISCOUNT)
    return typed.select(
        "msg_partition", "msg_offset", "kind",
        F.when(is_p, F.col("_promo")).alias("promotion_code"),
        F.when(is_d, F.col("_disc")).alias("discount_code"),
        F.when(is_d, F.col("_pct")).alias("discount_percentage"),
        F.when(F.col("kind") == F.lit(REJECT), F.col("value")).alias("raw_value"))


DISPATCH_COLUMNS = ["msg_partition", "msg_offset", "kind", "promotion_code", "discount_code",
                    "discount_percentage"]


# Jobs over a folder of topic tables.

def _promos(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "promo_records")


def promotion_code_upper(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine (raw value and reason) and publish the upper-cased promotions;
    both go to the labelled audit table."""
    out = Outputs(spark, "promotion_code_upper", out_dir)
    split = strict_promotions(_promos(spark, tables_dir))
    out.quarantine(split.rejected)
    published = out.table(split.valid, "promotions_upper")
    out.audit(published, "promotions_upper")
    out.audit(out.read("quarantine"), "quarantine")
    return published


def promotion_upper_raw(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = Outputs(spark, "promotion_upper_raw", out_dir)
    split = upper_raw(_promos(spark, tables_dir))
    out.quarantine(split.rejected)
    return out.table(split.valid, "promotions_upper_raw")


def promotion_upper_lenient(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = Outputs(spark, "promotion_upper_lenient", out_dir)
    return out.table(upper_lenient(_promos(spark, tables_dir)), "promotions_upper")


def type_dispatch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Promotions, discounts and rejects (with their raw value) each to their own store."""
    out = Outputs(spark, "type_dispatch", out_dir)
    stores = out.routes(dispatch(_promos(spark, tables_dir)), "stores", route="kind")
    return stores.select(*DISPATCH_COLUMNS)


# Reference SQL (DuckDB dialect) over the topic tables registered as views.
# JSON shape checks use json_valid, json_type and json_keys; json_type gives
# 'NULL' for a JSON null and SQL NULL for a missing field.

_PROMO_SQL = """
WITH rec AS (
  SELECT DISTINCT msg_partition, msg_offset, value,
         (SELECT decode(h.value) FROM (SELECT unnest(headers) AS h) WHERE h.key = '__TypeId__'
          QUALIFY row_number() OVER () = count(*) OVER ()) AS type_header
  FROM promo_records
), v AS (
  SELECT * EXCLUDE (value), value AS raw, CASE WHEN json_valid(value) THEN value END AS value FROM rec
), j AS (
  SELECT *, coalesce(json_type(value) = 'OBJECT', false) AS obj FROM v
), c AS (
  SELECT *,
    CASE WHEN obj THEN json_keys(value) = ['promotionCode']
                       AND json_type(value, '$.promotionCode') = 'VARCHAR' ELSE false END AS clean,
    CASE WHEN obj THEN upper(json_extract_string(value, '$.promotionCode')) END AS code
  FROM j
)
"""

STRICT_PROMOTIONS_SQL = _PROMO_SQL + """
SELECT msg_partition, msg_offset, code AS promotion_code, '{"promotionCode":' || to_json(code) || '}' AS value
FROM c WHERE clean
"""

UPPER_RAW_SQL = """
SELECT DISTINCT msg_partition, msg_offset, upper(value) AS value FROM promo_records WHERE value IS NOT NULL
"""

UPPER_LENIENT_SQL = _PROMO_SQL + """
SELECT msg_partition, msg_offset,
       CASE WHEN clean THEN '{"promotionCode":' || to_json(code) || '}' ELSE '' END AS value
FROM c
"""

DISPATCH_SQL = _PROMO_SQL + """
, k AS (
  SELECT *,
    coalesce(type_header,
             CASE WHEN obj AND list_contains(json_keys(value), 'promotionCode') THEN 'promotion'
                  WHEN obj AND (list_contains(json_keys(value), 'discountCode')
                                OR list_contains(json_keys(value), 'discountPercentage')) THEN 'discount' END) AS claimed,
    CASE WHEN obj THEN len(list_filter(json_keys(value), lambda f: f <> 'promotionCode')) = 0
                       AND coalesce(json_type(value, '$.promotionCode'), 'NULL') IN ('VARCHAR', 'NULL')
         ELSE false END AS fits_promotion,
    CASE WHEN obj THEN len(list_filter(json_keys(value),
                                       lambda f: f NOT IN ('discountCode', 'discountPercentage'))) = 0
                       AND coalesce(json_type(value, '$.discountCode'), 'NULL') IN ('VARCHAR', 'NULL')
                       AND (coalesce(json_type(value, '$.discountPercentage'), 'NULL') = 'NULL'
                            OR (json_type(value, '$.discountPercentage') IN ('UBIGINT', 'BIGINT')
                                AND TRY_CAST(json_extract(value, '$.discountPercentage') AS INTEGER) IS NOT NULL))
         ELSE false END AS fits_discount
  FROM c
), d AS (
  SELECT *, CASE WHEN claimed = 'promotion' AND fits_promotion THEN 'promotion'
                 WHEN claimed = 'discount' AND fits_discount THEN 'discount'
                 ELSE 'reject' END AS kind
  FROM k
)
SELECT msg_partition, msg_offset, kind,
       CASE WHEN kind = 'promotion' THEN json_extract_string(value, '$.promotionCode') END AS promotion_code,
       CASE WHEN kind = 'discount' THEN json_extract_string(value, '$.discountCode') END AS discount_code,
       CASE WHEN kind = 'discount' THEN TRY_CAST(json_extract(value, '$.discountPercentage') AS INTEGER)
       END AS discount_percentage
FROM d
"""
