"""Column expressions on hand-made values, including awkward ones."""

from pyspark.sql import functions as F

from tillwave.functions.cards import mask_card
from tillwave.functions.headers import bonus_headers, header_digits
from tillwave.functions.keys import letters_from, prefixed_code, storage_key
from tillwave.functions.numbers import round_tenth_half_up, wide_product
from tillwave.functions.text import BAD_WORDS, GOOD_WORDS, distinct_words_in


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_mask_card_masks_only_the_first_run_of_twelve_digits(spark):
    # Card numbers below are made up for the test.
    values = ["1234567890123456", "123456789012345678901234", "4111-1111-1111-1111",
              "4111 1111 1111 1111", "12345678901", "", "card 123456789012 end", None]
    got = [r[0] for r in one_column(spark, values, "string").select(mask_card("v")).collect()]
    assert got == ["************3456", "************345678901234", "4111-1111-1111-1111",
                   "4111 1111 1111 1111", "12345678901", "", "card ************ end", None]


def test_storage_key_is_padded_base64_on_one_line(spark):
    long_number = "X" * 100
    got = [r[0] for r in one_column(spark, ["ABCDEFGH", long_number], "string")
           .select(storage_key("v")).collect()]
    assert got[0] == "QUJDREVGR0g="
    assert "\n" not in got[1] and "\r" not in got[1]


def test_wide_product_does_not_wrap(spark):
    df = spark.createDataFrame([(50_000, 50_000), (-2_000_000_000, 3)], "a int, b int")
    assert [r[0] for r in df.select(wide_product(F.col("a"), F.col("b"))).collect()] == \
        [2_500_000_000, -6_000_000_000]


def test_round_tenth_half_up(spark):
    df = one_column(spark, [4.25, -1.25, 4.333, 4.35, 0.05], "double")
    got = [r[0] for r in df.select(round_tenth_half_up(F.col("v"))).collect()]
    assert got == [4.3, -1.2, 4.3, 4.4, 0.1]


def test_words_are_whole_cleaned_tokens_once_per_message(spark):
    values = ["Good, good staff. HAPPY!", "not-bad", "not good", "goodness me", "GÖÖD", " happy\nsad ",
              "", "helpful100% helpful"]
    df = one_column(spark, values, "string").select(
        F.array_sort(distinct_words_in(F.col("v"), GOOD_WORDS + BAD_WORDS)).alias("w"))
    assert [r[0] for r in df.collect()] == [["good", "happy"], [], ["good"], [], [], [], [], ["helpful"]]


def test_header_digits_takes_the_last_matching_header(spark):
    schema = "h array<struct<key:string,value:binary>>"
    rows = [([("surpriseBonus", b"15"), ("traceId", b"t-1"), ("surpriseBonus", b"25")],),
            ([("traceId", b"t-2")],), ([("surpriseBonus", b"1x")],), (None,)]
    df = spark.createDataFrame(rows, schema)
    assert [r[0] for r in df.select(header_digits("h", "surpriseBonus")).collect()] == [25, None, None, None]


def test_bonus_header_round_trips(spark):
    df = spark.createDataFrame([(25,)], "p int").select(bonus_headers(F.col("p")).alias("h"))
    assert df.select(header_digits("h", "surpriseBonus")).first()[0] == 25


def test_generated_codes_are_deterministic_and_well_formed(spark):
    df = spark.range(1000).select(letters_from(F.col("id")).alias("n"),
                                  prefixed_code("PAY-", F.col("id")).alias("p"))
    rows = df.collect()
    assert all(len(r.n) == 8 and r.n.isalpha() and r.n.isupper() for r in rows)
    assert all(r.p.startswith("PAY-") and len(r.p) == 10 for r in rows)
    again = spark.range(1000).select(letters_from(F.col("id")).alias("n")).collect()
    assert [r.n for r in rows] == [r.n for r in again]


def test_kafka_envelope_decodes_to_topic_rows(spark):
    import datetime as dt

    from pyspark.sql.types import StructType

    from tillwave.sources.kafka import decode_envelope

    # Envelope rows shaped like Spark's Kafka source output; values are made up for the test.
    rows = [(b"Lamp", b'{"item":"Lamp","quantity":5,"type":"ADD","transactionTime":"2025-04-15T10:00:00"}',
             "inventory", 0, 7, dt.datetime(2025, 4, 15, 10, 0, 1), [("traceId", b"t-1")]),
            (b"Lamp", None, "inventory", 0, 8, dt.datetime(2025, 4, 15, 10, 0, 2), [])]
    raw = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                      "timestamp timestamp, headers array<struct<key:string,value:binary>>")
    payload = StructType.fromDDL("item string, quantity long, type string, transactionTime timestamp")
    got = decode_envelope(raw, payload).orderBy("msg_offset").collect()
    assert [(r.msg_key, r.msg_offset, r.tombstone, r.item, r.quantity) for r in got] == [
        ("Lamp", 7, False, "Lamp", 5), ("Lamp", 8, True, None, None)]
    assert got[0].transactionTime.hour == 10


def test_text_behind_a_json_object_is_broken(spark):
    """The texts are made up; all but the first are broken on purpose."""
    from pyspark.sql import functions as F

    from tillwave.functions.jsontext import parse

    texts = ['{"a":1}', '{"a":1} junk', '{"a":1}{"a":2}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}]', ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    assert [r.n for r in rows.where(parse(F.col("text")).isNotNull()).collect()] == [0]


def test_header_bytes_that_are_no_digits(spark):
    """The header values are made up."""
    from tillwave.functions.headers import header_digits

    values = [b"25", b"25\n", b"\xff\xfe", b"", "٢".encode()]
    rows = spark.createDataFrame([(i, [("k", bytearray(v))]) for i, v in enumerate(values)],
                                 "n int, headers array<struct<key: string, value: binary>>")
    assert {r.n: r.v for r in rows.select("n", header_digits("headers", "k").alias("v")).collect()} == {
        0: 25, 1: None, 2: None, 3: None, 4: None}
