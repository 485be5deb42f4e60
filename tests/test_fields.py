"""Column expressions of the wire format, on small rows built here (made up for the tests)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.functions import ads_json as J
from adtrail.functions import fields as X
from adtrail.functions import tokens as T

SEP = L.SEP


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_split_fields_drops_trailing_separators_only(spark):
    assert one(spark, X.split_fields("v"), f"a{SEP}{SEP}b{SEP}{SEP}") == ["a", "", "b"]
    assert one(spark, X.split_fields("v"), "") == [""]
    assert one(spark, X.split_fields("v"), f"{SEP}x") == ["", "x"]
    # a line break before the end is not a separator and stays
    assert one(spark, X.split_fields("v"), f"a{SEP}\n") == ["a", "\n"]


def test_kind_by_field_count(spark):
    df = spark.createDataFrame([(n,) for n in (1, 23, 24, 25, 26, 27, 34, 53)], "n int")
    kinds = [r[0] for r in df.select(X.kind_of("n")).collect()]
    assert kinds == ["malformed", "malformed", "click_a", "malformed", "search", "malformed", "malformed", "click_b"]


def test_click_with_empty_last_field_is_not_a_click(spark):
    fields = ["f"] * 23 + [""]
    n = one(spark, F.size(X.split_fields("v")), SEP.join(fields))
    assert n == 23


def test_time_text(spark):
    df = spark.createDataFrame([(" 1762156836560 ",), ("-",), ("",), ("null",), ("17621568oo000",), ("+5",)], "v string")
    assert [r[0] for r in df.select(X.time_value("v")).collect()] == [1762156836560, None, None, None, None, 5]


def test_head_cutoff_integer_arithmetic(spark):
    df = spark.createDataFrame([(1480148498650, 1480148599220), (5, 5), (-7, 0), (0, 9)], "lo long, hi long")
    assert [r[0] for r in df.select(X.head_cutoff("lo", "hi")).collect()] == [1480148508707, 5, -7, 0]
    assert [r[0] for r in df.select(X.int_div(F.col("lo") - F.col("hi"), 10)).collect()] == [-10057, 0, 0, 0]


def test_plain_int(spark):
    df = spark.createDataFrame([("100",), (" 100",), ("-5",), ("1.5",), ("null",), ("007",)], "v string")
    assert [r[0] for r in df.select(X.plain_int("v")).collect()] == [100, None, None, None, None, 7]


def test_ad_list_decoding_edges(spark):
    ad = '{"adtype":"1","aduserid":"u","subid":"0","infoid":"i1","bid":"100","price":"80","q":"5","pos":"1","slot":"1"}'
    ad_null_bid = ad.replace('"bid":"100"', '"bid":null')
    ad_num_bid = ad.replace('"bid":"100"', '"bid":100')
    ad_no_bid = ad.replace('"bid":"100",', "")
    cases = [
        ("-", "bad_json"), ("[{\"a\":", "bad_json"), (ad, "bad_json"), ("[1,2]", "bad_json"),
        (f"[{ad}] junk", "bad_json"), (f"[{ad},{ad_no_bid}]", "missing_ad_key"), (f"[{ad},null]", "missing_ad_key"),
        ("[]", None), (f"[{ad_null_bid}]", None), (f"[{ad_num_bid}]", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    df = df.withColumn("ads", J.parse_ad_list("t")).withColumn("reason", J.ad_list_reason(F.lit(26), "ads"))
    got = [r["reason"] for r in df.collect()]
    assert got == [r for _, r in cases]
    vals = df.filter(F.col("reason").isNull()).select(J.ad_structs("ads").alias("a")).collect()
    assert vals[0]["a"] == []
    assert vals[1]["a"][0]["bid"] == "null"
    assert vals[2]["a"][0]["bid"] == "100"


def test_json_array_size(spark):
    df = spark.createDataFrame([("[1,2]",), ("[]",), ("-",), (None,), ("[null]",)], "t string")
    assert [r[0] for r in df.select(J.json_array_size("t")).collect()] == [2, 0, 0, 0, 1]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=SEP + "-"), max_size=6),
                min_size=34, max_size=34))
def test_detail_line_round_trip(spark, fields):
    from adtrail.operators.decode import encode_detail

    line = SEP.join(fields)
    df = spark.createDataFrame([(line, "x", None)], "imp string, a string, b string")
    detail = df.select(encode_detail(F.col("imp"), F.col("a"), F.col("b"), F.col("b"), F.col("b"))).first()[0]
    assert detail.count(SEP) == 37
    assert detail.split(SEP) == fields + ["x", "-", "-", "-"]


def test_tokens_and_values(spark):
    df = spark.createDataFrame([("#5w%4",), ("wwW#7w",), ("",), ("#éwx",)], "line string")
    toks = df.select(F.posexplode(T.tokens("line")).alias("i", "t")).select(
        "t", T.token_key("t").alias("k"), T.token_value("t").alias("v")).collect()
    assert [(r.t, r.k, r.v) for r in toks] == [
        ("#5", "5", "5pre"), ("%4", "4", "4hou"), ("W#7", "#7", "#7hou"), ("#é", "é", "épre"), ("x", "", "hou"),
    ]


def test_batch_label_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-11-03 08:01:40",)], "t string").select(
            F.to_timestamp(F.lit("2025-11-03T08:01:40Z")).alias("t"))
        assert df.select(X.batch_label("t", F.lit(12))).first()[0] == "2025_11_03_08_01_40_12"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
