"""Text that looks like a list, a time or an integer but is not one. All lines are made up."""

from pyspark.sql import functions as F

from adtrail.functions.ads_json import json_array_size, parse_ad_list
from adtrail.functions.fields import event_time, plain_int, time_value


def values(spark, texts, column):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(column(F.col("t"))).collect()]


def test_only_a_whole_json_array_is_a_list(spark):
    good = ['[{"a":"1"}]', " [ ] ", "[null]", '[{"a":null},{"b":2}]']
    bad = ['[{"a":"1"}][{"b":"2"}]', '[{"a":"1"}] junk]', "[{'a':'1'}]", '[{"a":NaN}]', '{"a":"1"}', "[1,2]", "-", "", '[{"a":"1"}', '[{"a":"1"}],[{"b":"2"}]', None]
    assert values(spark, good + bad, parse_ad_list) == [[{"a": "1"}], [], [None], [{"a": None}, {"b": "2"}]] + [None] * len(bad)
    assert values(spark, ["[1,2]", '[{"a":1},null,"x"]', "[1][2]", "[]", "x", None], json_array_size) == [2, 3, 0, 0, 0, 0]


def test_times_and_integers(spark):
    assert values(spark, ["\t12 \n", "12", " 1 2", "-5", "x", "", None], time_value) == [12, 12, None, -5, None, None, None]
    assert values(spark, ["100", "100\n", "+1", " 1", "", None, "9" * 30], plain_int) == [100, None, None, None, None, None, None]
    assert values(spark, ["99999999999999999", "-99999999999999999", None], lambda t: event_time(t.cast("bigint"))) == [None] * 3
