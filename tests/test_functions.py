"""Column helpers on hand-picked edge cases."""

from pyspark.sql import functions as F

from tidepool.functions.rules import on_topic, source_label
from tidepool.functions.text import hour_label, plain_int, space_tokens
from tidepool.functions.time import parse_day_first


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_plain_int(spark):
    got = _one(spark, plain_int, ["3", "+5", "-0", " 3", "2.0", "two", "", "NA", "2147483647",
                                  "2147483648", "12345678901", None])
    assert got == [3, 5, 0, None, None, None, None, None, 2147483647, None, None, None]


def test_space_tokens_keep_leading_and_inner_empties(spark):
    got = _one(spark, space_tokens, [" a  b ", "a", "", "   ", "a   ", "x\ty z", None])
    assert got == [["", "a", "", "b"], ["a"], [], [], ["a"], ["x\ty", "z"], None]


def test_space_tokens_can_drop_empties(spark):
    got = _one(spark, lambda c: space_tokens(c, drop_empty=True), [" a  b ", "   ", "x"])
    assert got == [["a", "b"], [], ["x"]]


def test_hour_label(spark):
    got = _one(spark, hour_label, ["Mon Feb 02 15:24:15 +0000 2026", "Tue Feb 03 01:00:00 +0000 2026", None])
    assert got == ["15th hour", "01th hour", None]


def test_parse_day_first_is_strict(spark):
    df = spark.createDataFrame(
        [("03/02/2026", "15:24:15"), ("31/02/2026", "10:00:00"), ("32/02/2026", "10:00:00"),
         ("3/2/26", "10:00:00"), ("2026-02-03", "10:00:00"), ("03/02/2026", "24:00:00"),
         ("03/02/2026", None), ("", "10:00:00"), ("29/02/2024", "23:59:59")], "d string, t string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_day_first(F.col("d"), F.col("t")))).collect()]
    assert got == [1770132255, None, None, None, None, None, None, None, 1709251199]


def test_source_label_first_rule_wins(spark):
    got = _one(spark, source_label, [
        None, "Twitter for iPhone", "for iPad", "Mac App", "ANDROID", "web app", "BlackBerry",
        "BlackBerry Web", "iphone and android", ""])
    assert got == ["", "AppleMobile", "AppleMobile", "AppleMac", "Android", "Web", "Other",
                   "Web", "AppleMobile", "Other"]


def test_on_topic_substrings(spark):
    got = _one(spark, on_topic, ["industry news", "CO2 levels", "Sea Level", "nothing here", None])
    assert got == [True, True, True, False, None]
