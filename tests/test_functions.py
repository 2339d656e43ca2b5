"""Column helpers on small literal inputs (edge cases of the cleaning, link and date rules)."""

import datetime

from pyspark.sql import functions as F
from shopharvest.functions import text as tx
from shopharvest.operators.catalogs import zip_record


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_strip_and_clean_tokens(spark):
    arr = F.array(*[F.lit(x) for x in [" a ", "\t", "", "b c", "　x "]])
    assert one(spark, tx.strip_tokens(arr)) == ["a", "b c", "x"]
    arr2 = F.array(F.lit("&nbsp;"), F.lit(" 1 0 "))
    assert one(spark, tx.clean_tokens(arr2, tx.ENT_WS)) == ["", "10"]


def test_link_query(spark):
    assert one(spark, tx.link_query(F.lit("f('/p?id=1&ts='+x)"))) == "id=1&ts="
    assert one(spark, tx.link_query(F.lit("abc"))) == "ab"
    assert one(spark, tx.link_query(F.lit("a?b=1"))) == "b="
    assert one(spark, tx.link_query(F.lit("a?'"))) == ""
    assert one(spark, tx.query_params(F.lit("id=1&shopid=22&ts="))) == {"id": "1", "shopid": "22", "ts": ""}


def test_digit_runs_and_amounts(spark):
    assert one(spark, tx.digit_runs(F.lit("showTab7(11,22)"))) == ["7", "11", "22"]
    assert [one(spark, tx.format_one_decimal(F.lit(x))) for x in (0.25, 0.35, 1234567.25)] == ["0.2", "0.3", "1234567.2"]
    assert one(spark, tx.plain_double(F.lit("1,200"))) is None
    assert one(spark, tx.plain_double(F.lit("nan"))) is None
    assert one(spark, tx.plain_double(F.lit("-12.50"))) == -12.5


def test_zip_record_keeps_first_position_and_last_value(spark):
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(v).alias("value")) for n, v in [("a", "1"), ("b", "2"), ("a", "3")]])
    got = [(r.name, r.value) for r in one(spark, zip_record(pairs))]
    assert got == [("a", "3"), ("b", "2")]
