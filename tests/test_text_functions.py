from pyspark.sql import functions as F

from ledgerline.functions import text as T


def values(spark, items, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_strip_and_blank(spark):
    got = values(spark, [" a ", "a\r", "", "  ", "　b\x1c", "\ta\tb\t", None], T.blank_to_null)
    assert got == ["a", "a", None, None, "b", "a\tb", None]


def test_integer_truncates_and_rejects(spark):
    items = ["3.9", "-3.9", "1e3", "+7", "abc", "1,000", "nan", "inf", "3000000000", "1d", "2147483647", "-2147483648"]
    assert values(spark, items, T.int_from_number) == [3, -3, 1000, 7, None, None, None, None, None, None,
                                                       2147483647, -2147483648]
    assert values(spark, items, T.int_rejection) == [None] * 7 + ["infinite", "out_of_range", None, None, None]


def test_double_parsing(spark):
    got = values(spark, ["1250.50", "NaN", "1e309", "-Infinity", "1,234.50", "n/a", "12.5%"], T.parse_number)
    assert got[0] == 1250.5 and got[1] != got[1] and got[2] == float("inf") and got[3] == float("-inf")
    assert got[4:] == [None, None, None]


def test_flag(spark):
    got = values(spark, ["1", "TRUE", "y", "Yes", "t", "0", "maybe", "no", None], T.flag)
    assert got == [True, True, True, True, True, False, False, False, None]


def test_dates(spark):
    import datetime as dt

    assert values(spark, ["20161231", "20160230", "2016123", "00000101", "2016-12-31"], T.compact_date) == [
        dt.date(2016, 12, 31), None, None, None, None]
    assert values(spark, ["20160201160500", "2016-02-01 16:05:00.0", "2016", ""], T.prefix_date) == [
        dt.date(2016, 2, 1), dt.date(2016, 2, 1), None, None]


def test_preview_and_lines(spark):
    hundred, longer = "x" * 100, "y" * 101
    assert values(spark, [hundred, longer], lambda c: T.preview(c, 100)) == [hundred, "y" * 100 + "..."]
    assert values(spark, ["a\nb\n", "", "a", "a\r\nb"], T.line_count) == [3, 0, 1, 2]
