"""Laws of the cleaning, date and naming expressions."""

import datetime as dt

from pyspark.sql import functions as F

from promiseflow.functions.dates import add_whole_days, parse_request_date
from promiseflow.functions.numeric import is_decimal_text, is_integer_text
from promiseflow.functions.text import clean_text, standard_name


def test_day_first_forms(spark):
    texts = ["3-4-2027", "03/04/2027", "03.04.2027", "2027-04-03", "20270403", " 3/4/2027\t",
             "31-02-2027", "TBD", "nan", "", None, "3-4/2027", "2027-4-3", "99999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_request_date("t")).collect()]
    april = dt.date(2027, 4, 3)
    assert got[:6] == [april] * 6
    assert got[6:] == [None] * 8


def test_clean_text(spark):
    # Made-up values with tabs, no-break and ideographic spaces.
    df = spark.createDataFrame([(" a\t",), (" b　",), ("nan",), (" None ",), ("NULL",), ("NaT",)], "t string")
    assert [r[0] for r in df.select(clean_text("t")).collect()] == ["a", "b", None, None, "NULL", None]


def test_whole_days(spark):
    df = spark.createDataFrame([(0.29 * 100,), (6.5,), (None,), (1e12,), (-0.5,)], "d double")
    got = [r[0] for r in df.select(add_whole_days(dt.date(2025, 10, 17), F.col("d"))).collect()]
    assert got == [dt.date(2025, 11, 15), dt.date(2025, 10, 23), None, None, dt.date(2025, 10, 16)]


def test_standard_names():
    assert standard_name(" Order ID ") == "order_id"
    assert standard_name("Item-Code") == "item_code"
    assert standard_name("Plant\nCode") == "plantcode"
    for n in (" Order ID ", "Item-Code", "Plant\nCode", "\tSEQ"):
        assert standard_name(standard_name(n)) == standard_name(n)


def test_numeric_shapes(spark):
    vals = ["12", "-7", "+3", "99999999999999999999", "1.5", "-2e10", ".5", "1d", "nan", "Infinity", "0x1F"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    rows = df.select(is_integer_text(F.col("v")), is_decimal_text(F.col("v"))).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False, False, False, False, False, False]
    assert [r[1] for r in rows] == [True, True, True, True, True, True, True, False, False, False, False]
