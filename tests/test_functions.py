"""Column functions on hand-written edge cases."""

import datetime

from ledgerflow.functions.dates import day_of_week, event_time, is_weekend, routing_date, sale_date
from ledgerflow.functions.money import discount_amount
from ledgerflow.operators.curation import curate


def test_discount_amount_cases(spark):
    rows = [(90.0, 0.1), (75.0, 0.25), (100.0, 0.0), (50.0, 1.0), (1.005, 0.5), (-40.0, 0.2), (30.0, 1.5),
            (91.0, 0.1), (10.0, 0.5), (float("nan"), 0.2), (None, 0.1)]
    df = spark.createDataFrame(rows, "Revenue double, Discount_Applied double")
    got = [r[0] for r in df.select(discount_amount()).collect()]
    assert got[:9] == [10.0, 25.0, 0.0, None, 1.01, -10.0, -90.0, 10.11, 10.0]
    assert got[9] != got[9] and got[10] is None


def test_calendar_cases(spark):
    texts = ["2024-01-05", "2024-01-06", "2024-01-07", "2024-02-29", "2023-12-31", "2024-01-05T23:30:00-05:00",
             " 2024-1-5 10:00", "01/05/2024", "20240105", "2024-02-30", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    d = sale_date("t")
    got = df.select(d.alias("d"), day_of_week(d).alias("w"), is_weekend(day_of_week(d)).alias("e")).collect()
    dates = [r.d for r in got]
    assert dates[:7] == [datetime.date(2024, 1, 5), datetime.date(2024, 1, 6), datetime.date(2024, 1, 7),
                         datetime.date(2024, 2, 29), datetime.date(2023, 12, 31), datetime.date(2024, 1, 5),
                         datetime.date(2024, 1, 5)]
    assert dates[7:] == [None] * 5
    assert [r.w for r in got][:5] == [6, 7, 1, 5, 1]
    assert [r.e for r in got] == [1, 1, 0, 0, 0, 1, 1, 0, 0, 0, 0, 0]


def test_routing_and_event_time(spark):
    texts = ["2024-01-05", "2024-01-05 10:22:31", "2024-01-05T23:30:00-05:00", "1/5/2024", "20240105",
             "2024-02-30", "31/31/2023", "NaN", "0", " 2024-01-05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(routing_date("t").alias("r"), event_time("t").alias("e")).collect()
    jan5 = datetime.date(2024, 1, 5)
    assert [r.r for r in got] == [jan5] * 5 + [None] * 5
    assert [r.e for r in got][:5] == [
        datetime.datetime(2024, 1, 5), datetime.datetime(2024, 1, 5, 10, 22, 31),
        datetime.datetime(2024, 1, 5, 23, 30), datetime.datetime(2024, 1, 5), datetime.datetime(2024, 1, 5),
    ]
    assert [r.e for r in got][5:] == [None] * 5


def test_curation_keeps_spelling_variants_and_undated_rows(spark):
    base = ("T1", 1, "P", "N", "C", 1, 10.0, 0.1, "M", "X")
    rows = [
        base + ("2024-01-05", 2024, 1, 5),
        base + ("2024-01-05 00:00:00", 2024, 1, 5),
        base + ("2024-01-05", 2024, 1, 5),
        base + ("01/05/2024", 2024, 1, 5),
        ("T2", 1, "P", "N", "C", 1, float("nan"), 0.1, "M", "X", "2024-01-05", 2024, 1, 5),
        ("T3", 1, "P", "N", None, 1, 10.0, 0.1, "M", "X", "2024-01-05", 2024, 1, 5),
    ]
    schema = ("Transaction_ID string, Customer_ID bigint, Product_ID string, Product_Name string, Category string, "
              "Units_Sold bigint, Revenue double, Discount_Applied double, Payment_Method string, Ship_City string, "
              "Transaction_Date string, year int, month int, day int")
    out = curate(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 3
    undated = [r for r in out if r.Transaction_Date is None]
    assert len(undated) == 1 and undated[0].year is None and undated[0].Is_Weekend == 0 and undated[0].day == 5
    assert all(r.Discount_Amount == 1.11 for r in out)


def test_wall_clock_round_trip_ignores_session_zone(spark):
    from pyspark.sql import functions as F

    from ledgerflow.functions.dates import as_instant, wall_clock

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2024-03-10 02:30:00", "2024-11-03 01:30:00", "1999-12-31 23:59:59"]
        df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.to_timestamp_ntz("t").alias("t"))
        back = df.select(wall_clock(as_instant("t")).alias("b"), F.col("t")).collect()
        assert all(r.b == r.t for r in back)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
