"""Column functions: rounding, calendar parts, buckets, status rules and labels."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinicstar.functions import buckets, dates, labels, rounding
from clinicstar.functions import status as status_fn


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


@pytest.mark.parametrize("count,total,want", [(1, 32, "3.13"), (1, 3, "33.33"), (2, 3, "66.67"), (0, 5, "0.00"),
                                              (5, 5, "100.00"), (1, 8, "12.50"), (1, 40, "2.50")])
def test_pct_rounds_half_away_from_zero(spark, count, total, want):
    assert one(spark, rounding.pct_2dp(F.lit(count), F.lit(total))) == Decimal(want)


@pytest.mark.parametrize("total,count,want", [(41, 40, "1.03"), (-41, 40, "-1.03"), (5, 3, "1.67"),
                                              (-5, 3, "-1.67"), (1, 200, "0.01"), (-1, 200, "-0.01"),
                                              (10**15, 3, "333333333333333.33")])
def test_mean_rounds_exactly(spark, total, count, want):
    got = one(spark, rounding.mean_2dp(F.lit(total).cast("long"), F.lit(count), precision=20))
    assert got == Decimal(want)


def test_zero_denominator_is_null(spark):
    assert one(spark, rounding.pct_2dp(F.lit(0), F.lit(0))) is None


@pytest.mark.parametrize("day,week", [("2026-01-04", 2), ("2026-01-03", 1), ("2025-12-29", 53), ("2025-01-06", 2),
                                      ("2028-12-31", 54), ("2023-01-01", 1), ("2023-01-07", 1), ("2023-01-08", 2)])
def test_week_number_sunday_start(spark, day, week):
    assert one(spark, dates.week_number(F.lit(dt.date.fromisoformat(day)))) == week


def test_calendar_bounds():
    assert dates.calendar_bounds(dt.date(2026, 2, 24)) == (dt.date(2024, 8, 24), dt.date(2026, 3, 26))
    assert dates.add_months(dt.date(2025, 8, 31), -6) == dt.date(2025, 2, 28)


@pytest.mark.parametrize("dob,on,age", [("1992-02-29", "2025-02-28", 32), ("1992-02-29", "2025-03-01", 33),
                                        ("2000-06-15", "2025-06-14", 24), ("2000-06-15", "2025-06-15", 25)])
def test_age_years(spark, dob, on, age):
    got = one(spark, dates.age_years(F.lit(dt.date.fromisoformat(dob)), F.lit(dt.date.fromisoformat(on))))
    assert got == age


@pytest.mark.parametrize("start,bucket", [("07:30:00", "8-10"), ("09:59:59", "8-10"), ("10:00:00", "10-12"),
                                          ("13:30:00", "12-2"), ("14:00:00", "2-4"), ("16:00:00", "4-6"),
                                          ("19:15:00", "4-6")])
def test_hour_bucket_open_ends(spark, start, bucket):
    assert one(spark, buckets.hour_bucket(F.lit(start))) == bucket


@pytest.mark.parametrize("wait,band", [(-3, "<0"), (0, "0"), (1, "1-7"), (7, "1-7"), (8, "8-14"), (30, "15-30"),
                                       (31, "31-90"), (90, "31-90"), (91, "91+")])
def test_wait_band(spark, wait, band):
    assert one(spark, buckets.wait_band(F.lit(wait))) == band


@pytest.mark.parametrize("raw,canonical", [("Completed", "Completed"), ("COMPLETED", "Completed"),
                                           ("noshow ", "NoShow"), ("No Show", None), (" Completed", None),
                                           ("Cancelled", None), ("canceled", "Canceled"), ("Scheduled", None),
                                           ("Rescheduled  ", "Rescheduled")])
def test_canonical_status(spark, raw, canonical):
    assert one(spark, status_fn.canonical_status(F.lit(raw))) == canonical


def test_flags_never_null(spark):
    flags = status_fn.status_flags(F.lit(None).cast("string"))
    assert [one(spark, c) for c in flags.values()] == [False] * 4


@pytest.mark.parametrize("value,decimals,label", [(14.2049, 1, "14.2%"), (14.2049, 2, "14.20%"),
                                                  (1234.5, 2, "1,234.50%"), (-0.25, 1, "-0.3%"), (0.5, 2, "0.50%")])
def test_percent_label(spark, value, decimals, label):
    assert one(spark, labels.percent_label(F.lit(value), decimals)) == label


@pytest.mark.parametrize("count,total", [(1, 32), (7, 13), (0, 9), (13, 13), (5, 40)])
def test_named_and_column_forms_agree(spark, count, total):
    df = spark.createDataFrame([(count, total, -count * 41, total)], "c long, n long, w long, m long")
    row = df.select(rounding.pct_2dp("c", "n").alias("a"), rounding.pct_2dp(F.col("c"), F.col("n")).alias("b"),
                    rounding.mean_2dp("w", "m").alias("x"), rounding.mean_2dp(F.col("w"), F.col("m")).alias("y")
                    ).first()
    assert row.a == row.b and row.x == row.y


@pytest.mark.parametrize("start,rule", [("08:00:00", None), ("23:59:59", None), ("24:00:00", "time_format:StartTime"),
                                        ("8:00:00", "time_format:StartTime"), ("08:00:00\n", "time_format:StartTime"),
                                        ("08:60:00", "time_format:StartTime"), (None, "not_null:StartTime")])
def test_time_format_rule(spark, start, rule):
    import datetime as dt

    from clinicstar import schemas
    from clinicstar.operators import validate
    row = (1, 1, 1, 1, 1, dt.date(2026, 1, 1), dt.date(2026, 1, 2), start, 20, "Completed", None,
           dt.datetime(2026, 1, 1))
    df = spark.createDataFrame([row], schemas.APPOINTMENTS)
    assert df.select(validate.first_broken_rule("appointments").alias("r")).first().r == rule
