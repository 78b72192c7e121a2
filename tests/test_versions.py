"""Current state of the extract: latest versions, repairs, merges in any split."""

import datetime as dt
import random

from clinicstar import schemas
from clinicstar.operators import star, versions
from fixtures import D

T0 = dt.datetime(2026, 1, 1, 8, 0, 0)


def rows(spec):
    """(id, minutes after T0, status, visit day, booked day) -> full extract rows (made up for the test)."""
    out = []
    for aid, minutes, status, visit, booked in spec:
        out.append((aid, 1, 101, 1, 10, D(booked), D(visit), "09:00:00", 20, status, None,
                    T0 + dt.timedelta(minutes=minutes)))
    return out


SPEC = [
    (1, 0, "Scheduled", "2026-01-10", "2026-01-01"),
    (1, 0, "Scheduled", "2026-01-10", "2026-01-01"),   # exact reload
    (1, 5, "Completed", "2026-01-10", "2026-01-01"),   # later version wins
    (2, 9, "NoShow", "2026-01-12", "2026-01-20"),      # booked after the visit
    (2, 3, "Scheduled", "2026-01-15", "2026-01-02"),   # older version of 2
    (3, 1, "Canceled", "2026-01-11", "2026-01-11"),    # same-day booking stays
]


def test_latest_version_and_repair(spark):
    df = spark.createDataFrame(rows(SPEC), schemas.APPOINTMENTS)
    current = {r.AppointmentID: r for r in star.current_appointments(df).collect()}
    assert current[1].Status == "Completed"
    assert current[2].Status == "NoShow" and current[2].BookedDate == D("2026-01-05")
    assert current[3].BookedDate == D("2026-01-11")
    assert len(current) == 3


def test_duplicate_keys(spark):
    df = spark.createDataFrame(rows(SPEC), schemas.APPOINTMENTS)
    dup = {r.AppointmentID: (r.row_count, r.distinct_rows, r.versions) for r in versions.duplicate_keys(df).collect()}
    assert dup == {1: (3, 2, 2), 2: (2, 2, 2)}


def test_booked_date_repairs_audit(spark):
    df = spark.createDataFrame(rows(SPEC), schemas.APPOINTMENTS)
    audit = versions.booked_date_repairs(df).collect()
    assert [(r.AppointmentID, r.repaired_booked_date) for r in audit] == [(2, D("2026-01-05"))]


def test_hot_group_of_copies_collapses(spark):
    from pyspark.sql import functions as F

    # One appointment reloaded 20,000 times among ordinary rows (made up for the test).
    base = spark.range(20000).select(F.lit(7).cast("long").alias("AppointmentID"))
    others = spark.range(100, 2100).select(F.col("id").alias("AppointmentID"))
    ids = base.unionByName(others)
    df = ids.select(
        "AppointmentID", F.lit(1).cast("long").alias("PatientID"), F.lit(101).cast("long").alias("ProviderID"),
        F.lit(1).cast("long").alias("ClinicID"), F.lit(10).cast("long").alias("ApptTypeID"),
        F.lit(D("2026-01-01")).alias("BookedDate"), F.lit(D("2026-01-05")).alias("AppointmentDate"),
        F.lit("09:00:00").alias("StartTime"), F.lit(20).alias("DurationMins"), F.lit("Completed").alias("Status"),
        F.lit(None).cast("string").alias("CancelReason"), F.lit(T0).alias("CreatedAt"))
    current = star.current_appointments(df)
    assert current.count() == 2001
    dup = {r.AppointmentID: (r.row_count, r.distinct_rows) for r in versions.duplicate_keys(df).collect()}
    assert dup == {7: (20000, 1)}


def test_only_rows_that_may_repeat_are_aggregated(spark):
    spec = [(i, 0, "Scheduled", "2026-01-10", "2026-01-01") for i in range(1, 2001)]
    df = spark.createDataFrame(rows(spec + SPEC), schemas.APPOINTMENTS)
    repeated, alone = versions.split_repeated(df, df)
    assert {r[0] for r in repeated.select("AppointmentID").collect()} == {1, 2, 3}
    assert alone.count() == 1997
    assert sorted(map(tuple, versions.latest_of_repeated(df, df).collect())) == \
        sorted(map(tuple, versions.latest_versions(df).collect()))


def test_settled_rows_are_taken_as_they_are(spark):
    df = spark.createDataFrame(rows(SPEC), schemas.APPOINTMENTS)
    current = star.current_appointments(df)
    for settled in (star.current_appointments(current, settled=True), star.current_measures(current, ["ClinicID"], settled=True)):
        assert settled.count() == 3
    assert "Aggregate" not in star.current_appointments(df, settled=True)._jdf.queryExecution().executedPlan().toString()
