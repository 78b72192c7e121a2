"""Overbooking plan, masked detail and dashboard labels on small tables with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicstar import schemas
from clinicstar.functions.labels import ratio_label
from clinicstar.operators import capacity, risk
from clinicstar.operators.star import matched_appointments
from clinicstar.sources.tables import read_sources, read_table
from fixtures import LOADED, D, appointment_rows, with_appointments


def test_free_minutes_of_coming_days(spark):
    # Made-up visits: ten with an outcome, of which four no-shows, then three bookings ahead.
    past = [(i, i % 3 + 1, 7, 31, 3, "2026-01-01", "2026-01-05", "09:00:00", "NoShow" if i < 4 else "Completed") for i in range(10)]
    ahead = [(20, 1, 7, 31, 3, "2026-02-01", "2026-02-25", "09:00:00", "Scheduled "),
             (21, 2, 7, 31, 3, "2026-02-01", "2026-02-25", "09:30:00", "scheduled"),
             (22, 2, 12, 31, 3, "2026-02-01", "2026-03-26", "09:30:00", "Scheduled"),
             (23, 2, 12, 31, 3, "2026-02-01", "2026-03-27", "09:30:00", "Scheduled"),
             (24, 2, 12, 31, 3, "2026-02-01", "2026-02-26", "09:30:00", "Canceled")]
    src = with_appointments(spark, appointment_rows(past + ahead))
    session = lambda i, provider, day, mins, hours=0: (i, provider, 31, D(day), "08:00:00", mins, LOADED + dt.timedelta(hours=hours))
    schedules = spark.createDataFrame([
        session(1, 7, "2026-02-25", 90), session(1, 7, "2026-02-25", 30, 1), session(1, 7, "2026-02-25", 30, 1),
        session(2, 20, "2026-03-01", 60), session(3, 20, "2026-02-24", 60), session(4, 99, "2026-03-01", 60)],
        schemas.PROVIDER_SCHEDULES)
    got = {(r[0], str(r[1])): r[2:] for r in capacity.overbooking_plan(src, schedules, "2026-02-24").collect()}
    assert {k: v[:3] for k, v in got.items()} == {
        (7, "2026-02-25"): (30, 40, -10), (12, "2026-03-26"): (0, 20, -20), (20, "2026-03-01"): (60, 0, 60)}
    assert got[(20, "2026-03-01")][3] == 0 and 0 < got[(7, "2026-02-25")][3] < 40


def test_expected_lost_minutes_fit_held_out_visits(spark, mid_dir):
    """Minutes that the model expects to lose in later months are near those that were lost."""
    visits = matched_appointments(read_sources(spark, mid_dir), [*risk.ROW_COLUMNS, "DurationMins"])
    known, later = F.col("AppointmentDate") < D("2025-11-01"), F.col("AppointmentDate").between(D("2025-11-01"), D("2026-02-24"))
    scored = risk.score(risk.fit(risk.labelled(visits.where(known))), risk.labelled(visits.where(later)))
    expected, lost = scored.agg(F.sum(F.col("DurationMins") * F.col("no_show_probability")),
                                F.sum(F.col("DurationMins") * F.col("label"))).first()
    assert 0.9 * lost < expected < 1.1 * lost


def test_plan_totals_lie_near_the_past_share(spark, mid_dir):
    src = read_sources(spark, mid_dir)
    plan = capacity.overbooking_plan(src, read_table(spark, f"{mid_dir}/provider_schedules.parquet", "provider_schedules"), "2026-02-24")
    rows = plan.collect()
    assert all(0 <= r.expected_lost_minutes <= r.booked_minutes for r in rows)
    past = matched_appointments(src, [*risk.ROW_COLUMNS, "DurationMins"]).where(F.col("AppointmentDate") <= D("2026-02-24"))
    share = past.agg(F.sum(F.when(F.col("IsNoShow"), F.col("DurationMins")).otherwise(0)) / F.sum("DurationMins")).first()[0]
    assert share / 2 < sum(r.expected_lost_minutes for r in rows) / sum(r.booked_minutes for r in rows) < share * 2


def test_labels_round_once_from_the_exact_ratio(spark):
    df = spark.createDataFrame([(1, 8), (0, 3), (1, 3), (9995, 100000), (3, 3), (1, 200)], "a long, n long")
    got = [tuple(r) for r in df.select(ratio_label("a", "n", 0), ratio_label("a", "n", 1)).collect()]
    assert got == [("13%", "12.5%"), ("0%", "0.0%"), ("33%", "33.3%"), ("10%", "10.0%"), ("100%", "100.0%"), ("1%", "0.5%")]
