"""Capacity, recovery and roll-up reports on a few made-up visits, with results worked out by hand."""

import pytest

from clinicstar import schemas
from clinicstar.operators import analytics, capacity, marts, quality, reports
from fixtures import LOADED, D, appointment_rows, with_appointments

TODAY = "2026-02-24"


def results(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def busy(spark):
    """Three visits of provider 7 that overlap on a Monday morning, a canceled one, and one of provider 20."""
    return with_appointments(spark, appointment_rows([
        (1, 1, 7, 31, 3, "2026-01-01", "2026-01-05", "09:00:00", "Completed"),
        (2, 2, 7, 31, 3, "2026-01-05", "2026-01-05", "09:10:00", "NoShow"),
        (3, 3, 7, 57, 5, "2026-01-03", "2026-01-05", "09:15:00", "Completed"),
        (4, 1, 7, 31, 3, "2026-01-01", "2026-01-05", "09:00:00", "Canceled"),
        (5, 2, 20, 57, 5, "2026-01-01", "2026-01-11", "12:00:00", "noshow ")]))


def test_double_booking(busy):
    assert results(capacity.provider_double_booking(busy, TODAY)) == {
        (7, D("2026-01-05"), 3, 35.0, 20.0, 3), (20, D("2026-01-11"), 1, 20.0, 0.0, 1)}


def test_utilization(spark, busy):
    session = lambda i, provider, day, mins: (i, provider, 31, D(day), "08:00:00", mins, LOADED)
    schedules = spark.createDataFrame([session(1, 7, "2026-01-05", 60), session(2, 7, "2026-01-11", 40),
                                       session(3, 12, "2026-01-12", 60)], schemas.PROVIDER_SCHEDULES)
    week = D("2026-01-05")
    assert results(capacity.provider_utilization_minutes(busy, schedules, TODAY)) == {
        (7, week, "Adams, Ann", 80, 40, 100, 0.8, 0.4), (20, week, "Chen, Cy", 20, 0, 0, None, None),
        (12, D("2026-01-12"), "Brown, Bo", 0, 0, 60, 0.0, 0.0)}


def test_recovery(spark):
    src = with_appointments(spark, appointment_rows([
        (1, 1, 7, 31, 3, "2025-09-01", "2025-10-01", "09:00:00", "NoShow"),
        (2, 1, 12, 57, 3, "2025-10-02", "2025-10-21", "09:00:00", "Completed"),
        (3, 2, 7, 31, 3, "2025-09-01", "2025-10-01", "09:00:00", "NoShow"),
        (4, 2, 7, 31, 3, "2025-10-02", "2025-11-30", "09:00:00", "Completed"),
        (5, 3, 7, 57, 3, "2025-09-01", "2025-10-01", "09:00:00", "NoShow"),
        (6, 3, 7, 57, 3, "2025-09-01", "2025-12-31", "09:00:00", "Completed"),
        (7, 1, 7, 31, 3, "2026-01-01", "2026-02-01", "09:00:00", "NoShow")]))
    assert results(analytics.no_show_recovery(src, TODAY)) == {
        ("Alder Clinic", 2, 1, 2, 0.5, 1.0, 40.0), ("Birch Clinic", 1, 0, 0, 0.0, 0.0, None)}


def test_rate_at_every_roll_up(busy):
    kpi = marts.appointment_kpi(busy, TODAY)
    assert results(reports.no_show_rate_kpi(kpi, ("ClinicName", "ApptTypeName"))) == {
        (None, None, 5, 2, 0.4),
        ("Alder Clinic", None, 3, 1, 1 / 3), ("Birch Clinic", None, 2, 1, 0.5),
        (None, "Check-In", 3, 1, 1 / 3), (None, "First Visit", 2, 1, 0.5),
        ("Alder Clinic", "Check-In", 3, 1, 1 / 3), ("Birch Clinic", "First Visit", 2, 1, 0.5)}


def test_roll_ups_of_visits(busy):
    kpi = marts.appointment_kpi(busy, TODAY)
    assert results(reports.no_show_rate_by_specialty(kpi)) == {("Podiatry", 4, 1, 0.25), ("Oncology", 1, 1, 1.0)}
    assert results(reports.monthly_no_show_rollup(kpi)) == {(2026, 1, 5, 2, 0.4)}
    assert results(analytics.provider_daily_minutes(busy, TODAY)) == {
        (7, D("2026-01-05"), "Adams, Ann", 4, 80, 40, 20), (20, D("2026-01-11"), "Chen, Cy", 1, 20, 0, 20)}
    assert results(analytics.wait_days_by_type(busy, TODAY)) == {
        ("Check-In", 3, 0, 4, 8 / 3, 1 / 3), ("First Visit", 2, 2, 10, 6.0, 0.0)}
    assert results(analytics.type_mix_by_clinic(busy, TODAY)) == {
        ("Alder Clinic", "Check-In", 3, 3, 1.0), ("Birch Clinic", "First Visit", 2, 2, 1.0)}
    assert results(analytics.new_patients_by_month(busy)) == {(D("2026-01-01"), 3, 3)}


def test_late_loads_and_namesakes(busy):
    month = quality.late_loads_by_month(busy.appointments).first()
    assert month[0] == D("2026-01-01") and 5 in tuple(month)
    assert quality.namesake_groups(busy.clinics, busy.providers).count() == 0
    twice = busy.clinics.union(busy.clinics.selectExpr("ClinicID + 100", "ClinicName", "City", "StateCode", "CreatedAt")
                               .where("ClinicName = 'Alder Clinic'"))
    assert quality.namesake_groups(twice, busy.providers).count() == 1
