"""Snapshot changes, shifts, benchmarks, drivers and open slots against plain versions and results worked out by hand."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from clinicstar import schemas
from clinicstar.operators import capacity, monitoring
from clinicstar.operators.marts import detail_rows
from clinicstar.sources.tables import read_sources
from fixtures import LOADED, D, appointment_rows, with_appointments


def test_changes_are_split_by_cause(spark):
    # Made-up visits: one revised to a no-show, one moved to another day, one new, one new of an unknown patient.
    old = [(1, 1, 7, 31, 3, "2026-01-01", "2026-01-05", "09:00:00", "Scheduled"),
           (2, 2, 7, 31, 3, "2026-01-01", "2026-01-05", "10:00:00", "Completed")]
    later = [(1, 1, 7, 31, 3, "2026-01-01", "2026-01-05", "09:00:00", "NoShow"),
             (2, 2, 7, 31, 3, "2026-01-01", "2026-01-06", "10:00:00", "Completed"),
             (3, 3, 7, 31, 3, "2026-01-01", "2026-01-05", "11:00:00", "Completed"),
             (4, 99, 7, 31, 3, "2026-01-01", "2026-01-05", "11:00:00", "Completed")]
    src = with_appointments(spark, appointment_rows(old, dt.datetime(2026, 1, 31, 23, 59)) + appointment_rows(later))
    got = {(str(r.Date), r.measure): tuple(r)[-4:] for r in monitoring.snapshot_changes(src, "2026-01-31", "2026-02-24").collect()}
    assert got == {("2026-01-05", "NoShowCount"): (0, 1, 0, 1),
                   ("2026-01-06", "ApptCount"): (0, 1, 0, 1), ("2026-01-06", "CompletedCount"): (0, 1, 0, 1)}


def _cost(counts, starts):
    total = 0.0
    for a, b in zip(starts, [*starts[1:], len(counts)]):
        n, k = (sum(c[i] for c in counts[a:b]) for i in (0, 1))
        total += 3 * math.log(len(counts)) - 2 * sum(x * math.log(x / n) for x in (k, n - k) if x)
    return total


def test_cuts_are_the_best_of_all():
    rng = random.Random(5)
    for _ in range(40):
        size, change = rng.randint(1, 9), rng.randint(0, 9)
        counts = [(40, sum(rng.random() < (0.1 if i < change else 0.6) for _ in range(40))) for i in range(size)]
        every = [[0, *cuts] for r in range(size) for cuts in itertools.combinations(range(1, size), r)]
        best = min(every, key=lambda starts: (round(_cost(counts, starts), 9), len(starts), starts))
        assert monitoring.cut_into_stretches(counts) == best
    assert monitoring.cut_into_stretches([]) == []
    assert monitoring.cut_into_stretches([(10, 0)] * 5) == [0]


def test_stretches_hold_all_appointments(spark, small_dir):
    src = read_sources(spark, small_dir)
    rows = monitoring.no_show_shifts(src, "2026-02-24").collect()
    kpi = monitoring.calendar_fact(src, ["Status"], "2026-02-24").where("AppointmentDate <= '2026-02-24'")
    assert sum(r.appointments for r in rows) == kpi.count()
    assert sum(r.no_shows for r in rows) == kpi.where("IsNoShow").count()
    by_clinic = {}
    for r in sorted(rows, key=lambda r: r.first_week):
        assert r.first_week.weekday() == 0
        before = by_clinic.get(r.ClinicName)
        assert r.change is None if before is None else r.change == pytest.approx(r.no_show_rate - before)
        by_clinic[r.ClinicName] = r.no_show_rate


@pytest.mark.parametrize("k, low, high", [(0, 0, 3.69), (1, 0.03, 5.57), (10, 4.80, 18.39), (100, 81.36, 121.63)])
def test_poisson_limits(k, low, high):
    """The limits match published tables, and the outcomes beyond each of them have the stated probability."""
    below = lambda count, mean: math.fsum(math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(count))
    upper = monitoring.mean_limit(k + 1, 0.975)
    assert upper == pytest.approx(high, abs=0.006) and below(k + 1, upper) == pytest.approx(0.025, rel=1e-9)
    if k:
        lower = monitoring.mean_limit(k, 0.025)
        assert lower == pytest.approx(low, abs=0.006) and 1 - below(k, lower) == pytest.approx(0.025, rel=1e-9)


def test_expected_no_shows_add_up(spark, small_dir):
    src = read_sources(spark, small_dir)
    rows = monitoring.provider_no_show_benchmark(src, "2026-02-24").collect()
    detail = detail_rows(src, "2026-02-24", ("IsNoShow",)).where("AppointmentDate <= '2026-02-24'")
    assert sum(r.appointments for r in rows) == detail.count()
    assert sum(r.no_shows for r in rows) == detail.where("IsNoShow").count()
    assert sum(r.expected_no_shows for r in rows) == pytest.approx(sum(r.no_shows for r in rows))
    assert all(r.ratio_low <= r.ratio <= r.ratio_high for r in rows if r.expected_no_shows)


def test_drivers_maximise_the_penalised_likelihood(spark, small_dir):
    """At the best weights, what is observed less what is expected of a level equals its weight."""
    src = read_sources(spark, small_dir)
    rows = monitoring.no_show_drivers(src, "2026-02-24").collect()
    weight = {(r.factor, r.level): math.log(r.odds_ratio) for r in rows}
    names = ["wait_band", "Day", "Bucket", "age_band", "ClinicName", "ApptTypeName"]
    detail = detail_rows(src, "2026-02-24", ("IsNoShow",)).where("AppointmentDate <= '2026-02-24'").withColumns(
        monitoring._factors()).select("IsNoShow", *names).collect()
    for name in names:
        assert sum(w for (factor, _), w in weight.items() if factor == name) == pytest.approx(0, abs=1e-3)
    score = np.array([sum(weight[n, r[n]] for n in names) for r in detail])
    missed = np.array([r.IsNoShow for r in detail], dtype=float)
    low, high = -20.0, 20.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if (1 / (1 + np.exp(-score - middle))).sum() < missed.sum() else (low, middle)
    surplus = missed - 1 / (1 + np.exp(-score - low))
    for (name, level), w in weight.items():
        assert surplus[[r[name] == level for r in detail]].sum() == pytest.approx(w, abs=0.01)


def test_reports_on_few_or_no_rows(spark):
    none = with_appointments(spark, [])
    for report in (monitoring.snapshot_changes, monitoring.no_show_shifts, monitoring.provider_no_show_benchmark,
                   monitoring.no_show_drivers):
        assert report(none, as_of="2026-02-24").collect() == []
    one = with_appointments(spark, appointment_rows([(1, 1, 7, 31, 3, "2026-01-01", "2026-01-05", "09:00:00", "Completed")]))
    assert {r.odds_ratio for r in monitoring.no_show_drivers(one, "2026-02-24").collect()} == {1.0}
    row = monitoring.provider_no_show_benchmark(one, "2026-02-24").first()
    assert row.ratio is None and row.verdict == "usual"


def test_open_half_hours(spark):
    # Made-up sessions: 09:10 to 11:00 covers three half hours, of which a booking touches one; a later version calls one off.
    src = with_appointments(spark, appointment_rows([
        (1, 1, 7, 31, 3, "2026-02-01", "2026-02-25", "09:50:00", "Scheduled "),
        (2, 1, 7, 31, 3, "2026-02-01", "2026-02-25", "10:30:00", "Canceled")]))
    session = lambda i, provider, day, at, mins, hours=0: (i, provider, 31, D(day), at, mins, LOADED + dt.timedelta(hours=hours))
    schedules = spark.createDataFrame([
        session(1, 7, "2026-02-25", "09:10:00", 110), session(2, 7, "2026-02-27", "23:30:00", 90),
        session(3, 7, "2026-02-26", "08:00:00", 60), session(3, 7, "2026-02-26", "08:00:00", 0, 1),
        session(4, 7, "2026-02-26", "8:00", 60), session(5, 7, "2026-02-24", "08:00:00", 60),
        session(6, 20, "2026-02-26", "08:00:00", 60)], schemas.PROVIDER_SCHEDULES)
    rows = {r.ProviderID: tuple(r)[2:] for r in capacity.third_next_available(src, schedules, "2026-02-24").collect()}
    at = dt.datetime
    assert rows == {7: (2, at(2026, 2, 25, 10, 30), None, None), 12: (0, None, None, None)}
