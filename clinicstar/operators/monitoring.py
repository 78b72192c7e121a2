"""Why reported figures move: changes between snapshots, lasting shifts, fair comparisons and drivers of no-shows.

Every report first sums the appointments per day, id or band inside the tasks
that read them.  What is compared, cut into stretches or fitted afterwards is
bounded by the calendar and the lookup tables, not by the number of visits.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import buckets, dates
from ..functions import status as status_fn
from ..session import default_reporting_date, materialize
from ..sources.tables import Sources
from . import validate
from .analytics import calendar_fact
from .joins import source_join
from .marts import ID_GRAIN, NAME_GRAIN, name_lookups
from .star import distinct_patients, matched_appointments, patient_semi_join, reporting_calendar
from .versions import split_repeated

# Each count of the KPI table and the visits it counts.
MEASURES = {"ApptCount": "true", "CompletedCount": "IsCompleted", "NoShowCount": "IsNoShow", "CancelCount": "IsCanceled"}


def _past_calendar(as_of: str | dt.date | None) -> tuple[dt.date, dt.date]:
    """The calendar up to the reporting date."""
    return reporting_calendar(as_of)[0], dates.as_date(as_of, default_reporting_date())


def snapshot_changes(sources: Sources, base_date: str | dt.date | None = None,
                     as_of: str | dt.date | None = None) -> DataFrame:
    """Each KPI count that differs between the snapshots of two days, split by cause.

    ``by_new`` comes from appointments first loaded after ``base_date`` (by
    default 24 days before the reporting date), ``by_revised`` from later
    versions of the others.  One aggregate by appointment picks the version
    that each snapshot shows; appointments loaded once need none."""
    today = dates.as_date(as_of, default_reporting_date())
    base = dates.as_date(base_date, (today - dt.timedelta(days=24)).isoformat())
    until = lambda day: F.col("CreatedAt") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
    flags = {name: flag for name, flag in status_fn.status_flags("Status").items() if name in MEASURES.values()}
    columns = [*ID_GRAIN, "PatientID", *flags]
    rows = (validate.accepted(sources.appointments).where(until(today)).withColumns(flags)
            .select("AppointmentID", "CreatedAt", F.when(until(base), F.col("CreatedAt")).alias("early"), *columns))
    repeated, alone = split_repeated(rows, sources.appointments)
    versions = repeated.groupBy("AppointmentID").agg(
        *[F.max_by(c, "CreatedAt").alias(f"after_{c}") for c in columns],
        *[F.max_by(c, "early").alias(f"before_{c}") for c in columns])
    versions = versions.unionByName(alone.select(
        "AppointmentID", *[F.col(c).alias(f"after_{c}") for c in columns],
        *[F.when(F.col("early").isNotNull(), F.col(c)).alias(f"before_{c}") for c in columns]))
    version = lambda side: F.struct(F.lit(side == "after").alias("after"), *[F.col(f"{side}_{c}").alias(c) for c in columns])
    shown = versions.select(
        F.col("before_PatientID").isNull().alias("new"),
        F.explode(F.array(version("before"), version("after"))).alias("v")).select("new", "v.*")
    calendars = [reporting_calendar(day) for day in (base, today)]
    both = max(c[0] for c in calendars), min(c[1] for c in calendars)
    matched = patient_semi_join(shown.where(dates.in_range("AppointmentDate", both)), sources)
    parts = {"before": "not after", "after": "after", "new": "after and new"}
    sums = matched.groupBy(*ID_GRAIN).agg(*[
        F.count_if(F.expr(f"{test} and {flag}")).alias(f"{part}_{measure}")
        for measure, flag in MEASURES.items() for part, test in parts.items()])
    for table, lookup in zip(("clinics", "providers", "appointment_types"), name_lookups(sources)):
        sums = source_join(sums, sources, table, lookup, lookup.columns[0])
    groups = sums.withColumnRenamed("AppointmentDate", "Date").groupBy(*NAME_GRAIN).agg(*[
        F.sum(f"{part}_{measure}").alias(f"{part}_{measure}") for measure in MEASURES for part in parts])
    measured = groups.select(*NAME_GRAIN, F.explode(F.array(*[
        F.struct(F.lit(measure).alias("measure"), *[F.col(f"{part}_{measure}").alias(part) for part in parts])
        for measure in MEASURES])).alias("m")).select(*NAME_GRAIN, "m.*")
    return measured.where("before != after").select(
        *NAME_GRAIN, "measure", "before", "after", F.col("new").alias("by_new"),
        (F.col("after") - F.col("before") - F.col("new")).alias("by_revised"))


def cut_into_stretches(counts: list[tuple[int, int]]) -> list[int]:
    """Where to cut successive (appointments, no-shows) so that each stretch has a steady rate: the first index of each.

    A stretch costs its negative log-likelihood, doubled, plus three times the
    log of the number of weeks, so a cut has to explain more than noise does.
    Among equal totals the fewest stretches win, then the earliest cuts."""
    part = lambda k, n: k * math.log(k / n) if k else 0.0
    penalty = 3 * math.log(len(counts)) if counts else 0.0
    best: list[tuple[float, list[int]]] = [(0.0, [])]
    for end in range(1, len(counts) + 1):
        n = k = 0
        choice = None
        for start in range(end - 1, -1, -1):
            n, k = n + counts[start][0], k + counts[start][1]
            total = best[start][0] + penalty - 2 * (part(k, n) + part(n - k, n))
            starts = [*best[start][1], start]
            # Sums in another order differ in the last digits.
            same = choice and math.isclose(total, choice[0], rel_tol=1e-12, abs_tol=1e-9)
            if not choice or (not same and total < choice[0]) or (
                    same and (len(starts), starts) < (len(choice[1]), choice[1])):
                choice = (total, starts)
        best.append(choice)
    return best[-1][1]


def _clinic_stretches(weeks: pd.DataFrame) -> pd.DataFrame:
    weeks = weeks.sort_values("week").reset_index(drop=True)
    starts = cut_into_stretches([(int(n), int(k)) for n, k in zip(weeks["appointments"], weeks["no_shows"])])
    stretch = weeks.index.isin(starts).cumsum()
    out = weeks.groupby(stretch).agg(
        ClinicName=("ClinicName", "first"), first_week=("week", "first"), last_week=("week", "last"),
        appointments=("appointments", "sum"), no_shows=("no_shows", "sum"))
    out["no_show_rate"] = out["no_shows"] / out["appointments"]
    out["change"] = out["no_show_rate"].diff()
    return out.astype({"change": object}).where(out.notna(), None)


def no_show_shifts(sources: Sources, as_of: str | dt.date | None = None) -> DataFrame:
    """Stretches of weeks in which a clinic's no-show rate held steady, and the change at the start of each.

    A clinic has one row per calendar week when the weeks are cut, however many visits it has."""
    rows = matched_appointments(sources, ["Status"], bounds=_past_calendar(as_of), check=("type", "provider", "patient"))
    week = F.date_trunc("week", F.col("AppointmentDate")).cast("date")
    per_id = rows.groupBy("ClinicID", week.alias("week")).agg(
        F.count("*").alias("appointments"), F.count_if("IsNoShow").alias("no_shows"))
    named = source_join(per_id, sources, "clinics", sources.clinics.select("ClinicID", "ClinicName"), "ClinicID")
    weeks = named.groupBy("ClinicName", "week").agg(
        F.sum("appointments").alias("appointments"), F.sum("no_shows").alias("no_shows"))
    return weeks.groupBy("ClinicName").applyInPandas(
        _clinic_stretches, "ClinicName string, first_week date, last_week date, appointments long, no_shows long, "
                           "no_show_rate double, change double")


def at_least(k: int, mean: float) -> float:
    """The probability of ``k`` or more events where ``mean`` are expected (Poisson)."""
    if k == 0:
        return 1.0
    if mean == 0:
        return 0.0
    below = mean > k
    # Sum from the largest term outwards: downwards from k - 1, or upwards from k.
    at = k - 1 if below else k
    term = total = math.exp(at * math.log(mean) - mean - math.lgamma(at + 1))
    while term > total * 1e-17 and (at > 0 or not below):
        term *= at / mean if below else mean / (at + 1)
        at += -1 if below else 1
        total += term
    return 1 - total if below else total


def mean_limit(k: int, probability: float) -> float:
    """The mean at which ``k`` or more events have the given probability."""
    low, high = 0.0, k + 10 * math.sqrt(k) + 10
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if at_least(k, middle) < probability else (low, middle)
    return (low + high) / 2


@F.pandas_udf(T.StructType([T.StructField("low", T.DoubleType()), T.StructField("high", T.DoubleType())]))
def poisson_limits(events: pd.Series) -> pd.DataFrame:
    """Exact 95 % limits of the mean behind a count."""
    return pd.DataFrame({"low": [mean_limit(k, 0.025) if k else 0.0 for k in events],
                         "high": [mean_limit(k + 1, 0.975) for k in events]}, dtype=float)


def provider_no_show_benchmark(sources: Sources, as_of: str | dt.date | None = None) -> DataFrame:
    """No-shows per provider against the number expected from their visit types and waits.

    The expected share is that of all visits with the same type name and wait
    band.  ``verdict`` is ``high`` or ``low`` where chance alone hardly
    explains the difference, else ``usual``."""
    rows = matched_appointments(sources, ["BookedDate", "Status"], bounds=_past_calendar(as_of), booked_in_bounds=True,
                                check=("clinic", "patient"))
    per_id = rows.groupBy("ProviderID", "ApptTypeID", buckets.wait_band("WaitDays").alias("wait_band")).agg(
        F.count("*").alias("n"), F.count_if("IsNoShow").alias("missed"))
    named = source_join(per_id, sources, "providers", sources.providers.select("ProviderID", "ProviderName"), "ProviderID")
    named = source_join(named, sources, "appointment_types",
                        sources.appointment_types.select("ApptTypeID", "ApptTypeName"), "ApptTypeID")
    cells = materialize(named, "provider-cells")
    shares = cells.groupBy("ApptTypeName", "wait_band").agg((F.sum("missed") / F.sum("n")).alias("share"))
    totals = cells.join(shares, ["ApptTypeName", "wait_band"]).groupBy("ProviderID", "ProviderName").agg(
        F.sum("n").alias("appointments"), F.sum("missed").alias("no_shows"),
        F.sum(F.col("n") * F.col("share")).alias("expected_no_shows"))
    ratio = lambda part: F.try_divide(F.col(part).cast("double"), F.col("expected_no_shows"))
    limits = totals.withColumn("limits", poisson_limits("no_shows")).select(
        *totals.columns, ratio("no_shows").alias("ratio"), ratio("limits.low").alias("ratio_low"),
        ratio("limits.high").alias("ratio_high"))
    return limits.withColumn("verdict", F.when(F.col("ratio_low") > 1, "high").when(F.col("ratio_high") < 1, "low")
                             .otherwise("usual"))


def _factors() -> dict[str, Column]:
    """What may drive no-shows, apart from the names of clinic and visit type."""
    return {"wait_band": buckets.wait_band("WaitDays"), "Day": dates.day_name("AppointmentDate"),
            "Bucket": buckets.hour_bucket("StartTime"), "age_band": buckets.age_band(dates.age_years("DOB", "AppointmentDate"))}


def no_show_drivers(sources: Sources, as_of: str | dt.date | None = None) -> DataFrame:
    """How each level of each factor raises or lowers the odds of a no-show, the other factors held equal.

    A logistic regression with one weight per level and a penalty of half the
    sum of squared weights.  Visits alike in all factors enter it as one
    weighted row."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    rows = matched_appointments(sources, ["BookedDate", "StartTime", "Status"], bounds=_past_calendar(as_of),
                                booked_in_bounds=True, check=())
    rows = source_join(rows, sources, "patients", distinct_patients(sources.patients).select("PatientID", "DOB"), "PatientID")
    providers = sources.providers.select("ProviderID")
    rows = source_join(rows, sources, "providers", providers, "ProviderID", "left_semi")
    cells = rows.groupBy("ClinicID", "ApptTypeID", *[level.alias(name) for name, level in _factors().items()]).agg(
        F.count("*").alias("n"), F.count_if("IsNoShow").alias("missed"))
    cells = source_join(cells, sources, "clinics", sources.clinics.select("ClinicID", "ClinicName"), "ClinicID")
    cells = source_join(cells, sources, "appointment_types",
                        sources.appointment_types.select("ApptTypeID", "ApptTypeName"), "ApptTypeID")
    names = [*_factors(), "ClinicName", "ApptTypeName"]
    cells = materialize(cells.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("missed").alias("missed")), "driver-cells")
    levels = cells.select("n", "missed", F.explode(F.array(*[
        F.struct(F.lit(name).alias("factor"), F.col(name).alias("level")) for name in names])).alias("at")).groupBy("at").agg(
        F.sum("n").alias("appointments"), F.sum("missed").alias("no_shows")).select(
        "at.*", "appointments", "no_shows", (F.col("no_shows") / F.col("appointments")).alias("no_show_rate"))
    n, missed = cells.agg(F.sum("n"), F.sum("missed")).first()
    if not missed or missed == n:
        return levels.withColumn("odds_ratio", F.lit(1.0))
    outcomes = cells.select(*names, F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("missed").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("missed")).cast("double").alias("weight")))).alias("o"))
    outcomes = outcomes.select(*names, "o.*").where("weight > 0")
    indexed, encoded = [f"{name}_index" for name in names], [f"{name}_levels" for name in names]
    # Spark divides the log-likelihood by the number of visits, so the penalty is divided by it too.
    model = Pipeline(stages=[
        StringIndexer(inputCols=names, outputCols=indexed),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=False),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1 / n, standardization=False, tol=1e-14, maxIter=1000),
    ]).fit(outcomes)
    found = [(name, level) for name, labels in zip(names, model.stages[0].labelsArray) for level in labels]
    weights = [(name, level, math.exp(w)) for (name, level), w in zip(found, model.stages[-1].coefficients.toArray().tolist())]
    ratios = cells.sparkSession.createDataFrame(weights, "factor string, level string, odds_ratio double")
    return levels.join(ratios, ["factor", "level"])
