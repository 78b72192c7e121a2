"""Providers' time: minutes booked against minutes available, and visits that collide."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates
from ..functions import status as status_fn
from ..session import default_reporting_date
from ..sources.tables import Sources
from . import risk
from .analytics import calendar_fact
from .joins import source_join
from .star import matched_appointments, reporting_calendar
from .validate import TIME_PATTERN
from .versions import latest_versions


def _week_start(day: str) -> Column:
    """The Monday of the ISO week."""
    return F.date_trunc("week", F.col(day)).cast("date").alias("week_start")


def current_sessions(schedules: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """The latest version of each planned session whose day lies in the calendar."""
    current = latest_versions(schedules.select("ScheduleID", "CreatedAt", "ProviderID", "ScheduleDate", "AvailableMins"),
                              key="ScheduleID")
    return current.where(dates.in_range("ScheduleDate", reporting_calendar(as_of)))


def provider_utilization_minutes(sources: Sources, schedules: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Booked, completed and available minutes per provider and week, and their rates.

    Visits and sessions are summed in one aggregate, so a week with only one
    of them keeps its row.  Rates are fractions that may exceed 1, and NULL
    where no minute was available."""
    minutes, none = F.col("DurationMins").cast("long"), F.lit(0).cast("long")
    visits = calendar_fact(sources, ["Status", "DurationMins"], as_of, check=("clinic", "type", "patient")).select(
        "ProviderID", _week_start("AppointmentDate"), minutes.alias("booked"),
        F.when(F.col("IsCompleted"), minutes).otherwise(none).alias("completed"), none.alias("available"))
    sessions = current_sessions(schedules, as_of).select(
        "ProviderID", _week_start("ScheduleDate"), none.alias("booked"), none.alias("completed"),
        F.col("AvailableMins").cast("long").alias("available"))
    weeks = visits.unionByName(sessions).groupBy("ProviderID", "week_start").agg(
        *[F.sum(c).alias(f"{c}_minutes") for c in ("booked", "completed", "available")])
    named = source_join(weeks, sources, "providers", sources.providers.select("ProviderID", "ProviderName"), "ProviderID")
    rate = lambda part: F.when(F.col("available_minutes") > 0, F.col(part).cast("double") / F.col("available_minutes"))
    return named.select("ProviderID", "week_start", "ProviderName", "booked_minutes", "completed_minutes",
                        "available_minutes", rate("booked_minutes").alias("booked_rate"),
                        rate("completed_minutes").alias("utilization_rate"))


def provider_double_booking(sources: Sources, as_of: str | dt.date | None = None) -> DataFrame:
    """Per provider and day: visits, minutes with at least one and at least two at once, and the most at once.

    Canceled and rescheduled visits free their slot.  Visits become changes of
    the number running, summed by second before they are put in order, so a
    provider's day has at most two days' seconds of rows however busy it is."""
    rows = calendar_fact(sources, ["StartTime", "DurationMins", "Status"], as_of).where("not IsCanceled and not IsRescheduled")
    part = lambda i: F.split_part("StartTime", F.lit(":"), F.lit(i)).cast("long")
    start, length = part(1) * 3600 + part(2) * 60 + part(3), F.greatest(F.col("DurationMins"), F.lit(0)).cast("long") * 60
    runs = F.when(length > 0, 1).otherwise(0)
    change = lambda at, by, visits: F.struct(at.alias("at"), by.alias("change"), F.lit(visits).alias("visits"))
    changes = rows.select("ProviderID", "AppointmentDate", F.explode(F.array(
        change(start, runs, 1), change(start + length, -runs, 0))).alias("c")).select("ProviderID", "AppointmentDate", "c.*")
    day = ["ProviderID", "AppointmentDate"]
    order = Window.partitionBy(*day).orderBy("at")
    running = (changes.groupBy(*day, "at").agg(F.sum("change").alias("change"), F.sum("visits").alias("visits"))
               .withColumn("running", F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("seconds", F.coalesce(F.lead("at").over(order) - F.col("at"), F.lit(0))))
    minutes = lambda least: F.sum(F.when(F.col("running") >= least, F.col("seconds")).otherwise(0)) / 60.0
    return running.groupBy(*day).agg(
        F.sum("visits").alias("appointments"), minutes(1).cast("double").alias("busy_minutes"),
        minutes(2).cast("double").alias("double_booked_minutes"), F.max("running").alias("peak_visits"))


SLOT_SECONDS = 1800


def third_next_available(sources: Sources, schedules: DataFrame, as_of: str | dt.date | None = None,
                         days: int = 30) -> DataFrame:
    """The first and third open half hour of each active provider in the coming days.

    A slot has as many places as sessions that cover all of it, less the open
    bookings that touch it.  Both are summed per slot before they are put in
    order, so a provider has at most 48 rows a day however many visits."""
    today = dates.as_date(as_of, default_reporting_date())
    coming = today + dt.timedelta(days=1), today + dt.timedelta(days=days)
    current = latest_versions(schedules.select("ScheduleID", "CreatedAt", "ProviderID", "ScheduleDate", "StartTime",
                                               "AvailableMins"), key="ScheduleID")
    sessions = current.where(dates.in_range("ScheduleDate", coming) & F.expr(f"StartTime RLIKE '{TIME_PATTERN}'"))
    bookings = matched_appointments(sources, ["StartTime", "DurationMins", "Status"], bounds=coming,
                                    check=("clinic", "type", "patient")).where(status_fn.normalised("Status") == "scheduled")
    part = lambda i: F.split_part("StartTime", F.lit(":"), F.lit(i)).cast("long")
    start = part(1) * 3600 + part(2) * 60 + part(3)

    def places(rows: DataFrame, day: str, minutes: str, whole: bool, change: int) -> DataFrame:
        end = F.least(start + F.col(minutes).cast("long") * 60, F.lit(86400))
        first = F.ceil(start / SLOT_SECONDS) if whole else F.floor(start / SLOT_SECONDS)
        after = F.floor(end / SLOT_SECONDS) if whole else F.ceil(end / SLOT_SECONDS)
        spans = rows.where(F.col(minutes) > 0).select("ProviderID", F.col(day).alias("day"), first.alias("first"),
                                                      (after - 1).alias("last"))
        return spans.where("first <= last").select("ProviderID", "day", F.explode(F.sequence("first", "last")).alias("slot"),
                                                   F.lit(change).alias("places"))

    slots = places(sessions, "ScheduleDate", "AvailableMins", True, 1).union(
        places(bookings, "AppointmentDate", "DurationMins", False, -1))
    free = slots.groupBy("ProviderID", "day", "slot").agg(F.sum("places").alias("places")).where("places > 0")
    so_far = F.sum("places").over(Window.partitionBy("ProviderID").orderBy("day", "slot"))
    starts = F.expr(f"cast(day as timestamp_ntz) + make_dt_interval(0, 0, 0, slot * {SLOT_SECONDS})")
    found = free.select("ProviderID", "places", so_far.alias("so_far"), starts.alias("at")).groupBy("ProviderID").agg(
        F.sum("places").alias("open_places"), F.min("at").alias("first_open"),
        F.min(F.when(F.col("so_far") >= 3, F.col("at"))).alias("third_open"))
    active = sources.providers.where("ActiveFlag").select("ProviderID", "ProviderName")
    return active.join(found, "ProviderID", "left").select(
        "ProviderID", "ProviderName", F.coalesce("open_places", F.lit(0).cast("long")).alias("open_places"), "first_open",
        "third_open", F.datediff(F.col("third_open").cast("date"), F.lit(today)).alias("days_to_third"))


def overbooking_plan(sources: Sources, schedules: DataFrame, as_of: str | dt.date | None = None, days: int = 30) -> DataFrame:
    """Available, booked and free minutes per provider and coming day, and the minutes likely lost to no-shows.

    A day has a row if the provider has a session or an open booking on it.
    The probability that a patient stays away is learnt from the outcomes of
    visits up to the reporting date."""
    today = dates.as_date(as_of, default_reporting_date())
    coming = lambda day: F.col(day).between(F.lit(today + dt.timedelta(days=1)), F.lit(today + dt.timedelta(days=days)))
    visits = matched_appointments(sources, [*risk.ROW_COLUMNS, "DurationMins"])
    model = risk.fit(risk.labelled(visits.where(F.col("AppointmentDate") <= F.lit(today))))
    bookings = visits.where((status_fn.normalised("Status") == "scheduled") & coming("AppointmentDate"))
    minutes, none = F.col("DurationMins").cast("long"), F.lit(0).cast("long")
    booked = risk.score(model, bookings).select(
        "ProviderID", F.col("AppointmentDate").alias("Date"), none.alias("available"), minutes.alias("booked"),
        (minutes * F.col("no_show_probability")).alias("lost"))
    sessions = source_join(current_sessions(schedules, today).where(coming("ScheduleDate")), sources, "providers",
                           sources.providers.select("ProviderID"), "ProviderID", "left_semi").select(
        "ProviderID", F.col("ScheduleDate").alias("Date"), F.col("AvailableMins").cast("long").alias("available"),
        none.alias("booked"), F.lit(0.0).alias("lost"))
    return booked.unionByName(sessions).groupBy("ProviderID", "Date").agg(
        F.sum("available").alias("available_minutes"), F.sum("booked").alias("booked_minutes"),
        (F.sum("available") - F.sum("booked")).alias("free_minutes"), F.sum("lost").alias("expected_lost_minutes"))
