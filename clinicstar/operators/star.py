"""The star schema: calendar, four Type 1 dimensions and the appointment fact.

Dimensions are rebuilt in full on every refresh.  Each gets a dense surrogate
key; the fact swaps the four natural ids for those keys, so an appointment
whose patient, provider, clinic or type is unknown drops out of the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates
from ..functions import status as status_fn
from ..sources.tables import Sources
from . import validate
from ..session import default_reporting_date, materialize
from .joins import BROADCAST_MAX_ROWS, lookup_join, row_count_at_most, source_join
from .keys import dense_keys
from .versions import latest_of_repeated, repair_booked_date

APPOINTMENT_COLUMNS = ("AppointmentID", "PatientID", "ProviderID", "ClinicID", "ApptTypeID",
                       "BookedDate", "AppointmentDate", "StartTime", "DurationMins", "Status",
                       "CancelReason", "CreatedAt")


def reporting_calendar(as_of: str | dt.date | None = None) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar for a reporting date."""
    return dates.calendar_bounds(dates.as_date(as_of, default_reporting_date()))


def dim_date(spark: SparkSession, as_of: str | dt.date | None = None) -> DataFrame:
    """One row per calendar day, with the integer ``yyyyMMdd`` key.

    ``DayOfWeek`` keeps its published definition, the ISO week number mod 7
    plus 1, which is constant within a week; ``IsoDayOfWeek`` is the real
    weekday, Monday = 1."""
    start, end = reporting_calendar(as_of)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("Date"))
    return days.select(
        dates.date_key("Date").alias("DateKey"),
        "Date",
        F.year("Date").alias("Year"),
        F.month("Date").alias("Month"),
        dates.month_name("Date").alias("MonthName"),
        F.quarter("Date").alias("Quarter"),
        F.weekofyear("Date").alias("WeekOfYear"),
        (F.weekofyear("Date") % 7 + 1).cast("int").alias("DayOfWeek"),
        dates.day_name("Date").alias("DayName"),
        dates.day_position("Date").alias("IsoDayOfWeek"),
    )


def dim_clinic(clinics: DataFrame) -> DataFrame:
    keyed = dense_keys(clinics.select("ClinicID", "ClinicName", "City", "StateCode"), "ClinicID", "ClinicKey")
    return keyed.select("ClinicKey", "ClinicID", "ClinicName", "City", "StateCode")


def dim_provider(providers: DataFrame) -> DataFrame:
    keyed = dense_keys(providers.select("ProviderID", "ProviderName", "Specialty", "ActiveFlag"),
                       "ProviderID", "ProviderKey")
    return keyed.select("ProviderKey", "ProviderID", "ProviderName", "Specialty", "ActiveFlag")


def dim_appt_type(appointment_types: DataFrame) -> DataFrame:
    keyed = dense_keys(appointment_types.select("ApptTypeID", "ApptTypeName", "DefaultDurationMins"),
                       "ApptTypeID", "ApptTypeKey")
    return keyed.select("ApptTypeKey", "ApptTypeID", "ApptTypeName", "DefaultDurationMins")


def distinct_patients(patients: DataFrame) -> DataFrame:
    """One row per patient.  Reloaded records are identical copies, so they
    collapse under a distinct, which aggregates partially before its shuffle."""
    return patients.select("PatientID", "MRN", "DOB", "Gender", "ZipCode").distinct()


def dim_patient(patients: DataFrame) -> DataFrame:
    keyed = dense_keys(distinct_patients(patients), "PatientID", "PatientKey")
    return keyed.select("PatientKey", "PatientID", "MRN", "DOB", "Gender", "ZipCode")


def patient_ids(patients: DataFrame) -> DataFrame:
    return patients.select("PatientID").distinct()


def current_appointments(appointments: DataFrame, columns: tuple[str, ...] | list[str] = APPOINTMENT_COLUMNS,
                         days: int = 7, settled: bool = False) -> DataFrame:
    """Current state of the extract: rows that pass validation, latest version
    per appointment, booking dates repaired.

    Validation reads every column; only ``columns`` travel through the shuffle.
    ``settled`` appointments are current already."""
    wanted = [c for c in APPOINTMENT_COLUMNS if c in set(columns) | {"AppointmentID", "CreatedAt"}]
    if settled:
        return appointments.select(*wanted)
    valid = validate.accepted(appointments, "appointments").select(*wanted)
    current = latest_of_repeated(valid, appointments)
    if "BookedDate" in wanted and "AppointmentDate" in wanted:
        current = repair_booked_date(current, days)
    return current


FIXED_WIDTH_COLUMNS = ("PatientID", "ProviderID", "ClinicID", "ApptTypeID", "BookedDate", "AppointmentDate",
                       "DurationMins")


def current_measures(appointments: DataFrame, columns: tuple[str, ...] | list[str], days: int = 7,
                     settled: bool = False) -> DataFrame:
    """Current state as fixed-width columns only: the requested ids, dates and
    minutes, ``WaitDays`` and the four status flags (no status text).

    Wait days and flags are row functions, so they are computed before the
    shuffle and the latest-version pick becomes a hash aggregate."""
    wanted = [c for c in APPOINTMENT_COLUMNS
              if c in FIXED_WIDTH_COLUMNS and (c in columns or c in ("BookedDate", "AppointmentDate"))]
    valid = (appointments if settled else validate.accepted(appointments, "appointments")).select(
        "AppointmentID", "CreatedAt", *wanted, "Status")
    rows = ((valid if settled else repair_booked_date(valid, days))
            .withColumn("WaitDays", F.datediff("AppointmentDate", "BookedDate"))
            .withColumns(status_fn.status_flags("Status")).drop("Status"))
    return rows if settled else latest_of_repeated(rows, appointments)


def with_measures(df: DataFrame) -> DataFrame:
    """Add ``WaitDays`` and the four status flags of the fact."""
    out = df
    if "BookedDate" in df.columns:
        out = out.withColumn("WaitDays", F.datediff("AppointmentDate", "BookedDate"))
    return out.withColumns(status_fn.status_flags("Status"))


LOOKUPS = ("clinic", "type", "provider", "patient")


def matched_appointments(sources: Sources, columns: tuple[str, ...] | list[str] = APPOINTMENT_COLUMNS,
                         bounds: tuple[dt.date, dt.date] | None = None,
                         booked_in_bounds: bool = False,
                         check: tuple[str, ...] = LOOKUPS) -> DataFrame:
    """Current appointments whose four ids all match a lookup row: the fact's
    rows by natural id, with wait days and flags.

    ``bounds`` keeps visits inside the calendar; ``booked_in_bounds`` also
    requires the booking date inside it.  ``check`` names the lookups to
    semi-join here; a caller that inner-joins a lookup later for its
    attributes leaves it out, since that join drops the same rows.

    When every requested column has a fixed width (ids, dates, minutes and
    the status, which becomes its flags), the rows come from
    ``current_measures`` and carry no status text."""
    need = set(columns) | {"PatientID", "ProviderID", "ClinicID", "ApptTypeID", "AppointmentDate"}
    measured = False
    if need <= set(FIXED_WIDTH_COLUMNS) | {"Status"}:
        current = current_measures(sources.appointments, sorted(need), settled=sources.settled)
        measured = True
    else:
        current = current_appointments(sources.appointments, [c for c in APPOINTMENT_COLUMNS if c in need],
                                       settled=sources.settled)
    if bounds is not None:
        current = current.where(dates.in_range("AppointmentDate", bounds))
        if booked_in_bounds:
            current = current.where(dates.in_range("BookedDate", bounds))
    matched = current
    if "clinic" in check:
        matched = source_join(matched, sources, "clinics", sources.clinics.select("ClinicID"), "ClinicID", "left_semi")
    if "type" in check:
        matched = source_join(matched, sources, "appointment_types", sources.appointment_types.select("ApptTypeID"),
                              "ApptTypeID", "left_semi")
    if "provider" in check:
        matched = source_join(matched, sources, "providers", sources.providers.select("ProviderID"), "ProviderID",
                              "left_semi")
    if "patient" in check:
        matched = patient_semi_join(matched, sources)
    return matched if measured else with_measures(matched)


def patient_semi_join(rows: DataFrame, sources: Sources) -> DataFrame:
    """Keep rows whose PatientID has a patient record.

    A small patient table is broadcast as is (reloaded copies do no harm to a
    semi join).  Beside a large one, ids are compared first: those without a
    record are few as a rule, and dropping their rows needs no shuffle of the
    others.  Only if they are many, the rows are joined to the deduplicated
    records with hot patients split off."""
    if sources.is_small("patients", BROADCAST_MAX_ROWS):
        return rows.join(F.broadcast(sources.patients.select("PatientID")), "PatientID", "left_semi")
    if "unknown_patients" not in sources.found:
        seen = sources.appointments.select("PatientID").where("PatientID is not null").distinct()
        unknown = materialize(seen.join(patient_ids(sources.patients).hint("shuffle_hash"), "PatientID", "left_anti"), "unknown")
        sources.found["unknown_patients"] = unknown, row_count_at_most(unknown, BROADCAST_MAX_ROWS)
    unknown, few = sources.found["unknown_patients"]
    if few:
        return rows.where("PatientID is not null").join(F.broadcast(unknown), "PatientID", "left_anti")
    return lookup_join(rows, patient_ids(sources.patients), "PatientID", "left_semi", small=False,
                       hot_from=sources.appointments)


def dimensions(sources: Sources) -> dict[str, DataFrame]:
    """The four entity dimensions, by table name."""
    return {
        "DimClinic": dim_clinic(sources.clinics),
        "DimProvider": dim_provider(sources.providers),
        "DimApptType": dim_appt_type(sources.appointment_types),
        "DimPatient": dim_patient(sources.patients),
    }


def fact_appointment(sources: Sources, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per current appointment with all four ids matched: surrogate
    keys, date keys, wait days and status flags.

    ``dims`` are stored dimensions to take the keys from; by default they
    are built from ``sources``."""
    if dims is None:
        dims = dimensions(sources)
    source_of = {"DimClinic": "clinics", "DimApptType": "appointment_types", "DimProvider": "providers",
                 "DimPatient": "patients"}
    current = current_appointments(sources.appointments, [
        "PatientID", "ProviderID", "ClinicID", "ApptTypeID", "BookedDate", "AppointmentDate",
        "StartTime", "DurationMins", "Status"], settled=sources.settled)
    keyed = current
    for dim, natural, surrogate in (("DimClinic", "ClinicID", "ClinicKey"), ("DimApptType", "ApptTypeID", "ApptTypeKey"),
                                    ("DimProvider", "ProviderID", "ProviderKey"),
                                    ("DimPatient", "PatientID", "PatientKey")):
        keyed = lookup_join(keyed, dims[dim].select(natural, surrogate), natural,
                            small=sources.is_small(source_of[dim], BROADCAST_MAX_ROWS), hot_from=sources.appointments)
    flags = status_fn.status_flags("Status")
    return keyed.select(
        "AppointmentID",
        dates.date_key("AppointmentDate").alias("DateKey"),
        "ClinicKey", "ProviderKey", "ApptTypeKey", "PatientKey",
        dates.date_key("BookedDate").alias("BookedDateKey"),
        "StartTime", "DurationMins", "Status",
        F.datediff("AppointmentDate", "BookedDate").alias("WaitDays"),
        *[flags[name].alias(name) for name in status_fn.FLAG_COLUMNS],
    )
