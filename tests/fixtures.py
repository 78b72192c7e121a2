"""Small hand-built extracts for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import SparkSession

from clinicstar import schemas
from clinicstar.session import checkpoint_root
from clinicstar.sources.tables import Sources

D = dt.date.fromisoformat
LOADED = dt.datetime(2026, 2, 24)


def lookups(spark: SparkSession) -> dict:
    clinics = spark.createDataFrame([
        (31, "Alder Clinic", "Ashford", "OR", LOADED),
        (57, "Birch Clinic", "Bexley", "ME", LOADED),
        (88, "Cedar Clinic", "Corwen", "TX", LOADED),
    ], schemas.CLINICS)
    providers = spark.createDataFrame([
        (7, "Adams, Ann", "Podiatry", True, LOADED),
        (12, "Brown, Bo", "Urology", True, LOADED),
        (20, "Chen, Cy", "Oncology", False, LOADED),
    ], schemas.PROVIDERS)
    types = spark.createDataFrame([
        (3, "Check-In", 15, LOADED), (5, "First Visit", 45, LOADED), (8, "Vaccination", 10, LOADED),
    ], schemas.APPOINTMENT_TYPES)
    patients = spark.createDataFrame([
        (1, "MRN000001", D("1980-05-01"), "Female", "63101", LOADED),
        (2, "MRN000002", D("1992-02-29"), "Male", None, LOADED),
        (3, "MRN000003", D("2015-07-04"), "Female", "02134", LOADED),
    ], schemas.PATIENTS)
    return {"clinics": clinics, "providers": providers, "appointment_types": types, "patients": patients}


# Ten appointments covering dropped rows, the week fold, open hour buckets, a
# repaired booking, an unknown status and weighted versus unweighted rates.
GOLDEN_ROWS = [
    (1, 1, 7, 31, 3, "2026-01-01", "2026-01-05", "08:00:00", "Completed"),
    (2, 2, 7, 31, 3, "2026-01-04", "2026-01-05", "09:30:00", "NoShow"),
    (3, 3, 7, 31, 3, "2026-01-05", "2026-01-05", "10:00:00", "Canceled"),
    (4, 1, 12, 57, 5, "2025-12-20", "2026-01-04", "17:30:00", "NoShow"),
    (5, 2, 12, 57, 5, "2025-12-27", "2026-01-03", "12:00:00", "Rescheduled"),
    (6, 3, 7, 57, 3, "2024-12-30", "2025-01-06", "14:00:00", "Completed"),
    (7, 1, 7, 31, 5, "2024-08-01", "2025-12-29", "07:30:00", "Completed"),
    (8, 1, 7, 31, 3, "2026-03-20", "2026-03-27", "11:00:00", "Completed"),
    (9, 99, 7, 31, 3, "2026-01-01", "2026-01-05", "08:00:00", "NoShow"),
    (10, 2, 12, 31, 3, "2026-02-10", "2026-02-03", "16:00:00", "No Show"),
]


def appointment_rows(rows, created: dt.datetime = LOADED):
    out = []
    for aid, pid, prov, clinic, typ, booked, appt, start, status in rows:
        reason = "Patient request" if status in ("Canceled", "Rescheduled") else None
        out.append((aid, pid, prov, clinic, typ, D(booked), D(appt), start, 20, status, reason, created))
    return out


def golden(spark: SparkSession) -> Sources:
    tables = lookups(spark)
    tables["appointments"] = spark.createDataFrame(appointment_rows(GOLDEN_ROWS), schemas.APPOINTMENTS)
    return Sources(**tables)


def with_appointments(spark: SparkSession, rows: list[tuple]) -> Sources:
    """Lookups above plus appointments given as full 12-column tuples."""
    tables = lookups(spark)
    tables["appointments"] = spark.createDataFrame(rows, schemas.APPOINTMENTS)
    return Sources(**tables)


def stored_copies(spark, name):
    """The intermediate tables called ``name`` that jobs of this session stored."""
    return set(Path(f"{checkpoint_root(spark)}/clinicstar/materialized".removeprefix("file:")).glob(f"*-{name}"))
