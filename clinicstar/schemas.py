"""Declared schemas of the source extracts and of the published tables.

The source system declares column types, which columns may be NULL and the
longest text each column may hold.  These declarations drive reading
(explicit schemas, no inference), validation and CSV round trips.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLINICS = T.StructType([
    T.StructField("ClinicID", T.LongType()),
    T.StructField("ClinicName", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("StateCode", T.StringType()),
    T.StructField("CreatedAt", T.TimestampNTZType()),
])

APPOINTMENT_TYPES = T.StructType([
    T.StructField("ApptTypeID", T.LongType()),
    T.StructField("ApptTypeName", T.StringType()),
    T.StructField("DefaultDurationMins", T.IntegerType()),
    T.StructField("CreatedAt", T.TimestampNTZType()),
])

PROVIDERS = T.StructType([
    T.StructField("ProviderID", T.LongType()),
    T.StructField("ProviderName", T.StringType()),
    T.StructField("Specialty", T.StringType()),
    T.StructField("ActiveFlag", T.BooleanType()),
    T.StructField("CreatedAt", T.TimestampNTZType()),
])

PATIENTS = T.StructType([
    T.StructField("PatientID", T.LongType()),
    T.StructField("MRN", T.StringType()),
    T.StructField("DOB", T.DateType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("ZipCode", T.StringType()),
    T.StructField("CreatedAt", T.TimestampNTZType()),
])

APPOINTMENTS = T.StructType([
    T.StructField("AppointmentID", T.LongType()),
    T.StructField("PatientID", T.LongType()),
    T.StructField("ProviderID", T.LongType()),
    T.StructField("ClinicID", T.LongType()),
    T.StructField("ApptTypeID", T.LongType()),
    T.StructField("BookedDate", T.DateType()),
    T.StructField("AppointmentDate", T.DateType()),
    T.StructField("StartTime", T.StringType()),
    T.StructField("DurationMins", T.IntegerType()),
    T.StructField("Status", T.StringType()),
    T.StructField("CancelReason", T.StringType()),
    T.StructField("CreatedAt", T.TimestampNTZType()),
])

PROVIDER_SCHEDULES = T.StructType([
    T.StructField("ScheduleID", T.LongType()),
    T.StructField("ProviderID", T.LongType()),
    T.StructField("ClinicID", T.LongType()),
    T.StructField("ScheduleDate", T.DateType()),
    T.StructField("StartTime", T.StringType()),
    T.StructField("AvailableMins", T.IntegerType()),
    T.StructField("CreatedAt", T.TimestampNTZType()),
])

SOURCE_SCHEMAS = {
    "clinics": CLINICS,
    "providers": PROVIDERS,
    "appointment_types": APPOINTMENT_TYPES,
    "patients": PATIENTS,
    "appointments": APPOINTMENTS,
    "provider_schedules": PROVIDER_SCHEDULES,
}

# Columns the source system allows to be NULL; every other column is required.
NULLABLE = {
    "patients": {"ZipCode"},
    "appointments": {"CancelReason"},
}

# Longest text, in characters, that the source system accepts per column.
MAX_LENGTH = {
    "clinics": {"ClinicName": 100, "City": 50},
    "providers": {"ProviderName": 100, "Specialty": 50},
    "appointment_types": {"ApptTypeName": 50},
    "patients": {"MRN": 20, "Gender": 10, "ZipCode": 10},
    "appointments": {"Status": 20, "CancelReason": 100},
}

# Text columns that must hold exactly this many characters.
EXACT_LENGTH = {"clinics": {"StateCode": 2}}

# Columns holding a time of day as HH:mm:ss text.
TIME_COLUMNS = {"appointments": ("StartTime",)}


def required_columns(table: str) -> list[str]:
    """Columns of a source table that may not hold NULL, in declared order."""
    optional = NULLABLE.get(table, set())
    return [f.name for f in SOURCE_SCHEMAS[table].fields if f.name not in optional]


def ddl(schema: T.StructType) -> str:
    """A schema as a DDL string, for readers that take one."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


# Published tables.

DIM_DATE = T.StructType([
    T.StructField("DateKey", T.IntegerType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("MonthName", T.StringType()),
    T.StructField("Quarter", T.IntegerType()),
    T.StructField("WeekOfYear", T.IntegerType()),
    T.StructField("DayOfWeek", T.IntegerType()),
    T.StructField("DayName", T.StringType()),
    T.StructField("IsoDayOfWeek", T.IntegerType()),
])

KPI = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("MonthName", T.StringType()),
    T.StructField("Quarter", T.IntegerType()),
    T.StructField("ClinicName", T.StringType()),
    T.StructField("ProviderName", T.StringType()),
    T.StructField("Specialty", T.StringType()),
    T.StructField("ApptTypeName", T.StringType()),
    T.StructField("ApptCount", T.LongType()),
    T.StructField("CompletedCount", T.LongType()),
    T.StructField("NoShowCount", T.LongType()),
    T.StructField("CancelCount", T.LongType()),
    T.StructField("NoShowRatePct", T.DecimalType(5, 2)),
    T.StructField("CancelRatePct", T.DecimalType(5, 2)),
    T.StructField("UtilizationPct", T.DecimalType(5, 2)),
    T.StructField("AvgWaitDays", T.DecimalType(10, 2)),
])

KPI_KEY = ["Date", "Year", "Month", "MonthName", "Quarter",
           "ClinicName", "ProviderName", "Specialty", "ApptTypeName"]

DETAIL = T.StructType([
    T.StructField("AppointmentID", T.LongType()),
    T.StructField("AppointmentDate", T.DateType()),
    T.StructField("BookedDate", T.DateType()),
    T.StructField("WaitDays", T.IntegerType()),
    T.StructField("StartTime", T.StringType()),
    T.StructField("DurationMins", T.IntegerType()),
    T.StructField("Status", T.StringType()),
    T.StructField("ClinicName", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("StateCode", T.StringType()),
    T.StructField("ProviderName", T.StringType()),
    T.StructField("Specialty", T.StringType()),
    T.StructField("ApptTypeName", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("ZipCode", T.StringType()),
    T.StructField("DOB", T.DateType()),
])

FACT = T.StructType([
    T.StructField("AppointmentID", T.LongType()),
    T.StructField("DateKey", T.IntegerType()),
    T.StructField("ClinicKey", T.IntegerType()),
    T.StructField("ProviderKey", T.IntegerType()),
    T.StructField("ApptTypeKey", T.IntegerType()),
    T.StructField("PatientKey", T.IntegerType()),
    T.StructField("BookedDateKey", T.IntegerType()),
    T.StructField("StartTime", T.StringType()),
    T.StructField("DurationMins", T.IntegerType()),
    T.StructField("Status", T.StringType()),
    T.StructField("WaitDays", T.IntegerType()),
    T.StructField("IsCompleted", T.BooleanType()),
    T.StructField("IsNoShow", T.BooleanType()),
    T.StructField("IsCanceled", T.BooleanType()),
    T.StructField("IsRescheduled", T.BooleanType()),
])
