"""Current state of the appointment extract.

The extract carries reloads (exact copies) and corrected later versions of an
appointment.  The current state keeps, per ``AppointmentID``, the row with the
greatest ``CreatedAt``; rows equal in id and load time are identical, so the
choice is unique.

The latest version is found with one aggregate keyed by ``AppointmentID``.
Its partial aggregation collapses copies inside each input partition before
the shuffle, so even an id loaded millions of times moves at most one row per
input task.  When every carried column has a fixed width (ids, dates, flags,
numbers) each column is picked with its own ``max_by`` and the aggregate runs
as a hash aggregate; text columns are carried in one struct, which Spark
aggregates by sorting.  Callers project the columns they need first, and
turn text into fixed-width values (status flags) where they can.

Few appointments are loaded more than once.  Their ids are found by counting
ids alone, and only rows that may carry one of them go through the aggregate.
All other rows are current as they are and never leave their task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import status as status_fn
from .joins import split_by_ids

KEY = "AppointmentID"
VERSION = "CreatedAt"


def repair_booked_date(df: DataFrame, days: int = 7) -> DataFrame:
    """A booking dated after its visit moves to ``days`` before the visit; same-day bookings stay."""
    repaired = F.when(F.col("BookedDate") > F.col("AppointmentDate"),
                      F.date_sub(F.col("AppointmentDate"), days)).otherwise(F.col("BookedDate"))
    return df.withColumn("BookedDate", repaired)


FIXED_WIDTH_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DateType, T.BooleanType,
                     T.DoubleType, T.FloatType, T.TimestampType, T.TimestampNTZType)


def latest_versions(df: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``; columns and order kept.

    Rows equal in ``key`` and ``version`` must be identical, as reloads are."""
    others = [c for c in df.columns if c != key]
    fixed = all(isinstance(df.schema[c].dataType, FIXED_WIDTH_TYPES) for c in others)
    if fixed:
        picks = [F.max(version).alias(version) if c == version else F.max_by(c, F.col(version)).alias(c)
                 for c in others]
        return df.groupBy(key).agg(*picks).select(*df.columns)
    picked = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def split_repeated(rows: DataFrame, loaded: DataFrame, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be on several rows of ``loaded``, and those that are alone."""
    repeated = loaded.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(key)
    return split_by_ids(rows, key, repeated)


def latest_of_repeated(rows: DataFrame, loaded: DataFrame) -> DataFrame:
    """``latest_versions`` of ``rows``, all taken from ``loaded``, which shuffles only rows that may have another version."""
    repeated, alone = split_repeated(rows, loaded)
    return alone.unionByName(latest_versions(repeated))


def booked_date_repairs(appointments: DataFrame, days: int = 7) -> DataFrame:
    """Every extract row booked after its visit, with the date that replaces the booking date."""
    return (appointments.where(F.col("BookedDate") > F.col("AppointmentDate"))
            .select("AppointmentID", "CreatedAt", "AppointmentDate", "BookedDate",
                    F.date_sub("AppointmentDate", days).alias("repaired_booked_date")))


def derive_cancel_reason(current: DataFrame) -> DataFrame:
    """Status as stored and the cancel reason the status implies."""
    return current.select("AppointmentID", "Status", status_fn.cancel_reason("Status").alias("CancelReason"))


def duplicate_keys(appointments: DataFrame) -> DataFrame:
    """Appointment ids on more than one row: rows, distinct full rows and distinct load times.

    Exact copies are collapsed first (partially, before the shuffle), so a
    heavily reloaded id never gathers its copies in one task."""
    distinct_rows = (appointments.groupBy(*appointments.columns)
                     .agg(F.count(F.lit(1)).alias("copies")))
    return (distinct_rows.groupBy(KEY)
            .agg(F.sum("copies").cast("long").alias("row_count"),
                 F.count(F.lit(1)).cast("long").alias("distinct_rows"),
                 F.count_distinct(VERSION).cast("long").alias("versions"))
            .where(F.col("row_count") > 1))
