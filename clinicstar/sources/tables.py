"""Reading the five source extracts with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

TABLE_NAMES = ("clinics", "providers", "appointment_types", "patients", "appointments")


@dataclass(frozen=True)
class Sources:
    """The five source tables as DataFrames."""

    clinics: DataFrame
    providers: DataFrame
    appointment_types: DataFrame
    patients: DataFrame
    appointments: DataFrame
    # Whether ``appointments`` holds only current rows: valid, repaired and one per appointment.
    settled: bool = False
    _small: dict = field(default_factory=dict, compare=False, repr=False)
    # What jobs found out about the appointments, by name.
    found: dict = field(default_factory=dict, compare=False, repr=False)

    LOOKUP_TABLES = ("clinics", "providers", "appointment_types", "patients")

    def row_count(self, name: str) -> int:
        """Rows of lookup table ``name`` (reloaded copies included).

        The first call counts all four lookup tables in one job and keeps the
        answers.  The count reads no column, so on Parquet it reads only the
        row-group footers."""
        if not self._small:
            probes = [getattr(self, t).select(F.lit(t).alias("t")) for t in self.LOOKUP_TABLES]
            union = probes[0]
            for probe in probes[1:]:
                union = union.unionByName(probe)
            row = union.agg(*[F.count_if(F.col("t") == t).alias(t) for t in self.LOOKUP_TABLES]).first()
            self._small.update({t: int(row[t]) for t in self.LOOKUP_TABLES})
        return self._small[name]

    def is_small(self, name: str, limit: int) -> bool:
        """Whether lookup table ``name`` has at most ``limit`` rows."""
        return self.row_count(name) <= limit

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}

    def replace(self, settled: bool = False, **tables: DataFrame) -> "Sources":
        """The same sources with other ``tables``; ``settled`` says whether new appointments are current rows."""
        merged = self.as_dict()
        merged.update(tables)
        # The row counts hold as long as no lookup table changes.
        return Sources(**merged, settled=settled if "appointments" in tables else self.settled, _small={} if set(tables) & set(self.LOOKUP_TABLES) else self._small)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One extract read as Parquet with its declared schema (no inference)."""
    return spark.read.schema(schemas.SOURCE_SCHEMAS[name]).parquet(path)


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """All five extracts from ``<data_dir>/<name>.parquet``."""
    base = data_dir.rstrip("/")
    return Sources(**{name: read_table(spark, f"{base}/{name}.parquet", name) for name in TABLE_NAMES})
