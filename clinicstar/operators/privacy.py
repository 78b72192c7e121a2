"""The appointment detail without what could single out a patient.

Identifiers go, birth dates and zip codes are coarsened, and a combination of
patient attributes is shown only if enough patients share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.catalog import Layers
from .joins import BROADCAST_MAX_ROWS, lookup_join, row_count_at_most

ATTRIBUTES = ["Gender", "BirthDecade", "Zip3"]


class TooFewPatients(ValueError):
    """A shown combination of attributes belongs to fewer patients than allowed."""


def _patients_by_group(rows: DataFrame) -> DataFrame:
    """Distinct patients of each combination of attributes, where NULL is a value of its own."""
    return rows.groupBy("_group").agg(F.count_distinct("PatientID").alias("_patients"))


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_group", F.to_json(F.struct(*ATTRIBUTES)))


def masked_detail(detail: DataFrame, k: int = 11) -> DataFrame:
    """Detail rows (with ``PatientID``) whose attributes are NULL unless at least ``k`` patients share them.

    ``BirthDecade`` and ``Zip3`` replace birth date and zip code; ``PatientID``
    stays for the check before publishing."""
    coarse = _grouped(detail.withColumns({
        "BirthDecade": (F.year("DOB") - F.year("DOB") % 10).cast("int"), "Zip3": F.substring("ZipCode", 1, 3)})
        .drop("AppointmentID", "ZipCode", "DOB"))
    groups = materialize(_patients_by_group(coarse), "groups")
    counted = lookup_join(coarse, groups, "_group", small=row_count_at_most(groups, BROADCAST_MAX_ROWS),
                          hot_from=coarse.select("_group"))
    return counted.withColumns({c: F.when(F.col("_patients") >= k, F.col(c)) for c in ATTRIBUTES}).drop("_group", "_patients")


def publish_masked(layers: Layers, masked: DataFrame, k: int = 11) -> DataFrame:
    """Replace the published table by ``masked`` without patient ids, and return it.

    Every combination with a gender is counted again on the stored rows first.
    If one has fewer than ``k`` patients, an error is raised and the table published before stays."""
    stored = materialize(masked, "masked_detail")
    rare = _patients_by_group(_grouped(stored.where("Gender is not null"))).where(F.col("_patients") < k).count()
    if rare:
        raise TooFewPatients(f"{rare} combinations of patient attributes belong to fewer than {k} patients")
    return layers.overwrite_table(stored.drop("PatientID"), "public", "appointment_detail")
