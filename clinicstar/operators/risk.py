"""No-show risk for open future appointments, learned from past outcomes.

Past fact appointments that ended as completed or no-show are the training
rows, labelled by the no-show flag.  Each categorical attribute (clinic,
provider, type, weekday, start-time bucket, booking lead-time band) and the
patient's own history is turned into a smoothed weight of evidence: the
log-odds of the category's no-show rate, shrunk towards the overall rate,
minus the overall log-odds.  The per-category tables come from one grouped
aggregate each; the patient history uses the patient's other appointments
only (leave-one-out), so a row never sees its own label.  A logistic
regression (Spark MLlib) then learns how much each piece of evidence counts.
Scoring applies the same tables and model to appointments still scheduled
after the reporting date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import default_reporting_date
from ..functions import buckets, dates
from ..functions import status as status_fn
from ..session import materialize
from ..sources.tables import Sources
from .joins import BROADCAST_MAX_ROWS, lookup_join
from .star import matched_appointments

ROW_COLUMNS = ["AppointmentDate", "BookedDate", "StartTime", "Status", "PatientID", "ProviderID", "ClinicID",
               "ApptTypeID"]

# Prior strength of the smoothing, in appointments.
SMOOTHING = 20.0


def categories() -> dict[str, Column]:
    """Categorical attributes of an appointment used as evidence."""
    return {
        "clinic": F.col("ClinicID").cast("string"),
        "provider": F.col("ProviderID").cast("string"),
        "appt_type": F.col("ApptTypeID").cast("string"),
        "weekday": dates.day_name("AppointmentDate"),
        "start_bucket": buckets.hour_bucket("StartTime"),
        "wait_band": buckets.wait_band("WaitDays"),
    }


def _logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


@dataclass
class RiskModel:
    prior: float
    tables: dict[str, DataFrame]
    patients: DataFrame
    model: PipelineModel
    smoothing: float
    small: dict[str, bool]


def _with_evidence(rows: DataFrame, tables: dict[str, DataFrame], patients: DataFrame, prior: float,
                   smoothing: float, leave_one_out: bool, small: dict[str, bool]) -> DataFrame:
    out = rows.withColumns({f"_cat_{name}": expr for name, expr in categories().items()})
    for name, table in tables.items():
        out = lookup_join(out, table, f"_cat_{name}", "left", small=small[name],
                          hot_from=rows.select(categories()[name].alias(f"_cat_{name}")))
        out = out.withColumn(f"ev_{name}", F.coalesce(F.col(f"ev_{name}"), F.lit(0.0)))
    out = lookup_join(out, patients, "PatientID", "left", small=small["patient"], hot_from=rows)
    n = F.coalesce(F.col("_p_n"), F.lit(0)).cast("double")
    ns = F.coalesce(F.col("_p_ns"), F.lit(0)).cast("double")
    if leave_one_out:
        n = n - 1.0
        ns = ns - F.col("label")
    rate = (ns + F.lit(smoothing * prior)) / (n + F.lit(smoothing))
    return out.withColumn("ev_patient", _logit(rate) - F.lit(float(_py_logit(prior))))


def _py_logit(p: float) -> float:
    import math
    return math.log(p / (1.0 - p))


def fit(train: DataFrame, smoothing: float = SMOOTHING) -> RiskModel:
    """Learn evidence tables and the logistic regression from labelled rows
    (fact rows with ``WaitDays`` and ``label`` = 1 for a no-show)."""
    keep = ["AppointmentID", "PatientID", "ProviderID", "ClinicID", "ApptTypeID", "AppointmentDate", "StartTime",
            "WaitDays", "label"]
    # The optimiser passes over the rows many times: cut the lineage once,
    # into the shared checkpoint folder, so no pass recomputes the joins.
    train = materialize(train.select(*keep).withColumn("label", F.col("label").cast("double")), "risk-train")
    # One pass gives the label rate and the size of every evidence table
    # (estimated, with a margin for the estimate's error), which decides per
    # table between a broadcast and a shuffled join.
    stats = train.agg(F.avg("label").alias("prior"), F.approx_count_distinct("PatientID").alias("patient"),
                      *[F.approx_count_distinct(expr).alias(name) for name, expr in categories().items()]).first()
    small = {name: stats[name] <= 0.8 * BROADCAST_MAX_ROWS for name in [*categories(), "patient"]}
    prior = stats["prior"]
    prior = min(max(prior if prior is not None else 0.5, 1e-6), 1 - 1e-6)
    base = _py_logit(prior)
    tables = {}
    for name, expr in categories().items():
        counts = train.groupBy(expr.alias(f"_cat_{name}")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("label").alias("ns"))
        rate = (F.col("ns") + F.lit(smoothing * prior)) / (F.col("n") + F.lit(smoothing))
        tables[name] = counts.select(f"_cat_{name}", (_logit(rate) - F.lit(base)).alias(f"ev_{name}"))
    patients = train.groupBy("PatientID").agg(F.count(F.lit(1)).alias("_p_n"), F.sum("label").alias("_p_ns"))
    evidence = _with_evidence(train, tables, patients, prior, smoothing, leave_one_out=True, small=small)
    evidence = materialize(evidence.select("label", *[c for c in evidence.columns if c.startswith("ev_")]),
                           "risk-evidence")
    features = [f"ev_{name}" for name in categories()] + ["ev_patient"]
    from pyspark.ml import Pipeline
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=15, regParam=0.001),
    ])
    return RiskModel(prior, tables, patients, pipeline.fit(evidence), smoothing, small)


def score(model: RiskModel, rows: DataFrame) -> DataFrame:
    """Add ``no_show_probability`` to fact-like rows with ``WaitDays``."""
    evidence = _with_evidence(rows, model.tables, model.patients, model.prior, model.smoothing,
                              leave_one_out=False, small=model.small)
    scored = model.model.transform(evidence)
    return scored.withColumn("no_show_probability", vector_to_array("probability")[1])


def labelled(rows: DataFrame) -> DataFrame:
    """Rows with a settled attendance outcome, labelled 1 for a no-show."""
    return (rows.where(F.col("IsCompleted") | F.col("IsNoShow"))
            .withColumn("label", F.col("IsNoShow").cast("double")))


def no_show_risk_scores(sources: Sources, as_of: str | dt.date | None = None) -> DataFrame:
    """Each appointment still scheduled after the reporting date, with its no-show probability."""
    day = dates.as_date(as_of, default_reporting_date())
    rows = matched_appointments(sources, ROW_COLUMNS)
    train = labelled(rows.where(F.col("AppointmentDate") <= F.lit(day)))
    open_rows = rows.where((status_fn.normalised("Status") == "scheduled") & (F.col("AppointmentDate") > F.lit(day)))
    model = fit(train)
    scored = score(model, open_rows)
    return scored.select("AppointmentID", "PatientID", "ClinicID", "ProviderID", "ApptTypeID", "AppointmentDate",
                         "StartTime", "WaitDays", "no_show_probability")
