"""The dashboard's sheets and the roll-ups built on the two views.

Sheets that read the KPI table follow the dashboard's own arithmetic: the
cards and provider bars average the stored, rounded per-row rates with equal
weight, while the trend pools counts as a ratio of sums.  Each such sheet
returns the pooled figure beside the dashboard's one.  Sheets that read the
detail rows test the status exactly (``'NoShow'``), as the dashboard does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import buckets, dates
from ..functions import status as status_fn
from ..functions.labels import percent_label, ratio_label
from .keys import sorted_positions


def _mean_of(col: str) -> F.Column:
    """Equal-weight mean of a stored decimal: exact sum, then one division."""
    return F.try_divide(F.sum(col).cast("double"), F.count(F.lit(1)).cast("double"))


def _pooled_pct(part: str, total: str) -> F.Column:
    return F.try_divide(F.sum(part).cast("double") * 100.0, F.sum(total).cast("double"))


def _ratio(part: str, total: str) -> F.Column:
    return F.try_divide(F.sum(part).cast("double"), F.sum(total).cast("double"))


def card_no_show_rate(kpi: DataFrame) -> DataFrame:
    return kpi.agg(_mean_of("NoShowRatePct").alias("card_no_show_pct"),
                   _pooled_pct("NoShowCount", "ApptCount").alias("pooled_no_show_pct"),
                   F.count(F.lit(1)).cast("long").alias("kpi_rows"))


def card_cancel_rate(kpi: DataFrame) -> DataFrame:
    return kpi.agg(_mean_of("CancelRatePct").alias("card_cancel_pct"),
                   _pooled_pct("CancelCount", "ApptCount").alias("pooled_cancel_pct"),
                   F.count(F.lit(1)).cast("long").alias("kpi_rows"))


def card_avg_wait_days(kpi_with_sums: DataFrame) -> DataFrame:
    """The card the dashboard titles 'Utilization', which shows mean wait days.

    Needs the KPI rows with their exact ``WaitSum`` for the pooled mean."""
    return kpi_with_sums.agg(_mean_of("AvgWaitDays").alias("card_avg_wait_days"),
                             _ratio("WaitSum", "ApptCount").alias("pooled_avg_wait_days"),
                             F.count(F.lit(1)).cast("long").alias("kpi_rows"))


# Card titles with the decimals each card displays.
CARD_LABELS = (("No-Show Rate", "NoShowRatePct", 1), ("Cancel Rate", "CancelRatePct", 2),
               ("Utilization", "AvgWaitDays", 2))


def kpi_card_labels(kpi: DataFrame) -> DataFrame:
    """One row per card: title, the unweighted mean it shows, and its label."""
    means = kpi.agg(*[_mean_of(col).alias(f"v{i}") for i, (_, col, _) in enumerate(CARD_LABELS)])
    cards = F.explode(F.array(*[
        F.struct(F.lit(title).alias("card"), F.col(f"v{i}").alias("value"),
                 percent_label(F.col(f"v{i}"), decimals).alias("label"))
        for i, (title, _, decimals) in enumerate(CARD_LABELS)]))
    return means.select(cards.alias("c")).select("c.card", "c.value", "c.label")


def no_show_by_provider(kpi: DataFrame) -> DataFrame:
    """Provider bars: equal-weight mean no-show percentage per provider name,
    the pooled rate, and the bars' order (name descending)."""
    bars = kpi.groupBy("ProviderName").agg(
        _mean_of("NoShowRatePct").alias("avg_no_show_pct"),
        _ratio("NoShowCount", "ApptCount").alias("pooled_no_show_rate"))
    return sorted_positions(bars, [F.col("ProviderName").desc()], "position")


def _weekly(kpi: DataFrame, by: list[str]) -> DataFrame:
    return (kpi.withColumn("Week", dates.week_number("Date")).groupBy(*by, "Week")
            .agg(F.sum("NoShowCount").cast("long").alias("no_show_count"),
                 F.sum("ApptCount").cast("long").alias("appt_count"))
            .withColumn("no_show_rate", F.col("no_show_count").cast("double") / F.col("appt_count")))


def weekly_no_show_trend(kpi: DataFrame) -> DataFrame:
    """Pooled no-show rate per week number, years folded together."""
    return _weekly(kpi, [])


def weekly_no_show_trend_by_year(kpi: DataFrame) -> DataFrame:
    return _weekly(kpi.withColumn("Year", F.year("Date")), ["Year"]).select(
        "Year", "Week", "no_show_count", "appt_count", "no_show_rate")


def weekly_trend_by_clinic(kpi: DataFrame) -> DataFrame:
    return _weekly(kpi, ["ClinicName"])


def _cells(detail: DataFrame, by: list[str]) -> DataFrame:
    return (detail.select(*by, dates.day_name("AppointmentDate").alias("Day"),
                          buckets.hour_bucket("StartTime").alias("Bucket"),
                          status_fn.is_exact_no_show("Status").alias("_no_show"))
            .groupBy(*by, "Day", "Bucket")
            .agg(F.count(F.lit(1)).alias("appt_count"), F.count_if("_no_show").alias("no_show_count"))
            .withColumn("no_show_rate", F.col("no_show_count").cast("double") / F.col("appt_count")))


def no_show_heatmap(detail: DataFrame) -> DataFrame:
    """No-show rate per weekday and two-hour bucket, with display positions."""
    return _cells(detail, []).select(
        "Day", "Bucket", "appt_count", "no_show_count", "no_show_rate",
        buckets.position_in("Day", dates.WEEKDAYS).alias("day_position"),
        buckets.position_in("Bucket", buckets.BUCKET_DISPLAY_ORDER).alias("bucket_position"))


def clinic_no_show_heatmap(detail: DataFrame) -> DataFrame:
    return _cells(detail, ["ClinicName"])


def no_show_heatmap_matrix(detail: DataFrame) -> DataFrame:
    """Weekdays down, the five buckets across, the no-show rate in each cell."""
    cells = detail.select(dates.day_name("AppointmentDate").alias("Day"),
                          buckets.hour_bucket("StartTime").alias("Bucket"),
                          status_fn.is_exact_no_show("Status").alias("_no_show"))
    wide = (cells.groupBy("Day").pivot("Bucket", list(buckets.HOUR_BUCKETS))
            .agg(F.try_divide(F.count_if("_no_show").cast("double"), F.count(F.lit(1)).cast("double"))))
    return wide.select(
        "Day", buckets.position_in("Day", dates.WEEKDAYS).alias("day_position"),
        *[F.col(f"`{b}`").alias("b_" + b.replace("-", "_")) for b in buckets.HOUR_BUCKETS])


def heatmap_cell_share(detail: DataFrame) -> DataFrame:
    """Each weekday-and-bucket cell's share of that weekday's appointments."""
    cells = (detail.select(dates.day_name("AppointmentDate").alias("Day"),
                           buckets.hour_bucket("StartTime").alias("Bucket"))
             .groupBy("Day", "Bucket").agg(F.count(F.lit(1)).alias("appt_count")))
    return (cells.withColumn("day_total", F.sum("appt_count").over(Window.partitionBy("Day")).cast("long"))
            .withColumn("cell_share", F.col("appt_count").cast("double") / F.col("day_total")))


def no_show_rate_by_specialty(kpi: DataFrame) -> DataFrame:
    return (kpi.groupBy("Specialty")
            .agg(F.sum("ApptCount").cast("long").alias("appt_count"),
                 F.sum("NoShowCount").cast("long").alias("no_show_count"))
            .withColumn("no_show_rate", F.col("no_show_count").cast("double") / F.col("appt_count")))


def monthly_no_show_rollup(kpi: DataFrame) -> DataFrame:
    return (kpi.groupBy("Year", "Month")
            .agg(F.sum("ApptCount").cast("long").alias("appt_count"),
                 F.sum("NoShowCount").cast("long").alias("no_show_count"))
            .withColumn("no_show_rate", F.col("no_show_count").cast("double") / F.col("appt_count")))


ROLL_UP_COLUMNS = ("Year", "ClinicName", "ProviderName", "Specialty", "ApptTypeName")


def no_show_rate_kpi(kpi: DataFrame, by: tuple[str, ...] = ROLL_UP_COLUMNS) -> DataFrame:
    """The pooled no-show rate for every combination of the columns ``by``, a ratio of sums.

    A NULL stands for all values of its column.  The KPI rows are summed to
    the finest level first, so that only those sums are multiplied."""
    counts = {"appt_count": "ApptCount", "no_show_count": "NoShowCount"}
    finest = kpi.groupBy(*by).agg(*[F.sum(c).alias(name) for name, c in counts.items()])
    return (finest.cube(*by).agg(*[F.sum(name).alias(name) for name in counts])
            .withColumn("no_show_rate", F.col("no_show_count").cast("double") / F.col("appt_count")))


def no_show_rate_detail_by_clinic(detail: DataFrame) -> DataFrame:
    """The dashboard's detail-level rate: exact 'NoShow' rows over appointment ids."""
    return (detail.groupBy("ClinicName")
            .agg(F.count("AppointmentID").alias("appointments"),
                 F.count_if(status_fn.is_exact_no_show("Status")).alias("no_show_count"))
            .withColumn("no_show_rate", F.try_divide(F.col("no_show_count").cast("double"),
                                                     F.col("appointments").cast("double"))))


def _headline(detail: DataFrame, by: list[str]) -> DataFrame:
    s = status_fn.normalised("Status")
    n = F.count(F.lit(1)).cast("double")
    return detail.groupBy(*by).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.try_divide(F.count_if(s == "noshow").cast("double"), n).alias("no_show_rate"),
        F.try_divide(F.count_if(s == "completed").cast("double"), n).alias("utilization_rate"),
        F.try_divide(F.count_if(s == "canceled").cast("double"), n).alias("cancel_rate"),
        F.avg(F.col("WaitDays").cast("double")).alias("avg_wait_days"))


def headline_kpis(detail: DataFrame) -> DataFrame:
    """The four documented KPIs pooled over all detail rows (fractions, exact mean wait)."""
    return _headline(detail, [])


def headline_kpis_by_clinic(detail: DataFrame) -> DataFrame:
    return _headline(detail, ["ClinicName"])


def dashboard_labels(kpi: DataFrame, detail: DataFrame) -> DataFrame:
    """The texts on the heatmap's cells, the provider bars and the weekly trend: ``sheet``, ``mark``, ``label``."""
    row = lambda sheet, mark, label: (F.lit(sheet).alias("sheet"), mark.alias("mark"), label.alias("label"))
    cells = no_show_heatmap(detail).select(*row(
        "heatmap", F.concat_ws(" ", "Day", "Bucket"), ratio_label("no_show_count", "appt_count", 0)))
    # The mean of percentages with two decimals is a ratio of whole numbers: their hundredths over 10,000 for each row.
    bars = kpi.groupBy("ProviderName").agg(F.sum((F.col("NoShowRatePct") * 100).cast("long")).alias("part"),
                                           (F.count("*") * 10_000).alias("whole"))
    weeks = weekly_no_show_trend(kpi).select(*row(
        "trend", F.col("Week").cast("string"), ratio_label("no_show_count", "appt_count", 1)))
    return cells.union(bars.select(*row("provider", F.col("ProviderName"), ratio_label("part", "whole", 1)))).union(weeks)
