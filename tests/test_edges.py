"""Edge cases: empty input, odd rows (repeats, NULL zips, dirty statuses) and exact rounding."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinicstar import schemas
from clinicstar.functions import rounding
from clinicstar.operators import marts, reports, star
from clinicstar.sources.tables import read_sources
from fixtures import with_appointments


def test_empty_extract_gives_empty_views_and_null_cards(spark):
    src = with_appointments(spark, [])
    kpi = marts.appointment_kpi(src, keep_sums=True)
    assert kpi.count() == 0
    card = reports.card_no_show_rate(kpi).first()
    assert (card.card_no_show_pct, card.pooled_no_show_pct, card.kpi_rows) == (None, None, 0)
    wait = reports.card_avg_wait_days(kpi).first()
    assert (wait.card_avg_wait_days, wait.pooled_avg_wait_days, wait.kpi_rows) == (None, None, 0)
    assert {r.card: r.label for r in reports.kpi_card_labels(kpi).collect()} == {
        "No-Show Rate": None, "Cancel Rate": None, "Utilization": None}
    head = reports.headline_kpis(marts.appointment_detail(src)).first()
    assert head.appointments == 0 and head.no_show_rate is None and head.avg_wait_days is None


def test_dimensions_on_odd_rows(spark, odd_dir):
    src = read_sources(spark, odd_dir)
    dims = star.dimensions(src)
    patients = dims["DimPatient"]
    distinct_ids = src.patients.select("PatientID").distinct().count()
    assert patients.count() == distinct_ids
    keys = sorted(r.PatientKey for r in patients.select("PatientKey").collect())
    assert keys == list(range(1, distinct_ids + 1))
    assert patients.where(F.col("ZipCode").isNull()).count() > 0
    providers = dims["DimProvider"]
    assert providers.count() == src.providers.count()
    assert providers.where(F.col("ActiveFlag") == F.lit(False)).count() > 0


def test_fact_on_odd_rows_counts(spark, odd_dir):
    src = read_sources(spark, odd_dir)
    fact = star.fact_appointment(src)
    current = star.current_appointments(src.appointments)
    assert fact.select("AppointmentID").distinct().count() == fact.count()
    from clinicstar.operators import quality
    assert fact.count() + quality.orphan_appointments(src).count() == current.count()


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=20))
def test_mean_rounding_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "t long, n long")
    got = [r.v for r in df.select(rounding.mean_2dp("t", "n", precision=22).alias("v")).collect()]
    for (t, n), value in zip(pairs, got):
        exact = Fraction(t, n) * 100
        whole, rest = divmod(abs(exact), 1)
        hundredths = int(whole) + (1 if rest >= Fraction(1, 2) else 0)
        want = Fraction(hundredths if exact >= 0 else -hundredths, 100)
        assert Fraction(value) == want


def test_status_variants_stay_apart_in_the_profile(spark, odd_dir):
    src = read_sources(spark, odd_dir)
    from clinicstar.operators import quality
    profile = {r.Status: r.canonical for r in quality.status_value_profile(src.appointments).collect()}
    assert profile.get("NoShow ") == "NoShow" and profile.get("No Show") is None
    assert profile.get(" Completed") is None and profile.get("COMPLETED") == "Completed"
    assert schemas.KPI.names[:2] == ["Date", "Year"]
