"""Dense keys, global positions and the lookup join's broadcast and split paths."""

import re

import pytest

from clinicstar.operators import joins


@pytest.fixture
def skewed(spark):
    # One key owns most rows, a few ids have no lookup row, one key is NULL.
    big = spark.createDataFrame([(i, 1 if i % 3 else i % 50) for i in range(3000)] + [(9999, None)],
                                "rid long, key long")
    lookup = spark.createDataFrame([(k, f"name-{k}") for k in range(0, 45)], "key long, name string")
    return big, lookup


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(skewed, how):
    big, lookup = skewed
    plain = sorted(map(tuple, big.join(lookup, "key", how).collect()), key=str)
    split = sorted(map(tuple, joins.lookup_join(big, lookup, "key", how, broadcast_max_rows=0, hot_from=big,
                                                share=0.1, salts=5).collect()), key=str)
    small = sorted(map(tuple, joins.lookup_join(big, lookup, "key", how).collect()), key=str)
    assert split == plain == small


def test_hot_keys_are_bounded(skewed):
    big, _ = skewed
    hot = [r.key for r in joins.hot_keys(big, "key", share=0.1).collect()]
    assert hot == [1]
    assert joins.hot_keys(big, "key", share=0.5).count() <= 2


def test_row_count_check(spark):
    assert joins.row_count_at_most(spark.range(10), 10)
    assert not joins.row_count_at_most(spark.range(11), 10)


def test_shuffled_join_chain_matches_broadcast_chain(spark, small_dir, monkeypatch):
    """With every lookup forced onto the salted shuffle path, a chain of joins
    still plans in linear size and returns what the broadcast plan returns."""
    from clinicstar.operators import marts
    from clinicstar.sources.tables import read_sources

    src = read_sources(spark, small_dir)
    expected = sorted(map(tuple, marts.appointment_detail(src).collect()))
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    forced = read_sources(spark, small_dir)
    monkeypatch.setattr(type(forced), "is_small", lambda self, name, limit: False)
    got = marts.appointment_detail(forced)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert sorted(map(tuple, got.collect())) == expected


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_running_count_before_matches_brute_force(spark, partitions):
    from clinicstar.operators.sequences import running_count_before

    # One key holds most rows, so its history is cut across several ranges.
    rows = [(i, 1 if i % 4 else i % 13, i // 3, i % 5 == 0) for i in range(600)]
    df = spark.createDataFrame(rows, "rid long, key long, day long, flag boolean")
    got = {r.rid: r.before for r in
           running_count_before(df, "key", ["day", "rid"], "flag", "before", partitions=partitions).collect()}
    history: dict = {}
    want = {}
    for rid, key, day, flag in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        want[rid] = history.get(key, 0)
        history[key] = want[rid] + int(flag)
    assert got == want


def test_patient_keys_agree_under_other_partition_settings(spark, small_dir):
    from clinicstar.operators import star
    from clinicstar.sources.tables import read_sources

    src = read_sources(spark, small_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    dim = {r.PatientID: r.PatientKey for r in star.dim_patient(src.patients).collect()}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert {r.PatientID: r.PatientKey for r in star.dim_patient(src.patients).collect()} == dim
        current = {r.AppointmentID: r.PatientID for r in star.current_appointments(src.appointments).collect()}
        fact = star.fact_appointment(src).select("AppointmentID", "PatientKey").collect()
        assert fact and all(r.PatientKey == dim[current[r.AppointmentID]] for r in fact)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_rows_are_summed_once_and_named_afterwards(spark, small_dir, monkeypatch):
    from clinicstar.operators import marts
    from clinicstar.sources.tables import Sources, read_sources

    got = marts.appointment_kpi(read_sources(spark, small_dir))
    assert not re.search(r"hashpartitioning\(Date#[^)]*ClinicName", plan_of(got))
    monkeypatch.setattr(Sources, "is_small", lambda self, name, limit: name == "patients")
    by_shuffle = marts.appointment_kpi(read_sources(spark, small_dir))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, by_shuffle.collect()))


def test_a_large_patient_table_is_joined_before_rows_get_names(spark, small_dir, monkeypatch):
    from clinicstar.operators import marts
    from clinicstar.sources.tables import Sources, read_sources

    src = read_sources(spark, small_dir)
    kpi, detail = (sorted(map(tuple, f(src).collect())) for f in (marts.appointment_kpi, marts.appointment_detail))
    monkeypatch.setattr(Sources, "is_small", lambda self, name, limit: name != "patients")
    src = read_sources(spark, small_dir)
    rows = marts.appointment_detail(src)
    assert plan_of(rows).index("Join [PatientID#") > plan_of(rows).index("Join [ClinicID#")
    assert sorted(map(tuple, rows.collect())) == detail
    # Without the few unknown patients no row has to be shuffled to a patient record.
    rows = marts.appointment_kpi(src)
    assert "_salt" not in plan_of(rows)
    assert sorted(map(tuple, rows.collect())) == kpi


def test_stored_rows_leave_no_shuffle_files(spark):
    import time

    from clinicstar.session import materialize
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+", disk.getAllBlocks().mkString(" ")))
    before = shuffled()
    assert materialize(spark.range(1000).repartition(5, "id"), "numbers").count() == 1000
    # Spark removes the files in the background; the count leaves a shuffle of one number a task.
    kept = {name.split("_")[1] for name in shuffled() - before}
    for _ in range(50):
        kept = {name.split("_")[1] for name in shuffled() - before}
        if len(kept) <= 1:
            break
        time.sleep(0.1)
    assert len(kept) <= 1
