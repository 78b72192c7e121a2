"""The command line lists the jobs and writes a job's result."""

from clinicstar import __main__ as cli
from clinicstar.operators import validate
from clinicstar.session import DATABASES_CONF, REPORTING_DATE_CONF


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("appointment_kpi", "build_warehouse", "no_show_heatmap", "stream_appointment_kpi"):
        assert name in out


def test_job_writes_parquet(spark, small_dir, scratch):
    target = f"{scratch}/heatmap"
    assert cli.main(["no_show_heatmap", small_dir, "--out", target]) == 0
    assert 0 < spark.read.parquet(target).count() <= 35


def test_tables_and_reporting_date_last_between_runs(spark, small_dir, scratch):
    try:
        for _ in range(2):
            assert cli.main(["ingest_appointment_extract", small_dir, "--databases", "cli_test_"]) == 0
            assert cli.main(["load_lookup_tables", small_dir, "--databases", "cli_test_"]) == 0
        once = validate.accepted(spark.read.parquet(f"{small_dir}/appointments.parquet")).count()
        assert spark.table("cli_test_raw.appointments").count() == 2 * once
        assert spark.table("cli_test_raw.clinics").count() == spark.read.parquet(f"{small_dir}/clinics.parquet").count()
        assert cli.main(["daily_volume_by_clinic", small_dir, "--as-of", "2025-06-30", "--out", f"{scratch}/days"]) == 0
        assert str(spark.read.parquet(f"{scratch}/days").selectExpr("max(AppointmentDate)").first()[0]) <= "2025-07-30"
    finally:
        spark.conf.unset(DATABASES_CONF)
        spark.conf.unset(REPORTING_DATE_CONF)
