"""The command-line entry point lists jobs and runs one into an output folder."""

import os
import tempfile

from pasarlytics.__main__ import jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "income_month_to_date" in listed and "load_settlement_batch" in listed
    assert len(jobs()) >= 70


def test_run_writes_result(spark, tables_01):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "mtd")
    assert main(["run", "income_month_to_date", tables_01, "--as-of", "2024-11-15",
                 "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["username", "store_account_id", "current_value",
                               "previous_value", "diff", "diff_pct"]
    assert written.count() > 0


def test_run_scoped_to_a_tenant(spark, tables_01):
    from pasarlytics.sources.tables import Tables

    tenant = Tables(spark, tables_01).income().select("username").first()[0]
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "daily")
    assert main(["run", "daily_income", tables_01, "--tenant", tenant, "--out", out,
                 "--format", "csv"]) == 0
    written = spark.read.option("header", "true").csv(out)
    assert {r.username for r in written.select("username").distinct().collect()} == {tenant}


def test_loads_of_a_tenant_are_those_of_its_paths(spark, tables_01):
    from pasarlytics.sources.tables import Tables

    tenant = Tables(spark, tables_01).manifest().groupBy("username").count().orderBy("count").first()[0]
    scoped = Tables(spark, tables_01, tenants=[tenant])
    paths = {row["path"] for row in scoped.manifest().collect()}
    history = jobs()["ingest_status_history"](spark, scoped).collect()
    assert history and {row["path"] for row in history} <= paths
    income = jobs()["stream_reloaded_settlements"](spark, scoped)
    assert {row["username"] for row in income.select("username").distinct().collect()} == {tenant}
