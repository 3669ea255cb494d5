"""The installed mart: opened from a new session, reconciled with its tables, and removed."""

from pyspark.sql import functions as F

from hexledger import jobs
from hexledger.plans import catalog
from hexledger.sources.tables import load_table
from tests.compare import same_rows


def test_install_serves_reports_to_a_new_session(spark, sample_dir):
    sound = jobs.reconcile_installed_mart(spark, sample_dir, "mart_test").collect()
    assert len(sound) == 8
    assert all(r.agrees for r in sound), sound
    raw = jobs.ls_portfolio_overview(spark, sample_dir).collect()
    assert jobs.ls_portfolio_overview(spark.newSession(), "mart_test").collect() == raw


def test_uninstall_removes_everything_that_was_counted(spark, sample_dir):
    before = {d.name for d in spark.catalog.listDatabases()}
    removed = jobs.uninstall_lending_mart(spark, sample_dir).collect()
    assert {d.name for d in spark.catalog.listDatabases()} == before
    assert not any(r.remains for r in removed)
    audit = jobs.row_count_audit(spark, sample_dir).collect()
    assert [(r.obj, r.n) for r in sorted(removed)] == [(r.obj, r.n) for r in audit]


def test_reports_follow_a_new_delivery(spark, sample_dir, tmp_path):
    """After the rest of the rows is loaded, also twice, every report equals that over all rows."""
    for name, date in {"applications": "ingested_at", "loans": "disbursement_date", "repayments": "due_date",
                       "borrowers": None, "provinces": None, "loan_products": None}.items():
        rows, later = load_table(spark, sample_dir, name), F.lit(False)
        if date:
            later = F.col(date) >= F.lit("2025-10-01")
            rows.where(later).write.parquet(str(tmp_path / "later" / f"{name}.parquet"))
        rows.where(~later).write.parquet(str(tmp_path / "first" / f"{name}.parquet"))
    jobs.install_lending_mart(spark, str(tmp_path / "first"), "delivery_test")
    early = spark.table("delivery_test.ls_fraud_by_month").count()
    for _ in range(2):
        jobs.load_delivery(spark, str(tmp_path / "later"), "delivery_test")
        assert spark.table("delivery_test.ls_fraud_by_month").count() > early
        assert all(r.agrees for r in catalog.reconcile(spark, "delivery_test").collect())
    for report in ("ls_portfolio_overview", "ls_fraud_by_province", "ls_fraud_rings", "metric_base"):
        assert not same_rows(spark.table(f"delivery_test.{report}").collect(), getattr(jobs, report)(spark, sample_dir).collect())
    catalog.uninstall(spark, "delivery_test")
