"""Loading rules: key checks, resend removal and the data dictionary.

Ids below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from hexledger import jobs
from hexledger.sources import tables
from hexledger.sources.ingest import KeyViolation, check_key, ingest_applications, ingest_reference_tables, write_table


def test_key_check_rejects_null_and_repeated_keys(spark):
    ok = spark.createDataFrame([("C1",), ("C2",)], "customer_id string")
    check_key(ok, "customer_id", "borrowers")
    for rows in ([("C1",), ("C1",)], [("C1",), (None,)]):
        with pytest.raises(KeyViolation):
            check_key(spark.createDataFrame(rows, "customer_id string"), "customer_id", "borrowers")


def test_province_centres_must_be_valid_coordinates(spark):
    products = spark.createDataFrame([("PROD06",)], "product_id string")
    bad = spark.createDataFrame([("P1", "C", 95.0, 10.0)],
                                "province string, capital string, center_lat double, center_lon double")
    with pytest.raises(ValueError):
        ingest_reference_tables(bad, products)


def test_loads_store_their_tables_and_reports(spark, odd_dir):
    reps = jobs.ingest_repayments(spark, odd_dir, "loads")
    assert reps.count() == reps.select("repayment_id").distinct().count() == spark.table("loads.repayments").count()
    apps = jobs.ingest_applications(spark, odd_dir, "loads")
    assert apps.count() == apps.select("application_id").distinct().count()
    assert {"h3_res7", "h3_res9"} <= set(spark.table("loads.applications").columns)
    failed = jobs.validate_applications(spark, odd_dir, "loads")
    assert failed.count() == spark.table("loads.applications_quarantine").count() > 0


def test_load_report_counts_resent_and_superseded_rows(spark, sample_dir):
    feed = spark.read.parquet(f"{sample_dir}/applications.parquet").dropDuplicates(["application_id"]).limit(5)
    feed = spark.createDataFrame(feed.collect(), feed.schema)
    revised = feed.limit(2).withColumn("ingested_at", F.expr("ingested_at + INTERVAL 1 DAY"))
    _, report = ingest_applications(feed.unionByName(feed.limit(3)).unionByName(revised))
    assert report.first().asDict() == {"rows_read": 10, "resent": 3, "superseded": 2, "applications": 5}


def test_a_table_can_be_replaced_from_itself(spark):
    first = write_table(spark.range(5), "numbers", "replaced")
    write_table(spark.table("replaced.numbers").where("id > 2"), "numbers", "replaced")
    assert [r.id for r in spark.table("replaced.numbers").orderBy("id").collect()] == [3, 4]
    write_table(spark.table("replaced.numbers").selectExpr("id", "id * 2 AS twice"), "numbers", "replaced")
    assert spark.table("replaced.numbers").columns == ["id", "twice"]
    assert first.columns == ["id"]


def test_data_dictionary_covers_every_stored_column(spark, sample_dir):
    rows = jobs.data_dictionary(spark, sample_dir).collect()
    tables = {r.table_name for r in rows if r.column_name is None}
    assert tables == {"applications", "borrowers", "loans", "repayments", "provinces", "loan_products"}
    cols = {(r.table_name, r.column_name) for r in rows if r.column_name}
    assert ("applications", "h3_res7") in cols and len(cols) == 19 + 14 + 11 + 9 + 4 + 6
    assert all(r.description for r in rows)
    comments = spark.sql("DESCRIBE lending_mart.loans").collect()
    assert all(r.comment for r in comments)
    assert {r.data_type for r in rows if r.data_type} <= {"string", "bigint", "double", "date",
                                                          "timestamp_ntz", "boolean"}


@pytest.mark.parametrize("few", [0, 1000])
def test_only_repeated_rows_are_moved(spark, odd_dir, few):
    """Rows stay the same, whether repeated ones are few or many."""
    for name, whole, apart in (("applications", tables.current_applications, tables.latest_versions),
                               ("repayments", tables.distinct_repayments, tables.without_resends)):
        raw = tables.load_table(spark, odd_dir, name)
        again = raw.unionAll(raw.limit(20))
        want, found = whole(again), apart(again, few)
        assert found.count() == want.count() and not found.exceptAll(want).count()
    once, more = tables.repeated_apart(spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string"), ["id"], few)
    assert (once.count(), more.count()) == ((2, 2) if few else (0, 4))
