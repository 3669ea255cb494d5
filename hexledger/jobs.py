"""Report jobs over a stored lending book: each takes (spark, location) and returns a DataFrame.

``location`` is the folder holding the book's Parquet tables (provinces,
loan_products, borrowers, applications, loans, repayments). Every job reads
whole tables and leaves execution to Spark; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexledger.operators import (areas, cube, delinquency, dimensions, graph, history, hotspots, intake,
                                 loans, metrics, model, periods, profiles, proximity, risk, signals, spatial)
from hexledger.plans import audit, catalog, dashboard, export, reports
from hexledger.sources import ingest
from hexledger.session import shared_folder
from hexledger.sources import schemas
from hexledger.sources.tables import LendingBook
from hexledger.storage import exists, stored
from hexledger.streaming import bursts, daily, devices, feeds, travel, upsert


#: Schema that holds the stored tables and published reports unless a job is given another.
MART = "lending_mart"


def _book(spark: SparkSession, location: str) -> LendingBook:
    """The book at ``location``: a folder of raw deliveries, or the name of an installed schema."""
    return LendingBook(spark, location, stored="/" not in location and spark.catalog.databaseExists(location))


# ------------------------------------------------------------- signals

def fraud_signals(spark: SparkSession, location: str) -> DataFrame:
    """Per application: origin province, home distance, travel leg, foreign IP, device ring."""
    b = _book(spark, location)
    return _signals(b)


def travel_legs(spark: SparkSession, location: str) -> DataFrame:
    """Time, distance and speed since each known customer's previous application."""
    b = _book(spark, location)
    legs = signals.travel_legs(b.applications)
    return legs.join(b.borrowers.select("customer_id"), "customer_id").select(
        "application_id", "customer_id", "event_ts", "prev_event_ts", "travel_km_from_prev",
        "hours_from_prev", "implied_speed_kmh")


def impossible_travel_flag(spark: SparkSession, location: str) -> DataFrame:
    """Applications reached faster than 400 km/h over more than 100 km."""
    b = _book(spark, location)
    legs = signals.impossible_travel_flag(signals.travel_legs(b.applications))
    return legs.join(b.borrowers.select("customer_id"), "customer_id").select("application_id", "impossible_travel_flag")


def location_mismatch_flag(spark: SparkSession, location: str) -> DataFrame:
    """Applications made more than 150 km from the customer's home."""
    b = _book(spark, location)
    df = signals.location_mismatch_flag(spatial.home_distance(b.applications, b.borrowers))
    return df.select("application_id", "location_mismatch_flag")


def foreign_ip_flag(spark: SparkSession, location: str) -> DataFrame:
    """Applications whose IP country differs from the home market."""
    b = _book(spark, location)
    return signals.foreign_ip_flag(b.applications).select("application_id", "ip_country",
                                                          "foreign_ip_flag")


def device_ring_flag(spark: SparkSession, location: str) -> DataFrame:
    """Per device: applications, distinct customers, and whether five or more share it."""
    return signals.device_ring_flag(_book(spark, location).applications)


def travel_speed_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Legs faster than 900 km/h, any distance."""
    b = _book(spark, location)
    legs = signals.travel_legs(b.applications).join(b.borrowers.select("customer_id"), "customer_id")
    return (legs.where((F.col("_gap_s") > 0) & (F.col("_speed") > 900.0))
            .select("application_id", "customer_id", "prev_application_id", "event_ts",
                    "prev_event_ts", F.col("travel_km_from_prev").alias("distance_km"),
                    "implied_speed_kmh"))


def shared_devices(spark: SparkSession, location: str) -> DataFrame:
    """Devices used by more than five distinct customers, with fraud counts."""
    apps = _book(spark, location).applications
    return (apps.where(F.col("device_id").isNotNull()).groupBy("device_id")
            .agg(F.count_distinct("customer_id").alias("customer_count"),
                 F.count_if("is_fraud").alias("fraud_count"))
            .where(F.col("customer_count") > 5))


# ------------------------------------------------------------- spatial

def hex_index(spark: SparkSession, location: str) -> DataFrame:
    """H3 cells at resolutions 7 and 9 of each current application's point."""
    apps = _book(spark, location).applications.select("application_id", "app_lat", "app_lon")
    return spatial.hex_index(apps)


def _occupied_cells(b: LendingBook) -> DataFrame:
    apps = b.applications.select("app_lat", "app_lon")
    return spatial.hex_index(apps, resolutions=(7,)).where(F.col("h3_res7").isNotNull()) \
        .select("h3_res7").distinct()


def hex_centers(spark: SparkSession, location: str) -> DataFrame:
    """Centre point of every occupied resolution-7 cell."""
    return spatial.hex_centers(_occupied_cells(_book(spark, location)))


def hex_neighbors(spark: SparkSession, location: str) -> DataFrame:
    """Every occupied resolution-7 cell paired with itself and its immediate neighbours."""
    return spatial.hex_neighbors(_occupied_cells(_book(spark, location)))


def nearest_province(spark: SparkSession, location: str) -> DataFrame:
    """The province whose centre is nearest each current application."""
    b = _book(spark, location)
    return spatial.nearest_province(b.applications.select("application_id", "app_lat", "app_lon"),
                                    b.provinces).select("application_id", "app_province")


def home_distance(spark: SparkSession, location: str) -> DataFrame:
    """Distance of each known customer's application from home."""
    b = _book(spark, location)
    return spatial.home_distance(b.applications, b.borrowers).select(
        "application_id", "customer_id", "home_distance_km")


def map_fields(spark: SparkSession, location: str) -> DataFrame:
    """Province centres with the latitude, longitude and lat,long text map charts read."""
    p = _book(spark, location).provinces
    return spatial.map_fields(p, "center_lat", "center_lon").select(
        "province", "latitude", "longitude", "latlong")


# ------------------------------------------------------------- hotspots

def _signals(b: LendingBook) -> DataFrame:
    b = b.settled()
    return signals.fraud_signals(b.applications, b.borrowers, b.provinces, device_counts=b.device_counts)


def _placed(b: LendingBook) -> LendingBook:
    """The book with its current applications written out, their cells and nearest province worked out once for all reports."""
    return b.settled(lambda apps: spatial.nearest_province(spatial.hex_index(apps), b.provinces))


def _apps_with_cells(b: LendingBook, resolutions=(7,)) -> DataFrame:
    apps = b.applications
    if all(f"h3_res{r}" in apps.columns for r in resolutions):
        return apps
    return spatial.hex_index(apps, resolutions=resolutions)


def fraud_hotspots(spark: SparkSession, location: str) -> DataFrame:
    """Resolution-7 cells with labelled fraud among the fraud-signal rows.

    These are the applications of known customers with a device; their cells
    and provinces need neither travel legs nor device counts.
    """
    b = _book(spark, location)
    rows = (_apps_with_cells(b).where(F.col("device_id").isNotNull())
            .join(b.borrowers.select("customer_id"), "customer_id", "left_semi"))
    return hotspots.fraud_hotspots(spatial.nearest_province(rows, b.provinces))


def kring_hotspots(spark: SparkSession, location: str) -> DataFrame:
    """Applications and fraud summed over each occupied cell and its neighbours."""
    return hotspots.kring_hotspots(_apps_with_cells(_book(spark, location)))


def distance_bands(spark: SparkSession, location: str) -> DataFrame:
    """Applications and fraud by distance from home in five bands."""
    return hotspots.distance_bands(_signals(_book(spark, location)))


def device_ring_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Shared devices with five or more customers: size, fraud, provinces and spread."""
    return hotspots.device_ring_clusters(_signals(_book(spark, location)))


def cell_density(spark: SparkSession, location: str) -> DataFrame:
    """Every occupied resolution-7 cell with outline, mean point and fraud counts."""
    return hotspots.cell_density(_apps_with_cells(_book(spark, location)))


def distance_bands_coarse(spark: SparkSession, location: str) -> DataFrame:
    """Three distance bands on the unrounded home distance."""
    b = _book(spark, location)
    return hotspots.distance_bands_coarse(spatial.home_distance(b.applications, b.borrowers))


def hex_grid_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Direct resolution-7 counts beside counts rolled up from resolution 9."""
    return hotspots.hex_grid_rollup(_apps_with_cells(_book(spark, location), (7, 9)))


def approx_distinct_per_cell(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct devices and customers per occupied cell."""
    return hotspots.approx_distinct_per_cell(_apps_with_cells(_book(spark, location)))


def approx_distance_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 95th percentile of home distance per origin province."""
    return hotspots.approx_distance_quantiles(_signals(_book(spark, location)))


def approx_top_devices(spark: SparkSession, location: str) -> DataFrame:
    """The 20 devices with the most distinct customers, approximately."""
    return hotspots.approx_top_devices(_book(spark, location).applications)


# ------------------------------------------------------------- loans and metrics

def repayment_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Per loan: paid, due, on-time and total installments."""
    return loans.repayment_rollup(_book(spark, location).repayments)


def loan_terms(spark: SparkSession, location: str) -> DataFrame:
    """Approved applications as loan terms."""
    b = _book(spark, location)
    return loans.loan_terms(b.applications, b.products)


def installment_schedule(spark: SparkSession, location: str) -> DataFrame:
    """Installments of every loan that fell due by the snapshot date."""
    return loans.installment_schedule(_book(spark, location).loans)


def schedule_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Differences between the expected schedule and recorded repayments."""
    b = _book(spark, location)
    return loans.schedule_reconciliation(loans.installment_schedule(b.loans), b.repayments)


def _metric_base(b: LendingBook) -> DataFrame:
    return metrics.metric_base(b.applications, b.borrowers, b.provinces, b.products, b.loans,
                               b.repayments)


def _signals_and_base(b: LendingBook, put: Callable[[str, DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Fraud signals and the metric base, from which most reports are built; ``put`` writes each and returns its rows.

    Both describe the applications of known customers with a device. Signals are
    written with the one column of a borrower that only the metric base has, so
    that this needn't move all applications to their customers again.
    """
    b = b.settled()
    rows = put("fraud_signals", signals.fraud_signals(b.applications, b.borrowers, b.provinces, device_counts=b.device_counts,
                                                      more=["acquisition_channel"]))
    base = put("metric_base", metrics.metric_base(rows, b.borrowers, b.provinces, b.products, b.loans, b.repayments))
    return rows.select(*signals.FRAUD_SIGNAL_COLUMNS), base


def metric_base(spark: SparkSession, location: str) -> DataFrame:
    """One row per application with borrower, product, origin, loan and repayment totals."""
    return _metric_base(_book(spark, location))


def lending_metrics(spark: SparkSession, location: str) -> DataFrame:
    """All fourteen lending measures by home province and product."""
    return metrics.lending_metrics(_metric_base(_book(spark, location)), ["province", "product_name"])


def lending_metrics_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Lending measures by disbursement month and loan status."""
    return metrics.lending_metrics(
        _metric_base(_book(spark, location)), ["disbursement_month", "loan_status"],
        ["total_disbursed", "num_loans_funded", "active_borrowers", "npl_ratio", "par30",
         "approval_rate", "collection_rate", "fraud_rate"])


def lending_metrics_by_cell(spark: SparkSession, location: str) -> DataFrame:
    """Lending and fraud measures per resolution-7 cell."""
    return metrics.lending_metrics(
        _metric_base(_book(spark, location)), ["h3_res7"],
        ["num_loans_funded", "total_disbursed", "total_outstanding_principal", "par90",
         "approval_rate", "fraud_rate", "fraud_amount", "num_flagged_applications"])


def province_choropleth(spark: SparkSession, location: str) -> DataFrame:
    """Per home province: fraud rate, loans, amounts and PAR90 with map fields."""
    b = _book(spark, location)
    return reports.province_choropleth(_metric_base(b), b.provinces)


def exposure_by_signal(spark: SparkSession, location: str) -> DataFrame:
    """Funded loans by combination of fraud flags."""
    b = _book(spark, location)
    return profiles.exposure_by_signal(_signals(b), b.products, b.loans)


# ------------------------------------------------------------- BI reports

def ls_portfolio_overview(spark: SparkSession, location: str) -> DataFrame:
    """One-row scorecard of the fourteen lending measures, ratios rounded for BI tools."""
    return reports.ls_portfolio_overview(_metric_base(_book(spark, location)))


def ls_disbursement_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Monthly disbursement trend over all loans."""
    return reports.ls_disbursement_by_month(_book(spark, location).loans)


def ls_portfolio_by_province(spark: SparkSession, location: str) -> DataFrame:
    """Loans of known borrowers by home province, with map fields."""
    b = _book(spark, location)
    return reports.ls_portfolio_by_province(b.loans, b.borrowers, b.provinces)


def ls_fraud_by_province(spark: SparkSession, location: str) -> DataFrame:
    """Fraud by the province applications came from, with map fields."""
    b = _book(spark, location)
    return reports.ls_fraud_by_province(_signals(b), b.provinces)


def ls_fraud_hotspots(spark: SparkSession, location: str) -> DataFrame:
    """BI shape of the fraud hotspot cells."""
    return reports.ls_fraud_hotspots(fraud_hotspots(spark, location))


def ls_hotspots_kring(spark: SparkSession, location: str) -> DataFrame:
    """Centre-cell applications beside whole-ring fraud."""
    return reports.ls_hotspots_kring(kring_hotspots(spark, location))


def ls_distance_bands(spark: SparkSession, location: str) -> DataFrame:
    """Distance-from-home bands in band order."""
    return reports.ls_distance_bands(distance_bands(spark, location))


def ls_fraud_rings(spark: SparkSession, location: str) -> DataFrame:
    """Shared-device rings ranked by size and spread."""
    return reports.ls_fraud_rings(device_ring_clusters(spark, location))


def ls_impossible_travel(spark: SparkSession, location: str) -> DataFrame:
    """Impossible-travel applications, fastest first."""
    return reports.ls_impossible_travel(_signals(_book(spark, location)))


def ls_fraud_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Monthly applications, fraud count, rate and amount."""
    return reports.ls_fraud_by_month(_book(spark, location).applications)


# ------------------------------------------------------------- dashboard

def ds_kpi(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard headline tile in billions, millions and percent."""
    b = _book(spark, location)
    return dashboard.ds_kpi(b.loans, b.applications)


def ds_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard monthly disbursement series."""
    return dashboard.ds_monthly(_book(spark, location).loans)


def ds_province(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard amounts disbursed and outstanding per home province."""
    b = _book(spark, location)
    return dashboard.ds_province(b.loans, b.borrowers)


def ds_npl_product(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard NPL percent per product tenor."""
    b = _book(spark, location)
    return dashboard.ds_npl_product(b.loans, b.products)


def ds_channel(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard approval percent per acquisition channel."""
    b = _book(spark, location)
    return dashboard.ds_channel(b.applications, b.borrowers)


def ds_status(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard loan count per status."""
    return dashboard.ds_status(_book(spark, location).loans)


# ------------------------------------------------------------- profiles and audits

def customer_fraud_profile(spark: SparkSession, location: str) -> DataFrame:
    """Per customer: applications by fraud signal raised, labels and top speed."""
    return profiles.customer_fraud_profile(_signals(_book(spark, location)))


def customer_360(spark: SparkSession, location: str) -> DataFrame:
    """One row per borrower with applications, loans and fraud signals."""
    b = _book(spark, location).settled()
    return profiles.customer_360(b.borrowers, b.applications, b.loans, _signals(b))


def province_flow_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Home province against origin province of applications, with fraud."""
    b = _book(spark, location)
    return profiles.province_flow_matrix(b.applications, b.borrowers, b.provinces)


def fraud_label_summary(spark: SparkSession, location: str) -> DataFrame:
    """Current applications, those labelled fraud, and the fraud percent."""
    return audit.fraud_label_summary(_book(spark, location).applications)


def validate_applications(spark: SparkSession, location: str, database: str = MART) -> DataFrame:
    """Every failed check per current application, also kept in a quarantine table."""
    b = _book(spark, location)
    failed = audit.validate_applications(b.applications, b.borrowers, b.products)
    return ingest.write_table(failed, "applications_quarantine", database)


def row_count_audit(spark: SparkSession, location: str) -> DataFrame:
    """Row counts of the stored tables and every published report, by name."""
    b = _placed(_book(spark, location))
    frames = {
        "applications": b.applications, "borrowers": b.borrowers, "loans": b.loans,
        "repayments": b.repayments, "provinces": b.provinces, "loan_products": b.products,
        "dim_date": dimensions.dim_date_for(b.applications),
    }
    # Signals and the metric base feed most reports; checkpoint them once so the
    # counts do not rebuild them per report.
    frames.update(report_set(b, *_signals_and_base(b, lambda name, df: stored(df, f"audited-{name}"))))
    return audit.row_counts(frames)


# ------------------------------------------------------------- ingest and catalog

def ingest_applications(spark: SparkSession, location: str, database: str = MART) -> DataFrame:
    """Store current application versions with both grid cells.

    Table ``applications_load_report`` counts the rows read, resent and
    superseded, and ``device_counts`` the applications and customers of each
    device, which all reports on fraud signals read.
    """
    current, report = ingest.ingest_applications(_book(spark, location).raw("applications"))
    ingest.write_table(report, "applications_load_report", database)
    table = ingest.write_table(current, "applications", database)
    ingest.write_table(signals.counted_devices(table), "device_counts", database)
    return table


def ingest_repayments(spark: SparkSession, location: str, database: str = MART) -> DataFrame:
    """Store the repayments without exact resends.

    Table ``repayments_load_report`` counts rows whose loan is unknown.
    """
    b = _book(spark, location)
    rows, unknown = ingest.ingest_repayments(b.raw("repayments"), b.loans)
    ingest.write_table(unknown, "repayments_load_report", database)
    return ingest.write_table(rows, "repayments", database)


def ingest_borrowers(spark: SparkSession, location: str, database: str = MART) -> DataFrame:
    """Store the borrower dimension after its key check."""
    rows = ingest.ingest_keyed(_book(spark, location).raw("borrowers"), "borrowers")
    return ingest.write_table(rows, "borrowers", database)


def ingest_loans(spark: SparkSession, location: str, database: str = MART) -> DataFrame:
    """Store the loan snapshot after its key check."""
    return ingest.write_table(ingest.ingest_keyed(_book(spark, location).raw("loans"), "loans"), "loans", database)


def ingest_reference_tables(spark: SparkSession, location: str, database: str = MART) -> DataFrame:
    """Store provinces and products after key and coordinate checks; returns their row counts."""
    b = _book(spark, location)
    counts = ingest.ingest_reference_tables(b.provinces, b.products)
    ingest.write_table(b.provinces, "provinces", database)
    ingest.write_table(b.products, "loan_products", database)
    return counts


def load_tables(spark: SparkSession, location: str, database: str = MART) -> None:
    """Load all raw tables at ``location`` into ``database``, with the calendar and the failed checks.

    Reports then take ``database`` as their location, in this session or a later one.
    """
    for load in (ingest_reference_tables, ingest_borrowers, ingest_loans, ingest_repayments, ingest_applications):
        load(spark, location, database)
    ingest.write_table(dimensions.dim_date_for(_book(spark, database).applications), "dim_date", database)
    validate_applications(spark, database, database)


def _published(name: str, df: DataFrame) -> DataFrame:
    """The columns of a report that its readers see; the files of fraud signals hold one more."""
    return df.select(*signals.FRAUD_SIGNAL_COLUMNS) if name == "fraud_signals" else df


def load_delivery(spark: SparkSession, location: str, database: str = MART) -> None:
    """Load a new delivery into an installed mart, with every published report brought up to date.

    ``location`` holds the tables that have new rows. All tables and reports
    are written before the catalog shows any of them, so a reader never waits
    for a report to follow its tables, and a stop while they are written
    changes nothing.
    """
    folders = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        folders[name] = ingest.write_rows(df, name, database), _published(name, df).schema
        return spark.read.schema(df.schema).parquet(folders[name][0])

    kept, delivery = _book(spark, database), LendingBook(spark, location)
    b = LendingBook(spark, database, stored=True)
    for name in schemas.RAW:
        if exists(spark, f"{location.rstrip('/')}/{name}.parquet"):
            b.newer[name] = put(name, ingest.merge_delivery(name, kept.raw(name), delivery.raw(name)))
    b.newer["device_counts"] = put("device_counts", signals.counted_devices(b.applications))
    put("dim_date", dimensions.dim_date_for(b.applications))
    put("applications_quarantine", audit.validate_applications(b.applications, b.borrowers, b.products))
    for name, report in report_set(b, *_signals_and_base(b, put)).items():
        if name not in folders:
            put(name, report)
    for name, (folder, schema) in folders.items():
        ingest.point_table(spark, name, database, folder, schema)


def data_dictionary(spark: SparkSession, location: str, database: str = MART) -> DataFrame:
    """Load the tables with their descriptions as catalog comments, and list these."""
    load_tables(spark, location, database)
    return catalog.data_dictionary(spark, database)


def report_set(b: LendingBook, sig: DataFrame, base: DataFrame) -> dict[str, DataFrame]:
    """Every published report, built from the given fraud signals and metric base."""
    hot = hotspots.fraud_hotspots(sig)
    kring = hotspots.kring_hotspots(_apps_with_cells(b))
    bands = hotspots.distance_bands(sig)
    rings = hotspots.device_ring_clusters(sig)
    return {
        "fraud_signals": sig, "fraud_hotspots": hot, "kring_hotspots": kring,
        "province_choropleth": reports.province_choropleth(base, b.provinces),
        "distance_bands": bands, "device_ring_clusters": rings, "metric_base": base,
        "ls_portfolio_overview": reports.ls_portfolio_overview(base),
        "ls_disbursement_by_month": reports.ls_disbursement_by_month(b.loans),
        "ls_portfolio_by_province": reports.ls_portfolio_by_province(b.loans, b.borrowers, b.provinces),
        "ls_fraud_by_province": reports.ls_fraud_by_province(sig, b.provinces),
        "ls_fraud_hotspots": reports.ls_fraud_hotspots(hot),
        "ls_hotspots_kring": reports.ls_hotspots_kring(kring),
        "ls_distance_bands": reports.ls_distance_bands(bands),
        "ls_fraud_rings": reports.ls_fraud_rings(rings),
        "ls_impossible_travel": reports.ls_impossible_travel(sig),
        "ls_fraud_by_month": reports.ls_fraud_by_month(b.applications),
    }


def _install(spark: SparkSession, location: str, database: str) -> list[str]:
    """Load the tables and store every report built from them; returns the reports' names."""
    load_tables(spark, location, database)
    b = _book(spark, database)

    def put(name: str, df: DataFrame) -> DataFrame:
        folder = ingest.write_rows(df, name, database)
        ingest.point_table(spark, name, database, folder, _published(name, df).schema)
        return spark.read.schema(df.schema).parquet(folder)

    sig, base = _signals_and_base(b, put)
    reports = report_set(b, sig, base)
    catalog.publish({name: df for name, df in reports.items() if df is not sig and df is not base}, database)
    return list(reports)


def publish_views(spark: SparkSession, location: str, database: str = MART) -> DataFrame:
    """Create the reporting schema, store every report there under its stable name, and list them."""
    names = _install(spark, location, database)
    return spark.createDataFrame([(name, database, len(spark.table(f"{database}.{name}").columns)) for name in names],
                                 "view_name string, schema_name string, columns int")


def install_lending_mart(spark: SparkSession, location: str, database: str = MART) -> DataFrame:
    """Full install into ``database``: stored tables, comments, reports, then row counts.

    Reports are built from the stored tables, so the current-version dedupe
    and the grid cells are computed once, at load.
    """
    return catalog.count_rows(spark, database, _install(spark, location, database))


def reconcile_installed_mart(spark: SparkSession, location: str, database: str = MART) -> DataFrame:
    """Install the mart, open it in a new session and compare each report's total with the stored tables."""
    _install(spark, location, database)
    return catalog.reconcile(spark.newSession(), database)


def uninstall_lending_mart(spark: SparkSession, location: str) -> DataFrame:
    """Install the mart into a schema of its own, remove that again, and list what was removed."""
    database = f"{MART}_{uuid4().hex}"
    counts = stored(install_lending_mart(spark, location, database), "removed-objects")
    names = [r["obj"] for r in counts.collect()]
    catalog.uninstall(spark, database)
    left = [name for name in names if spark.catalog.tableExists(f"{database}.{name}")]
    return counts.withColumn("remains", F.col("obj").isin(left))


# ------------------------------------------------------------- graph

def device_customer_components(spark: SparkSession, location: str) -> DataFrame:
    """Customers linked through any chain of shared devices, with ring size and fraud."""
    return graph.device_customer_components(spark, _book(spark, location).applications)


# ------------------------------------------------------------- model

def fraud_score_model(spark: SparkSession, location: str) -> DataFrame:
    """Fraud score per application from a model trained on 80% of rows by id hash.

    The fitted model and its test AUC are written under the session's shared
    folder (``fraud_score_model/``), in a folder of their own for each run.
    """
    sig = _signals(_book(spark, location))
    folder = shared_folder(spark, f"fraud_score_model/{uuid4().hex}")
    _, auc, scored = model.train_fraud_model(sig, folder + "/pipeline")
    spark.createDataFrame([(float(auc),)], "test_auc double").write.mode("overwrite").json(folder + "/metrics")
    scored.write.mode("overwrite").parquet(folder + "/scores")
    return spark.read.parquet(folder + "/scores")


# ------------------------------------------------------------- streaming

def applications_stream_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Drain the application feed as a stream into the current applications table."""
    folder = feeds.job_folder(spark, "applications_stream_upsert", location)
    return upsert.upsert_applications(spark, location, folder + "/table", folder + "/checkpoint")


def streaming_fraud_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Daily application and fraud counts kept from the application stream."""
    folder = feeds.job_folder(spark, "streaming_fraud_by_day", location)
    return daily.fraud_by_day(spark, location, folder, folder + "/checkpoint")


def streaming_device_ring_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Devices reaching five distinct customers, with the application that crossed it."""
    folder = feeds.job_folder(spark, "streaming_device_ring_alerts", location)
    return devices.device_ring_alerts(spark, location, folder, folder + "/checkpoint")


def streaming_impossible_travel(spark: SparkSession, location: str) -> DataFrame:
    """Impossible-travel alerts kept from the application stream, with retractions."""
    folder = feeds.job_folder(spark, "streaming_impossible_travel", location)
    return travel.travel_alerts(spark, location, _book(spark, location).borrowers, folder,
                                folder + "/checkpoint")


# ------------------------------------------------------------- further reports

def vintage_repayment_curve(spark: SparkSession, location: str) -> DataFrame:
    """Repayment behaviour by disbursement vintage and installment number."""
    b = _book(spark, location)
    return loans.vintage_repayment_curve(b.loans, b.repayments)


def cell_fraud_trend(spark: SparkSession, location: str) -> DataFrame:
    """Monthly fraud per resolution-7 cell with at least 10 applications."""
    return hotspots.cell_fraud_trend(_apps_with_cells(_book(spark, location)))


def device_ring_timeline(spark: SparkSession, location: str) -> DataFrame:
    """How each shared device's ring grew: every customer's first and latest application on it."""
    return profiles.device_ring_timeline(_book(spark, location).applications)


def loan_vintage_delinquency(spark: SparkSession, location: str) -> DataFrame:
    """Days-past-due bands of each disbursement month and tenor."""
    return loans.loan_vintage_delinquency(_book(spark, location).loans)


def daily_cash_flow(spark: SparkSession, location: str, database: str = MART,
                    start: str = "2023-01-01", end: str = "2025-12-31") -> DataFrame:
    """Money lent, due and repaid on every day of the stored calendar, with the running position."""
    b = _book(spark, location)
    days = ingest.write_table(dimensions.dim_date(spark, start, end), "dim_date", database)
    return loans.daily_cash_flow(b.loans, b.repayments, days)


def signal_threshold_curve(spark: SparkSession, location: str) -> DataFrame:
    """Applications and labelled fraud that each signal would catch at every threshold."""
    return signals.signal_threshold_curve(_signals(_book(spark, location)))


def application_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of each application with its period of validity and what changed."""
    return profiles.application_history(_book(spark, location).raw("applications"))


def delinquency_migration(spark: SparkSession, location: str) -> DataFrame:
    """How loans move between days-past-due bands from one month end to the next."""
    b = _book(spark, location)
    return delinquency.delinquency_migration(b.loans, b.repayments)


def time_to_default(spark: SparkSession, location: str) -> DataFrame:
    """Share of loans not yet 90 days behind, by product and age."""
    b = _book(spark, location)
    return delinquency.time_to_default(b.loans, b.repayments)


def point_in_time_fraud_features(spark: SparkSession, location: str) -> DataFrame:
    """Fraud features of each application from what was known when it was submitted."""
    return history.point_in_time_features(_book(spark, location).raw("applications"))


def fraud_hotspot_areas(spark: SparkSession, location: str, database: str = MART) -> DataFrame:
    """Adjoining fraud hotspot cells joined into areas.

    Table ``fraud_hotspot_cells`` keeps the area of every cell, for hexagon maps.
    """
    hot = stored(fraud_hotspots(spark, location), "hotspots")
    cells = ingest.write_table(areas.joined_cells(hot), "fraud_hotspot_cells", database)
    return areas.hotspot_areas(hot, cells)


def lending_metrics_cube(spark: SparkSession, location: str) -> DataFrame:
    """All fourteen lending measures for every combination of seven dimensions."""
    return cube.lending_cube(stored(_metric_base(_book(spark, location)), "metric-base"))


def distinct_customers_any_period(spark: SparkSession, location: str, database: str = MART) -> DataFrame:
    """Different customers per cell and year, quarter or month.

    Table ``cell_day_customers`` keeps the daily summaries; ``periods.combined``
    answers any other span of days or set of cells from them.
    """
    days = ingest.write_table(periods.daily_customers(_apps_with_cells(_book(spark, location))), "cell_day_customers", database)
    return periods.customers_by_period(days)


def device_application_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Runs of applications from one device within 30 minutes of each other, kept from the stream."""
    folder = feeds.job_folder(spark, "device_application_bursts", location)
    return bursts.device_application_bursts(spark, location, folder, folder + "/checkpoint")


def co_located_applicants(spark: SparkSession, location: str) -> DataFrame:
    """Applications with others nearby, by different customers within 200 m and a day."""
    return proximity.co_located(_book(spark, location).applications)


def fraud_risk_spread(spark: SparkSession, location: str) -> DataFrame:
    """Risk of every customer and device from known fraud, spread through shared devices."""
    return risk.fraud_risk_spread(_book(spark, location).applications)


def fraud_signal_rules(spark: SparkSession, location: str) -> DataFrame:
    """Frequent combinations of signals and traits, with their support, confidence and lift for fraud."""
    return risk.fraud_signal_rules(_signals(_book(spark, location)))


def collections_worklist(spark: SparkSession, location: str) -> DataFrame:
    """One row per customer with overdue installments, for the collections team."""
    b = _book(spark, location)
    return delinquency.collections_worklist(b.loans, b.repayments, b.borrowers)


def export_bi_reports(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Write the ten BI reports as files outside the mart, by default under the shared folder, and check them."""
    b = _placed(_book(spark, location))
    made = report_set(b, *_signals_and_base(b, lambda name, df: stored(df, f"exported-{name}")))
    return export.export_reports({name: report for name, report in made.items() if name.startswith("ls_")},
                                 folder or shared_folder(spark, "bi_exports"))


def fraud_score_at_intake(spark: SparkSession, location: str) -> DataFrame:
    """Score recent applications with a model of earlier months, as live screening would.

    The model and its quality are kept under the shared folder, in a folder of their own for each run.
    """
    b = _book(spark, location)
    return intake.score_at_intake(b.raw("applications"), b.borrowers, shared_folder(spark, f"fraud_score_at_intake/{uuid4().hex}"))
