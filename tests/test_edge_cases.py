"""Hand-built edge cases for thresholds, rounding and the rules of each operator.

All ids, names, points and amounts below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from hexledger.operators import hotspots, loans, metrics, signals, spatial
from hexledger.plans import dashboard
from hexledger.sources import schemas
from hexledger.sources.tables import LendingBook
from tests.compare import same_rows

JAKARTA = (-6.2088, 106.8456)
MEDAN = (3.5952, 98.6722)
T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def _apps(spark, rows):
    """Application rows from partial dicts; unspecified columns get plain defaults."""
    base = {"customer_id": "C1", "product_id": "PROD12", "application_date": T0.date(),
            "event_ts": T0, "requested_amount": 5_000_000, "decision": "approved",
            "decision_date": T0.date(), "rejection_reason": None, "channel": "Web",
            "app_lat": JAKARTA[0], "app_lon": JAKARTA[1], "device_id": "D1", "ip_country": "ID",
            "is_fraud": False, "fraud_reason": None, "ingested_at": T0}
    full = []
    for n, r in enumerate(rows):
        d = {**base, "application_id": f"A{n:03d}", **r}
        d["application_date"] = d["event_ts"].date()
        full.append(tuple(d[c] for c in schemas.APPLICATIONS.fieldNames()))
    return spark.createDataFrame(full, schemas.APPLICATIONS)


def _legs(spark, rows):
    return {r.application_id: r for r in
            signals.impossible_travel_flag(signals.travel_legs(_apps(spark, rows))).collect()}


def test_first_application_has_no_leg(spark):
    r = _legs(spark, [{}])["A000"]
    assert r.prev_event_ts is None and r.implied_speed_kmh is None and r.impossible_travel_flag is False


@pytest.mark.parametrize("gap, flagged", [(3600, True), (4 * 3600, False), (0, False)])
def test_jakarta_to_medan(spark, gap, flagged):
    rows = [{}, {"event_ts": T0 + dt.timedelta(seconds=gap), "app_lat": MEDAN[0], "app_lon": MEDAN[1],
                 "application_id": "B"}]
    r = _legs(spark, rows)["B"]
    assert r.impossible_travel_flag is flagged
    if gap == 0:
        assert r.implied_speed_kmh is None and r.hours_from_prev == 0.0


def test_short_fast_hop_is_not_impossible(spark):
    # About 90 km north of Jakarta, five minutes later.
    rows = [{}, {"event_ts": T0 + dt.timedelta(minutes=5), "app_lat": JAKARTA[0] + 0.81,
                 "application_id": "B"}]
    r = _legs(spark, rows)["B"]
    assert 85 < r.travel_km_from_prev < 95 and r.impossible_travel_flag is False


def test_previous_day_feeds_first_leg_of_the_day(spark):
    rows = [{}, {"event_ts": T0 + dt.timedelta(days=3, hours=2), "application_id": "B"},
            {"event_ts": T0 + dt.timedelta(days=3, hours=5), "application_id": "C"}]
    legs = _legs(spark, rows)
    assert legs["B"].prev_application_id == "A000" and legs["C"].prev_application_id == "B"


def test_location_mismatch_uses_unrounded_distance(spark):
    # 150.004 km east of the home point along the equator.
    km = 150.004
    lon = km / (6371.0088 * 3.141592653589793 / 180)
    b = spark.createDataFrame([("C1", "P", None, 0.0, 0.0, "Good")],
                              "customer_id string, province string, city string, home_lat double, "
                              "home_lon double, credit_score_band string")
    df = signals.location_mismatch_flag(spatial.home_distance(_apps(spark, [{"app_lat": 0.0, "app_lon": lon}]), b))
    r = df.first()
    assert r.home_distance_km == 150.0 and r.location_mismatch_flag is True


def test_foreign_ip(spark):
    df = signals.foreign_ip_flag(_apps(spark, [{"ip_country": "ID"}, {"ip_country": "SG"}, {"ip_country": None}]))
    assert [r.foreign_ip_flag for r in df.orderBy("application_id").collect()] == [False, True, False]


def test_device_rings(spark):
    rows = []
    for dev, n in (("D4", 4), ("D5", 5), ("D6", 6)):
        rows += [{"device_id": dev, "customer_id": f"{dev}-C{i}"} for i in range(n)]
    rows += [{"device_id": "DSOLO", "customer_id": "CSOLO"} for _ in range(9)]
    flags = {r.device_id: r for r in signals.device_ring_flag(_apps(spark, rows)).collect()}
    assert [flags[d].device_ring_flag for d in ("D4", "D5", "D6", "DSOLO")] == [False, True, True, False]
    assert flags["DSOLO"].device_app_count == 9 and flags["DSOLO"].device_customer_count == 1


def test_distance_band_uses_rounded_distance(spark):
    # 9.996 km is stored rounded as 10.0 and falls in the second band.
    df = spark.createDataFrame([(round(9.996, 2), False), (9.99, True), (None, False)],
                               "home_distance_km double, is_fraud boolean")
    bands = {r.band_order: r for r in hotspots.distance_bands(df).collect()}
    assert bands[2].distance_band == "10-50 km" and bands[1].distance_band == "0-10 km"
    assert bands[None].distance_band is None


def test_latlong_text(spark):
    df = spatial.map_fields(spark.createDataFrame([(0.0005, 109.3425), (-6.0, 106.10)], "a double, b double"), "a", "b")
    assert [r.latlong for r in df.collect()] == ["0.0005,109.3425", "-6,106.1"]


def test_installments(spark):
    ln = spark.createDataFrame(
        [("L1", dt.date(2024, 1, 1), 12_000_000, 12, 0.42), ("L2", dt.date(2025, 11, 16), 5_000_000, 6, 0.36)],
        "loan_id string, disbursement_date date, principal_amount long, tenor_months long, interest_rate_pa double")
    rows = loans.installment_schedule(ln).collect()
    assert {r.loan_id for r in rows} == {"L1"} and len(rows) == 12
    r = rows[0]
    assert (r.installment_amount, r.principal_component, r.interest_component) == (1_420_000, 1_000_000, 420_000)


def test_past_due_thresholds(spark):
    base = spark.createDataFrame(
        [(d, 100) for d in (30, 31, 90, 91)] + [(None, 100)],
        "dpd long, outstanding_principal long")
    m = base.agg(metrics.measures()["par30"].alias("par30"), metrics.measures()["npl_ratio"].alias("npl")).first()
    assert m.par30 == 3 / 5 and m.npl == 2 / 5
    kpi = dashboard._npl_pct()
    assert base.agg(kpi.alias("x")).first().x == 100 * 1 / 5
    empty = spark.createDataFrame([(10, 0)], "dpd long, outstanding_principal long")
    assert empty.agg(metrics.measures()["npl_ratio"].alias("n")).first().n is None


def test_reconciliation_issues(spark):
    exp = spark.createDataFrame(
        [("L1", dt.date(2024, 2, 1), 100), ("L1", dt.date(2024, 3, 2), 100), ("L1", dt.date(2024, 4, 1), 100),
         ("L1", dt.date(2024, 5, 1), 100)],
        "loan_id string, due_date date, installment_amount long")
    rec = spark.createDataFrame(
        [("R1", "L1", dt.date(2024, 2, 1), 100, 100, "on_time"),
         ("R2", "L1", dt.date(2024, 3, 2), 100, 100, "on_time"), ("R3", "L1", dt.date(2024, 3, 2), 100, 100, "late"),
         ("R4", "L1", dt.date(2024, 4, 1), 120, 50, "late"),
         ("R5", "L9", dt.date(2024, 2, 1), 100, 0, "missed")],
        "repayment_id string, loan_id string, due_date date, installment_amount long, amount_paid long, status string")
    got = {(r.loan_id, str(r.due_date), r.issue) for r in loans.schedule_reconciliation(exp, rec).collect()}
    assert got == {("L1", "2024-03-02", "repeated"), ("L1", "2024-04-01", "amount_mismatch"),
                   ("L1", "2024-04-01", "short_paid"), ("L1", "2024-05-01", "missing"),
                   ("L9", "2024-02-01", "unexpected")}


def test_repeated_metric_batch_changes_nothing(spark, sample_dir, tmp_path):
    """Unpaid installments have no paid date; sending them again must not count them twice."""
    from hexledger.plans import incremental
    from hexledger.sources.tables import load_table
    apps, borrowers, provinces, products, loans, repayments = (
        load_table(spark, sample_dir, t)
        for t in ("applications", "borrowers", "provinces", "loan_products", "loans", "repayments"))
    store = incremental.VersionedStore(spark, str(tmp_path / "metrics"))
    late = repayments.where("crc32(cast(repayment_id AS binary)) % 3 = 0")
    assert late.where("paid_date IS NULL").count() > 0
    incremental.init_metric_state(store, apps, borrowers, provinces, products, loans, repayments.exceptAll(late))
    totals = [incremental.refresh_metric_base(store, apps.limit(0), late, borrowers, provinces, products, loans)
              .selectExpr("sum(repay_total)", "sum(repay_due)", "count(*)").first() for _ in range(2)]
    assert totals[0] == totals[1]


def test_refreshed_signals_lose_an_application_without_device(spark, sample_dir, tmp_path):
    from hexledger.plans import incremental
    from hexledger.sources.tables import load_table
    borrowers, provinces = load_table(spark, sample_dir, "borrowers"), load_table(spark, sample_dir, "provinces")
    customer = borrowers.first().customer_id
    store = incremental.VersionedStore(spark, str(tmp_path / "signals"))
    rows = [{"customer_id": customer}, {"customer_id": customer, "event_ts": T0 + dt.timedelta(days=1)}]
    incremental.init_signal_state(store, _apps(spark, rows), borrowers, provinces)
    later = _apps(spark, [{"customer_id": customer, "device_id": None, "ingested_at": T0 + dt.timedelta(days=2)}])
    left = incremental.refresh_signals(store, later, borrowers, provinces).collect()
    assert [(r.application_id, r.device_app_count) for r in left] == [("A001", 1)]


def test_load_report_counts_resends_and_revisions(spark, sample_dir):
    from hexledger.sources import ingest
    from hexledger.sources.tables import load_table
    one = load_table(spark, sample_dir, "applications").orderBy("application_id").limit(1)
    one = one.withColumn("rejection_reason", F.lit(None).cast("string"))
    revised = one.withColumn("ingested_at", F.expr("ingested_at + INTERVAL 3 DAYS"))
    _, report = ingest.ingest_applications(one.unionAll(one).unionAll(revised))
    assert report.first().asDict() == {"rows_read": 3, "resent": 1, "superseded": 1, "applications": 1}


def test_device_counts_beside_the_customer_match_a_lookup(spark, sample_dir):
    """Made-up change: some applications lose their customer, so a device may have one customer and a stranger."""
    b = LendingBook(spark, sample_dir)
    apps = b.applications.withColumn("customer_id", F.when(F.expr("pmod(hash(application_id), 5) > 0"), F.col("customer_id")))
    apps = apps.localCheckpoint()
    columns = ("application_id", "device_app_count", "device_customer_count", "device_ring_flag")
    got, want = (signals.fraud_signals(apps, b.borrowers, b.provinces, few=few).select(*columns).collect() for few in (1000, -1))
    assert len(want) > 0 and not same_rows(got, want)
