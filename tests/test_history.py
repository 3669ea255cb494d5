"""Features from what was known at the time, and areas of cells, against brute force."""

from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from hexledger import jobs
from hexledger.operators import history, intake, periods, signals, spatial
from hexledger.sources import schemas
from hexledger.sources.tables import LendingBook, load_table
from tests.compare import same_rows


def _known_before(feed):
    """The features by looking through all versions for each application."""
    versions = defaultdict(dict)
    for r in spatial.hex_index(feed, resolutions=(7,)).collect():
        versions[r.application_id][r.ingested_at] = r
    for app, by_time in versions.items():
        first, last = by_time[min(by_time)], by_time[max(by_time)]
        known = [v[max(t for t in v if t < first.event_ts)] for v in versions.values() if min(v) < first.event_ts]
        alike = {c: [k for k in known if k[c] == first[c]] for c in ("customer_id", "device_id", "h3_res7")}
        device, cell = first.device_id is not None, first.h3_res7 is not None
        fraud = {c: sum(k.is_fraud for k in rows) for c, rows in alike.items()}
        yield (app, first.customer_id, first.device_id, first.event_ts, len(alike["customer_id"]), fraud["customer_id"],
               len(alike["device_id"]) if device else None, len({k.customer_id for k in alike["device_id"]}) if device else None,
               fraud["device_id"] if device else None, len(alike["h3_res7"]) if cell else None, fraud["h3_res7"] if cell else None,
               last.is_fraud)


def test_features_match_brute_force(spark, sample_dir):
    feed = load_table(spark, sample_dir, "applications")
    got = jobs.point_in_time_fraud_features(spark, sample_dir).collect()
    assert not same_rows(got, list(_known_before(feed)))


def test_features_follow_revised_versions(spark):
    """Made-up versions, some at the very second of another application, that move between two devices and customers."""
    start = datetime(2025, 1, 1, 23, 59, 50)
    rows = []
    for n in range(60):
        sent = start + timedelta(seconds=n % 13 * 5)
        for version in range(n % 4 + 1):
            values = {"application_id": f"A{n}", "customer_id": f"C{(n + version) % 3}", "device_id": f"D{(n * version) % 2}" if n % 7 else None,
                      "event_ts": sent, "app_lat": -6.2, "app_lon": 106.8 if n % 5 else None, "is_fraud": (n + version) % 3 == 0,
                      "ingested_at": sent + timedelta(seconds=5 * version * (n % 3) + version)}
            rows += [[values.get(c) for c in schemas.APPLICATIONS.names]] * (1 + n % 2)
    feed = spark.createDataFrame(rows, schemas.APPLICATIONS)
    assert not same_rows(history.point_in_time_features(feed).collect(), list(_known_before(feed)))


def test_running_sums_cross_days(spark):
    rows = [("a", datetime(2025, 1, d, h), d * h) for d in (1, 2, 5) for h in (1, 2, 3)] + [("b", datetime(2025, 1, 2), 7)]
    sums = history.running_sums(spark.createDataFrame(rows, "k string, at timestamp_ntz, v long"), ["k"], ["at"], ["v"]).collect()
    assert {(r.k, r.at, r.v) for r in sums} == {(k, at, sum(v for o, t, v in rows if o == k and t <= at)) for k, at, _ in rows}


def test_busy_keys_are_put_together_from_their_days(spark, sample_dir):
    """Customers count as busy or not; both ways give the same legs and sums."""
    apps = LendingBook(spark, sample_dir).applications
    legs = [signals.travel_legs(apps, busy=n).select("application_id", "prev_application_id", "travel_km_from_prev").collect() for n in (2, 1000)]
    assert legs[0] and not same_rows(*legs)
    order = ["event_ts", "application_id"]
    sums = [history.running_sums(apps.select("customer_id", "requested_amount", *order), ["customer_id"], order, ["requested_amount"], busy=n).collect()
            for n in (2, 1000)]
    assert sums[0] and not same_rows(*sums)


def test_hotspot_areas_match_brute_force(spark, odd_dir):
    found = {r.area_id: r for r in jobs.fraud_hotspot_areas(spark, odd_dir, "areas_test").collect()}
    hot = {r.h3_res7: r for r in jobs.fraud_hotspots(spark, odd_dir).collect()}
    ring = defaultdict(set)
    for r in spatial.hex_neighbors(spark.createDataFrame([(c,) for c in hot], "h3_res7 string")).collect():
        ring[r.center_cell].add(r.neighbor_cell)
    left, areas = set(hot), {}
    while left:
        area, reached = set(), {min(left)}
        while reached:
            area |= reached
            reached = {n for c in reached for n in ring[c] if n in hot} - area
        areas[min(area)] = area
        left -= area
    assert max(map(len, areas.values())) > 2
    assert {a: (r.cells, r.num_applications, r.num_fraud) for a, r in found.items()} == {
        a: (len(cells), sum(hot[c].num_applications for c in cells), sum(hot[c].num_fraud for c in cells)) for a, cells in areas.items()}
    stored = spark.table("areas_test.fraud_hotspot_cells").groupBy("area_id").agg(F.collect_set("h3_res7").alias("cells")).collect()
    assert {r.area_id: set(r.cells) for r in stored} == areas
    spark.sql("DROP DATABASE areas_test CASCADE")


def test_customers_of_any_period(spark, odd_dir):
    """Estimates from the daily summaries, also for a span and cells that no report has, against exact counts."""
    found = jobs.distinct_customers_any_period(spark, odd_dir, "periods_test").collect()
    apps = spatial.hex_index(LendingBook(spark, odd_dir).applications, resolutions=(7,)).where("h3_res7 IS NOT NULL")
    rows = apps.select("h3_res7", "application_date", "customer_id").collect()
    exact = defaultdict(list)
    for r in rows:
        d = r.application_date
        for period in (f"{d.year}", f"{d.year}-Q{(d.month + 2) // 3}", f"{d:%Y-%m}"):
            exact[r.h3_res7, period].append(r.customer_id)
            exact[None, period].append(r.customer_id)
    assert {(r.h3_res7, r.period): r.applications for r in found} == {k: len(v) for k, v in exact.items()}
    for r in found:
        true = len(set(exact[r.h3_res7, r.period]))
        assert abs(r.approx_customers - true) <= max(1, 0.05 * true) and r.approx_customers <= r.applications
    span = (F.col("application_date").between("2024-11-17", "2025-02-03")) & (F.hash("h3_res7") % 2 == 0)
    some = periods.combined(spark.table("periods_test.cell_day_customers").where(span)).select(periods.estimated_customers()).first()[0]
    true = apps.where(span).select("customer_id").distinct().count()
    assert abs(some - true) <= 0.05 * true
    spark.sql("DROP DATABASE periods_test CASCADE")


def test_intake_scores_ignore_what_came_later(spark, sample_dir):
    """Features of applications before a day are the same whether or not later rows exist."""
    book = LendingBook(spark, sample_dir)
    feed, day = book.raw("applications"), "2025-06-01"
    made = F.col("event_ts") < F.lit(day)
    whole = intake.intake_features(feed, book.borrowers).where(made).drop("is_fraud")
    early = intake.intake_features(feed.where(made & (F.col("ingested_at") < F.lit(day))), book.borrowers).drop("is_fraud")
    same = early.join(whole.select("application_id"), "application_id", "left_semi").collect()
    assert len(same) > 100
    assert not same_rows(same, whole.join(early.select("application_id"), "application_id", "left_semi").collect())
