"""Streaming jobs end equal to their batch definitions, across a restart from checkpoint.

The feed is the sample's applications split by arrival time into files; the
first run sees half of them, the second run (same checkpoint) the rest.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hexledger.operators import signals
from hexledger.sources.tables import LendingBook, current_applications
from hexledger.streaming import bursts, daily, devices, travel, upsert
from hexledger.streaming.device_state import DeviceFindings
from hexledger.streaming.feeds import run_to_end, table_stream
from tests.compare import same_rows

PARTS = 6


@pytest.fixture(scope="module")
def arrivals(spark, sample_dir):
    """The sample's application rows split into arrival-ordered parts."""
    raw = LendingBook(spark, sample_dir).raw("applications")
    ordered = raw.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("ingested_at", "application_id")))
    return [ordered.where(F.col("_part") == p).drop("_part") for p in range(1, PARTS + 1)]


def _drain(fn, arrivals, tmp_path):
    """Run the job on the first half of the files, then again after the rest arrive."""
    feed = str(tmp_path / "feed")
    out = str(tmp_path / "out")
    for n, part in enumerate(arrivals, start=1):
        part.coalesce(1).write.mode("append").parquet(feed + "/applications.parquet")
        if n == PARTS // 2:
            fn(feed, out, out + "/ck")
    return fn(feed, out, out + "/ck")


def test_upsert_matches_current_versions(spark, sample_dir, arrivals, tmp_path):
    got = _drain(lambda loc, out, ck: upsert.upsert_applications(spark, loc, out + "/t", ck, 1),
                 arrivals, tmp_path)
    want = current_applications(LendingBook(spark, sample_dir).raw("applications"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_rewrites_only_touched_buckets(spark, arrivals, tmp_path):
    """A single application that arrives again leaves all other buckets where they are."""
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    arrivals[0].coalesce(1).write.parquet(feed + "/applications.parquet")
    before = upsert.upsert_applications(spark, feed, out, out + "/ck").count()
    late = arrivals[0].limit(1).withColumn("ingested_at", F.expr("ingested_at + INTERVAL 1 DAY"))
    late.coalesce(1).write.mode("append").parquet(feed + "/applications.parquet")
    after = upsert.upsert_applications(spark, feed, out, out + "/ck")
    assert after.count() == before
    assert len(list((tmp_path / "out/rows/batch_id=1").glob("bucket=*"))) == 1


def test_fraud_by_day_matches_batch(spark, sample_dir, arrivals, tmp_path):
    got = _drain(lambda loc, out, ck: daily.fraud_by_day(spark, loc, out, ck, 1), arrivals, tmp_path)
    apps = LendingBook(spark, sample_dir).applications
    want = apps.groupBy("application_date").agg(
        F.count(F.lit(1)).alias("applications"), F.count_if("is_fraud").alias("fraud_applications"),
        F.sum(F.when(F.col("is_fraud"), F.col("requested_amount")).otherwise(0)).alias("fraud_amount_idr"))
    assert not same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_device_alerts_match_brute_force(spark, sample_dir, arrivals, tmp_path):
    got = _drain(lambda loc, out, ck: devices.device_ring_alerts(spark, loc, out, ck, 1), arrivals, tmp_path)
    apps = LendingBook(spark, sample_dir).applications.where(F.col("device_id").isNotNull()).collect()
    by_dev = {}
    for r in sorted(apps, key=lambda r: (r.event_ts, r.application_id)):
        seen = by_dev.setdefault(r.device_id, [[], None])
        if r.customer_id not in seen[0]:
            seen[0].append(r.customer_id)
            if len(seen[0]) == 5:
                seen[1] = (r.application_id, r.event_ts)
    want = [(d, t[0], t[1], len(c)) for d, (c, t) in by_dev.items() if t]
    assert not same_rows([tuple(r) for r in got.collect()], want)


def test_travel_alerts_match_batch_flags(spark, sample_dir, arrivals, tmp_path):
    b = LendingBook(spark, sample_dir)
    got = _drain(lambda loc, out, ck: travel.travel_alerts(spark, loc, b.borrowers, out, ck, 1),
                 arrivals, tmp_path)
    known = b.applications.join(b.borrowers.select("customer_id"), "customer_id")
    legs = signals.impossible_travel_flag(signals.travel_legs(known))
    want = legs.where("impossible_travel_flag").select(
        "application_id", "customer_id", "prev_application_id", "event_ts", "implied_speed_kmh")
    assert want.count() > 0
    assert not same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_device_alerts_follow_revised_applications(spark, sample_dir, tmp_path):
    """Made-up feed: five customers share a device until one application is revised to another device."""
    row = LendingBook(spark, sample_dir).raw("applications").limit(1)
    feed = (row.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(4))))
            .withColumn("application_id", F.concat(F.lit("A"), "n")).withColumn("customer_id", F.concat(F.lit("C"), "n"))
            .withColumn("device_id", F.lit("D1")).drop("n"))
    revised = (feed.where("application_id = 'A4'").withColumn("device_id", F.lit("D2"))
               .withColumn("ingested_at", F.expr("ingested_at + INTERVAL 1 DAY")))
    where, out = str(tmp_path / "feed"), str(tmp_path / "out")
    feed.coalesce(1).write.parquet(where + "/applications.parquet")
    alerts = devices.device_ring_alerts(spark, where, out, out + "/ck")
    assert [(r.device_id, r.trigger_application_id) for r in alerts.collect()] == [("D1", "A4")]
    revised.coalesce(1).write.mode("append").parquet(where + "/applications.parquet")
    assert devices.device_ring_alerts(spark, where, out, out + "/ck").count() == 0
    changes = spark.read.parquet(out + "/changes").orderBy("batch_id").collect()
    assert [(r.batch_id, r.device_id, r.withdrawn) for r in changes] == [(0, "D1", False), (1, "D1", True)]


def test_bursts_match_brute_force(spark, sample_dir, arrivals, tmp_path):
    """The sample's applications on six devices, some months late, so that bursts grow, join and cross midnight."""
    few = [part.withColumns({"device_id": F.when(F.col("device_id").isNotNull(), F.expr("'D' || substring(application_id, -1) % 6")),
                             "event_ts": F.expr("timestampadd(SECOND, CAST(pmod(hash(application_id), 400000) AS INT), "
                                                "timestamp_ntz'2025-03-01 20:00:00')")})
           .withColumn("ingested_at", F.expr("timestampadd(DAY, if(application_id LIKE '%7', 91, _late), event_ts)")).drop("_late")
           for part in (p.withColumn("_late", F.lit(n)) for n, p in enumerate(arrivals))]
    got = _drain(lambda loc, out, ck: bursts.device_application_bursts(spark, loc, out, ck, 1), few, tmp_path)
    first = {}
    for r in sorted((r for part in few for r in part.collect()), key=lambda r: r.ingested_at):
        first.setdefault(r.application_id, r)
    runs, late = {}, 0
    for r in sorted(first.values(), key=lambda r: (r.event_ts, r.application_id)):
        if r.device_id is None:
            continue
        if (r.ingested_at - r.event_ts).total_seconds() > 90 * 86400:
            late += 1
            continue
        of = runs.setdefault(r.device_id, [[]])
        if of[-1] and (r.event_ts - of[-1][-1].event_ts).total_seconds() > 1800:
            of.append([])
        of[-1].append(r)
    want = [(d, b[0].event_ts, b[-1].event_ts, len(b), len({r.customer_id for r in b})) for d, of in runs.items() for b in of if len(b) > 1]
    assert len(want) > 100 and late
    assert not same_rows([tuple(r) for r in got.collect()], want)
    assert bursts.watch_bursts(spark, str(tmp_path / "out")).too_late.read().count() == late


def test_findings_are_worked_out_once_per_batch(spark, sample_dir, tmp_path):
    """Each calculation would give other marks, so equal ones come from a single one."""
    def marked(uses):
        return uses.select("device_id").distinct().withColumn("mark", F.expr("uuid()"))

    schema = StructType().add("device_id", StringType()).add("mark", StringType())
    found = DeviceFindings(spark, str(tmp_path / "out"), schema, ["device_id"], marked)
    run_to_end(found.start(table_stream(spark, sample_dir, "applications"), str(tmp_path / "ck")))
    changes = spark.read.parquet(str(tmp_path / "out" / "changes")).select("device_id", "mark")
    assert changes.count() > 0
    assert not same_rows(changes.collect(), found.standing.read().collect())
