"""Risk, rules, proximity and exports against brute force."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexledger import jobs
from hexledger.operators import proximity, risk
from hexledger.plans import export
from hexledger.sources.tables import LendingBook


def test_risk_solves_its_equations(spark, sample_dir):
    apps = LendingBook(spark, sample_dir).applications.select("customer_id", "device_id", "is_fraud").collect()
    of, uses = defaultdict(list), Counter()
    for r in apps:
        of[r.customer_id].append(r.is_fraud)
        if r.device_id is not None:
            uses[r.customer_id, r.device_id] += 1
    people, things = sorted(of), sorted({d for _, d in uses})
    weight = np.zeros((len(people), len(things)))
    for (c, d), n in uses.items():
        weight[people.index(c), things.index(d)] = n
    own = np.array([np.mean(of[c]) for c in people])
    linked = weight.sum(1) > 0
    step = (weight / np.maximum(weight.sum(1, keepdims=True), 1)) @ (weight / weight.sum(0)).T
    right = np.linalg.solve(np.eye(len(people)) - 0.5 * step, np.where(linked, 0.5, 1) * own)
    want = dict(zip(people, right)) | dict(zip(things, (weight / weight.sum(0)).T @ right))
    found = jobs.fraud_risk_spread(spark, sample_dir).collect()
    assert len(found) == len(want) and sum(0 < r.risk < 1 for r in found) > 100
    assert all(r.risk == pytest.approx(want[r.node_id], rel=1e-3, abs=1e-12) for r in found)
    assert sum(r.fraud_applications for r in found if r.node_type == "customer") == sum(r.is_fraud for r in apps)


def test_rules_are_all_frequent_combinations(spark, sample_dir):
    signals = jobs.fraud_signals(spark, sample_dir).collect()
    names, held, fraud = [*risk.FLAGS, *risk.TRAITS], Counter(), Counter()
    for r in signals:
        items = [(n, r[n]) for n in names if r[n] not in (None, False)]
        for chosen in (c for size in range(1, len(items) + 1) for c in combinations(items, size)):
            held[chosen] += 1
            fraud[chosen] += r.is_fraud
    share = sum(r.is_fraud for r in signals) / len(signals)
    found = {tuple((n, r[n]) for n in names if r[n] is not None): r for r in jobs.fraud_signal_rules(spark, sample_dir).collect()}
    assert set(found) == {c for c, n in held.items() if 1000 * n >= len(signals)}
    for chosen, r in found.items():
        assert (r.applications, r.fraud_applications) == (held[chosen], fraud[chosen])
        assert r.lift == pytest.approx(fraud[chosen] / held[chosen] / share)


def test_neighbours_across_all_borders(spark):
    """Made-up points packed around box borders, the date line, the equator and a pole, some of them in the same spot."""
    rng = np.random.default_rng(3)
    rows = []
    for n, (lat, lon) in enumerate([(0, 180), (89.9995, 0), (-6.2, 106.8), (51.5, -0.0001)] * 60):
        wide = 0.003 / max(math.cos(math.radians(lat)), 1e-5)
        east = (lon + rng.normal(0, wide) + 180) % 360 - 180
        rows.append((f"A{n}", f"C{n % 50}", datetime(2025, 1, 1) + timedelta(hours=int(rng.integers(0, 60))),
                     min(lat + rng.normal(0, 0.001), 90.0), east, n % 3 == 0))
    rows += [(f"S{n}", f"S{n // 2}", datetime(2025, 1, 5), 1.0, 1.0, True) for n in range(40)] + [("N", "N", datetime(2025, 1, 5), None, 1.0, True)]

    def km(a, b):
        (la, lo), (lb, lp) = ((math.radians(r[3]), math.radians(r[4])) for r in (a, b))
        return 2 * 6371.0088 * math.asin(math.sqrt(min(1, math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2)))

    want = {}
    for a in rows[:-1]:
        near = [b for b in rows[:-1] if b[1] != a[1] and abs(b[2] - a[2]) <= timedelta(hours=24) and km(a, b) <= 0.2]
        if near:
            want[a[0]] = (len(near), len({b[1] for b in near}), sum(b[5] for b in near))
    apps = spark.createDataFrame(rows, "application_id string, customer_id string, event_ts timestamp_ntz, app_lat double, app_lon double, is_fraud boolean")
    found = {r.application_id: tuple(r[3:]) for r in proximity.co_located(apps).collect()}
    assert len(want) > 150 and found == want


def test_exports_replace_earlier_ones(spark, tmp_path):
    """Null, empty and multi-line text come back as they were, and so do the columns of an empty report."""
    rows = spark.createDataFrame([("", 1.5), (None, None), ('a,"b"\n\\N', -0.0)], "name string, value double")
    for made in (rows, rows.limit(0)):
        found = export.export_reports({"ls_some": made, "ls_all": rows.withColumn("day", F.lit("2025-01-01").cast("date"))}, str(tmp_path)).collect()
        assert [tuple(r) for r in found] == [("ls_some", "name,value", made.count(), True), ("ls_all", "name,value,day", 3, True)]
    assert spark.read.parquet(str(tmp_path / "ls_some")).count() == 0
