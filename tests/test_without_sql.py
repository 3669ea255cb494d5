"""Jobs without expected-result SQL, checked against exact or brute-force answers."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexledger import jobs
from hexledger.sources.tables import LendingBook
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid_dir():
    return str(data_root() / "sf0.01")


def test_approx_distinct_per_cell(spark, mid_dir):
    got = {r.h3_res7: r for r in jobs.approx_distinct_per_cell(spark, mid_dir).collect()}
    apps = jobs.hex_index(spark, mid_dir).join(
        LendingBook(spark, mid_dir).applications.select("application_id", "device_id", "customer_id"),
        "application_id")
    exact = {r.h3_res7: r for r in apps.where("h3_res7 IS NOT NULL").groupBy("h3_res7").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("device_id").alias("d"),
        F.count_distinct("customer_id").alias("c")).collect()}
    assert set(got) == set(exact)
    close = 0
    for cell, e in exact.items():
        g = got[cell]
        assert g.applications == e.n and g.approx_devices <= e.n and g.approx_customers <= e.n
        assert g.approx_customers >= 1 and (g.approx_devices >= 1 or e.d == 0)
        close += abs(g.approx_devices - e.d) <= 0.05 * e.d and abs(g.approx_customers - e.c) <= 0.05 * e.c
    assert close >= 0.95 * len(exact)


def test_approx_distance_quantiles(spark, sample_dir):
    got = {r.app_province: r for r in jobs.approx_distance_quantiles(spark, sample_dir).collect()}
    sig = jobs.fraud_signals(spark, sample_dir).where("home_distance_km IS NOT NULL AND app_province IS NOT NULL")
    by = defaultdict(list)
    for r in sig.select("app_province", "home_distance_km").collect():
        by[r.app_province].append(r.home_distance_km)
    assert set(got) == set(by)
    for prov, vals in by.items():
        v = np.sort(vals)
        n = len(v)
        for q, est in ((0.5, got[prov].p50_km), (0.95, got[prov].p95_km)):
            lo = v[max(0, int(np.floor((q - 0.01) * n)) - 1)]
            hi = v[min(n - 1, int(np.ceil((q + 0.01) * n)))]
            assert lo <= est <= hi


def test_approx_top_devices(spark, mid_dir):
    got = jobs.approx_top_devices(spark, mid_dir).collect()
    exact = {r.device_id: r.c for r in LendingBook(spark, mid_dir).applications
             .where("device_id IS NOT NULL").groupBy("device_id")
             .agg(F.count_distinct("customer_id").alias("c")).collect()}
    assert [r.rank for r in got] == list(range(1, 21))
    twentieth = sorted(exact.values(), reverse=True)[19]
    shown = {r.device_id for r in got}
    assert all(d in shown for d, c in exact.items() if c >= 1.1 * twentieth)
    assert all(abs(r.approx_customers - exact[r.device_id]) <= 0.05 * exact[r.device_id] for r in got)


def test_components_match_union_find(spark, sample_dir):
    got = {r.customer_id: tuple(r)[1:] for r in jobs.device_customer_components(spark, sample_dir).collect()}
    rows = LendingBook(spark, sample_dir).applications.where("device_id IS NOT NULL") \
        .select("customer_id", "device_id", "is_fraud").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        a, b = find("c" + r.customer_id), find("d" + r.device_id)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = defaultdict(lambda: [set(), set(), 0])
    for r in rows:
        c = comp[find("c" + r.customer_id)]
        c[0].add(r.customer_id)
        c[1].add(r.device_id)
        c[2] += bool(r.is_fraud)
    want = {cust: (min(c[0]), len(c[0]), len(c[1]), c[2]) for c in comp.values() for cust in c[0]}
    assert got == want


def _auc(scores, labels):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels.sum()
    return (ranks[labels].sum() - pos * (pos + 1) / 2) / (pos * (len(labels) - pos))


def test_fraud_model_quality(spark, mid_dir):
    scored = jobs.fraud_score_model(spark, mid_dir)
    labels = jobs.fraud_signals(spark, mid_dir).select("application_id", "is_fraud")
    rows = scored.join(labels, "application_id").collect()
    assert len(rows) == labels.count()
    test = [r for r in rows if r.in_test]
    assert 0.15 < len(test) / len(rows) < 0.25
    s = np.array([r.fraud_score for r in test])
    assert ((s >= 0) & (s <= 1)).all()
    assert _auc(s, np.array([r.is_fraud for r in test])) >= 0.80
    again = {r.application_id: r.in_test for r in jobs.fraud_score_model(spark, mid_dir).collect()}
    assert all(again[r.application_id] == r.in_test for r in rows)


def test_reconciliation_matches_brute_force(spark, sample_dir):
    got = {(r.loan_id, r.due_date, r.issue): (r.expected_amount, r.recorded_amount)
           for r in jobs.schedule_reconciliation(spark, sample_dir).collect()}
    exp = {(r.loan_id, r.due_date): r.installment_amount for r in jobs.installment_schedule(spark, sample_dir).collect()}
    rec = defaultdict(list)
    for r in LendingBook(spark, sample_dir).repayments.collect():
        rec[(r.loan_id, r.due_date)].append(r)
    want = {}
    for key in set(exp) | set(rec):
        e, rs = exp.get(key), rec.get(key, [])
        if e is not None and not rs:
            want[key + ("missing",)] = (e, None)
        if e is None and rs:
            want[key + ("unexpected",)] = (None, max(r.installment_amount for r in rs))
        if e is not None and len(rs) > 1:
            want[key + ("repeated",)] = (e, max(r.installment_amount for r in rs))
        if e is not None and any(r.installment_amount != e for r in rs):
            want[key + ("amount_mismatch",)] = None
        short = [r for r in rs if r.status in ("on_time", "late") and r.amount_paid < r.installment_amount]
        if short:
            want[key + ("short_paid",)] = (e, max(r.installment_amount for r in short))
    assert set(got) == set(want)
    assert all(got[k] == v for k, v in want.items() if v is not None)


def test_cell_fraud_trend_matches_brute_force(spark, mid_dir):
    got = {(r.h3_res7, r.application_month): (r.applications, r.fraud_applications)
           for r in jobs.cell_fraud_trend(spark, mid_dir).collect()}
    cells = jobs.hex_index(spark, mid_dir).join(
        LendingBook(spark, mid_dir).applications.select("application_id", "application_date", "is_fraud"),
        "application_id").where("h3_res7 IS NOT NULL").collect()
    per_cell = defaultdict(int)
    per_month = defaultdict(lambda: [0, 0])
    for r in cells:
        per_cell[r.h3_res7] += 1
        m = per_month[(r.h3_res7, r.application_date.replace(day=1))]
        m[0] += 1
        m[1] += bool(r.is_fraud)
    want = {k: tuple(v) for k, v in per_month.items() if per_cell[k[0]] >= 10}
    assert got == want and len(got) > 0


def test_signal_threshold_curve_matches_recounting(spark, sample_dir):
    rows = jobs.fraud_signals(spark, sample_dir).collect()
    names = {"home_distance": "home_distance_km", "travel_speed": "implied_speed_kmh",
             "device_customers": "device_customer_count"}
    frauds = sum(r.is_fraud for r in rows)
    want = set()
    for signal, column in names.items():
        known = [(r[column], r.is_fraud) for r in rows if r[column] is not None]
        for threshold in {int(v // 1) for v, _ in known}:
            caught = [fraud for v, fraud in known if v >= threshold]
            want.add((signal, threshold, len(caught), sum(caught), sum(caught) / len(caught), sum(caught) / frauds))
    assert {tuple(r) for r in jobs.signal_threshold_curve(spark, sample_dir).collect()} == want


def test_devices_of_one_customer_stay_out_of_the_rounds(spark, monkeypatch):
    """Customers, devices and labels are made up for the test."""
    from hexledger.operators import graph
    linked = []
    whole = graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda s, edges: linked.extend(edges.collect()) or whole(s, edges))
    apps = spark.createDataFrame([("a", "d1", True), ("b", "d1", False), ("b", "d2", True), ("c", "d3", True), ("c", "d4", False)],
                                 "customer_id string, device_id string, is_fraud boolean")
    rings = {tuple(r) for r in graph.device_customer_components(spark, apps).collect()}
    assert rings == {("a", "a", 2, 2, 2), ("b", "a", 2, 2, 2), ("c", "c", 1, 2, 1)}
    assert {(e.u, e.v) for e in linked} == {("c:a", "d:d1"), ("c:b", "d:d1")}
