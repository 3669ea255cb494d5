"""Reports per grid cell against counts made row by row."""

from collections import defaultdict

import pytest

from hexledger import jobs
from hexledger.operators import spatial
from hexledger.sources.tables import LendingBook


@pytest.fixture(scope="module")
def cells(spark, odd_dir):
    """Current applications with a point, by resolution-7 cell."""
    found = defaultdict(list)
    for r in spatial.hex_index(LendingBook(spark, odd_dir).applications).collect():
        if r.h3_res7:
            found[r.h3_res7].append(r)
    return found


def _share(part, whole):
    return pytest.approx(part / whole, abs=5.1e-5)


def test_fraud_hotspots(spark, odd_dir):
    rows = defaultdict(list)
    for r in jobs.fraud_signals(spark, odd_dir).select("h3_res7", "app_province", "is_fraud").collect():
        rows[r.h3_res7].append(r)
    want = {c: (max(r.app_province for r in of), len(of), sum(r.is_fraud for r in of)) for c, of in rows.items() if c}
    found = jobs.fraud_hotspots(spark, odd_dir).collect()
    assert {r.h3_res7: (r.province, r.num_applications, r.num_fraud) for r in found} == {c: w for c, w in want.items() if w[2]}
    assert all(r.fraud_rate == _share(r.num_fraud, r.num_applications) for r in found)
    assert [(-r.num_fraud, r.h3_res7) for r in found] == sorted((-r.num_fraud, r.h3_res7) for r in found)
    bi = jobs.ls_fraud_hotspots(spark, odd_dir).collect()
    assert [(r.h3_cell, r.applications, r.fraud_applications) for r in bi] == [(r.h3_res7, r.num_applications, r.num_fraud) for r in found]


def test_neighbourhood_hotspots(spark, odd_dir, cells):
    ring = defaultdict(set)
    for r in spatial.hex_neighbors(spark.createDataFrame([(c,) for c in cells], "h3_res7 string")).collect():
        ring[r.center_cell].add(r.neighbor_cell)
    want = {}
    for c in cells:
        near = [r for n in ring[c] for r in cells.get(n, [])]
        if fraud := sum(r.is_fraud for r in near):
            want[c] = (len(cells[c]), len(near), fraud)
    found = jobs.ls_hotspots_kring(spark, odd_dir).collect()
    assert {r.h3_cell: (r.applications, r.kring_applications, r.fraud_applications) for r in found} == want
    assert all(r.fraud_rate == _share(r.fraud_applications, r.kring_applications) for r in found)


def test_cell_density_and_rollup(spark, odd_dir, cells):
    found = {r.h3_res7: r for r in jobs.cell_density(spark, odd_dir).collect()}
    assert set(found) == set(cells)
    for c, of in cells.items():
        r = found[c]
        assert (r.app_count, r.fraud_count) == (len(of), sum(a.is_fraud for a in of))
        assert r.centroid_lat == pytest.approx(sum(a.app_lat for a in of) / len(of), abs=1e-6)
        assert r.cell_polygon.startswith("POLYGON ((")
    rolled = jobs.hex_grid_rollup(spark, odd_dir).collect()
    direct = {r.h3_res7: (r.direct_applications, r.direct_fraud) for r in rolled if r.direct_applications}
    assert direct == {c: (len(of), sum(a.is_fraud for a in of)) for c, of in cells.items()}
    assert sum(r.rollup_applications for r in rolled) == sum(map(len, cells.values()))


def test_lending_metrics_by_cell(spark, odd_dir):
    rows = defaultdict(list)
    for r in jobs.metric_base(spark, odd_dir).collect():
        rows[r.h3_res7].append(r)
    found = {r.h3_res7: r for r in jobs.lending_metrics_by_cell(spark, odd_dir).collect()}
    assert set(found) == set(rows)
    for c, of in rows.items():
        funded = [r for r in of if r.loan_id is not None]
        assert found[c].num_loans_funded == len(funded)
        assert found[c].total_disbursed == (sum(r.principal_amount for r in funded) if funded else None)
        assert found[c].fraud_amount == sum(r.requested_amount for r in of if r.is_fraud)
        assert found[c].approval_rate == pytest.approx(sum(r.decision == "approved" for r in of) / len(of))
