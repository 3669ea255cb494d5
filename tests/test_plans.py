"""Physical plans keep the shapes that make the jobs scale."""

from hexledger import jobs
from hexledger.operators import hotspots, metrics, model, risk, signals, spatial
from hexledger.sources.tables import LendingBook
from hexledger.storage import stored


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_versions_trim_before_the_shuffle(spark, sample_dir):
    plan = _plan(LendingBook(spark, sample_dir).applications)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_grid_cells_add_no_shuffle(spark, sample_dir):
    raw = LendingBook(spark, sample_dir).raw("applications")
    plan = _plan(spatial.hex_index(raw))
    assert "Exchange" not in plan and "ArrowEvalPython" in plan


def test_nearest_province_is_a_projection(spark, sample_dir):
    b = LendingBook(spark, sample_dir)
    plan = _plan(spatial.nearest_province(b.raw("applications"), b.provinces))
    assert "Join" not in plan and "Exchange" not in plan


def test_device_counts_combine_before_shuffle_by_device(spark, sample_dir):
    plan = _plan(signals.device_ring_flag(LendingBook(spark, sample_dir).raw("applications")))
    assert "partial_count(distinct" in plan or "partial_count" in plan
    assert "hashpartitioning(device_id" in plan


def test_legs_never_shuffle_fact_rows_by_customer_alone(spark, sample_dir):
    raw = LendingBook(spark, sample_dir).raw("applications")
    plan = _plan(signals.travel_legs(raw))
    for line in plan.splitlines():
        if "Exchange hashpartitioning(customer_id" in line and "_day" not in line:
            # Only the per-customer daily summary (after aggregation) may do this.
            assert "Aggregate" in plan[plan.index(line):]


def test_kring_has_no_join(spark, sample_dir):
    apps = spatial.hex_index(LendingBook(spark, sample_dir).applications, resolutions=(7,))
    assert "Join" not in _plan(hotspots.kring_hotspots(apps))


def test_fraud_signals_spread_busy_customers(spark, sample_dir):
    """Without broadcasts, the previous application of a day is looked up per customer and day."""
    b = LendingBook(spark, sample_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(signals.fraud_signals(b.applications, b.borrowers, b.provinces)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lag = next(i for i, line in enumerate(lines) if "Window [lag(" in line and "_day_last" not in line)
    dealt = next(line for line in lines[lag:] if "Exchange hashpartitioning(" in line)
    assert "customer_id" in dealt and "_day" in dealt


def test_sketches_of_many_devices_do_not_fill_memory(spark, sample_dir):
    """Sketches that grow with what they hold are merged in sorted order once there are many."""
    assert "ObjectHashAggregate" in _plan(hotspots.approx_top_devices(LendingBook(spark, sample_dir).applications))


def test_metric_base_moves_applications_by_id_once(spark, sample_dir):
    b = LendingBook(spark, sample_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(metrics.metric_base(b.applications, b.borrowers, b.provinces, b.products, b.loans, b.repayments))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(application_id") == 2  # applications and loans


def test_fraud_signals_move_applications_by_customer_once(spark, sample_dir):
    """Borrowers are joined where the previous application was looked up."""
    b = LendingBook(spark, sample_dir).settled()
    counts = signals.device_ring_flag(b.applications)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(signals.fraud_signals(b.applications, b.borrowers, b.provinces, device_counts=counts)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lag = max(i for i, line in enumerate(lines) if "Window [lag(" in line)
    join = max(i for i, line in enumerate(lines[:lag]) if "SortMergeJoin [customer_id" in line)
    assert not any("Exchange" in line for line in lines[join:lag])


def test_many_training_rows_are_spread(spark):
    rows = spark.range(1000, numPartitions=1).withColumnRenamed("id", "application_id")
    assert "Exchange hashpartitioning(application_id" in _plan(model.spread(rows, at_once=100))
    assert "Exchange" not in _plan(model.spread(rows))


def test_rounds_of_risk_send_no_table_through_the_driver(spark, sample_dir, monkeypatch):
    plans = []
    keep = risk.stored
    monkeypatch.setattr(risk, "stored", lambda df, name: plans.append(_plan(df)) or keep(df, name) if name == "risk" else keep(df, name))
    risk.fraud_risk_spread(LendingBook(spark, sample_dir).applications)
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_fraud_signals_leave_rows_beside_their_customer(spark, sample_dir):
    """Only applications of busy customers are moved to meet the counts of their device."""
    b = LendingBook(spark, sample_dir).settled()
    counts = stored(signals.counted_devices(b.applications), "device-counts")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(signals.fraud_signals(b.applications, b.borrowers, b.provinces, device_counts=counts)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not any("SortMergeJoin [device_id" in line and "Inner" in line for line in lines)
    own = next(i for i, line in enumerate(lines) if "Window [count(" in line)
    lag = next(i for i, line in enumerate(lines) if i > own and "Window [lag(" in line)
    between = lines[own:next(i for i, line in enumerate(lines) if i > own and "SortMergeJoin [customer_id" in line)]
    assert lag and not any("Exchange" in line for line in between)


def test_audit_places_applications_once(spark, sample_dir, monkeypatch):
    """Signals and metric base take cells and provinces from the stored applications."""
    plans = []
    keep = jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda df, name: plans.append(_plan(df)) or keep(df, name))
    jobs.row_count_audit(spark, sample_dir)
    assert len(plans) == 2 and not any("ArrowEvalPython" in plan for plan in plans)


def test_metric_base_finds_borrowers_beside_the_signals(spark, sample_dir, monkeypatch):
    """Without broadcasts, reports move applications to their customers once, for the signals."""
    plans = {}
    keep = jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda df, name: plans.update({name: _plan(df)}) or keep(df, name))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.row_count_audit(spark, sample_dir)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(customer_id" in plans["audited-fraud_signals"]
    assert "hashpartitioning(customer_id" not in plans["audited-metric_base"]
