"""Spatial aggregates: hotspot cells, neighbourhood rings, distance bands, device clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexledger.functions import hexgrid
from hexledger.functions.geo import haversine_km, ratio
from hexledger.operators.spatial import hex_centers, map_fields


def fraud_hotspots(signals: DataFrame) -> DataFrame:
    """Per resolution-7 cell with any labelled fraud: province, centre, counts and rate.

    ``province`` is the alphabetically greatest origin province among the
    cell's rows. Centres are computed after aggregation, once per cell.
    """
    cells = (signals.where(F.col("h3_res7").isNotNull()).groupBy("h3_res7")
             .agg(F.max("app_province").alias("province"),
                  F.count(F.lit(1)).alias("num_applications"),
                  F.count_if("is_fraud").alias("num_fraud"))
             .where(F.col("num_fraud") > 0)
             .withColumn("fraud_rate", ratio("num_fraud", "num_applications", 4)))
    return (hex_centers(cells)
            .select("h3_res7", "province", "cell_lat", "cell_lon", "num_applications",
                    "num_fraud", "fraud_rate")
            .orderBy(F.col("num_fraud").desc(), F.col("h3_res7")))


def kring_hotspots(apps: DataFrame, cell: str = "h3_res7") -> DataFrame:
    """Per occupied cell whose ring (itself and immediate neighbours) holds any fraud.

    Counts are aggregated per cell first; each occupied cell then sends its
    counts to the 7 cells of its ring, and one aggregation by receiving cell
    gives the ring totals. The neighbour relation is symmetric, so this equals
    summing each centre's occupied neighbours, without a self-join.
    """
    counts = (apps.where(F.col(cell).isNotNull()).groupBy(cell)
              .agg(F.count(F.lit(1)).alias("_apps"), F.count_if("is_fraud").alias("_fraud")))
    sent = counts.select(
        cell, "_apps", "_fraud",
        F.explode(hexgrid.grid_disk(hexgrid.text_to_cell(cell))).alias("_to"))
    sent = sent.withColumn("_self", hexgrid.text_to_cell(cell) == F.col("_to"))
    ring = (sent.groupBy("_to")
            .agg(F.max("_self").alias("_occupied"),
                 F.sum(F.when(F.col("_self"), F.col("_apps"))).alias("cell_applications"),
                 F.sum(F.when(F.col("_self"), F.col("_fraud"))).alias("cell_fraud"),
                 F.count(F.lit(1)).alias("active_neighbor_cells"),
                 F.sum("_apps").alias("kring_applications"),
                 F.sum("_fraud").alias("kring_fraud"))
            .where(F.col("_occupied") & (F.col("kring_fraud") > 0))
            .withColumn("h3_cell", hexgrid.cell_to_text("_to"))
            .withColumn("kring_fraud_rate", ratio("kring_fraud", "kring_applications", 4)))
    ring = map_fields(hex_centers(ring, "h3_cell", "_lat", "_lon"), "_lat", "_lon")
    return (ring.select("h3_cell", "latitude", "longitude", "latlong", "cell_applications",
                        "cell_fraud", "active_neighbor_cells", "kring_applications",
                        "kring_fraud", "kring_fraud_rate")
            .orderBy(F.col("kring_fraud").desc(), F.col("h3_cell")))


DEFAULT_EDGES = (10, 50, 150, 500)


def _band_labels(edges):
    labels = []
    lo = 0
    for e in edges:
        labels.append(f"{lo}-{e} km")
        lo = e
    labels.append(f"{lo}+ km")
    return labels


def distance_bands(signals: DataFrame, edges=DEFAULT_EDGES) -> DataFrame:
    """Applications and fraud by rounded home distance in bands, upper edge excluded.

    NULL distances form the NULL band. Averages are taken on exact decimals of
    the rounded distances, so rounding half up happens once.
    """
    d = F.col("home_distance_km")
    order = F.when(d.isNull(), F.lit(None))
    for n, e in enumerate(edges, start=1):
        order = order.when(d < e, F.lit(n))
    order = order.otherwise(F.lit(len(edges) + 1)).cast("int")
    label = F.lit(None).cast("string")
    for n, text in enumerate(_band_labels(edges), start=1):
        label = F.when(order == n, F.lit(text)).otherwise(label)
    return (signals.withColumn("band_order", order).withColumn("distance_band", label)
            .groupBy("band_order", "distance_band")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if("is_fraud").alias("fraud_applications"),
                 F.avg(d.cast("decimal(20,2)")).alias("_avg"),
                 F.max(d).alias("_max"))
            .withColumn("fraud_rate", ratio("fraud_applications", "applications", 4))
            .withColumn("avg_distance_km", F.round("_avg", 2).cast("double"))
            .withColumn("max_distance_km", F.round("_max", 2))
            .select("band_order", "distance_band", "applications", "fraud_applications",
                    "fraud_rate", "avg_distance_km", "max_distance_km")
            .orderBy(F.col("band_order").asc_nulls_last()))


def device_ring_clusters(signals: DataFrame, min_customers: int = 5) -> DataFrame:
    """Per device with ``min_customers`` or more customers (all-time): size, fraud and spread.

    Filtering to ring devices first keeps the two distinct counts small.
    ``bbox_span_km`` is the diagonal of the bounding box, not the widest pair.
    """
    rings = signals.where(F.col("device_customer_count") >= min_customers)
    agg = (rings.groupBy("device_id")
           .agg(F.count(F.lit(1)).alias("num_applications"),
                F.count_distinct("customer_id").alias("num_customers"),
                F.count_if("is_fraud").alias("fraud_applications"),
                F.count_distinct("app_province").alias("provinces_touched"),
                F.avg("app_lat").alias("_lat"), F.avg("app_lon").alias("_lon"),
                F.min("app_lat").alias("_min_lat"), F.max("app_lat").alias("_max_lat"),
                F.min("app_lon").alias("_min_lon"), F.max("app_lon").alias("_max_lon"),
                F.sum("requested_amount").alias("total_requested_idr"))
           .withColumn("fraud_rate", ratio("fraud_applications", "num_applications", 4))
           .withColumn("bbox_span_km", F.round(haversine_km("_min_lat", "_min_lon",
                                                            "_max_lat", "_max_lon"), 2))
           .withColumn("_lat", F.round("_lat", 6)).withColumn("_lon", F.round("_lon", 6)))
    return (map_fields(agg, "_lat", "_lon")
            .select("device_id", "num_applications", "num_customers", "fraud_applications",
                    "fraud_rate", "provinces_touched", "latitude", "longitude", "latlong",
                    "bbox_span_km", "total_requested_idr")
            .orderBy(F.col("num_customers").desc(), F.col("bbox_span_km").desc_nulls_last(),
                     F.col("device_id")))


def cell_density(apps: DataFrame, cell: str = "h3_res7") -> DataFrame:
    """Every occupied cell with its WKT outline, mean point and fraud counts."""
    agg = (apps.where(F.col(cell).isNotNull() & F.col("app_lat").isNotNull()
                      & F.col("app_lon").isNotNull())
           .groupBy(cell)
           .agg(F.avg("app_lat").alias("_lat"), F.avg("app_lon").alias("_lon"),
                F.count(F.lit(1)).alias("app_count"), F.count_if("is_fraud").alias("fraud_count"))
           .withColumn("fraud_rate", ratio("fraud_count", "app_count", 4)))
    return (agg.select(F.col(cell).alias("h3_res7"),
                       hexgrid.cell_boundary_wkt(hexgrid.text_to_cell(cell)).alias("cell_polygon"),
                       F.round("_lat", 6).alias("centroid_lat"), F.round("_lon", 6).alias("centroid_lon"),
                       "app_count", "fraud_count", "fraud_rate")
            .orderBy(F.col("fraud_rate").desc(), F.col("h3_res7")))


def distance_bands_coarse(known: DataFrame) -> DataFrame:
    """Three bands on unrounded home distance, upper edge included: <=10, 10-50, >50 km."""
    d = F.col("_home_km")
    band = F.when(d <= 10, "<=10km").when(d <= 50, "10-50km").otherwise(">50km")
    return (known.where(F.col("app_lat").isNotNull() & F.col("app_lon").isNotNull()
                        & F.col("home_lat").isNotNull() & F.col("home_lon").isNotNull())
            .groupBy(band.alias("distance_band"))
            .agg(F.count(F.lit(1)).alias("total_apps"), F.count_if("is_fraud").alias("fraud_count"))
            .withColumn("fraud_rate", ratio("fraud_count", "total_apps", 4)))


def hex_grid_rollup(apps: DataFrame) -> DataFrame:
    """Direct resolution-7 counts beside counts rolled up from resolution-9 parents.

    Both sides are tagged and unioned, so one aggregation (with map-side
    combine) replaces a full outer join.
    """
    pts = apps.where(F.col("app_lat").isNotNull() & F.col("app_lon").isNotNull())
    fraud = F.col("is_fraud").cast("long")
    direct = pts.select(hexgrid.text_to_cell("h3_res7").alias("_cell"), F.lit(1).alias("_da"),
                        fraud.alias("_df"), F.lit(0).alias("_ra"), F.lit(0).cast("long").alias("_rf"))
    rolled = pts.select(hexgrid.cell_to_parent(hexgrid.text_to_cell("h3_res9"), 7).alias("_cell"),
                        F.lit(0).alias("_da"), F.lit(0).cast("long").alias("_df"),
                        F.lit(1).alias("_ra"), fraud.alias("_rf"))
    return (direct.unionByName(rolled).groupBy("_cell")
            .agg(F.sum("_da").cast("long").alias("direct_applications"),
                 F.sum("_ra").cast("long").alias("rollup_applications"),
                 F.sum("_df").cast("long").alias("direct_fraud"),
                 F.sum("_rf").cast("long").alias("rollup_fraud"))
            .select(hexgrid.cell_to_text("_cell").alias("h3_res7"), "direct_applications",
                    "rollup_applications", "direct_fraud", "rollup_fraud"))


def approx_distinct_per_cell(apps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact applications and HyperLogLog++ distinct devices and customers per occupied cell.

    Sketches merge map-side, so a crowded cell costs no more shuffle than a
    quiet one. Estimates are kept within [1, applications] when the exact
    count is positive.
    """
    agg = (apps.where(F.col("h3_res7").isNotNull()).groupBy("h3_res7")
           .agg(F.count(F.lit(1)).alias("applications"),
                F.approx_count_distinct("device_id", rsd).alias("_dev"),
                F.max(F.col("device_id").isNotNull()).alias("_any_dev"),
                F.approx_count_distinct("customer_id", rsd).alias("_cust")))

    def clamp(est, any_):
        low = F.when(any_, F.lit(1)).otherwise(F.lit(0))
        return F.least(F.greatest(est, low), F.col("applications")).cast("long")

    return agg.select("h3_res7", "applications",
                      clamp(F.col("_dev"), F.col("_any_dev")).alias("approx_devices"),
                      clamp(F.col("_cust"), F.lit(True)).alias("approx_customers"))


def approx_distance_quantiles(signals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of home distance per origin province.

    ``percentile_approx`` keeps a mergeable summary per group, with rank
    error about 1 / ``accuracy``.
    """
    q = F.percentile_approx("home_distance_km", [0.5, 0.95], accuracy)
    return (signals.where(F.col("home_distance_km").isNotNull() & F.col("app_province").isNotNull())
            .groupBy("app_province")
            .agg(F.count(F.lit(1)).alias("applications"), q.alias("_q"))
            .select("app_province", "applications", F.col("_q")[0].alias("p50_km"),
                    F.col("_q")[1].alias("p95_km")))


def approx_top_devices(apps: DataFrame, k: int = 20, precision: int = 14) -> DataFrame:
    """The ``k`` devices with the most distinct customers, by HyperLogLog estimate.

    A top-k report: partial sketches merge per device, then Spark keeps the
    top ``k`` per partition before the final merge. A sketch grows with the
    customers it has seen, up to 2 to the power of ``precision`` registers, so
    the many devices with one customer take a few bytes each. The error is
    about 1%.
    """
    est = (apps.where(F.col("device_id").isNotNull()).groupBy("device_id")
           .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)), F.lit(0)).alias("approx_customers")))
    top = est.orderBy(F.col("approx_customers").desc(), F.col("device_id")).limit(k)
    w = Window.orderBy(F.col("approx_customers").desc(), F.col("device_id"))
    return top.select(F.row_number().over(w).alias("rank"), "device_id", "approx_customers")


def cell_fraud_trend(apps: DataFrame, min_applications: int = 10) -> DataFrame:
    """Monthly applications and fraud per resolution-7 cell, for cells with sustained volume.

    Cells with at least ``min_applications`` current applications overall are
    kept, so a map of emerging hotspots is not dominated by one-off cells.
    The per-cell total is a window over the already aggregated cell-months.
    """
    monthly = (apps.where(F.col("h3_res7").isNotNull())
               .groupBy("h3_res7", F.trunc("application_date", "month").alias("application_month"))
               .agg(F.count(F.lit(1)).alias("applications"),
                    F.count_if("is_fraud").alias("fraud_applications")))
    total = F.sum("applications").over(Window.partitionBy("h3_res7"))
    return (monthly.withColumn("_total", total).where(F.col("_total") >= min_applications)
            .select("h3_res7", "application_month", "applications", "fraud_applications",
                    ratio("fraud_applications", "applications", 4).alias("fraud_rate"))
            .orderBy("h3_res7", "application_month"))
