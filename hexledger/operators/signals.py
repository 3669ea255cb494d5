"""Fraud signals per application: travel legs, location mismatch, foreign IP, shared devices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexledger.functions.geo import haversine_km
from hexledger.functions.hexgrid import cell_to_text, text_to_cell
from hexledger.operators.busy import BUSY, busy_days
from hexledger.operators.spatial import HOME_COLUMNS, hex_index, home_distance, nearest_province
from hexledger.storage import stored

# Struct fields of a leg end; max() over it picks the latest by (event_ts, application_id).
LEG_FIELDS = ("event_ts", "application_id", "app_lat", "app_lon")


#: Shared devices whose counts every task can well hold.
FEW_DEVICES = 500_000


def travel_legs(apps: DataFrame, customer: str = "customer_id", busy: int = BUSY, borrowers: DataFrame | None = None,
                devices: DataFrame | None = None, home: Sequence[str] = HOME_COLUMNS) -> DataFrame:
    """Add the leg from each customer's previous application, by (event_ts, application_id).

    Adds ``prev_application_id``, ``prev_event_ts``, ``travel_km_from_prev``,
    ``hours_from_prev`` and ``implied_speed_kmh`` (all r2; speed only for a
    positive gap), plus unrounded ``_leg_km``, ``_gap_s`` and ``_speed``.

    A heavy customer must not land in one task, so the lag of customers with
    over ``busy`` applications runs per day; a day's first application takes
    the previous active day's last one from a daily summary of these
    customers, which holds at most one row per calendar day.

    ``borrowers`` adds its columns ``home`` and the distance from home as
    ``home_distance`` does, and ``devices`` (from ``counted_devices``) the counts
    of the device, while the rows of all other customers still lie together.
    """
    df = busy_days(apps, [customer], "event_ts", busy)
    last = F.struct(*[F.col(c) for c in LEG_FIELDS])
    daily = (df.where("_busy").groupBy(customer, "_day").agg(F.max(last).alias("_day_last"))
             .withColumn("_prev_day_last",
                         F.lag("_day_last").over(Window.partitionBy(customer).orderBy("_day")))
             .select(customer, "_day", "_prev_day_last"))
    order = ("event_ts", "application_id")
    in_day = F.lag(last).over(Window.partitionBy(customer, "_day").orderBy(*order))
    by_day = (df.where("_busy").withColumn("_prev_in_day", in_day).join(daily, [customer, "_day"], "left")
              .withColumn("_prev", F.coalesce("_prev_in_day", "_prev_day_last")).drop("_prev_in_day", "_prev_day_last"))
    at_once = df.where(F.col("_busy").isNull()).withColumn("_prev", F.lag(last).over(Window.partitionBy(customer).orderBy(*order)))
    parts = [part.drop("_busy", "_day") for part in (by_day, at_once)]
    if borrowers is not None:
        parts = [home_distance(part, borrowers, home) for part in parts]
    if devices is not None:
        counts = devices.drop("lone")
        parts = [parts[0].join(counts, "device_id", "left"), _with_device_counts(parts[1], devices, customer)]
    df = parts[0].unionByName(parts[1]).where(F.col("event_ts").isNotNull())
    gap = F.timestamp_diff("SECOND", F.col("_prev.event_ts"), F.col("event_ts"))
    km = haversine_km(F.col("_prev.app_lat"), F.col("_prev.app_lon"), F.col("app_lat"), F.col("app_lon"))
    df = df.withColumns({"_gap_s": gap, "_leg_km": km})
    speed = F.when(F.col("_gap_s") > 0, F.col("_leg_km") / (F.col("_gap_s") / F.lit(3600.0)))
    return (df.withColumn("_speed", speed)
            .withColumns({
                "prev_application_id": F.col("_prev.application_id"),
                "prev_event_ts": F.col("_prev.event_ts"),
                "travel_km_from_prev": F.round("_leg_km", 2),
                "hours_from_prev": F.round(F.col("_gap_s") / F.lit(3600.0), 2),
                "implied_speed_kmh": F.round("_speed", 2),
            }).drop("_prev"))


def _with_device_counts(rows: DataFrame, devices: DataFrame, customer: str) -> DataFrame:
    """Add the counts of each row's device to rows that lie together by customer.

    A device with one customer is counted there. Only the counts of the few
    shared ones are sent to the rows, which needn't be moved by device.
    """
    own = F.count("*").over(Window.partitionBy(customer, "device_id"))
    shared = F.broadcast(devices.where(~F.col("lone")).drop("lone"))
    flag = F.when(F.col("device_id").isNotNull(), False)
    alone = {"device_app_count": F.col("_own"), "device_customer_count": F.lit(1), "device_ring_flag": flag}
    return (rows.withColumn("_own", own).join(shared, "device_id", "left")
            .withColumns({c: F.coalesce(c, value) for c, value in alone.items()}).drop("_own"))


def impossible_travel_flag(legs: DataFrame, kmh: float = 400.0, min_km: float = 100.0,
                           out: str = "impossible_travel_flag") -> DataFrame:
    """True when the gap is positive, the speed exceeds ``kmh`` and the leg exceeds ``min_km``.

    Uses unrounded values; never NULL. A zero-second gap is never flagged.
    """
    cond = (F.col("_gap_s") > 0) & (F.col("_speed") > kmh) & (F.col("_leg_km") > min_km)
    return legs.withColumn(out, F.coalesce(cond, F.lit(False)))


def location_mismatch_flag(df: DataFrame, km: float = 150.0,
                           out: str = "location_mismatch_flag") -> DataFrame:
    """True when the unrounded home distance exceeds ``km``; false when unknown."""
    return df.withColumn(out, F.coalesce(F.col("_home_km") > km, F.lit(False)))


def foreign_ip_flag(df: DataFrame, home: str = "ID", out: str = "foreign_ip_flag") -> DataFrame:
    """True when ``ip_country`` is known and differs from ``home`` exactly."""
    return df.withColumn(out, F.coalesce(F.col("ip_country") != F.lit(home), F.lit(False)))


def device_ring_flag(apps: DataFrame, min_customers: int = 5, **more: Column) -> DataFrame:
    """Per non-NULL device: all-time application count, distinct customers and the ring flag.

    The distinct count is planned as a partial aggregate on (device, customer)
    before the shuffle by device, so a device shared by millions of rows is
    combined map-side rather than in one task. ``more`` names further aggregates.
    """
    return (apps.where(F.col("device_id").isNotNull())
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("device_app_count"),
                 F.count_distinct("customer_id").alias("device_customer_count"), *[c.alias(name) for name, c in more.items()])
            .withColumn("device_ring_flag", F.col("device_customer_count") >= min_customers))


def counted_devices(apps: DataFrame, min_customers: int = 5) -> DataFrame:
    """Rows of ``device_ring_flag``, and whether all applications of the device are ``lone``: by one known customer.

    Devices that make a ring by themselves, as with ``min_customers`` of 1, are never lone.
    """
    strangers = F.count_if(F.col("customer_id").isNull())
    lone = (F.col("device_customer_count") == 1) & (F.col("_strangers") == 0) & ~F.col("device_ring_flag")
    return device_ring_flag(apps, min_customers, _strangers=strangers).withColumn("lone", lone).drop("_strangers")


FRAUD_SIGNAL_COLUMNS = [
    "application_id", "customer_id", "product_id", "application_date", "event_ts",
    "requested_amount", "decision", "channel", "province", "city", "app_province", "app_lat",
    "app_lon", "home_lat", "home_lon", "device_id", "ip_country", "h3_res7", "h3_res9",
    "credit_score_band", "is_fraud", "fraud_reason", "home_distance_km", "prev_event_ts",
    "travel_km_from_prev", "hours_from_prev", "implied_speed_kmh", "impossible_travel_flag",
    "location_mismatch_flag", "foreign_ip_flag", "device_app_count", "device_customer_count",
    "device_ring_flag",
]


def fraud_signals(apps: DataFrame, borrowers: DataFrame, provinces: DataFrame,
                  kmh: float = 400.0, min_km: float = 100.0, mismatch_km: float = 150.0,
                  home_country: str = "ID", min_customers: int = 5,
                  keep_internal: bool = False, device_counts: DataFrame | None = None,
                  few: int = FEW_DEVICES, more: Sequence[str] = ()) -> DataFrame:
    """Combined geospatial fraud signals, one row per current application.

    ``apps`` are current applications. Rows are those of known customers with
    a non-NULL device. Legs use all of the customer's applications; device
    counts use all applications, unknown customers included, unless
    ``device_counts`` supplies them, from ``counted_devices`` or ``device_ring_flag``.
    Grid cells and the nearest province are added here unless ``apps`` already has them.
    ``more`` names further columns of ``borrowers`` to add.
    """
    # Adaptive execution splits the rows of a device shared by very many only
    # if the counts it joins come from a table.
    devices = device_counts if device_counts is not None else stored(counted_devices(apps, min_customers), "device-counts")
    at_customer = "lone" in devices.columns and devices.where(~F.col("lone")).count() <= few
    # Cells are moved as numbers, which take less room than their text.
    cells = {"h3_res7", "h3_res9"} & set(apps.columns)
    legs = travel_legs(apps.withColumns({c: text_to_cell(c) for c in cells}), borrowers=borrowers,
                       devices=devices if at_customer else None, home=[*HOME_COLUMNS, *more])
    legs = impossible_travel_flag(legs, kmh=kmh, min_km=min_km)
    legs = foreign_ip_flag(location_mismatch_flag(legs, km=mismatch_km), home=home_country)
    out = legs.where(F.col("device_id").isNotNull())
    if not at_customer:
        out = out.join(devices, "device_id", "inner")
    if "app_province" not in apps.columns:
        out = nearest_province(out, provinces)
    out = out.withColumns({c: cell_to_text(c) for c in cells}) if cells else hex_index(out)
    cols = [*FRAUD_SIGNAL_COLUMNS, *more]
    if keep_internal:
        cols = cols + ["prev_application_id", "_gap_s", "_leg_km", "_speed", "_home_km"]
    return out.select(*cols)


def signal_threshold_curve(signals: DataFrame) -> DataFrame:
    """Per signal and whole-number threshold: applications and fraud at or above it, precision and recall.

    Rows are counted per threshold first; the running sums see one row each.
    """
    measures = {"home_distance": "home_distance_km", "travel_speed": "implied_speed_kmh",
                "device_customers": "device_customer_count"}
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("signal"), F.floor(column).cast("long").alias("threshold"))
                                 for name, column in measures.items()]))
    counts = (signals.select("is_fraud", values.alias("v")).groupBy("v.signal", "v.threshold")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_fraud").alias("fraud")))
    signal = Window.partitionBy("signal")
    above = signal.orderBy(F.desc_nulls_last("threshold"))
    return (counts.withColumn("all_fraud", F.sum("fraud").over(signal))
            .withColumn("flagged", F.sum("rows").over(above)).withColumn("fraud_flagged", F.sum("fraud").over(above))
            .where(F.col("threshold").isNotNull())
            .select("signal", "threshold", "flagged", "fraud_flagged",
                    (F.col("fraud_flagged") / F.col("flagged")).alias("precision"),
                    F.try_divide("fraud_flagged", "all_fraud").alias("recall")))
