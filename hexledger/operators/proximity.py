"""Applications made close to each other in space and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexledger.functions.geo import EARTH_RADIUS_KM, haversine_km
from hexledger.storage import stored


def co_located(apps: DataFrame, km: float = 0.2, hours: int = 24) -> DataFrame:
    """Applications of different customers within ``km`` and ``hours`` of each other, with how many there are.

    Space and time are cut into boxes at least twice as wide as the reach, so
    an application looks into at most two boxes each way. The distance and the
    time between are then checked exactly. Boxes wrap around at 180 degrees and
    widen towards the poles. Both sides of the join are stored tables, so
    adaptive execution splits a crowded box.
    """
    reach = F.degrees(F.lit(km / EARTH_RADIUS_KM)) * 1.001
    seconds = F.unix_seconds(F.col("event_ts").cast("timestamp"))

    def columns(row: Column) -> Column:
        """How many boxes a row of boxes has, from its end nearest to a pole."""
        edge = F.least(F.greatest(F.abs(row * 2 * reach), F.abs((row + 1) * 2 * reach)) + reach, F.lit(90.0))
        return F.greatest(F.floor(180 * F.cos(F.radians(edge)) / reach), F.lit(1))

    def box(value: Column, width: Column | int) -> Column:
        return F.floor(value / width)

    def place(east: Column, row: Column) -> Column:
        return F.pmod(box(east + 180, 360 / columns(row)), columns(row))

    def boxes(low: Column, high: Column, width: Column | int) -> Column:
        return F.sequence(box(low, width), box(high, width))

    points = stored(apps.where(F.col("app_lat").isNotNull() & F.col("app_lon").isNotNull())
                    .select("application_id", "customer_id", "event_ts", "is_fraud", "app_lat", "app_lon", seconds.alias("at"))
                    .withColumn("row", box(F.col("app_lat"), 2 * reach)).withColumn("column", place(F.col("app_lon"), F.col("row")))
                    .withColumn("span", box(F.col("at"), hours * 7200)), "located-applications")
    lon, half = F.col("app_lon"), 180 / columns(F.col("row"))
    looks = stored(points.select("application_id", "customer_id", "event_ts", "app_lat", "app_lon", "at",
                                 F.explode(boxes(F.col("app_lat") - reach, F.col("app_lat") + reach, 2 * reach)).alias("row"))
                   .withColumn("column", F.explode(F.array_distinct(F.array(
                       place(lon - half, F.col("row")), place(lon, F.col("row")), place(lon + half, F.col("row"))))))
                   .withColumn("span", F.explode(boxes(F.col("at") - hours * 3600, F.col("at") + hours * 3600, hours * 7200))), "looked-into")
    others = points.select("row", "column", "span", F.col("customer_id").alias("other"), F.col("is_fraud").alias("fraud"),
                           F.col("app_lat").alias("lat"), F.col("app_lon").alias("lon"), F.col("at").alias("then"))
    near = ((F.col("customer_id") != F.col("other")) & (F.abs(F.col("at") - F.col("then")) <= hours * 3600)
            & (haversine_km("app_lat", "app_lon", "lat", "lon") <= km))
    return (looks.join(others, ["row", "column", "span"]).where(near).groupBy("application_id", "customer_id", "event_ts")
            .agg(F.count("*").alias("nearby_applications"), F.count_distinct("other").alias("nearby_customers"),
                 F.count_if("fraud").alias("nearby_fraud")))
