"""Great-circle distance, rounding and map text as Spark Column expressions.

All of these stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for every distance.
EARTH_RADIUS_KM = 6371.0088


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km; NULL when any coordinate is NULL."""
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    # Clamp rounding noise; when() keeps NULL inputs NULL (least() would not).
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def round_half_up(c, places: int) -> Column:
    """Round half up on the value's decimal form (Spark's ``round``)."""
    return F.round(_col(c), places)


def ratio(num, den, places: int | None = None) -> Column:
    """num / den as a double, NULL when den is 0 or NULL, optionally rounded half up."""
    r = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return r if places is None else F.round(r, places)


def plain_decimal_text(c, places: int = 6) -> Column:
    """Plain decimal text with at most ``places`` decimals and no trailing zeros."""
    s = _col(c).cast(f"decimal(38,{places})").cast("string")
    s = F.regexp_replace(s, r"(\.\d*?)0+$", "$1")
    s = F.regexp_replace(s, r"\.$", "")
    return F.when(s == "-0", F.lit("0")).otherwise(s)


def latlong_text(lat, lon) -> Column:
    """``lat,lon`` text that map charts read, e.g. ``0.0005,109.3425``."""
    return F.concat(plain_decimal_text(lat), F.lit(","), plain_decimal_text(lon))


def month_start(c) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(_col(c), "month")
