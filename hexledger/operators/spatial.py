"""Spatial enrichment: grid cells, cell centres, neighbour rings, nearest province, home distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexledger.functions import hexgrid
from hexledger.functions.geo import haversine_km, latlong_text

def hex_index(df: DataFrame, lat: str = "app_lat", lon: str = "app_lon",
              resolutions=(7, 9)) -> DataFrame:
    """Add ``h3_res<r>`` text columns: the H3 cell holding each point, per resolution.

    Each resolution is computed from the point itself (children do not nest
    exactly inside parents). A narrow projection: no shuffle.
    """
    cells = hexgrid.lat_lng_to_cells(lat, lon, resolutions)
    out = df.withColumn("_cells", cells)
    cols = {f"h3_res{r}": hexgrid.cell_to_text(F.col(f"_cells.res{r}")) for r in resolutions}
    return out.withColumns(cols).drop("_cells")


def hex_centers(df: DataFrame, cell: str = "h3_res7", lat_out: str = "cell_lat",
                lon_out: str = "cell_lon") -> DataFrame:
    """Add the H3 centre of a text cell column, rounded half up to 6 places.

    Apply after aggregating to one row per cell so the centre is computed once per cell.
    """
    c = hexgrid.cell_center(hexgrid.text_to_cell(cell))
    return (df.withColumn("_centre", c)
            .withColumn(lat_out, F.round(F.col("_centre.lat"), 6))
            .withColumn(lon_out, F.round(F.col("_centre.lon"), 6))
            .drop("_centre"))


def hex_neighbors(cells: DataFrame, cell: str = "h3_res7") -> DataFrame:
    """Expand distinct cells into (center_cell, neighbor_cell) pairs within grid distance 1."""
    ring = F.explode(hexgrid.grid_disk(hexgrid.text_to_cell(cell)))
    return (cells.select(F.col(cell).alias("center_cell"), ring.alias("_n"))
            .select("center_cell", hexgrid.cell_to_text("_n").alias("neighbor_cell")))


def nearest_centre(lat: Column, lon: Column, centres: list[tuple[str, float, float]]) -> Column:
    """Name of the nearest centre by haversine distance; ties go to the smaller name."""
    arr = F.array(*[F.struct(F.lit(float(la)).alias("lat"), F.lit(float(lo)).alias("lon"),
                             F.lit(name).alias("name")) for name, la, lo in centres])
    best = F.array_min(F.transform(arr, lambda c: F.struct(
        haversine_km(lat, lon, c["lat"], c["lon"]).alias("d"), c["name"].alias("name"))))
    return F.when(lat.isNotNull() & lon.isNotNull(), best["name"])


def nearest_province(df: DataFrame, provinces: DataFrame, lat: str = "app_lat",
                     lon: str = "app_lon", out: str = "app_province") -> DataFrame:
    """Add the province whose centre is nearest the point (no distance limit).

    A country has few provinces, so their centres become a literal array and
    the lookup is a projection with no join or shuffle of the facts.
    """
    centres = [tuple(r) for r in provinces.select("province", "center_lat", "center_lon").collect()]
    return df.withColumn(out, nearest_centre(F.col(lat), F.col(lon), centres))


#: Columns of a borrower that go with the distance from home.
HOME_COLUMNS = ("province", "city", "home_lat", "home_lon", "credit_score_band")


def home_distance(apps: DataFrame, borrowers: DataFrame, keep=HOME_COLUMNS) -> DataFrame:
    """Join applications to their borrower and add ``home_distance_km`` (r2).

    Applications of unknown customers are dropped. ``_home_km`` keeps the
    unrounded distance for thresholds.
    """
    b = borrowers.select("customer_id", *[c for c in keep])
    out = apps.join(b, "customer_id", "inner")
    km = haversine_km("home_lat", "home_lon", "app_lat", "app_lon")
    return out.withColumn("_home_km", km).withColumn("home_distance_km", F.round("_home_km", 2))


def map_fields(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Add ``latitude``, ``longitude`` and ``latlong`` text for map charts."""
    return df.withColumns({"latitude": F.col(lat), "longitude": F.col(lon),
                           "latlong": latlong_text(F.col(lat), F.col(lon))})
