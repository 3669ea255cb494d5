"""H3 grid functions for Spark, run as Arrow-batched pandas UDFs.

Each UDF hands a whole Arrow batch to the vectorised arithmetic in
``hexledger.functions.h3grid``. Cell ids travel as 64-bit longs inside plans
(cheap to hash, join and shuffle) and as lower-case 15-digit hex text in
results. Text <-> long conversion and parent cells are plain JVM expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType)

from hexledger.functions import h3grid
from hexledger.functions.shipping import ship_by_value

# Ship the grid code with each UDF so executors need not have the package installed.
ship_by_value(h3grid.__name__)
ship_by_value(__name__)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cells_udf(resolutions: tuple[int, ...]):
    schema = StructType([StructField(f"res{r}", LongType()) for r in resolutions])

    @F.pandas_udf(schema)
    def cells(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        ids = h3grid.latlng_to_cells(lat.to_numpy(dtype="float64", na_value=np.nan),
                                     lon.to_numpy(dtype="float64", na_value=np.nan), resolutions)
        return pd.DataFrame({f"res{r}": pd.Series(ids[r], dtype="Int64").mask(ids[r] == 0)
                             for r in resolutions})
    return cells


_CELL_UDFS = {}


def lat_lng_to_cells(lat, lon, resolutions) -> Column:
    """Struct of H3 cell ids (``res<r>`` longs), one Arrow round trip for all resolutions."""
    key = tuple(resolutions)
    if key not in _CELL_UDFS:
        _CELL_UDFS[key] = _cells_udf(key)
    return _CELL_UDFS[key](_col(lat), _col(lon))


def lat_lng_to_cell(lat, lon, res: int) -> Column:
    """H3 cell id (long) containing the point; NULL when a coordinate is NULL."""
    return lat_lng_to_cells(lat, lon, (res,))[f"res{res}"]


def cell_to_text(cell) -> Column:
    """Lower-case hex text of an H3 id, e.g. ``87283472bffffff``."""
    return F.lower(F.hex(_col(cell)))


def text_to_cell(text) -> Column:
    """H3 id (long) from its hex text."""
    return F.conv(_col(text), 16, 10).cast("long")


def cell_to_parent(cell, parent_res: int) -> Column:
    """Parent id at a coarser resolution: reset the resolution and blank finer digits."""
    c = _col(cell)
    res_mask = 15 << 52
    finer = 0
    for r in range(parent_res + 1, 16):
        finer |= 7 << ((15 - r) * 3)
    return (c.bitwiseAND(F.lit(~res_mask)).bitwiseOR(F.lit((parent_res << 52) | finer)))


_CENTER = StructType([StructField("lat", DoubleType()), StructField("lon", DoubleType())])


@F.pandas_udf(_CENTER)
def _center_udf(cell: pd.Series) -> pd.DataFrame:
    ids = cell.to_numpy(dtype="int64", na_value=0)
    lat = np.full(len(ids), np.nan)
    lon = np.full(len(ids), np.nan)
    ok = ids != 0
    for res in np.unique(h3grid.get_resolution(ids[ok])):
        m = ok & (h3grid.get_resolution(ids) == res)
        lat[m], lon[m] = h3grid.cell_to_latlng(ids[m])
    return pd.DataFrame({"lat": lat, "lon": lon})


def cell_center(cell) -> Column:
    """Struct ``(lat, lon)`` of the cell's centre in degrees."""
    return _center_udf(_col(cell))


@F.pandas_udf(ArrayType(LongType()))
def _disk_udf(cell: pd.Series) -> pd.Series:
    ids = cell.to_numpy(dtype="int64", na_value=0)
    out = [None] * len(ids)
    ok = ids != 0
    for res in np.unique(h3grid.get_resolution(ids[ok])):
        rows = np.nonzero(ok & (h3grid.get_resolution(ids) == res))[0]
        disk = h3grid.grid_disk_1(ids[rows])
        for n, row in zip(rows, disk):
            out[n] = [int(x) for x in row if x]
    return pd.Series(out)


def grid_disk(cell) -> Column:
    """The cell and its immediate neighbours (7 ids, 6 around a pentagon)."""
    return _disk_udf(_col(cell))


def _fmt(v: float) -> str:
    s = f"{v:.6f}".rstrip("0").rstrip(".")
    return "0" if s in ("-0", "") else s


@F.pandas_udf(StringType())
def _boundary_udf(cell: pd.Series) -> pd.Series:
    ids = cell.to_numpy(dtype="int64", na_value=0)
    out = [None] * len(ids)
    ok = ids != 0
    for res in np.unique(h3grid.get_resolution(ids[ok])):
        rows = np.nonzero(ok & (h3grid.get_resolution(ids) == res))[0]
        for n, (lat, lon) in zip(rows, h3grid.cell_to_boundary(ids[rows])):
            pts = [f"{_fmt(x)} {_fmt(y)}" for y, x in zip(lat, lon)]
            out[n] = "POLYGON ((" + ", ".join(pts + pts[:1]) + "))"
    return pd.Series(out)


def cell_boundary_wkt(cell) -> Column:
    """Cell outline as closed WKT ``POLYGON`` text in longitude-latitude order."""
    return _boundary_udf(_col(cell))
