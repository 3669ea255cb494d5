"""Continuous areas of adjoining grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexledger.functions.geo import ratio
from hexledger.operators.graph import connected_components
from hexledger.operators.spatial import hex_neighbors


def joined_cells(cells: DataFrame, cell: str = "h3_res7") -> DataFrame:
    """(cell, area_id): cells connected through any chain of neighbours share the smallest of their ids.

    ``cells`` has each cell once. A cell without neighbours is an area by itself.
    """
    adjoining = (hex_neighbors(cells, cell).join(cells.select(F.col(cell).alias("neighbor_cell")), "neighbor_cell")
                 .select(F.col("center_cell").alias("u"), F.col("neighbor_cell").alias("v")))
    areas = connected_components(cells.sparkSession, adjoining)
    return (cells.select(cell).join(areas.withColumnRenamed("node", cell), cell, "left")
            .select(cell, F.coalesce("label", cell).alias("area_id")))


def hotspot_areas(hotspots: DataFrame, areas: DataFrame) -> DataFrame:
    """Size, fraud and centre of each area of fraud hotspot cells."""
    return (hotspots.join(areas, "h3_res7").groupBy("area_id")
            .agg(F.count("*").alias("cells"), F.sum("num_applications").alias("num_applications"), F.sum("num_fraud").alias("num_fraud"),
                 F.avg("cell_lat").alias("latitude"), F.avg("cell_lon").alias("longitude"))
            .select("area_id", "cells", "num_applications", "num_fraud", ratio("num_fraud", "num_applications").alias("fraud_rate"),
                    "latitude", "longitude"))
