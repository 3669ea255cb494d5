"""BI reports as files that other warehouses and dashboard tools can load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexledger.storage import stored


def _digest(df: DataFrame) -> tuple:
    """Columns with types, number of rows, and a sum over them that doesn't depend on their order."""
    rows = df.agg(F.count("*"), F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)"))).first()
    return [(f.name, f.dataType) for f in df.schema], *rows


def export_reports(reports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each report as Parquet under ``<folder>/<name>``, replacing an earlier export, and read it back.

    Returns (report, columns, n, intact). Parquet keeps column names and types,
    tells NULL from empty text, and holds the columns of a report without rows.
    """
    found = []
    for name, report in reports.items():
        report = stored(report, f"export-{name}")
        report.write.mode("overwrite").parquet(f"{folder}/{name}")
        sent, back = _digest(report), _digest(report.sparkSession.read.parquet(f"{folder}/{name}"))
        found.append((name, ",".join(report.columns), sent[1], sent == back))
    return report.sparkSession.createDataFrame(found, "report string, columns string, n long, intact boolean")
