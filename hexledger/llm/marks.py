"""Which hashes occur in a large table, as one bit each in a table of fixed size that every task can hold.

Two hashes can share a bit. Marks therefore only tell what certainly does not
occur; an exact join or grouping has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexledger.storage import stored

#: Rows of 64 bits: at most 16 MB, however many hashes are marked.
ROWS = 1 << 20


def mark(hashes: DataFrame) -> DataFrame:
    """The marks of all values of a one-column table of 64-bit hashes."""
    value = F.col(hashes.columns[0])
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(value)))
    return stored(hashes.groupBy(_row(value).alias("mark_row")).agg(bits.alias("marks")), "marks")


def with_marks(rows: DataFrame, value: str, marks: DataFrame) -> DataFrame:
    """Add ``marked``: whether the hash in column ``value`` may occur among those marked."""
    return (rows.withColumn("mark_row", _row(F.col(value))).join(F.broadcast(marks), "mark_row", "left")
            .withColumn("marked", F.coalesce(F.getbit("marks", _bit(F.col(value))) == 1, F.lit(False))).drop("mark_row", "marks"))


def _row(value: Column) -> Column:
    return F.pmod(value, F.lit(ROWS))


def _bit(value: Column) -> Column:
    return F.pmod(F.shiftright(value, 40), F.lit(64)).cast("int")
