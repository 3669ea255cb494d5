"""hexledger: geospatial fraud and consumer-lending analytics on Apache Spark.

Operators are plain functions from DataFrames to DataFrames. ``hexledger.jobs``
wires them to the stored tables of a lending book, one function per report.
"""

__version__ = "0.1.0"
