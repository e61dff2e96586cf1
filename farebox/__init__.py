"""farebox: Spark jobs for monthly taxi-trip files.

Trip records arrive as one Parquet file per calendar month, named
``yellow_tripdata_YYYY-MM.parquet``.  The package lists and fetches those
files, fits old and new file formats to one target schema, keeps only the
rows that belong to their file's month, adds a trip duration and six calendar
columns, and loads each month exactly once into a partitioned Parquet table
(or a JDBC table).  Reports, quality checks, streaming variants and a few
models over the cleaned trips are built on the same operators.

Every function takes the caller's ``SparkSession`` or DataFrames and returns
DataFrames; nothing is pulled to the driver except short control lists such
as the handful of pending months of a load.
"""

__all__ = ["schema"]
