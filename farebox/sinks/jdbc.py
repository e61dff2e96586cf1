"""A SQL-database target reached over JDBC.

The caller supplies the JDBC URL, the driver jar on the session's classpath and
the connection properties.  Appends must travel over an encrypted connection:
``require_encrypted`` refuses a URL that does not ask for TLS.

* ``ensure_jdbc_table`` creates the 26-column table with its declared types
  (``VARCHAR`` limits included) only when it is missing.
* ``jdbc_append`` writes in parallel (``numPartitions`` connections, each
  inserting in batches of ``batchsize``) and raises on failure.
* ``jdbc_query`` runs a query inside the database and reads only its result,
  so an aggregate such as the high-water mark never moves trip rows.

A month is published together with its load-log entry: rows go to a staging
table first, then one transaction inserts them into the target and the log.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from farebox.schema import MAX_LENGTHS, PICKUP, TARGET_COLUMNS, TARGET_SCHEMA

IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]{0,127}$")
SQL_TYPES = {"int": "INT", "double": "FLOAT", "string": "VARCHAR", "timestamp_ntz": "DATETIME2"}


class InsecureConnection(ValueError):
    """The JDBC URL does not request an encrypted connection."""


def require_encrypted(url: str) -> str:
    """Return ``url`` if it asks for TLS (``encrypt=true`` or ``ssl=true``), else raise."""
    low = url.lower().replace(" ", "")
    if any(flag in low for flag in ("encrypt=true", "ssl=true", "sslmode=require", "sslmode=verify")):
        return url
    raise InsecureConnection("JDBC URL must request an encrypted connection (encrypt=true or ssl=true)")


def quote_identifier(name: str) -> str:
    if not IDENTIFIER.match(name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return f'"{name}"'


def declared_column_types() -> str:
    """``createTableColumnTypes`` text: each target column with its declared SQL type."""
    parts = []
    for name, t in TARGET_COLUMNS:
        sql = SQL_TYPES[t.simpleString()]
        if sql == "VARCHAR":
            sql = f"VARCHAR({MAX_LENGTHS.get(name, 255)})"
        parts.append(f"{name} {sql}")
    return ", ".join(parts)


def ensure_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict) -> None:
    """Create the target table with its declared column types if it does not exist."""
    require_encrypted(url)
    quote_identifier(table)
    empty = spark.createDataFrame([], TARGET_SCHEMA)
    (
        empty.write.option("createTableColumnTypes", declared_column_types())
        .jdbc(url, table, mode="ignore", properties=properties)
    )


def jdbc_append(
    df: DataFrame, url: str, table: str, properties: dict, batchsize: int = 10_000, num_partitions: int = 8
) -> None:
    """Append ``df`` to ``table``; raises if any partition's insert fails."""
    require_encrypted(url)
    quote_identifier(table)
    props = dict(properties)
    props.update({"batchsize": str(batchsize), "numPartitions": str(num_partitions)})
    df.write.jdbc(url, table, mode="append", properties=props)


def jdbc_query(spark: SparkSession, url: str, query: str, properties: dict) -> DataFrame:
    """Run ``query`` in the database and read back only its result rows."""
    return (
        spark.read.format("jdbc")
        .option("url", require_encrypted(url))
        .option("query", query)
        .option("preferTimestampNTZ", "true")
        .options(**properties)
        .load()
    )


def jdbc_high_water_mark(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    """One row: the greatest pickup time in the table, computed by the database."""
    q = f"SELECT MAX({quote_identifier(PICKUP)}) AS high_water_mark FROM {quote_identifier(table)}"
    return jdbc_query(spark, url, q, properties)


def publish_month(spark: SparkSession, url: str, properties: dict, staging: str, table: str, log_table: str, period, rows: int) -> None:
    """Move one staged month into the target and log it in a single database transaction.

    Runs through the JVM's ``DriverManager`` on the driver; only statements
    travel, the rows move inside the database.
    """
    require_encrypted(url)
    s, t, lg = (quote_identifier(x) for x in (staging, table, log_table))
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        st.executeUpdate(f"INSERT INTO {t} SELECT * FROM {s}")
        st.executeUpdate(f"INSERT INTO {lg} (period, rows_loaded) VALUES ('{period:%Y-%m-%d}', {int(rows)})")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def ensure_log_table(spark: SparkSession, url: str, log_table: str, properties: dict) -> None:
    """Create the load-log table ``(period DATE, rows_loaded BIGINT)`` if it does not exist."""
    quote_identifier(log_table)
    empty = spark.createDataFrame([], "period date, rows_loaded bigint")
    empty.write.jdbc(require_encrypted(url), log_table, mode="ignore", properties=properties)


def append_kept_trips(
    rows: DataFrame, url: str, table: str, properties: dict, batchsize: int = 10_000, num_partitions: int = 8
) -> DataFrame:
    """Append conformed rows that pass the month rule and fit the table; return the rejects.

    ``rows`` carries ``reject_reason`` (see ``conform_schema(with_reason=True)``).
    The caller stores the returned rejects; they are never written to ``table``.
    """
    from farebox.plans.loads import prepare_months

    good, bad = prepare_months(rows)
    ensure_jdbc_table(rows.sparkSession, url, table, properties)
    jdbc_append(good, url, table, properties, batchsize, num_partitions)
    return bad


def incremental_load_to_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    log_table: str,
    properties: dict,
    landed_files: DataFrame,
    source,
    batchsize: int = 10_000,
    num_partitions: int = 8,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Load each pending month into a database table once; return the appended rows read back.

    The position is the newest month in the log table, or else the table's
    latest pickup, both computed by the database.  Rows that do not fit the
    table go to ``quarantine_path`` (Parquet, replaced per file).  Each
    month is written to a staging table in parallel, then moved into the table
    together with its log entry in one transaction, so a failed month leaves
    nothing behind and a re-run loads it once.
    """
    import datetime as dt

    from pyspark.sql import functions as F

    from farebox.plans.control import landed_periods, unbroken_run
    from farebox.plans.loads import file_name_of, pickup_range, prepare_months

    ensure_jdbc_table(spark, url, table, properties)
    ensure_log_table(spark, url, log_table, properties)
    logged = jdbc_query(
        spark, url, f"SELECT MAX(period) AS p FROM {quote_identifier(log_table)}", properties
    ).first()["p"]
    hwm = logged or jdbc_high_water_mark(spark, url, table, properties).first()["high_water_mark"]
    periods = landed_periods(landed_files)
    if hwm is not None:
        start = dt.date(hwm.year + hwm.month // 12, hwm.month % 12 + 1, 1)
    else:
        start = periods.agg(F.min("period").alias("p")).first()["p"]
    pending = sorted(r["period"] for r in unbroken_run(periods, start).collect())
    for period in pending:
        rows = source.rows_for([file_name_of(period)]).where(pickup_range([period]))
        good, bad = prepare_months(rows)
        if quarantine_path:
            bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(
                quarantine_path
            )
        staging = f"{table}_staging"
        props = dict(properties)
        props.update({"batchsize": str(batchsize), "numPartitions": str(num_partitions)})
        good.write.option("createTableColumnTypes", declared_column_types()).jdbc(
            require_encrypted(url), staging, mode="overwrite", properties=props
        )
        count = jdbc_query(spark, url, f"SELECT COUNT(*) AS n FROM {quote_identifier(staging)}", properties).first()["n"]
        publish_month(spark, url, properties, staging, table, log_table, period, int(count))
    if not pending:
        return spark.createDataFrame([], TARGET_SCHEMA)
    months = " OR ".join(f'("year" = {p.year} AND "month" = {p.month})' for p in pending)
    return jdbc_query(spark, url, f"SELECT * FROM {quote_identifier(table)} WHERE {months}", properties)
