"""Relational database tables over JDBC.

Reads are split into parallel slices by explicit predicates that together
cover every row exactly once, NULLs of the slicing column included. Writes
replace a table without ever exposing a partial one: rows go to a staging
table first, and a single transaction swaps it in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def slice_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """WHERE clauses splitting ``column`` into ``slices`` ranges plus NULLs.

    The first and last ranges are open-ended, so values outside
    ``[lower, upper]`` still land in exactly one slice.
    """
    slices = max(1, slices)
    step = max(1, -(-(upper - lower) // slices))
    cuts = [lower + step * i for i in range(1, slices)]
    preds = []
    prev = None
    for cut in cuts:
        preds.append(f"{column} < {cut}" if prev is None else f"{column} >= {prev} AND {column} < {cut}")
        prev = cut
    preds.append(f"{column} >= {prev}" if prev is not None else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def read_sliced(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    slices: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table in parallel, one task per slice predicate."""
    return spark.read.jdbc(
        url, table, predicates=slice_predicates(column, lower, upper, slices),
        properties=properties or {},
    )


def replace_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
) -> None:
    """Replace ``table`` by the rows of ``df`` atomically.

    Spark's writer commits per partition, so the rows are first written to
    ``<table>_staging``; one transaction on a driver-side connection then
    drops the old table and renames the staging table. A failed write leaves
    the old table as it was.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    (
        df.write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, staging, properties=props)
    )
    spark = df.sparkSession
    jprops = spark._jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = spark._jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.execute(f"DROP TABLE IF EXISTS {table}")
        bare = table.split(".")[-1]
        stmt.execute(f"ALTER TABLE {staging} RENAME TO {bare}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
