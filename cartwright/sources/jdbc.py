"""Upsert a batch into a relational database table over JDBC.

The batch is written in parallel by the executors to a staging table
(``df.write.jdbc``), then one statement merges the staging rows into the
target inside a transaction on the driver's connection: every row of a key
is replaced, new keys are inserted, nothing is deleted. A failure rolls the
table's transaction back and leaves the target as it was; each table commits
on its own, parents first, as the load publishes them.

The merge statement is PostgreSQL's ``INSERT ... ON CONFLICT``; pass
``merge_sql`` for another dialect. Needs the database's JDBC driver on the
Spark classpath. Not exercised by the tests: no database is available to them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def postgres_merge(target: str, staging: str, key: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c != key)
    return (
        f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
        f"ON CONFLICT ({key}) DO UPDATE SET {updates}"
    )


def jdbc_upsert(
    df: DataFrame,
    url: str,
    table: str,
    key: str,
    properties: dict[str, str] | None = None,
    merge_sql=postgres_merge,
) -> int:
    """Upsert ``df`` (one row per key) into ``table``; returns the rows merged."""
    properties = dict(properties or {})
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    df.write.jdbc(url, staging, mode="errorifexists", properties=properties)
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            merged = stmt.executeUpdate(merge_sql(table, staging, key, df.columns))
            stmt.executeUpdate(f"DROP TABLE {staging}")
            conn.commit()
            return merged
        except Exception:
            conn.rollback()
            # The staging table was made by this call; drop it, keep the target.
            stmt.executeUpdate(f"DROP TABLE {staging}")
            conn.commit()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def jdbc_upsert_tables(batches: dict[str, DataFrame], url: str, keys: dict[str, str],
                       properties: dict[str, str] | None = None) -> dict[str, int]:
    """Upsert several tables in the given order (parents first), each in its
    own transaction; stops at the first failing table."""
    return {name: jdbc_upsert(df, url, name, keys[name], properties) for name, df in batches.items()}
