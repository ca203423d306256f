"""Copying the built tables into a relational database over JDBC.

Tables go parents first, so foreign keys in the target can be enforced; each is
appended in batches by Spark's JDBC writer, one connection per partition.  An
empty table sends no statement.  Unlike the snapshot publish, the copy is not
atomic across tables: the database commits per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycatalog.schemas import TABLE_ORDER


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
                  batch_size: int = 100) -> DataFrame:
    """Append each table to the same-named database table; return the row counts found afterwards."""
    props = dict(properties or {})
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name in TABLE_ORDER:
        df = tables[name]
        if not df.isEmpty():
            (df.write.format("jdbc").option("url", url).option("dbtable", name)
             .option("batchsize", batch_size).options(**props).mode("append").save())
        counts.append(read_count(spark, url, name, props))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_count(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Row count of a database table, computed by the database."""
    query = f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
    counted = spark.read.format("jdbc").option("url", url).option("dbtable", query).options(**properties).load()
    return counted.select(F.lit(table).alias("table_name"), F.col("row_count").cast("bigint").alias("row_count"))
