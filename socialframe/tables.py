"""Loading the social-network tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from socialframe.schemas import TABLE_SCHEMAS

BASE_TABLES = ("profiles", "friendships", "access_log")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; known tables are cast to their schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_tables(spark: SparkSession, folder: str, names=BASE_TABLES) -> dict[str, DataFrame]:
    """Read several tables at once, keyed by name."""
    return {name: load_table(spark, folder, name) for name in names}
