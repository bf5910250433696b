"""Append rows to the landing tables, which all other jobs read from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from meterloom.operators.columns import conform_to_schema, empty_dataframe
from meterloom.session import LARGE_ROW_WRITE_OPTIONS, WRITE_SETTINGS, scoped_settings
from meterloom.sources.tables import SCHEMAS, has_table, read_table

ORIGIN_SCHEMA = "origin string"


class LandingZone:
    """A data directory with one Parquet directory per table. Not safe for concurrent writers."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, table: str) -> DataFrame:
        """Read a landing table, or return an empty DataFrame if it does not exist yet."""
        if has_table(self.spark, self.data_dir, table):
            return read_table(self.spark, self.data_dir, table)
        return empty_dataframe(self.spark, SCHEMAS[table])

    def with_ids(self, df: DataFrame, table: str, id_col: str) -> DataFrame:
        """Add monotonically increasing ids that start above the table's maximum and may have gaps."""
        max_id = self.read(table).agg(F.max(id_col)).first()[0] or 0
        return df.withColumn(id_col, monotonically_increasing_id() + (max_id + 1))

    def origins(self, table: str) -> DataFrame:
        """Return the table's non-null ``origin`` values."""
        if not has_table(self.spark, self.data_dir, table):
            return empty_dataframe(self.spark, ORIGIN_SCHEMA)
        return (
            self.spark.read.schema(ORIGIN_SCHEMA)
            .parquet(f"{self.data_dir}/{table}.parquet")
            .dropna()
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows conformed to the table's schema, filling missing columns with null.

        An ``origin`` column is stored if present, so the table itself tracks what has been ingested.
        """
        schema = (
            f"{SCHEMAS[table]}, {ORIGIN_SCHEMA}"
            if "origin" in df.columns
            else SCHEMAS[table]
        )
        options = LARGE_ROW_WRITE_OPTIONS if table == "landed_files" else {}
        with scoped_settings(self.spark, WRITE_SETTINGS):
            writer = (
                conform_to_schema(df, schema).write.mode("append").options(**options)
            )
            writer.parquet(f"{self.data_dir}/{table}.parquet")
