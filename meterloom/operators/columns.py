"""Column and schema helpers for cases that ``withColumn`` and ``select`` do not cover."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.types import StructType


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    The optimizer inlines a projected expression into every filter that references it. It cannot
    push such a filter below a generator, so the value is wrapped in a single-element ``explode``.
    """
    return df.withColumn(name, explode(array(value)))


def cross_join_variants(df: DataFrame, variants: Iterable[object]) -> DataFrame:
    """Cross join ``df`` with a few dataclass instances, adding their fields as columns."""
    variant_structs = (
        struct(*(lit(value).alias(name) for name, value in asdict(variant).items()))
        for variant in variants
    )
    return df.select("*", inline(array(*variant_structs)))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``schema``, filling any missing from ``df`` with nulls."""
    input_cols = df.columns
    return df.selectExpr(
        *(
            f"CAST({f.name if f.name in input_cols else 'NULL'} AS {f.dataType.simpleString()}) {f.name}"
            for f in StructType.fromDDL(schema)
        )
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return conform_to_schema(spark.range(1).drop("id"), schema).limit(0)
