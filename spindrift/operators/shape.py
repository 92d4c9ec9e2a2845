"""Schema enforcement, schema validation and union helpers for DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spindrift.functions.time import utc_wall_time
from spindrift.functions.values import nan_to_null


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the order, names and types of `schema`.

    Names are matched case-insensitively. Missing columns become null and extra ones are dropped.
    NaN becomes null, and TIMESTAMP to TIMESTAMP_NTZ conversions use UTC wall-clock time.
    """
    source_fields = {field.name.lower(): field for field in df.schema}

    def resolve_column(target_field: StructField) -> Column:
        source_field = source_fields.get(target_field.name.lower())
        if source_field is None:
            return lit(None)
        if isinstance(source_field.dataType, (DoubleType, FloatType)):
            return nan_to_null(col(source_field.name))
        if (source_field.dataType, target_field.dataType) == (
            TimestampType(),
            TimestampNTZType(),
        ):
            return utc_wall_time(col(source_field.name))
        return col(source_field.name)

    return df.select(
        [
            resolve_column(field).cast(field.dataType.simpleString()).alias(field.name)
            for field in schema
        ]
    )


def validate_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise `SchemaMismatch` listing all missing or mistyped columns, if there are any."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with `schema` that the optimizer prunes from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).filter(lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def union_tagged(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union like `union_all`, with a leading column `tag_col` that names each row's source."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def combine_summaries(summaries: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned_df = union_all(summaries)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))
