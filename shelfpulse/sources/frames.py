"""Helpers for enforcing schemas and creating small DataFrames from config values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns declared in its schema."""


def require_columns(
    actual_cols: Iterable[str], required_cols: Iterable[str], table_name: str
) -> None:
    present = {name.lower() for name in actual_cols}
    missing = [name for name in required_cols if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    require_columns(df.columns, schema.names, table_name)
    return df.selectExpr(
        *(
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in schema
        )
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow embeds them in the plan with a known size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate the joins and unions that use it."""
    null_exprs = (
        f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)
