"""Fail queries that read a Parquet or ORC file with a missing column, without scanning extra data.

Spark fills a missing column with its declared default, or with null if there is none. Setting each default to a
sentinel value that never occurs in real data distinguishes missing columns from null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)

FORMATS = ("parquet", "orc")

# Sentinels are near the limits of each type's range, so they fall outside a file's min/max statistics.
_SENTINELS = {
    "string": "'\U0010ffffabsent{digit}'",
    "bigint": "-922337203685477578{digit}L",
    "int": "-214748362{digit}",
    "date": "DATE '9998-07-2{digit}'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9998-07-23 01:02:0{digit}'",
}


def _sentinel_sql(data_type: DataType, digit: str = "3") -> str:
    if isinstance(data_type, ArrayType):
        return f"array({_sentinel_sql(data_type.elementType, digit)})"
    if isinstance(data_type, StructType):
        return (
            "named_struct("
            + ", ".join(
                f"'{field.name}', {_sentinel_sql(field.dataType, digit)}"
                for field in data_type
            )
            + ")"
        )
    if isinstance(data_type, DecimalType):
        return f"-{'9' * (data_type.precision - data_type.scale)}.{digit * data_type.scale}BD"
    return _SENTINELS[data_type.simpleString()].format(digit=digit)


def _any_absent(fields: Sequence[StructField]) -> Column:
    """Test whether any field holds its sentinel.

    Uses a two-value IN list because Spark would constant-fold an equality when the query filters on another value.
    """
    predicates = (
        f"`{field.name}` IN ({_sentinel_sql(field.dataType)}, {_sentinel_sql(field.dataType, '4')})"
        for field in fields
    )
    return F.expr(" OR ".join(predicates))


def _raise_if_absent(fields: Sequence[StructField], table_name: str) -> Column:
    """Build an expression that raises if the row's file is missing any of ``fields``, and is null otherwise."""
    missing_names = F.concat_ws(
        ", ", *(F.when(_any_absent([field]), field.name) for field in fields)
    )
    message = F.concat(
        F.lit(f"{table_name} lacks required columns: "),
        missing_names,
        F.lit(" in "),
        "_metadata.file_path",
    )
    return F.when(_any_absent(fields), F.raise_error(message))


def with_sentinel_defaults(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(
                c.name, c.dataType, True, {"EXISTS_DEFAULT": _sentinel_sql(c.dataType)}
            )
            for c in schema
        ]
    )


def validate_scan(
    df: DataFrame,
    schema: StructType,
    partition_cols: Sequence[str],
    table_name: str,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Add lazy missing-column checks and ``extra_cols`` to a scan that uses :func:`with_sentinel_defaults`.

    A query fails if it reads a file with a missing column. The check is a separate union branch, so the query's filters
    are pushed down to it and it scans the same partitions. It filters for sentinel values, which a valid file's
    statistics rule out, so only that file's footer is read.

    Spark does not use statistics for TIMESTAMP_NTZ or array columns, so these are checked in the main scan: timestamps
    on every row, and arrays, which are expensive to read, only where the query uses them.
    """
    data_fields = [field for field in schema if field.name not in partition_cols]
    timestamp_fields = [
        field for field in data_fields if isinstance(field.dataType, TimestampNTZType)
    ]
    array_fields = [
        field for field in data_fields if isinstance(field.dataType, ArrayType)
    ]
    fields_with_stats = [
        field for field in data_fields if field not in timestamp_fields + array_fields
    ]

    def project_field(field: StructField) -> Column:
        column = F.col(field.name)
        return (
            _raise_if_absent([field], table_name).otherwise(column)
            if field in array_fields
            else column
        ).alias(field.name, metadata={})

    columns = [*map(project_field, schema), *extra_cols]
    data_df = (
        df.filter(_raise_if_absent(timestamp_fields, table_name).isNull())
        if timestamp_fields
        else df
    ).select(*columns)
    if not fields_with_stats:
        return data_df
    validation_df = df.filter(
        _any_absent(fields_with_stats)
        & _raise_if_absent(fields_with_stats, table_name).isNull()
    )
    return validation_df.select(*columns).union(data_df)


def validate_stream(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Make a stream that uses :func:`with_sentinel_defaults` fail when it reads a file with a missing column."""
    valid_df = df.filter(_raise_if_absent(schema.fields, table_name).isNull())
    return valid_df.select(
        *(F.col(name).alias(name, metadata={}) for name in schema.names)
    )
