"""Read source tables from files or JDBC and enforce their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpulse.sources import absent_columns, filesystem
from shelfpulse.sources.frames import conform_to_schema, require_columns
from shelfpulse.sources.schemas import LONG, SCHEMAS, TEXT, columns

FILE_SCHEMA = columns(path=TEXT, bytes=LONG, modified=LONG)


@dataclass(frozen=True)
class FileSource:
    """A file or directory in a format that Spark supports. CSV files must have a header row."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class JdbcSource:
    """A database table or parenthesized subquery, read in parallel over ``partitions`` connections.

    The bounds only set the partition stride on ``partition_column``; they do not filter rows.
    """

    url: str = field(repr=False)
    table: str
    partition_column: str
    lower_bound: int | date | str
    upper_bound: int | date | str
    partitions: int
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": self.table,
            "partitionColumn": self.partition_column,
            "lowerBound": str(self.lower_bound),
            "upperBound": str(self.upper_bound),
            "numPartitions": str(self.partitions),
            "fetchsize": "10000",
            **self.options,
        }


Source = FileSource | JdbcSource | DataFrame

# Disabling enforceSchema makes Spark validate each file's header against the expected columns.
_CSV_OPTIONS = {"header": "true", "enforceSchema": "false"}
# By default, Spark reads malformed records and values of the wrong type as nulls.
_JSON_OPTIONS = {"mode": "FAILFAST"}
_JSON_SAMPLE_ROWS = 1000
_PATH_BUCKET = "pmod(xxhash64(path), 16384)"


@dataclass(frozen=True)
class SourceFiles:
    """A table's file ``listing`` (``path``, ``bytes``, ``modified``) and its ``rows`` with the same file metadata."""

    listing: DataFrame
    rows: DataFrame

    def rows_near(self, files_df: DataFrame) -> DataFrame:
        """Return all rows from the files in ``files_df``. Rare hash collisions may add rows from other files.

        Spark uses predicates on file path and modification time to prune files before opening them. Filtering on the
        earliest modification time and path hash buckets bounds the predicate size regardless of the file count.
        """
        min_modified, buckets = files_df.agg(
            F.min("modified"), F.collect_set(F.expr(_PATH_BUCKET))
        ).first()
        if not buckets:
            return self.rows.limit(0)
        return self.rows.filter(
            f"modified >= {min_modified} AND {_PATH_BUCKET} IN ({', '.join(map(str, buckets))})"
        )


def _infer_json_columns(
    spark: SparkSession, source: FileSource, schema: StructType
) -> list[str]:
    """Infer a JSON table's columns, running a full scan only if a declared data column is all null in the sample."""
    permissive_options = {**source.options, "mode": "PERMISSIVE"}
    df = spark.read.load(source.path, "json", schema, **permissive_options)
    partition_cols = (
        filesystem.get_partition_columns(files[0])
        if len(files := df._jdf.inputFiles())
        else []
    )
    sample = df.select(*(F.isnotnull(name).alias(name) for name in schema.names)).take(
        _JSON_SAMPLE_ROWS
    )
    if all(
        name in partition_cols or any(row[name] for row in sample)
        for name in schema.names
    ):
        return schema.names
    return spark.read.load(source.path, "json", **permissive_options).columns


def _scan_files(
    spark: SparkSession,
    source: FileSource,
    schema: StructType,
    name: str,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    if source.format == "csv":
        df = spark.read.options(**{**_CSV_OPTIONS, **source.options}).csv(source.path)
        return conform_to_schema(df, schema, name).select("*", *extra_cols)
    if source.format == "json":
        require_columns(_infer_json_columns(spark, source, schema), schema.names, name)
        df = spark.read.load(
            source.path, "json", schema, **{**_JSON_OPTIONS, **source.options}
        )
        return df.select(*schema.names, *extra_cols)
    if source.format in absent_columns.FORMATS and not filesystem.is_file(
        spark, source.path
    ):
        sentinel_df = spark.read.load(
            source.path,
            source.format,
            absent_columns.with_sentinel_defaults(schema),
            **source.options,
        )
        if len(files := sentinel_df._jdf.inputFiles()) > 1:
            return absent_columns.validate_scan(
                sentinel_df,
                schema,
                filesystem.get_partition_columns(files[0]),
                name,
                extra_cols,
            )
    df = spark.read.load(source.path, source.format, schema, **source.options)
    if source.format == "parquet":
        require_columns(filesystem.get_stored_columns(df), schema.names, name)
    else:
        require_columns(
            spark.read.load(source.path, source.format, **source.options).columns,
            schema.names,
            name,
        )
    return (
        df
        if df.columns == schema.names and not extra_cols
        else df.select(*schema.names, *extra_cols)
    )


def scan_table(
    spark: SparkSession, source: Source, schema: StructType, name: str = "the source"
) -> DataFrame:
    """Read ``source`` with exactly the declared columns and types, failing if a column is missing.

    Spark would otherwise fill a missing column with nulls, which the reports would count as zeros. Multi-file Parquet
    and ORC tables are validated lazily, in the partitions each query reads; other sources are validated eagerly. JSON
    omits null fields, so a column only has to appear somewhere in the table, which the first rows usually confirm.
    A malformed JSON record fails any query that reads it.
    """
    if isinstance(source, DataFrame):
        return conform_to_schema(source, schema, name)
    if isinstance(source, JdbcSource):
        return conform_to_schema(
            spark.read.format("jdbc").options(**source.reader_options()).load(),
            schema,
            name,
        )
    return _scan_files(spark, source, schema, name)


class Tables:
    """A catalog of one retailer's source tables, accessed by name: ``tables["stock_daily"]``.

    Each table defaults to the Parquet file or directory ``<folder>/<name>.parquet``; keyword arguments override this.
    File listings are cached on first access, so all steps of a job see the same files.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **sources: Source
    ) -> None:
        unknown = sorted(set(sources) - set(SCHEMAS))
        if unknown:
            raise ValueError(f"unknown tables: {', '.join(unknown)}")
        self.spark = spark
        self._folder = folder
        self._sources = sources
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._scans:
            self._scans[name] = scan_table(
                self.spark, self._source(name), SCHEMAS[name], name
            )
        return self._scans[name]

    def files(self, name: str) -> SourceFiles | None:
        """Return the table's file listing and rows for incremental loads, or None if it is not file-based."""
        source = self._source(name)
        if not isinstance(source, FileSource):
            return None
        metadata_cols = [
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("bytes"),
            F.unix_micros("_metadata.file_modification_time").alias("modified"),
        ]
        # List files before creating the scan, so a file that arrives in between is never listed without its rows.
        files_df = self.spark.read.load(
            source.path, "binaryFile", **source.options
        ).select(*metadata_cols)
        return SourceFiles(
            files_df,
            _scan_files(self.spark, source, SCHEMAS[name], name, metadata_cols),
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest file first, including files that arrive later.

        A file with a missing column raises an error, either up front or when the stream reads it.
        """
        source = self._source(name)
        if not isinstance(source, FileSource):
            raise ValueError(
                f"{name} is not kept in files and cannot be read as a stream"
            )
        if filesystem.list_child_names(self.spark, source.path):
            scan_table(self.spark, source, SCHEMAS[name], name)
        schema = SCHEMAS[name]
        use_sentinels = source.format in absent_columns.FORMATS
        reader = self.spark.readStream.format(source.format)
        reader = reader.schema(
            absent_columns.with_sentinel_defaults(schema) if use_sentinels else schema
        )
        if source.format == "csv":
            reader = reader.options(**_CSV_OPTIONS)
        if source.format == "json":
            reader = reader.options(**_JSON_OPTIONS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = source.path
        if filesystem.is_file(self.spark, path):
            # File streams require a directory or glob, so express a single file as a glob matching only that name.
            parent, slash, file_name = path.rpartition("/")
            path = f"{parent}{slash}{{{file_name}}}"
        df = reader.options(**source.options).load(path)
        return absent_columns.validate_stream(df, schema, name) if use_sentinels else df

    def _source(self, name: str) -> Source:
        if name in self._sources:
            return self._sources[name]
        if self._folder is None:
            raise KeyError(f"no source was given for {name}")
        return FileSource(f"{self._folder}/{name}.parquet")
