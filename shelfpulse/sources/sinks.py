"""Output writers for users and downstream systems."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfpulse.sources import filesystem

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# The CSV options preserve padding, multiline labels and the distinction between '' and null on a round trip.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIME_FORMAT,
    },
}
FORMATS = tuple(_FORMAT_OPTIONS)
# Name prefixes of entries left by a completed or interrupted Spark write, excluding partition directories.
_SPARK_PREFIXES = ("part-", ".part-", "_", "._", ".spark-")


def write_output(
    df: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to ``<folder>/<name>``, overwriting any previous output and preserving sort order.

    Fails without writing if the directory contains unrelated files, such as a user's annotated copy.
    """
    path = f"{folder}/{name}"
    allowed_prefixes = (*_SPARK_PREFIXES, *(f"{column}=" for column in partition_by))
    for entry in filesystem.list_child_names(df.sparkSession, path):
        if not entry.startswith(allowed_prefixes):
            raise FileExistsError(
                f"{path} holds {entry}, which is not part of an earlier output"
            )
    writer = (
        df.write.mode("overwrite")
        .format(file_format)
        .options(**_FORMAT_OPTIONS[file_format])
    )
    writer.partitionBy(*partition_by).save(path)


def read_output(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read an output written by :func:`write_output`."""
    return spark.read.load(
        f"{folder}/{name}", file_format, schema, **_FORMAT_OPTIONS[file_format]
    )


@dataclass(frozen=True)
class ReportFolder:
    """The outputs of one report, stored in the ``report_date=...`` partition of each table under ``output``."""

    output: str
    report_date: date
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"the format must be one of {', '.join(FORMATS)}, not {self.file_format!r}"
            )

    def write(
        self, table_name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table's partition for this report date, even if ``df`` is empty."""
        write_output(
            df, self.output, self._partition(table_name), self.file_format, partition_by
        )

    def read(
        self, spark: SparkSession, table_name: str, schema: StructType
    ) -> DataFrame:
        return read_output(
            spark, self.output, self._partition(table_name), schema, self.file_format
        )

    def _partition(self, table_name: str) -> str:
        return f"{table_name}/report_date={self.report_date.isoformat()}"
