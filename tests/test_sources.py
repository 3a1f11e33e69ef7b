"""Tests for reading source tables and parsing sheets."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfpulse import FileSource, JdbcSource, Tables
from shelfpulse.operators.funnel import filter_by_period
from shelfpulse.operators.managers import manager_lookup
from shelfpulse.plans.common import PARAMS
from shelfpulse.plans.registry import discover_queries, build_reference_sql
from shelfpulse.sources import filesystem, sheets
from shelfpulse.sources.frames import MissingColumnsError
from shelfpulse.sources.schemas import SCHEMAS
from shelfpulse.sources.sheets import (
    sheet_field,
    parse_sheet_lines,
    repartition_text_chunks,
)
from shelfpulse.sources.sinks import TIME_FORMAT
from shelfpulse.sources.tables import scan_table
from shelfpulse.workspace import Scratch, materialize, scratch_freed, get_shared_folder
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    get_executed_plan,
    count_scanned_rows,
    make_source_df,
    corrupt_file,
)
from tests.worked_example import make_dropped_file


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_files_are_read_by_column_name_with_declared_schema(
    spark, awkward_dir, output, file_format
):
    funnel = Tables(spark, awkward_dir)["funnel_daily"]
    reordered_df = funnel.selectExpr("1 AS surplus", *reversed(funnel.columns))
    reordered_df.write.save(
        output, file_format, header=True, timestampNTZFormat=TIME_FORMAT
    )
    loaded_df = Tables(spark, funnel_daily=FileSource(output, file_format))[
        "funnel_daily"
    ]
    assert loaded_df.schema == SCHEMAS["funnel_daily"]
    assert_same_rows(loaded_df.collect(), funnel.collect())


def test_missing_columns_raise_instead_of_reading_as_null(spark, example_dir, output):
    Tables(spark, example_dir)["funnel_daily"].drop("clicks", "dt").write.parquet(
        output
    )
    tables = Tables(spark, funnel_daily=FileSource(output))
    with pytest.raises(
        MissingColumnsError, match="funnel_daily lacks required columns: dt, clicks"
    ):
        tables["funnel_daily"]
    with pytest.raises(MissingColumnsError):
        tables.stream("funnel_daily")


@pytest.mark.parametrize(
    ("table", "column", "query"),
    [
        ("stock_daily", "qty", "stock_snapshot_ingest"),
        ("stock_daily", "item_id", "outlier_report"),
        ("stock_daily", "dt", "closing_stock"),
        ("listings", "marketplace", "primary_listing"),
        ("funnel_daily", "dt", "funnel_totals"),
        ("funnel_daily", "dt", "funnel_ingest"),
        ("funnel_daily", "loaded_at", "funnel_ingest"),
        ("sale_ledger", "commission_pct", "sales_commission"),
        ("listings", "prices", "site_price"),
    ],
)
@pytest.mark.parametrize("faulty", [0, 1])
def test_column_missing_from_any_file_raises(
    spark, awkward_dir, tmp_path, table, column, query, faulty
):
    arrow_table = pq.read_table(f"{awkward_dir}/{table}.parquet")
    for part in range(2):
        pq.write_table(
            arrow_table.drop_columns(column) if part == faulty else arrow_table,
            tmp_path / f"{part}.parquet",
        )
    with pytest.raises(Exception, match=f"{table} lacks required columns: {column}"):
        discover_queries()[query](
            spark, Tables(spark, awkward_dir, **{table: FileSource(str(tmp_path))})
        ).collect()


@pytest.mark.parametrize("table", SCHEMAS)
def test_all_null_columns_count_as_present(spark, awkward_dir, tmp_path, table):
    pq.write_table(
        pq.read_table(f"{awkward_dir}/{table}.parquet").slice(0, 1),
        tmp_path / "0.parquet",
    )
    pq.write_table(make_arrow_table(table, [{}]), tmp_path / "1.parquet")
    assert Tables(spark, **{table: FileSource(str(tmp_path))})[table].count() == 2


def test_schema_validation_scans_no_rows_of_valid_files(
    spark, example_dir, output, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    stock = Tables(spark, example_dir)["stock_daily"]
    stock.repartition(3).write.partitionBy("dt").parquet(output)
    assert (
        count_scanned_rows(
            Tables(spark, stock_daily=FileSource(output))["stock_daily"], output
        )
        == stock.count()
    )


def test_weekly_query_prunes_partitions_outside_period(
    spark, sample_dir, output, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    funnel = Tables(spark, sample_dir)["funnel_daily"]
    funnel.write.partitionBy("dt").parquet(output)
    for file in list_data_files(output):
        if (
            not f"dt={PARAMS.period.start}"
            <= file.parent.name
            <= f"dt={PARAMS.period.end}"
        ):
            corrupt_file(file)

    tables = Tables(spark, sample_dir, funnel_daily=FileSource(output))
    weekly_totals = discover_queries()["funnel_totals"](spark, tables)
    assert (
        count_scanned_rows(weekly_totals, output)
        == filter_by_period(funnel, PARAMS.period).count()
    )
    for name in ("funnel_totals", "outlier_report"):
        assert_matches_sql(
            discover_queries()[name](spark, tables),
            sample_dir,
            build_reference_sql(name),
        )
    plan = get_executed_plan(
        filter_by_period(tables["funnel_daily"], PARAMS.period)
        .filter("orders > 5")
        .select("clicks")
    )
    assert (
        "GreaterThan(orders,5)], ReadSchema: struct<clicks:bigint,orders:bigint,loaded_at:timestamp_ntz>"
        in plan
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
@pytest.mark.parametrize("column", ["clicks", "carts", "loaded_at"])
@pytest.mark.parametrize("faulty", [0, 1, 2])
def test_partition_with_missing_column_fails_only_queries_that_read_it(
    spark, output, file_format, column, faulty
):
    days = [date(2026, 4, 6), date(2026, 4, 7), None]
    for index, day in enumerate(days):
        df = make_source_df(spark, "funnel_daily", [{"dt": day, "clicks": 1}]).drop(
            column if index == faulty else ""
        )
        df.write.save(output, file_format, "append", "dt")
    funnel = Tables(spark, funnel_daily=FileSource(output, file_format))["funnel_daily"]
    assert funnel.schema == SCHEMAS["funnel_daily"]
    in_faulty_partition = F.col("dt").eqNullSafe(days[faulty])
    clicks_df = funnel.filter("clicks > 0").select("dt", "clicks")
    assert clicks_df.filter(~in_faulty_partition).count() == 2
    with pytest.raises(
        Exception, match=f"funnel_daily lacks required columns: {column} in .*dt="
    ):
        clicks_df.filter(in_faulty_partition).count()


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_opening_text_table_reads_only_first_file(
    spark, output, configure, file_format
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    values = {
        "dt": "date_add(DATE '2026-04-06', int(id % 3))",
        "loaded_at": "TIMESTAMP_NTZ '2026-04-10 00:00:00'",
    }
    exprs = (
        f"CAST({values.get(c.name, 1)} AS {c.dataType.simpleString()}) {c.name}"
        for c in SCHEMAS["funnel_daily"]
    )
    df = (
        spark.range(0, 30_000, numPartitions=1)
        .filter("id % 3 = 0 OR id < 30")
        .selectExpr(*exprs)
    )
    df.write.save(
        output, file_format, partitionBy="dt", header=True, compression="gzip"
    )
    corrupt_file(next(Path(output, "dt=2026-04-08").glob("part-*")))

    funnel = Tables(spark, funnel_daily=FileSource(output, file_format))["funnel_daily"]
    assert funnel.filter("dt = DATE '2026-04-07'").agg(F.sum("clicks")).first()[0] == 10
    with pytest.raises(Exception, match="dt=2026-04-08"):
        funnel.agg(F.sum("clicks")).first()


def test_json_column_must_appear_in_at_least_one_record(spark, tmp_path):
    file = tmp_path / "owners.json"
    lines_without_manager = '{"group_code": "001", "brand": "Acme"}\n' * 1500
    file.write_text(lines_without_manager)
    with pytest.raises(MissingColumnsError, match="manager_name"):
        scan_table(spark, FileSource(str(file), "json"), SCHEMAS["group_owners"])
    file.write_text(lines_without_manager + '{"manager_name": null}\n')
    assert (
        scan_table(
            spark, FileSource(str(file), "json"), SCHEMAS["group_owners"]
        ).count()
        == 1501
    )


def test_malformed_json_line_raises_unless_parse_mode_allows_it(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "owners.json").write_text(
        '{"group_code": "001", "brand": "Acme", "manager_name": "Ann"}\n{"brand": "A'
    )
    with pytest.raises(Exception, match="owners.json"):
        scan_table(
            spark, FileSource(str(tmp_path), "json"), SCHEMAS["group_owners"]
        ).collect()
    lenient_source = FileSource(str(tmp_path), "json", {"mode": "DROPMALFORMED"})
    assert scan_table(spark, lenient_source, SCHEMAS["group_owners"]).collect() == [
        ("001", "Acme", "Ann")
    ]


def test_partition_columns_count_as_present(spark, example_dir, tmp_path):
    funnel = Tables(spark, example_dir)["funnel_daily"]
    folder = str(tmp_path / "by day, 100%")
    funnel.write.partitionBy("dt", "loaded_at").parquet(folder)
    assert_same_rows(
        Tables(spark, funnel_daily=FileSource(folder))["funnel_daily"].collect(),
        funnel.collect(),
    )


def test_unknown_table_is_rejected(spark):
    with pytest.raises(ValueError, match="unknown tables: funel"):
        Tables(spark, funel=FileSource("anywhere"))


def test_jdbc_read_is_partitioned_and_enforces_schema(spark):
    # The URL and password are dummy values, and the Spark reader is mocked.
    source = JdbcSource(
        "jdbc:example://host/db",
        "owners",
        "dt",
        date(2026, 1, 1),
        date(2026, 4, 1),
        16,
        {"password": "made-up"},
    )
    session = MagicMock()
    options = session.read.format.return_value.options
    options.return_value.load.return_value = spark.sql(
        "SELECT 'Ann' MANAGER_NAME, 'Acme' BRAND, 7 GROUP_CODE"
    )

    assert scan_table(session, source, SCHEMAS["group_owners"]).collect() == [
        ("7", "Acme", "Ann")
    ]
    session.read.format.assert_called_once_with("jdbc")
    partition_options = {
        "partitionColumn": "dt",
        "lowerBound": "2026-01-01",
        "upperBound": "2026-04-01",
        "numPartitions": "16",
    }
    assert options.call_args.kwargs.items() >= partition_options.items()
    assert "made-up" not in repr(source)


def test_long_text_is_chunked_across_partitions_without_splitting_tokens(
    spark, as_on_a_cluster
):
    text = "".join(f"{number}\N{GRINNING FACE}" for number in range(300_000))
    files = make_source_df(spark, "dropped_files", [make_dropped_file(1, "any", text)])
    chunks_df = repartition_text_chunks(
        files, ["file_no"], unbroken="[0-9]*+"
    ).withColumn("task", F.spark_partition_id())
    chunks = sorted(chunks_df.collect())
    assert "".join(chunk.text for chunk in chunks) == text
    assert sum(len(re.findall("[0-9]+", chunk.text)) for chunk in chunks) == 300_000
    assert len({chunk.task for chunk in chunks}) > 4


@pytest.mark.parametrize(
    "name",
    [
        "photo_audit",
        "photo_counts_for_ids",
        "card_cache_load",
        "manager_lookup_load",
        "depot_stock_totals",
    ],
)
def test_results_do_not_depend_on_chunk_boundaries(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(sheets, "CHUNK_LENGTH", 3)
    assert_matches_sql(
        discover_queries()[name](spark, awkward_dir),
        awkward_dir,
        build_reference_sql(name),
    )


@pytest.mark.parametrize("chunk_length", [1, 10, 1000])
def test_sheet_parsing_skips_headers_and_empty_lines_and_pads_missing_fields(
    spark, monkeypatch, chunk_length
):
    monkeypatch.setattr(sheets, "CHUNK_LENGTH", chunk_length)
    texts = ['\r\nkey;value\r\na;"b;c"\r\n\r\nd\n;\n', "only a header", "", None]
    files = make_source_df(
        spark,
        "dropped_files",
        [make_dropped_file(n, "any", text) for n, text in enumerate(texts)],
    )
    lines = parse_sheet_lines(files).orderBy("line_no")
    assert lines.select(sheet_field(1), sheet_field(2)).collect() == [
        ("a", '"b'),
        ("d", ""),
        ("", ""),
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Retail group;Группа;Manager;ФИО\nx;Hats;y; Ann ", [("hats", "Ann")]),
        ("группа;фио;ГРУППА\nx;Ann;Hats", [("hats", "Ann")]),
        ("группа;фио\nHats;Ann\n HATS ;Bo\nhats;\nhats", [("hats", "Bo")]),
        ("группа;фио\nHats;Ann\nHats; \n ;Bo", [("hats", "")]),
    ],
)
def test_manager_sheet(spark, text, expected):
    files = [
        make_dropped_file(2, "managers", text),
        make_dropped_file(1, "managers", "группа;фио\nOld;Edition"),
    ]
    assert (
        manager_lookup(make_source_df(spark, "dropped_files", files)).collect()
        == expected
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        ["группа;фио\nOld;Edition", None],
        ["группа;note\nHats;Ann"],
        ["note;фио\nHats;Ann"],
    ],
)
def test_unusable_manager_sheet_logs_warning_and_returns_no_rows(spark, caplog, texts):
    files = make_source_df(
        spark,
        "dropped_files",
        [make_dropped_file(n, "managers", text) for n, text in enumerate(texts)],
    )
    assert manager_lookup(files).collect() == []
    assert [record.levelname for record in caplog.records] == ["WARNING"]


def test_materialize_checkpoints_to_shared_folder(spark):
    checkpoint = (
        materialize(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert get_shared_folder(spark) in checkpoint


def test_scratch_cleanup_deletes_only_tables_of_jobs_started_in_scope(spark):
    outer_scratch = Scratch(spark, "outer")
    with scratch_freed():
        inner_df = Scratch(spark, "inner").store(spark.range(3))
        outer_df = outer_scratch.store(inner_df)
    assert [
        filesystem.exists(spark, df.inputFiles()[0]) for df in (inner_df, outer_df)
    ] == [False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
