"""Tests for the built-in reports on full sample tables and the pipeline on a corpus with injected bad records."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfpulse.llm import queries
from shelfpulse.llm.__main__ import main
from shelfpulse.llm.token_store import read_tokens
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df

ITEM = generate_text(99, 30)
CLEAN_ROWS = [(n, "ab"[n % 2], generate_text(n, 100)) for n in range(12)] + [
    (None, None, generate_text(50, 1200))
]
INJECTED_ROWS = {
    "quality_rules": [(20, "a", text) for text in EDGE_CASE_TEXTS]
    + [(21, "a", "spam " * 50_000)],
    "near_duplicates": [
        CLEAN_ROWS[0],
        (22, "b", CLEAN_ROWS[1][2]),
        (23, "b", CLEAN_ROWS[2][2].replace("a", "A").replace(" ", "  ")),
    ],
    "decontamination": [(24, "a", f"{generate_text(60, 80)} {ITEM}")],
}


@pytest.fixture(scope="module")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


def write_corpus(spark, data_dir: str, rows: list[tuple]) -> str:
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, source string, text string", rows)
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir


@pytest.mark.parametrize(
    "name", sorted(file.stem for file in Path(queries.__file__).parent.glob("*.sql"))
)
def test_report_matches_reference_sql(spark, small_dir, name):
    result_df = getattr(queries, name)(spark, small_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{small_dir}/{table}.parquet')"
            )
        expected = connection.sql(queries.get_reference_sql(name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_cli_writes_report_alongside_archive_files(spark, small_dir, output):
    main(["archive_manifest", "--data", small_dir, "--output", output])
    manifest_df = spark.read.parquet(f"{output}/archive_manifest")
    assert manifest_df.count() == queries.read_table(spark, small_dir, "pages").count()
    assert list(Path(output, "archive_manifest_files").rglob("*.warc.gz"))


def test_each_stage_removes_only_its_injected_rows(spark, output):
    remaining_rows = [
        *CLEAN_ROWS,
        *(row for rows in INJECTED_ROWS.values() for row in rows),
    ]
    docs_df = input_df = queries.read_table(
        spark, write_corpus(spark, output, remaining_rows), "documents"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, output).write.parquet(f"{output}/{name}")
        docs_df = spark.read.parquet(f"{output}/{name}")
        assert docs_df.schema == input_df.schema
        if name in INJECTED_ROWS:
            remaining_rows = list(
                (Counter(remaining_rows) - Counter(INJECTED_ROWS[name])).elements()
            )
            assert_same_rows(
                docs_df.select("doc_id", "source", "text").collect(), remaining_rows
            )

    mixed_rows = sorted(
        docs_df.collect(), key=lambda row: (row.doc_id is None, row.doc_id)
    )
    assert Counter(row.source for row in mixed_rows) == {"a": 4, "b": 8, None: 1}
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    ids = [
        np.array([*tokenizer.encode(row.text).ids, queries.END_ID], "<u4")
        for row in mixed_rows
    ]
    offsets = [0, *accumulate(map(len, ids))]
    expected = [
        (row.doc_id, offsets[n], len(ids[n]), zlib.crc32(ids[n]))
        for n, row in enumerate(mixed_rows)
    ]
    assert_same_rows(corpus_pipeline.encode(spark, docs_df, output).collect(), expected)


def test_pipeline_handles_empty_input(spark, output):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, output, []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )


def test_pipeline_cli_writes_tokens_to_output_dir_and_refuses_overwrite(spark, output):
    args = [
        "--data",
        write_corpus(spark, output, [CLEAN_ROWS[0], (1, "a", None)]),
        "--output",
        f"{output}/tokens",
    ]
    corpus_pipeline.main(args)
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(args)
    assert [
        (row.doc_id, row.start)
        for row in read_tokens(spark, f"{output}/tokens").collect()
    ] == [(0, 0)]
