"""Predefined reports, each applying one operator with default settings to a full table in a data directory.

The tables are ``documents``, ``pages``, ``embeddings`` and ``benchmark``, each a file or directory ``NAME.parquet``.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.llm.decontamination import find_contamination
from shelfpulse.llm.divergence import audit_sources
from shelfpulse.llm.embedding_dedup import embedding_components
from shelfpulse.llm.hard_negatives import mine_hard_negatives
from shelfpulse.llm.language import (
    identify_document_languages,
    identify_languages,
    train_text_model,
)
from shelfpulse.llm.licenses import scan_licenses
from shelfpulse.llm.mixing import assign_round_robin_weights, plan_mix
from shelfpulse.llm.quality import evaluate_quality
from shelfpulse.llm.repeats import remove_repeats
from shelfpulse.llm.simhash import simhash_components
from shelfpulse.llm.token_store import read_tokens, write_tokens
from shelfpulse.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from shelfpulse.llm.warc import list_captures, read_warc, write_warc
from shelfpulse.workspace import new_run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
ANCHOR_INTERVAL = 100
QUALITY_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(report: str) -> str:
    """Return the DuckDB query that a report is tested against. Only reports expressible in SQL have one."""
    return resources.files(__package__).joinpath(f"{report}.sql").read_text("utf-8")


def _total_span_length(spans: str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses found in each document, their locations, and any differences from the standard text."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in a benchmark 10-gram, with a digest of the matched item ids."""
    hits = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return hits.select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with round-robin source weights 1, 2, 3 and the corpus size preserved."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = plan_mix(docs, assign_round_robin_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read back each document's offset, token count and the CRC-32 of its token ids.

    ``output`` defaults to a new run directory in the shared workspace, and ``tokenizer_dir`` to the
    ``TOKENIZER_DIR`` environment variable.
    """
    output = output or new_run_folder(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        output,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )
    tokens = read_tokens(docs.sparkSession, output)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store and return a manifest read from the written files."""
    return export_tokens(read_table(spark, data_dir, "documents"), output)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hex and the first document in its near-duplicate group."""
    groups = simhash_components(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic measures, whether it is too short or repetitive, and whether it passes all rules."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), measures=QUALITY_MEASURES
    )
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words").alias(
        "base_failed"
    )
    return evaluated.select("doc_id", *QUALITY_MEASURES, base_failed, "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, falling back to its host's links when no rule matches."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def archive_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and return a manifest read from the written files."""
    output = output or new_run_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), output, datetime.now(timezone.utc))
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    refers_to = F.col("original_page_id").alias("refers_to")
    return list_captures(read_warc(spark, output)).select(
        "page_id", "payload_bytes", digest, "record_type", refers_to
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier passages of 100+ bytes, with a digest of what remains."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page, using a text model trained on all other labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_text_model(docs)
    pages = identify_languages(read_table(spark, data_dir, "pages"), model)
    combined = identify_document_languages(docs, model, trained_on=True).unionByName(
        pages, allowMissingColumns=True
    )
    return combined.select("doc_id", *pages.columns)


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives from all rows, using as anchors those whose id is a multiple of ``ANCHOR_INTERVAL``."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % ANCHOR_INTERVAL == 0)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten hardest safe negatives for every hundredth embedding and each of its top five positives."""
    return training_triplets(read_table(spark, data_dir, "embeddings"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's near-duplicate count and the first embedding in its group."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's vocabulary divergence from other sources in the same language, and its distinctive terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


REPORTS = (
    quality_report,
    near_duplicate_groups,
    repeated_passages,
    benchmark_overlap,
    license_findings,
    source_mix,
    token_manifest,
    url_verdicts,
    corpus_languages,
    archive_manifest,
    hard_negatives,
    embedding_groups,
    source_divergence,
)
