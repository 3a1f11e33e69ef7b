"""Build a tokenized training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory. All but the last preserve
the input schema, including extra columns. The first stage drops null or empty texts, and the second drops duplicates.
Rows are not dropped for having a null id or source, and empty input produces an empty result.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.llm.decontamination import drop_contaminated
from shelfpulse.llm.files import require_empty_folder
from shelfpulse.llm.mixing import assign_round_robin_weights, mix_sources
from shelfpulse.llm.quality import drop_low_quality
from shelfpulse.llm.queries import export_tokens, read_table
from shelfpulse.llm.simhash import drop_near_duplicates
from shelfpulse.session import build_session
from shelfpulse.workspace import Scratch, scratch_freed

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match round-robin source weights of 1, 2, 3. Upsampled copies keep their ``doc_id``."""
    return mix_sources(docs, assign_round_robin_weights(docs))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row, including upsampled copies, to a token store and return a listing of its contents."""
    return export_tokens(docs, output)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the shared directory for the next stage.

    The token store is written to ``output``, or to a new shared subdirectory by default. A non-empty ``output`` is
    rejected before the first stage starts. A stage's intermediate tables are cleaned up once its result is stored.
    """
    if output is not None:
        require_empty_folder(spark, output)
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    previous_df = None
    for name, stage in STAGES:
        options = {"output": output} if stage is encode else {}
        with scratch_freed():
            docs = previous_df = scratch.store(
                stage(spark, docs, sf_dir, **options), replacing=previous_df
            )
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %d rows", name, docs.count())
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Clean and mix a corpus, and store it as token ids."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="unused folder for the token store"
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    args = parser.parse_args(argv)
    run(build_session(args.master), args.data, args.output)


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    main()
