"""Language identification for web pages and documents, using Bayesian fusion of text, markup and URL signals.

The posterior of a language is the product of three factors:

* the likelihood of the visible text, under a naive Bayes model of hashed byte n-grams;
* the likelihood of the language declared in the markup. Co-occurrences of declarations and languages are counted on
  the input pages, so a declaration that templates set regardless of content gets little weight;
* a prior from the host's other pages, smoothed hierarchically toward the domain (the host's last two labels), then the
  suffix (its last label), then the corpus. The suffix is thus counted once, and serves as the fallback for new hosts.

All counts are leave-one-out sums of text-only posteriors, so no page is evidence for itself. Likewise, a training
document can be scored with its own n-grams held out, which exposes incorrect labels.

The model is a table and supports any number of languages. It is broadcast in groups of ``GROUP_LANGUAGES`` (64 MiB
each), and the texts are scanned once per group.

A page without letters, markup or a URL is classified from the remaining signals, falling back to the corpus prior.
Ties go to the first language in sorted order. Only trained languages are predicted; if there are none, the language is
null. Every input row produces an output row, regardless of its id.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpulse.llm.batches import Batches, rebatch_by_bytes
from shelfpulse.llm.rows import text_of, utf8_of
from shelfpulse.llm.vectors import matrix, matrix_to_list_array
from shelfpulse.llm.web import declared_language, extract_host, visible_text
from shelfpulse.operators.joins import lookup_join
from shelfpulse.workspace import Scratch

BUCKET_BITS = 16
GROUP_LANGUAGES = 256
PRIOR_PAGES = 5.0

_BUCKETS = 1 << BUCKET_BITS
_MAX_NGRAM_BYTES = 4
# Each byte appears in 2 + 3 + 4 n-grams. Dividing by that keeps naive Bayes from counting it nine times.
_OVERLAP = 9
_CHUNK_BYTES = 1 << 16
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Prior probabilities that a language declaration is correct, missing or incorrect.
_RIGHT, _ABSENT, _WRONG = 0.7, 0.2, 0.1
# Python refuses to parse integers with thousands of digits, and no number this long is a valid code point.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{10,}")
_HOST_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """A naive Bayes model of ``languages``. ``counts`` holds the frequency (``uses``) per ``lang`` and n-gram ``bucket``."""

    languages: tuple[str, ...]
    counts: DataFrame
    smoothing: float


def _log_shares(counts: np.ndarray, totals: np.ndarray, smoothing: float) -> np.ndarray:
    return np.log(
        (1 - smoothing) * np.maximum(counts, 0) / np.maximum(totals, 1)
        + smoothing / _BUCKETS
    )


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all 2-, 3- and 4-byte n-grams of the lowercased words, in chunks of bounded size."""
    unescaped = html.unescape(
        _OVERLONG_CHAR_REFERENCE.sub(" ", text.decode(errors="replace"))
    )
    words = unescaped.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    for start in range(0, len(data), _CHUNK_BYTES):
        ngrams = chunk = data[
            start : start + _CHUNK_BYTES + _MAX_NGRAM_BYTES - 1
        ].astype(np.uint32)
        for offset in range(1, _MAX_NGRAM_BYTES):
            ngrams = (ngrams[:-1] << 8) | chunk[offset:]
            yield (ngrams[:_CHUNK_BYTES] * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS)


def _count_buckets(batches: Batches) -> Batches:
    """Pre-aggregate a task's bucket counts in one array per language, flushing when too many languages are buffered."""
    counts: dict[str, np.ndarray] = {}

    def flush_counts() -> Batches:
        while counts:
            language, bucket_counts = counts.popitem()
            nonzero_buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero_buckets)),
                    "bucket": nonzero_buckets,
                    "uses": bucket_counts[nonzero_buckets],
                }
            )

    for batch in rebatch_by_bytes(batches, "text", 1 << 20):
        buckets_by_language = defaultdict(list)
        for language, text in zip(
            batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            buckets_by_language[language].extend(_hash_ngrams(text))
        for language, buckets in buckets_by_language.items():
            counts[language] = counts.get(language, 0) + np.bincount(
                np.concatenate(buckets), minlength=_BUCKETS
            )
            if len(counts) > GROUP_LANGUAGES:
                yield from flush_counts()
    yield from flush_counts()


def train_text_model(training_df: DataFrame, smoothing: float = 0.01) -> TextModel:
    """Count the n-grams of every ``text`` with a ``lang``. ``smoothing`` is the probability mass spread over all buckets."""
    examples = training_df.select(
        F.col("lang").cast("string"), utf8_of().alias("text")
    ).filter("lang != ''")
    counts = examples.mapInArrow(
        _count_buckets, "lang string, bucket long, uses long"
    ).groupBy("lang", "bucket")
    counts = Scratch(training_df.sparkSession, "language-model").store(
        counts.agg(F.sum("uses").alias("uses"))
    )
    return TextModel(
        tuple(sorted(row.lang for row in counts.select("lang").distinct().collect())),
        counts,
        smoothing,
    )


class _Scorer:
    """A per-task naive Bayes text scorer."""

    def __init__(self, counts: np.ndarray, smoothing: float) -> None:
        self._counts = counts
        self._totals = counts.sum(axis=0, dtype=np.float64)
        self._smoothing = smoothing
        self._log_shares = _log_shares(
            counts, self._totals.astype(np.float32), smoothing
        )
        self._own = np.zeros(_BUCKETS, np.int64)

    def score(self, text: bytes, label_idx: int | None) -> np.ndarray:
        """Return the log likelihood per language, using leave-one-out counts for the training label ``label_idx``."""
        log_likelihoods = np.zeros(len(self._totals))
        chunks = list(_hash_ngrams(text))
        for buckets in chunks:
            log_likelihoods += np.ones(len(buckets)) @ self._log_shares.take(
                buckets, axis=0
            )
        if label_idx is not None:
            log_likelihoods[label_idx] = self._without_itself(chunks, label_idx)
        return log_likelihoods / _OVERLAP

    def _without_itself(self, chunks: list[np.ndarray], label_idx: int) -> float:
        for buckets in chunks:
            np.add.at(self._own, buckets, 1)
        remaining_counts = (
            self._counts[buckets, label_idx] - self._own.take(buckets)
            for buckets in chunks
        )
        remaining_total = self._totals[label_idx] - sum(map(len, chunks))
        log_likelihood = sum(
            _log_shares(counts, remaining_total, self._smoothing).sum()
            for counts in remaining_counts
        )
        for buckets in chunks:
            self._own[buckets] = 0
        return log_likelihood


def _broadcast_language_group(
    model: TextModel, languages: tuple[str, ...]
) -> Broadcast:
    group_counts = model.counts.filter(
        F.col("lang").between(languages[0], languages[-1])
    )
    # Collect one row per language in the narrowest types to keep the result close to the size of the matrix.
    entry = F.struct(
        F.col("bucket").cast("int").alias("bucket"),
        F.col("uses").cast("float").alias("uses"),
    )
    rows = group_counts.groupBy("lang").agg(F.collect_list(entry)).toArrow()
    counts = np.zeros((_BUCKETS, len(languages)), np.float32)
    for language, entries in zip(*rows.columns, strict=True):
        buckets, bucket_counts = entries.values.flatten()
        counts[buckets.to_numpy(), languages.index(language.as_py())] = (
            bucket_counts.to_numpy()
        )
    return model.counts.sparkSession.sparkContext.broadcast((counts, model.smoothing))


def _score_language_group(
    df: DataFrame,
    languages: tuple[str, ...],
    broadcast_model: Broadcast,
    output_schema: StructType,
) -> DataFrame:
    """Append the scores for ``languages`` to ``likelihoods``, which must be the last column of ``output_schema``."""
    language_to_idx = {language: idx for idx, language in enumerate(languages)}

    def score_texts(batches: Batches) -> Batches:
        scorer = _Scorer(*broadcast_model.value)
        for batch in rebatch_by_bytes(batches, "text", 4 << 20):
            scores = map(
                scorer.score,
                batch["text"].to_pylist(),
                map(language_to_idx.get, batch["label"].to_pylist()),
            )
            likelihoods = matrix_to_list_array(
                np.hstack([matrix(batch["likelihoods"]), list(scores)])
            )
            yield batch.select(output_schema.names[:-1]).append_column(
                "likelihoods", likelihoods
            )

    return df.mapInArrow(score_texts, output_schema)


def _with_likelihoods(df: DataFrame, model: TextModel, scratch: Scratch) -> DataFrame:
    """Replace ``text`` and ``label`` with the text's log ``likelihoods``."""
    df = df.withColumns(
        {"text": utf8_of(), "likelihoods": F.array().cast("array<double>")}
    )
    checkpoint = None
    *earlier_groups, last_group = (
        model.languages[n : n + GROUP_LANGUAGES]
        for n in range(0, len(model.languages), GROUP_LANGUAGES)
    )
    for languages in earlier_groups:
        broadcast_model = _broadcast_language_group(model, languages)
        df = checkpoint = scratch.store(
            _score_language_group(df, languages, broadcast_model, df.schema),
            replacing=checkpoint,
        )
        broadcast_model.destroy()
    return _score_language_group(
        df,
        last_group,
        _broadcast_language_group(model, last_group),
        df.drop("text", "label").schema,
    )


def _softmax(df: DataFrame, logits_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the softmax of the array column ``logits_col``."""
    max_logits = F.array_repeat(F.array_max(logits_col), F.size(logits_col))
    unnormalized_df = df.withColumn(
        output_col,
        F.zip_with(
            logits_col, max_logits, lambda logit, max_logit: F.exp(logit - max_logit)
        ),
    )
    probabilities = F.aggregate(
        output_col,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(output_col, lambda p: p / total),
    )
    return unnormalized_df.withColumn(output_col, probabilities)


def _sum_posteriors_by(df: DataFrame, key: str, posteriors_col: str) -> DataFrame:
    """Return the element-wise sum of ``posteriors_col`` and the page count it represents for each ``key``."""
    sums = (
        df.select(key, F.posexplode(posteriors_col))
        .groupBy(key, "pos")
        .agg(F.sum("col").alias("pages"))
    )
    ordered_counts = F.sort_array(F.collect_list(F.struct("pos", "pages")))["pages"]
    return sums.groupBy(key).agg(
        F.sum("pages").alias(f"{key}_pages"), ordered_counts.alias(f"{key}_counts")
    )


def _leave_one_out_counts(counts: Column) -> Column:
    return F.zip_with(
        counts,
        "own",
        lambda total, posterior: F.greatest(total - posterior, F.lit(0.0)),
    )


def _smoothed_language_prior(
    counts: Column, num_pages: Column, parent_prior: Column, prior_pages: float
) -> Column:
    """Return a group's leave-one-out language distribution, with ``prior_pages`` pseudo-counts from ``parent_prior``."""
    return F.zip_with(
        _leave_one_out_counts(counts),
        parent_prior,
        lambda n, p: (n + prior_pages * p) / (num_pages - 1 + prior_pages),
    )


def _host_counts(evidence: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each host's page counts and summed posteriors at the host, domain and suffix levels."""
    parent_levels = {
        "domain": F.substring_index("host", ".", -2),
        "suffix": F.substring_index("host", ".", -1),
    }
    joined = hosts = scratch.store(
        _sum_posteriors_by(
            evidence.filter("host IS NOT NULL"), "host", "own"
        ).withColumns(parent_levels)
    )
    for level in parent_levels:
        joined = lookup_join(
            joined, _sum_posteriors_by(hosts, level, "host_counts"), level
        )
    return joined


def _declaration_likelihoods(totals: np.ndarray, prior_pages: float) -> Column:
    """Return the likelihood of the page's declaration (``claim``) per language. ``totals`` sums all pages' posteriors."""
    num_languages = len(totals)
    declared_idx = F.col("claim")

    def add_pseudo_counts(num_pages: Column, language_idx: Column) -> Column:
        prior = (
            F.when(declared_idx == num_languages + 1, _ABSENT)
            .when(declared_idx == language_idx + 1, _RIGHT)
            .otherwise(_WRONG / num_languages)
        )
        return num_pages + prior_pages * prior

    joint_counts = F.transform(
        _leave_one_out_counts(F.col("claim_counts")), add_pseudo_counts
    )
    return F.zip_with(
        joint_counts,
        _leave_one_out_counts(F.lit(totals)),
        lambda count, total: count / (total + prior_pages),
    )


def _predict_languages(
    df: DataFrame, model: TextModel, prior_pages: float
) -> DataFrame:
    """Predict each row's language. The columns must be id, host, declared language, text and training label, in order."""
    if prior_pages <= 0:
        raise ValueError("prior_pages must be above 0")
    features = df.toDF("id", "host", "declared", "text", "label")
    features = features.withColumns(
        {"id": F.col("id").cast("long"), "host": F.nullif(F.col("host"), F.lit(""))}
    )
    passthrough_columns = F.col("id").alias(df.columns[0]), "host", "declared"
    if not model.languages:
        null_predictions = (
            "string(NULL) AS text_language",
            "string(NULL) AS language",
            "double(NULL) AS confidence",
        )
        return features.select(*passthrough_columns, *map(F.expr, null_predictions))

    scratch = Scratch(df.sparkSession, "language")
    num_languages = len(model.languages)
    language_names = F.lit(list(model.languages))
    # 0 means a language not in the model, 1 to num_languages a known one, and num_languages + 1 no declaration.
    declared_idx = F.coalesce(
        F.array_position(language_names, F.col("declared")), F.lit(num_languages + 1)
    ).cast("int")
    evidence = _softmax(
        _with_likelihoods(features, model, scratch), "likelihoods", "own"
    )
    evidence = scratch.store(evidence.withColumn("claim", declared_idx))
    declaration_counts = scratch.store(_sum_posteriors_by(evidence, "claim", "own"))
    corpus_stats = _sum_posteriors_by(
        declaration_counts.withColumn("corpus", F.lit(True)), "corpus", "claim_counts"
    ).first()
    totals = (
        np.array(corpus_stats.corpus_counts)
        if corpus_stats
        else np.zeros(num_languages)
    )

    corpus_prior = _smoothed_language_prior(
        F.lit(totals),
        F.lit(float(totals.sum())),
        F.array_repeat(F.lit(1 / num_languages), num_languages),
        prior_pages,
    )
    fused = lookup_join(
        evidence.withColumn("prior", corpus_prior), declaration_counts, "claim"
    )
    fused = lookup_join(fused, _host_counts(evidence, scratch), "host")
    for level in _HOST_LEVELS:
        level_prior = _smoothed_language_prior(
            F.col(f"{level}_counts"),
            F.col(f"{level}_pages"),
            F.col("prior"),
            prior_pages,
        )
        fused = fused.withColumn("prior", F.coalesce(level_prior, "prior"))
    context_log_probs = F.zip_with(
        "prior",
        _declaration_likelihoods(totals, prior_pages),
        lambda a, b: F.log(a * b),
    )
    fused = _softmax(
        fused.withColumn(
            "logs", F.zip_with(context_log_probs, "likelihoods", lambda a, b: a + b)
        ),
        "logs",
        "fused",
    )

    def get_top_language(scores_col: str) -> Column:
        return F.element_at(
            language_names,
            F.array_position(scores_col, F.array_max(scores_col)).cast("int"),
        )

    has_text_signal = F.array_min("likelihoods") < F.array_max("likelihoods")
    text_language = F.when(has_text_signal, get_top_language("likelihoods")).alias(
        "text_language"
    )
    prediction_columns = get_top_language("fused").alias("language"), F.array_max(
        "fused"
    ).alias("confidence")
    return fused.select(*passthrough_columns, text_language, *prediction_columns)


def identify_languages(
    pages: DataFrame, model: TextModel, prior_pages: float = PRIOR_PAGES
) -> DataFrame:
    """Return ``page_id``, ``host``, ``declared``, ``text_language``, ``language`` and ``confidence`` for every page.

    ``text_language`` is the text-only prediction, or null if the text is uninformative. ``prior_pages`` is the weight,
    as a pseudo-count of pages, that each level of the hierarchy gives to its parent.
    """
    host = F.regexp_replace(extract_host(), r"(?s)^.*@|\.?(:\d*+)?\z", "")
    features = pages.select(
        "page_id", host, declared_language(), visible_text(), F.lit(None).cast("string")
    )
    return _predict_languages(features, model, prior_pages)


def identify_document_languages(
    docs: DataFrame,
    model: TextModel,
    prior_pages: float = PRIOR_PAGES,
    trained_on: bool = False,
) -> DataFrame:
    """Identify the languages of plain documents, like :func:`identify_languages` but keyed by ``doc_id``.

    Documents have no declared language, and ``source`` is used as the host. Set ``trained_on`` if ``model`` was trained
    on these same rows, so that each is scored leave-one-out.
    """
    null_string = F.lit(None).cast("string")
    label = F.col("lang").cast("string") if trained_on else null_string
    return _predict_languages(
        docs.select("doc_id", text_of("source"), null_string, "text", label),
        model,
        prior_pages,
    )
