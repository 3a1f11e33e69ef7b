"""Finding license texts and notices by conditional compression.

Documents with legal cue words are picked out by a built-in expression, and only their texts reach Python. The words
around each cue form a block. The block is compressed once alone and once with each template as a Zstandard raw
dictionary. Templates are ranked by the bytes they save, as a share of what they save on their own text. The winners are
then compared with the block word by word; if none fits, the next in rank take their turn, since sibling licenses
compress almost alike. The rest of the block is searched again, so several licenses can be found in it. Long templates
go first, so that a notice which a license only quotes is not reported.

A license is *stated* if its wording differs only in parts that its template marks as variable. It is *modified* if
other words differ, or if the sentences around it add terms (:mod:`license_context`), and *denied* after a "not".
The patterns are English, and no substitute for legal advice.

A null or empty text has no findings. Every row gets a result row, whatever its id. Between templates that fit equally
well, the first listed wins.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.llm.batches import Batches, rebatch_by_bytes, merge_spans
from shelfpulse.llm.license_context import (
    MODIFIED,
    STATED,
    Finding,
    resolve_matches_in_context,
)
from shelfpulse.llm.license_texts import TEMPLATES
from shelfpulse.llm.license_wording import (
    MAX_NAME_WORDS,
    WORD,
    Match,
    Template,
    CompiledTemplate,
    join_padded,
    tokenize,
)
from shelfpulse.llm.rows import text_of

# Beginnings of words, of which every template has at least one.
KEYWORD_PREFIXES = (
    *(
        "licen",
        "unlicen",
        "copyright",
        "rights",
        "permi",
        "warrant",
        "liab",
        "redistribut",
        "software",
        "commons",
    ),
    *("cc", "gpl", "lgpl", "agpl", "gfdl", "fdl", "mpl"),
)
MIN_SIMILARITY = 0.8
MAX_CANDIDATES = 8

# Templates of up to so many words are notices, and of up to so many short licenses.
_SIZE_CLASSES = (24, 512)
_CHOICE_WORDS = 16
# A text that shares most words with a template saves several times this share; others are not worth aligning.
_MIN_COMPRESSION_SAVING = 0.1
_COMPRESSION_LEVEL = 3
_MAX_CACHED_WORDS = 1 << 20
_FINDINGS_SCHEMA = (
    "doc_id long, findings array<struct<license: string, start: long, stop: long, saving: double,"
    " similarity: double, missing: array<string>, added: array<string>, status: string>>"
)


class _Hit(NamedTuple):
    match: Match
    template: Template
    saving: float


def _build_compressor(dictionary: str, block_words: int) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=16 * block_words,
        min_match=4,
        strategy=zstandard.STRATEGY_LAZY,
        write_content_size=False,
    )
    raw = zstandard.ZstdCompressionDict(
        dictionary.encode().rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw, compression_params=settings)


def _find_keyword_positions(words: Sequence[str], cues: tuple[str, ...]) -> list[int]:
    return [at for at, word in enumerate(words) if word.startswith(cues)]


def _keyword_context_radius(words: Sequence[str], cues: tuple[str, ...]) -> int:
    """How far around each cue one must look to see the whole of a template's standard text."""
    found = _find_keyword_positions(words, cues)
    if not found:
        raise ValueError(
            f"no cue word is in the template that starts {' '.join(words[:8])!r}"
        )
    return max(
        found[0],
        len(words) - found[-1],
        *((b - a + 1) // 2 for a, b in pairwise(found)),
    )


def turn_of(wording: CompiledTemplate) -> tuple[bool, int]:
    """Long licenses are searched for first, then short ones, then notices, and last those that are vague."""
    return wording.template.vague, -bisect(_SIZE_CLASSES, len(wording.words) - 1)


class _TemplateRanker:
    """Templates that compete for the same blocks, each with its own compressor."""

    def __init__(
        self,
        wordings: list[CompiledTemplate],
        cues: tuple[str, ...],
        min_similarity: float,
        winners: int,
    ) -> None:
        self._wordings, self._winners = wordings, winners
        longest = max(len(wording.words) for wording in wordings)
        # In a notice, every word names the license.
        is_notice = longest <= _SIZE_CLASSES[0]
        self._min_similarity = 1 if is_notice else min_similarity
        leeway = _CHOICE_WORDS if is_notice else MAX_NAME_WORDS
        self._reach = leeway + max(
            _keyword_context_radius(wording.words, cues) for wording in wordings
        )
        self._overlap = int(longest / min_similarity) + 4 * MAX_NAME_WORDS
        self._least_words = (
            min(len(wording.fixed_words) for wording in wordings) * self._min_similarity
        )
        self._plain = _build_compressor("", 2 * self._overlap)
        self._primed = [
            _build_compressor(
                join_padded(one.every_word + one.words), 2 * self._overlap
            )
            for one in wordings
        ]
        self._own_savings = [
            max(self._savings(join_padded(one.words), [k])[0], 1)
            for k, one in enumerate(wordings)
        ]
        # Legal boilerplate repeats word for word, within documents and across them.
        self._best_in = lru_cache(_MAX_CACHED_WORDS // self._overlap)(
            self._rank_and_confirm
        )

    def _savings(self, block: str, numbers: Sequence[int]) -> list[int]:
        data = block.encode()
        alone = len(self._plain.compress(data))
        return [alone - len(self._primed[number].compress(data)) for number in numbers]

    def _first_confirmed(
        self,
        block: str,
        ranking: list[int],
        shares: list[float],
        confirm: Callable[[CompiledTemplate], Match | None],
    ) -> _Hit | None:
        """The best of the first winners that fit. Siblings that may cover it, or cross its edge, are tried too."""

        def best_of(numbers: list[int]) -> _Hit | None:
            matches = (
                (number, confirm(self._wordings[number])) for number in sorted(numbers)
            )
            hits = (
                _Hit(match, self._wordings[number].template, shares[number])
                for number, match in matches
                if match
            )
            return max(hits, key=lambda hit: hit.match.weight, default=None)

        for first in range(0, len(ranking), self._winners):
            winners, rest = (
                ranking[first : first + self._winners],
                ranking[first + self._winners :],
            )
            if best := best_of(winners):
                words, (start, stop) = block.split(), best.match[:2]
                edges = (
                    words[edge - 1 : edge + 1]
                    for edge in (start, stop)
                    if 0 < edge < len(words)
                )
                shared = [words[start:stop], *edges]
                siblings = [
                    n
                    for n in rest
                    if any(map(self._wordings[n].vocabulary.issuperset, shared))
                ]
                return best_of(winners + siblings) if siblings else best
        return None

    def _rank_and_confirm(self, block: str) -> _Hit | None:
        numbers = range(len(self._wordings))
        uses = Counter(block.split())
        shares = [
            saved / own
            for saved, own in zip(
                self._savings(block, numbers), self._own_savings, strict=True
            )
        ]
        ranking = sorted(numbers, key=lambda number: -shares[number])
        exact = self._first_confirmed(
            block, ranking, shares, lambda one: one.exactly_in(block, uses)
        )
        if exact or self._min_similarity == 1:
            return exact
        close = [
            number for number in ranking if shares[number] >= _MIN_COMPRESSION_SAVING
        ]
        least = self._min_similarity
        return self._first_confirmed(
            block, close, shares, lambda one: one.nearly_in(block, uses, least)
        )

    def _blocks(
        self, cues: list[int], start: int, stop: int
    ) -> Iterator[tuple[int, int]]:
        """The surroundings of the cues. Long ones are cut so that they overlap by more than any template."""
        near = cues[
            bisect(cues, start - self._reach) : bisect(cues, stop + self._reach - 1)
        ]
        for low, high in merge_spans(
            (max(at - self._reach, start), min(at + self._reach + 1, stop))
            for at in near
        ):
            for first in range(low, max(high - self._overlap, low + 1), self._overlap):
                yield first, min(first + 2 * self._overlap, high)

    def search(
        self, words: Sequence[str], cues: list[int], start: int, stop: int
    ) -> list[_Hit]:
        """The hits in a stretch of words, without those that overlap a weightier one from a neighbouring block."""
        pending = list(self._blocks(cues, start, stop))
        found = []
        while pending:
            low, high = pending.pop()
            block = words[low:high]
            if len(block) >= self._least_words and (
                best := self._best_in(join_padded(block))
            ):
                match = best.match._replace(
                    start=low + best.match.start, stop=low + best.match.stop
                )
                found.append(best._replace(match=match))
                pending += [(low, match.start), (match.stop, high)]
        kept, taken = [], set()
        for hit in sorted(found, key=lambda hit: hit.match.weight, reverse=True):
            if taken.isdisjoint(span := range(hit.match.start, hit.match.stop)):
                taken.update(span)
                kept.append(hit)
        return kept


def build_findings(
    text: str, hits: Sequence[tuple[Match, Template, float]], known: dict[str, str]
) -> list[Finding]:
    """From matches in order of their words, with their templates and savings, to what the text says."""
    places = [word.span() for word in WORD.finditer(text)] if hits else []
    matches = [
        (
            Finding(
                template.license,
                places[start][0],
                places[stop - 1][1],
                saving,
                *differences,
            ),
            template.vague,
        )
        for (start, stop, *differences), template, saving in hits
    ]
    return list(resolve_matches_in_context(text, matches, known))


class LicenseScanner:
    """Scans the texts of one task."""

    def __init__(
        self,
        templates: Sequence[Template],
        cues: Sequence[str],
        min_similarity: float,
        winners: int,
    ) -> None:
        self._cues = tuple(cues)
        turns = groupby(sorted(map(CompiledTemplate, templates), key=turn_of), turn_of)
        self._contests = [
            _TemplateRanker(list(wordings), self._cues, min_similarity, winners)
            for _, wordings in turns
        ]
        names = (
            name
            for one in templates
            for name in (one.license, one.license.replace("-only", "-or-later"))
        )
        self.known = {name.lower(): name for name in names}

    def scan(self, text: str) -> list[Finding]:
        words, hits = tokenize(text), []
        cues = _find_keyword_positions(words, self._cues)
        for contest in self._contests if cues else ():
            edges = [0, *(edge for hit in hits for edge in hit.match[:2]), len(words)]
            for start, stop in zip(edges[::2], edges[1::2], strict=True):
                hits += contest.search(words, cues, start, stop)
            hits.sort()
        return build_findings(text, hits, self.known)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: Sequence[str] = KEYWORD_PREFIXES,
    min_similarity: float = MIN_SIMILARITY,
    winners: int = MAX_CANDIDATES,
) -> DataFrame:
    """For every document: ``doc_id``, the sorted names of its ``licenses`` and ``modified`` ones, and ``findings``.

    A license that the document modifies anywhere is not among its ``licenses``. A finding has the ``license``, its
    ``start`` and ``stop`` in code points, the relative compression ``saving``, the words of the template that are
    ``missing`` and those ``added`` to it, ``similarity`` (the share of all these words that agree) and its ``status``.
    ``winners`` is how many templates, best-compressing first, compete for a block at once.
    """
    if not 0 < min_similarity <= 1 or winners < 1:
        raise ValueError(
            "min_similarity must be above 0 and at most 1, and winners at least 1"
        )
    settings = tuple(templates), tuple(cues), min_similarity, winners
    LicenseScanner(*settings)
    schema = StructType.fromDDL(_FINDINGS_SCHEMA)

    def scan(batches: Batches) -> Batches:
        scanner = LicenseScanner(*settings)
        kind = to_arrow_schema(schema).field("findings").type
        for batch in rebatch_by_bytes(batches, "text", 4 << 20):
            findings = [
                scanner.scan(text.decode(errors="replace"))
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "findings": pa.array(findings, kind)}
            )

    def names(status: str) -> str:
        return f"sort_array(array_distinct(filter(findings, finding -> finding.status = '{status}').license))"

    has_cue = text_of().rlike(rf"(?iu)(?<![a-z])(?:{'|'.join(map(re.escape, cues))})")
    candidates = docs.select(
        F.col("doc_id").cast("long"),
        F.when(has_cue, text_of()).otherwise("").alias("text"),
    )
    scanned = candidates.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        scan, schema
    )
    unmodified = f"array_except({names(STATED)}, {names(MODIFIED)})"
    return scanned.selectExpr(
        "doc_id",
        f"{unmodified} AS licenses",
        f"{names(MODIFIED)} AS modified",
        "findings",
    )
