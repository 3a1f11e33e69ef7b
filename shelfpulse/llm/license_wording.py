"""License templates, with exact and fuzzy word-level matching.

Template markup identifies the parts that can vary without changing the terms. ``<<this|that|>>`` lists alternatives,
here including an empty one, and can be nested. ``<<*the authors>>`` is a placeholder for a name or an address. The
standard text uses each first alternative and each placeholder's example value. Matching ignores case, punctuation and
layout, and treats "2.0" as "2".
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
MAX_NAME_WORDS = 30

_MARKUP = re.compile(r"(<<\*[^>]*>>|<<|\||>>)")
_INNERMOST_MARKUP = re.compile(
    r"<<(?!<)\*?((?:(?!<<|>>)[^|])*)(?:(?!<<|>>).)*>>", re.DOTALL
)
_CHOICE_SYNTAX = {"<<": "(?:", "|": "|", ">>": ")"}
# Exclude restrictive words so that a name placeholder cannot match an added condition.
_NAME_PATTERN = rf"(?:(?!(?:not|no|non\S*|only|except|unless|may|must|shall|commercial) )\S+ ){{0,{MAX_NAME_WORDS}}}?"


def _strip_markup(wording: str, replacement: str) -> str:
    replaced = True
    while replaced:
        wording, replaced = _INNERMOST_MARKUP.subn(replacement, wording)
    return wording


class Template(NamedTuple):
    """A marked-up license text or notice. ``vague`` templates name a license loosely and are used only as fallbacks."""

    license: str
    wording: str
    vague: bool = False

    @property
    def text(self) -> str:
        return " ".join(_strip_markup(self.wording, r"\1").split())


class Match(NamedTuple):
    """A matched word span ``[start, stop)`` and its differences from the template."""

    start: int
    stop: int
    similarity: float
    missing: list[str]
    added: list[str]

    @property
    def weight(self) -> tuple[bool, int]:
        """Ranking key: whether the match is exact, then the number of matching words minus differing words."""
        return self.similarity == 1, self.stop - self.start - 2 * len(self.added) - len(
            self.missing
        )


def tokenize(text: str) -> list[str]:
    normalized = (
        " ".join(WORD.findall(text))
        .lower()
        .replace("licenc", "licens")
        .replace("https", "http")
    )
    return [word.removesuffix(".0") for word in normalized.split()]


def join_padded(words: Sequence[str]) -> str:
    """Join words with spaces, adding a leading and a trailing space."""
    return " ".join(["", *words, ""])


def _best_matching_run(blocks: list) -> list:
    """Return the highest-scoring run of matching blocks, scored as matched words minus a gap penalty."""
    best_run = []
    best_score = 0.0
    run = []
    score = 0.0
    for block in blocks:
        score -= (block.b - run[-1].b - run[-1].size) / 2 if run else 0
        run, score = (
            ([*run, block], score + block.size) if score >= 0 else ([block], block.size)
        )
        if score >= best_score:
            best_run, best_score = run, score
    return best_run


class CompiledTemplate:
    """A template tokenized for matching. ``every_word`` includes all variable parts; ``fixed_words`` excludes them."""

    def __init__(self, template: Template) -> None:
        self.template = template
        self.words = tokenize(template.text)
        self.every_word = tokenize(template.wording)
        self.fixed_words = set(tokenize(_strip_markup(template.wording, " ")))
        self.vocabulary, self._uses = set(self.every_word), Counter(self.words)

    @cached_property
    def _pattern(self) -> re.Pattern:
        parts = (
            _CHOICE_SYNTAX.get(part)
            or (
                _NAME_PATTERN
                if part.startswith("<<*")
                else re.escape(join_padded(tokenize(part))[1:])
            )
            for part in _MARKUP.split(self.template.wording)
        )
        return re.compile(f" (?:{''.join(parts)})")

    def exactly_in(self, passage: str, word_counts: Counter) -> Match | None:
        """Return the first span that differs from the template only in variable parts, or None.

        ``passage`` holds tokens joined by :func:`join_padded`, and ``word_counts`` holds their frequencies.
        """
        if not (
            self.fixed_words <= word_counts.keys()
            and (match := self._pattern.search(passage))
        ):
            return None
        return Match(
            passage.count(" ", 0, match.start()),
            passage.count(" ", 1, match.end()),
            1.0,
            [],
            [],
        )

    def nearly_in(
        self, passage: str, word_counts: Counter, min_similarity: float
    ) -> Match | None:
        """Return the best fuzzy match for the standard text, or None if it scores below ``min_similarity``."""
        if (self._uses & word_counts).total() < min_similarity * len(self.words):
            return None
        expected, actual = self.words, passage.split()
        blocks = _best_matching_run(
            SequenceMatcher(
                None, expected, actual, autojunk=False
            ).get_matching_blocks()[:-1]
        )
        missing, added = expected[: blocks[0].a], []
        for previous, current in pairwise(blocks):
            missing += expected[previous.a + previous.size : current.a]
            added += actual[previous.b + previous.size : current.b]
        missing += expected[blocks[-1].a + blocks[-1].size :]
        similarity = (len(expected) - len(missing)) / (len(expected) + len(added))
        stop = blocks[-1].b + blocks[-1].size
        return (
            Match(blocks[0].b, stop, similarity, missing, added)
            if similarity >= min_similarity
            else None
        )
