"""Analyze the context around a license match, which may extend, restrict or negate it."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from shelfpulse.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    NO_LICENSE,
    PROPRIETARY,
    SPDX_TAG,
)
from shelfpulse.llm.license_wording import WORD, join_padded, tokenize

STATED = "stated"
MODIFIED = "modified"
DENIED = "denied"

_CONTEXT_CHARS = 300
_SENTENCE_END = re.compile(r"[.!?](?=\W*?\s\W*[A-Z])|\n\W*\n")
_CLAUSE_END = re.compile(r"[.!?;,]\s|\n\W*\n|\n\W*(?=[A-Z][a-z])")
_FIELD_NAME = re.compile(
    r"""(?i)licen[cs]e(?:["'*_ \t\r]*[:=\n]|-Expression:)|(?<=@)licen[cs]e\s"""
)
_OR_LATER = re.compile(
    r"(?i)\+|(?:[^\w.]+(?!only|not?\b)\w+){0,7}?[^\w.]+(?:or|and)\W+(?:at\W+your\W+\w+\W+)?(?:(?:any|a)\W+)?"
    r"(?:later|newer|higher|greater|above)\b"
)
_NAME_CONTINUATION = re.compile(r"-(?!only)\w")
_VERSION_OR_VARIANT = re.compile(
    r"(?i:,? *(?:v\.? ?|version )?\d)| (?!Licen)(?:[A-Z][a-z]+ ){1,3}Licen"
)
_SPDX_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?"
_SPDX_TERM = re.compile(
    rf"""[:("' \t]+({_SPDX_ID})(?:[ \t]+(?:WITH|with)[ \t]+({_SPDX_ID}))?"""
)
_SPDX_OPERATOR = re.compile(r"[) \t]+(?:AND|OR|and|or)\b")
_LIST_SEPARATOR = re.compile(r"""[)"' \t]*(?:,?[ \t]*\b(AND|OR|and|or)\b|[,/])""")
_LIST_ITEM = re.compile(
    rf"""[("' \t]*({_SPDX_ID})(?:[ \t]+WITH[ \t]+({_SPDX_ID}))?"""
    r"""(?=[ \t]*(?:[,/)"'*;\]\r\n]|\.?$|\.\s)|[ \t]+(?:AND|OR|and|or)\b)"""
)
_VERSIONED_ID = re.compile(r"\S+-\d+\.\d")

# The patterns below are matched against normalized, space-padded tokens (see join_padded).
_NEGATION = re.compile(
    r" (?:not|never|no longer|cannot|\S+n t|neither|nor|formerly|previously) "
    r"(?:(?!(?:is|are|and|but|only|except|unless) )\S+ ){0,4}$"
    r"|^ (?:no|none|nothing) (?:(?!(?:but|except|unless) )\S+ )*$"
)
_PROVISO = re.compile(
    r"^ (?:\S+ ){0,3}(?:but|except|excluding|solely|only (?:for|if|to|when)|as (?:amended|modified)"
    r"|provided (?:that|you)|(?:as|so) long as|on (?:the )?condition) "
    r"(?!(?:\S+ ){0,3}(?:noted|stated|indicated|specified|without) )"
    r"|^ (?:with|plus|subject to) (?!no )(?:\S+ ){0,6}"
    r"(?:clause|restriction|exception|modification|amendment|limitation|condition)s? "
    r"|^ (?:for|to|within) (?:\S+ ){1,5}only "
)
_RESTRICTED_USE = r"(?:academic|research|educational|personal|private|evaluation|internal|non ?profit)"
_RESTRICTION = re.compile(
    r"(?<!commercial or)(?<!commercial and) non ?commercial(?:ly)? (?!(?:and|or) commercial)"
    r"| (?:not|no|never|cannot) (?!limit|restrict|warrant|fee|charge)(?:\S+ ){0,7}"
    r"(?:commercial(?:ly)?|sold|sell|resell|resale|military|nuclear|evil|(?:to train|for training)) "
    r"| commercial\S* (?:\S+ ){0,6}(?:prohibited|forbidden|excluded|requires?|not (?:allowed|permitted)) "
    rf"| {_RESTRICTED_USE} (?:\S+ ){{0,3}}only | (?:only|solely|limited|restricted) (?:\S+ ){{0,3}}{_RESTRICTED_USE} "
    r"| commons clause | following additional (?:restriction|condition|clause|term)s? "
    r"|^(?!.* (?:except|unless|names?|trademarks?) ).* (?:(?:may|must|shall) (?:not|only)|cannot) (?:be )?"
    r"(?:used?|copy|copied|modify|modified|(?:re)?distributed?) "
)


class Finding(NamedTuple):
    license: str
    start: int
    stop: int
    saving: float
    similarity: float
    missing: list[str]
    added: list[str]
    status: str = STATED


def _matches_any(pattern: re.Pattern, *texts: str) -> bool:
    return any(pattern.search(join_padded(tokenize(text))) for text in texts)


def _normalize_spdx_id(
    name: str, exception: str | None, known_ids: Mapping[str, str]
) -> str:
    """Return the canonical form of an SPDX ID. Unknown IDs are left unchanged."""
    canonical = f"{name[:-1]}-or-later" if name.endswith("+") else f"{name}-only"
    name = known_ids.get(canonical.lower()) or known_ids.get(name.lower(), name)
    return f"{name} WITH {exception}" if exception else name


def _parse_spdx_expression(
    text: str, start: int, known_ids: Mapping[str, str]
) -> tuple[list[str], int]:
    """Parse the SPDX expression at ``start`` and return its distinct license IDs and end offset."""
    names, stop = [], start
    while term := _SPDX_TERM.match(text, start):
        names.append(_normalize_spdx_id(*term.groups(), known_ids))
        stop = term.end()
        if not (operator := _SPDX_OPERATOR.match(text, stop)):
            break
        start = operator.end()
    return list(dict.fromkeys(names)), stop


def _parse_license_list(
    text: str, stop: int, next_start: int, known_ids: Mapping[str, str]
) -> tuple[list[str], int]:
    """Return the remaining IDs in a list such as "MIT AND BUSL-1.1" or "MIT/GPL-3.0", and the list's end offset.

    An item is accepted if it is a known ID, a custom ``LicenseRef-`` ID, or a versioned ID after an uppercase operator.
    """
    names = []
    while (separator := _LIST_SEPARATOR.match(text, stop)) and (
        item := _LIST_ITEM.match(text, separator.end())
    ):
        is_id = item[1].lower().rstrip("+") in known_ids or item[1].startswith(
            "LicenseRef-"
        )
        if item.end() > next_start or not (
            is_id or separator[1] in ("AND", "OR") and _VERSIONED_ID.match(item[1])
        ):
            break
        name, stop = _apply_or_later_suffix(
            text, _normalize_spdx_id(*item.groups(), known_ids), item.end()
        )
        names.append(name)
    return names, stop


def _apply_or_later_suffix(text: str, name: str, stop: int) -> tuple[str, int]:
    if name.endswith("-only") and (
        or_later_match := _OR_LATER.match(text, stop, stop + _CONTEXT_CHARS)
    ):
        return name.removesuffix("only") + "or-later", or_later_match.end()
    return name, stop


def _split_sentences(text: str) -> list[str]:
    return [sentence for sentence in _SENTENCE_END.split(text) if WORD.search(sentence)]


def _has_extra_terms(license: str, is_vague: bool, before: str, after: str) -> bool:
    """Return whether the license name has an unmatched suffix, or the same or an adjacent sentence adds terms."""
    if _NAME_CONTINUATION.match(after) or is_vague and _VERSION_OR_VARIANT.match(after):
        return True
    if license in (ALL_RIGHTS_RESERVED, PROPRIETARY):
        return False
    sentence_tail = _SENTENCE_END.split(after)[0]
    context = [
        *_split_sentences(before)[-2:],
        sentence_tail,
        *_split_sentences(after[len(sentence_tail) :])[:1],
    ]
    return (
        _matches_any(_PROVISO, sentence_tail)
        or "-NC" not in license
        and _matches_any(_RESTRICTION, *context)
    )


def _resolve_license_names(
    text: str, finding: Finding, next_start: int, known_ids: Mapping[str, str]
) -> tuple[list[str], int]:
    """Return the license names given by a match and the text that follows it, and their end offset."""
    if finding.license == SPDX_TAG:
        return _parse_spdx_expression(text, finding.stop, known_ids)
    if finding.license == NO_LICENSE:
        return [], finding.stop
    name, stop = _apply_or_later_suffix(text, finding.license, finding.stop)
    others, end = _parse_license_list(
        text,
        stop + len("-only") * text.startswith("-only", stop),
        next_start,
        known_ids,
    )
    return list(dict.fromkeys([name, *others])), end if others else stop


def _classify_mention(
    text: str, start: int, context_start: int, previous: Finding | None
) -> str | None:
    """Return the status of the match at ``start`` based on the preceding context, or None for an incidental mention."""
    first_token = tokenize(text[start : start + 9])[0]
    before = text[context_start : start + 2]
    if first_token in ("or", "and"):
        is_continuation = (
            previous
            and previous.stop == context_start
            and not _SENTENCE_END.search(before)
        )
        return previous.status if is_continuation else None
    if first_token == "license" and not _FIELD_NAME.match(text, start):
        return None
    return (
        DENIED
        if _matches_any(_NEGATION, _CLAUSE_END.split(before)[-1][:-2])
        else STATED
    )


def resolve_matches_in_context(
    text: str, matches: Sequence[tuple[Finding, bool]], known_ids: Mapping[str, str]
) -> Iterator[Finding]:
    """Yield findings with their license names and status resolved from context, dropping incidental mentions.

    ``matches`` holds ``(finding, is_vague)`` pairs in text order. ``known_ids`` maps lowercase license IDs to their
    canonical form. The preceding context includes the first two characters of the match, because sentence boundary
    detection depends on their case.
    """
    previous = None
    for index, (finding, is_vague) in enumerate(matches):
        context_start = max(
            previous.stop if previous else 0, finding.start - _CONTEXT_CHARS
        )
        if context_start > finding.start or not (
            status := _classify_mention(text, finding.start, context_start, previous)
        ):
            continue
        next_start = (
            matches[index + 1][0].start if index + 1 < len(matches) else len(text)
        )
        names, stop = _resolve_license_names(text, finding, next_start, known_ids)
        following_starts = [
            other.start
            for other, _ in matches[index + 1 : index + 2]
            if other.start >= stop
        ]
        context = (
            text[context_start : finding.start + 2],
            text[stop : min([stop + _CONTEXT_CHARS, *following_starts])],
        )
        if status == STATED and (
            finding.similarity < 1
            or _has_extra_terms(" ".join(names), is_vague, *context)
        ):
            status = MODIFIED
        previous = finding._replace(stop=stop, status=status)
        yield from (previous._replace(license=name) for name in names)
