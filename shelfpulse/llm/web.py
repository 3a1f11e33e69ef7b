"""Column expressions for parsing URLs and HTML. Each runs in time linear in its input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse.llm.rows import ascii_lower, text_of

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HIDDEN_CONTENT_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_FOLLOW_LINK_HOST_PATTERN = r"""(?i)<a(?=\s)(?![^<>]*\bnofollow\b)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])"""
)


def extract_host(url_col: str = "url") -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, ASCII-lowercased; empty if absent."""
    return ascii_lower(F.regexp_extract(text_of(url_col), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url_col: str = "url") -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(text_of(url_col), _HOST_AND_PATH_PATTERN, 2)


def _strip_hidden_content(html_col: str) -> Column:
    return F.regexp_replace(text_of(html_col), _HIDDEN_CONTENT_PATTERN, " ")


def visible_text(html_col: str = "html") -> Column:
    """Strip tags, scripts, styles and comments from the page. Character references are not decoded."""
    return F.regexp_replace(
        _strip_hidden_content(html_col), "<[a-zA-Z/!?][^<>]*+>", " "
    )


def linked_hosts(html_col: str = "html") -> Column:
    """Extract the distinct hosts the page links to, excluding ``nofollow`` links, which imply no endorsement."""
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(
                _strip_hidden_content(html_col), F.lit(_FOLLOW_LINK_HOST_PATTERN), 1
            ),
            ascii_lower,
        )
    )


def declared_language(html_col: str = "html") -> Column:
    """Extract the ``html`` element's language code, lowercased and without its region; null if absent."""
    return F.nullif(
        F.lower(F.regexp_extract(text_of(html_col), _HTML_LANG_PATTERN, 1)), F.lit("")
    )
