"""Text expressions shared by the corpus and case jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as the line tokeniser sees it: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
NON_WHITESPACE_RUN = r"[^ \t\n\x0B\f\r]+"

# A line ends at LF, CRLF or a lone CR.
LINE_BREAK = r"\r\n|\r|\n"

# Word tokens for entity matching and search: letters and digits, with inner
# apostrophes and full stops kept ("o'brien", "u.s").
WORD_TOKEN = r"[\p{L}\p{N}]+(?:['.][\p{L}\p{N}]+)*"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def split_lines(content) -> Column:
    """Lines of a text: split at LF, CRLF or CR; a final terminator adds no
    line and an empty text has none."""
    c = _col(content)
    body = F.regexp_replace(c, r"(?:\r\n|\r|\n)\z", "")
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK, -1))


def tokenize_whitespace(line) -> Column:
    """Maximal runs of non-white-space characters; no empty tokens."""
    return F.regexp_extract_all(_col(line), F.lit(NON_WHITESPACE_RUN), 0)


def tokenize_legacy(line) -> Column:
    """Legacy tokens, kept for parity with older indexes: an empty line gives [""], a blank line
    gives [], otherwise trailing white space is ignored and leading white
    space yields a first empty token."""
    c = _col(line)
    trimmed = F.regexp_replace(c, WHITESPACE_CLASS + r"+\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE_CLASS + "+", -1))
    )


def word_ngrams(tokens, n: int) -> Column:
    """Every run of ``n`` adjacent tokens joined by one space, in order; a
    shorter token list gives none.

    Built from ``n`` shifted slices zipped together, so the token array is
    read a fixed number of times per line rather than once per n-gram."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    t = _col(tokens)
    if n == 1:
        return t
    m = F.size(t) - (n - 1)
    grams = F.slice(t, 1, m)
    for k in range(2, n + 1):
        grams = F.zip_with(grams, F.slice(t, k, m), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(m >= 1, grams).otherwise(F.array().cast("array<string>"))


def word_tokens(text) -> Column:
    """Word tokens in original case."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_TOKEN), 0)


def strip_control_chars(text) -> Column:
    """Delete characters below U+0020 (tab and line breaks included)."""
    return F.regexp_replace(_col(text), r"[\x00-\x1F]", "")


def format_quoted_list(items) -> Column:
    """Render a list as ['a','b']; an empty list as []. Items are not escaped."""
    a = _col(items)
    return F.concat(F.lit("["), F.array_join(F.transform(a, lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ","), F.lit("]"))


def normalise_space_lower(text) -> Column:
    """Lower-case, collapse white-space runs to one space and trim."""
    return F.trim(F.regexp_replace(F.lower(_col(text)), r"\s+", " "))
