"""Text cleaning and character shingles as built-in column expressions.

Cleaning deletes every character that is not a Unicode letter, number,
underscore or white space, then lower-cases. White space is kept as it is, so
runs of spaces and line breaks still shape the shingles. The white-space set is
the Unicode ``Z`` category plus U+0009-000D, U+001C-001F and U+0085, which is
what a Unicode-aware ``\\s`` means in most regex engines.

Shingles are the distinct ``k``-code-point substrings of the cleaned text. They
are cut with one look-ahead regex (linear in the text length); slicing with
``substring`` at every offset would be quadratic on UTF-8 strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed before shingling: all but letters, numbers, underscore and white space.
CLEAN_PATTERN = r"[^\p{L}\p{N}_\p{Z}\x09-\x0D\x1C-\x1F\x85]"

# The look-ahead may start inside a surrogate pair (a supplementary character);
# such starts are skipped so every shingle holds whole code points.
_LOW_SURROGATE = r"\x{DC00}-\x{DFFF}"


def clean_text(text: Column) -> Column:
    """Delete punctuation and symbols, then lower-case."""
    return F.lower(F.regexp_replace(text, CLEAN_PATTERN, ""))


def shingle_array(text: Column, k: int = 9, compat: bool = False) -> Column:
    """Sorted distinct ``k``-shingles of the cleaned text; empty for null or short text."""
    return F.sort_array(distinct_shingles(text, k, compat))


def distinct_shingles(text: Column, k: int = 9, compat: bool = False) -> Column:
    """The shingles of :func:`shingle_array` in the order of the text.

    With ``compat=True`` the cleaned text's first ``k - 1`` code points are added as
    one more element when the text has at least ``k - 1`` code points. That extra
    element reproduces the shingle sets of a split-based shingler.
    """
    if k < 1:
        raise ValueError("k must be positive")
    cleaned = clean_text(text)
    pattern = f"(?s)(?=([^{_LOW_SURROGATE}].{{{k - 1}}}))"
    grams = F.coalesce(
        F.regexp_extract_all(cleaned, F.lit(pattern), 1),
        F.array().cast("array<string>"),
    )
    if compat:
        head = F.when(
            F.coalesce(F.length(cleaned), F.lit(0)) >= k - 1,
            F.array(F.substring(cleaned, 1, k - 1)),
        ).otherwise(F.array().cast("array<string>"))
        grams = F.concat(grams, head)
    return F.array_distinct(grams)


def words(text: Column) -> Column:
    """The cleaned text split at runs of white space; null for a null text."""
    return F.filter(F.split(clean_text(text), r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]+"), lambda w: w != "")
