"""Text measures and the four tokenizers used by the text models.

All of them are JVM-side expressions; none needs a Python UDF.

White space for the token-based tokenizers is the Unicode White_Space property plus the four
information separators U+001C-U+001F, i.e. what Python's ``str.split()`` splits on:
U+0009-U+000D, U+0085 and the separator categories (Z: Zs, Zl, Zp).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of characters that are not white space (as defined above).
TOKEN_PATTERN = r"[^\x09-\x0d\x1c-\x1f\x{85}\p{Z}]+"
# Everything that is not a letter (L) or a number (N); removed from alphanumeric tokens.
NON_ALNUM_PATTERN = r"[^\p{L}\p{N}]+"
# A text made only of white space (or nothing).
BLANK_PATTERN = r"^[\x09-\x0d\x1c-\x1f\x{85}\p{Z}]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_length(text: str | Column) -> Column:
    """Length in Unicode code points (an emoji of two code points counts 2)."""
    return F.length(_col(text))


def word_count(text: str | Column) -> Column:
    """Number of U+0020 spaces plus one; "" gives 1, null gives null.

    Counting spaces arithmetically avoids materialising the split array.
    """
    t = _col(text)
    return (F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit(""))) + 1).cast("int")


def tokens_space(text: str | Column) -> Column:
    """Split at every single space; case and empty strings kept."""
    return F.split(_col(text), " ", -1)


def tokens_whitespace(text: str | Column) -> Column:
    """Maximal runs of non-white-space characters, in text order; case and punctuation kept."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def tokens_lower(text: str | Column) -> Column:
    """``tokens_whitespace`` of the lower-cased text."""
    return tokens_whitespace(F.lower(_col(text)))


def tokens_alnum(text: str | Column) -> Column:
    """``tokens_lower`` with every non-letter, non-number character removed; "" tokens stay."""
    return F.transform(
        tokens_lower(text), lambda w: F.regexp_replace(w, NON_ALNUM_PATTERN, "")
    )


def is_blank(text: str | Column) -> Column:
    """True for "" and for strings made only of white space."""
    return _col(text).rlike(BLANK_PATTERN)
