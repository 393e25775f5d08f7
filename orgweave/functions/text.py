"""Text trimming, normalization and tokenization."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Matches a run of characters from two ranges that cover the European scripts and exclude whitespace.
PLAIN_WORD = r"[!-~\xA1-\u167F]++"


def as_column(text: ColumnOrName) -> Column:
    return F.col(text) if isinstance(text, str) else text


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only removes ASCII spaces."""
    return F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def strip_spaces(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode space separators, preserving tabs and line breaks."""
    return F.regexp_extract(text, r"(?s)\P{Zs}(?:.*\P{Zs})?", 0)


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def or_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return ~null_to_empty(text).rlike(r"(?U)\S")


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check for a full regex match, treating null as empty. Unlike `$`, this does not ignore a trailing newline."""
    return null_to_empty(text).rlike(rf"\A(?:{pattern})\z")


def tidy(text: ColumnOrName) -> Column:
    """Uppercase, trim and collapse whitespace, preserving accents. Return null for blank text.

    Most values already have normalized whitespace, and a regex check is cheaper than a replace.
    """
    is_normalized = F.rlike(text, F.lit(rf"\A{PLAIN_WORD}(?: {PLAIN_WORD})*+\z"))
    normalized = F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
    return F.upper(
        F.when(is_normalized, as_column(text)).when(
            F.rlike(text, F.lit(r"(?U)\S")), normalized
        )
    )


def zero_pad(text: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros. Unlike plain `lpad`, this never truncates longer values."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def join_words(*parts: ColumnOrName) -> Column:
    """Join the non-null, non-empty parts with single spaces. Return null if there are none."""
    return or_null(F.concat_ws(" ", *map(or_null, parts)))


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build a translation table from canonically decomposable lowercase characters to their base characters."""
    accented, unaccented = [], []
    for character in map(chr, range(0x80, 0x30000)):
        if (
            unicodedata.is_normalized("NFD", character)
            or character != character.lower()
        ):
            continue
        base_chars = [
            c
            for c in unicodedata.normalize("NFD", character)
            if unicodedata.category(c)[0] != "M"
        ]
        if len(base_chars) == 1:
            accented.append(character)
            unaccented += base_chars
    return "".join(accented), "".join(unaccented)


def terms(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase, unaccented alphanumeric terms. Null yields an empty array.

    Ligatures such as œ and ß are not expanded, and Hangul syllables are not decomposed.
    """
    lower = F.lower(null_to_empty(text))
    unaccented = F.regexp_replace(
        F.translate(lower, *_build_accent_table()), r"\p{M}+", ""
    )
    is_ascii = F.octet_length(lower) == F.length(lower)
    return F.regexp_extract_all(
        F.when(is_ascii, lower).otherwise(unaccented), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def fold(text: ColumnOrName) -> Column:
    """Join the text's terms with single spaces for case-, accent- and punctuation-insensitive matching."""
    return F.concat_ws(" ", terms(text))


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two arrays, or null if both are empty."""
    return F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )
