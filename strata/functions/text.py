"""String expressions: match keys, trimming and code decoding.

Source systems compare codes and keys ignoring case and trailing spaces,
but not leading spaces: ``'s'`` and ``'S '`` equal ``'S'`` while ``' S'``
does not.  :func:`match_key` expresses that comparison as a plain value so
that grouping, joining and partitioning can use it directly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: ColumnOrName) -> Column:
    """Comparison form of a text value: upper case, trailing spaces removed.

    Spark's ``rtrim`` removes U+0020 only, so CR, LF and tabs stay
    significant, as they are for the source systems.
    """
    return F.upper(F.rtrim(col(c)))


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 characters (CR, LF, tabs stay)."""
    return F.trim(col(c))


def strip_line_breaks(c: ColumnOrName) -> Column:
    """Trim spaces, then delete every CR and LF, in that order."""
    return F.translate(F.trim(col(c)), "\r\n", "")


def normalized_key(c: ColumnOrName) -> Column:
    """Join form of a business key: spaces trimmed at both ends, upper case."""
    return F.upper(F.trim(col(c)))


def drop_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove ``prefix`` from the start of the value when present."""
    c = col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def erp_customer_key(c: ColumnOrName) -> Column:
    """Normalised ERP customer id: trimmed, upper-cased, a leading NAS removed."""
    return drop_prefix(normalized_key(c), "NAS")


def map_values(c: ColumnOrName, mapping: Mapping[str, Sequence[str]], default: str,
               normalize=match_key) -> Column:
    """Map codes to labels; ``mapping`` is label -> accepted normalised codes.

    NULL and unlisted codes give ``default``.
    """
    key = normalize(col(c))
    expr = None
    for label, codes in mapping.items():
        cond = key.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


# Code tables of the Silver cleansing rules: label -> accepted codes.
MARITAL_STATUS_CODES = {"Single": ["S"], "Married": ["M"]}
GENDER_CODES = {"Female": ["F"], "Male": ["M"]}
PRODUCT_LINE_CODES = {"Mountain": ["M"], "Road": ["R"], "Touring": ["T"]}
GENDER_WORDS = {"Male": ["MALE", "M"], "Female": ["FEMALE", "F"]}
FLAG_WORDS = {"Yes": ["YES", "Y", "1", "TRUE"], "No": ["NO", "N", "0", "FALSE"]}


def decode_marital_status(c: ColumnOrName) -> Column:
    """``S`` -> Single, ``M`` -> Married, else Unknown (no leading trim)."""
    return map_values(c, MARITAL_STATUS_CODES, "Unknown")


def decode_gender(c: ColumnOrName) -> Column:
    """``F`` -> Female, ``M`` -> Male, else Unknown (no leading trim)."""
    return map_values(c, GENDER_CODES, "Unknown")


def describe_product_line(c: ColumnOrName) -> Column:
    """Trimmed, upper-cased line code to its name; else Other."""
    return map_values(c, PRODUCT_LINE_CODES, "Other", normalize=lambda x: F.upper(F.trim(x)))


def standardize_gender(c: ColumnOrName) -> Column:
    """Free-text gender: trim, drop CR/LF, then MALE/M, FEMALE/F; else Unknown."""
    return map_values(c, GENDER_WORDS, "Unknown", normalize=lambda x: match_key(strip_line_breaks(x)))


def standardize_flag(c: ColumnOrName) -> Column:
    """Yes/No flag from common spellings (YES, Y, 1, TRUE / NO, N, 0, FALSE)."""
    return map_values(c, FLAG_WORDS, "Unknown", normalize=lambda x: F.upper(F.trim(x)))


def is_blank(c: ColumnOrName) -> Column:
    """Non-NULL value that is empty once spaces are trimmed."""
    return F.trim(col(c)) == F.lit("")


def is_padded(c: ColumnOrName) -> Column:
    """Non-NULL value that starts or ends with a space."""
    c = col(c)
    return c.startswith(" ") | c.endswith(" ")


def char_length(c: ColumnOrName) -> Column:
    """Length in characters ignoring trailing spaces."""
    return F.length(F.rtrim(col(c)))
