"""Line rules for edge-list and ratings text, as Spark column expressions.

Edge-list lines: a line whose text trimmed of white space is empty or starts
with ``#`` is skipped; otherwise the trimmed text is split on runs of white
space and the first two fields must be 64-bit integers; extra fields are
ignored.

Ratings lines: the text is split on every tab (inner empty fields kept,
trailing empty fields dropped); fields one and two must be 64-bit integers as
written (no surrounding blanks); field three must be a decimal number once
leading and trailing blanks and control characters are trimmed; extra fields
are ignored. There are no comment lines in this format.

Integers follow the JVM's ``Long.parseLong``: an optional sign and one or more
decimal digits, where any Unicode decimal digit counts (full-width '１２３' is
123, and so are the mathematical digits beyond U+FFFF). Decimals follow
``Double.parseDouble`` for plain decimal notation: sign, digits with an
optional point, optional exponent, optional type suffix, or NaN / Infinity.
Everything is evaluated on the executors; no row leaves the JVM.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -(2 ** 63)
LONG_MAX = 2 ** 63 - 1

# A signed run of decimal digits (Unicode category Nd).
INTEGER_PATTERN = r"\A[+-]?\p{Nd}+\z"
ASCII_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Plain decimal notation as accepted by Double.parseDouble.
DECIMAL_PATTERN = (r"\A[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))\z")
# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_RUN = r"\s+"


@lru_cache(maxsize=1)
def _digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit and its ASCII value, derived from Unicode data."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(field: Column) -> Column:
    """Map Unicode decimal digits to '0'..'9'; ASCII text passes through untouched."""
    src, dst = _digit_table()
    return F.when(field.rlike(ASCII_INTEGER_PATTERN), field).otherwise(F.translate(field, src, dst))


def integer_status(field: Column) -> Column:
    """'ok', 'out_of_range' (digits but beyond 64 bits) or 'not_integer'."""
    value = ascii_digits(field).try_cast("bigint")
    return (F.when(field.isNull() | ~field.rlike(INTEGER_PATTERN), F.lit("not_integer"))
            .when(value.isNull(), F.lit("out_of_range"))
            .otherwise(F.lit("ok")))


def integer_value(field: Column) -> Column:
    """The 64-bit value of a field, null where integer_status is not 'ok'."""
    return F.when(field.rlike(INTEGER_PATTERN), ascii_digits(field).try_cast("bigint"))


def trim_white(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def trim_control(text: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (blanks and controls)."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def decimal_value(field: Column) -> Column:
    """Double value of a ratings field, null when it is not a decimal number."""
    t = trim_control(field)
    plain = F.regexp_replace(t, "[fFdD]$", "")
    return F.when(t.rlike(DECIMAL_PATTERN), plain.try_cast("double"))


def edge_line_fields(text: Column) -> dict[str, Column]:
    """Classification of one edge-list line.

    Returns columns: kind ('blank' | 'comment' | 'edge' | 'malformed'),
    reason (null unless malformed), src, dst (null unless edge), n_fields.
    """
    t = trim_white(text)
    fields = F.split(t, WHITE_RUN)
    n = F.size(fields)
    f0, f1 = F.get(fields, 0), F.get(fields, 1)
    s0, s1 = integer_status(f0), integer_status(f1)
    reason = (F.when(n < 2, F.lit("too_few_fields"))
              .when(s0 != "ok", s0)
              .when(s1 != "ok", s1))
    kind = (F.when(t == "", F.lit("blank"))
            .when(t.startswith("#"), F.lit("comment"))
            .when(reason.isNull(), F.lit("edge"))
            .otherwise(F.lit("malformed")))
    is_edge = kind == "edge"
    return {
        "kind": kind,
        "reason": F.when(kind == "malformed", reason),
        "src": F.when(is_edge, integer_value(f0)),
        "dst": F.when(is_edge, integer_value(f1)),
        "n_fields": n,
    }


def rating_line_fields(text: Column) -> dict[str, Column]:
    """Classification of one ratings line.

    Returns columns: valid (boolean), reason (null when valid), user, item,
    rating (null unless valid), n_fields, blank (text empty or only white space).
    """
    fields = F.split(F.regexp_replace(text, "\t+$", ""), "\t", -1)
    n = F.size(fields)
    f0, f1, f2 = F.get(fields, 0), F.get(fields, 1), F.get(fields, 2)
    rating = decimal_value(f2)
    reason = (F.when(n < 3, F.lit("too_few_fields"))
              .when(integer_status(f0) != "ok", F.lit("bad_user"))
              .when(integer_status(f1) != "ok", F.lit("bad_item"))
              .when(rating.isNull(), F.lit("bad_rating")))
    valid = reason.isNull()
    return {
        "valid": valid,
        "reason": reason,
        "user": F.when(valid, integer_value(f0)),
        "item": F.when(valid, integer_value(f1)),
        "rating": F.when(valid, rating),
        "n_fields": n,
        "blank": trim_white(text) == "",
    }
