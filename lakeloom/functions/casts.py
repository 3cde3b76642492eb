"""Lenient casts: a value that does not parse becomes NULL, the job never fails.

Spark 4 runs with ANSI casts, which raise on malformed text.  Source dumps
are full of markers such as ``\\N``, blanks, ``7,4`` or ``n/a``, so typing
must turn those into NULL instead.  Plain ``try_cast`` is not enough for
integers: decimal text such as ``'12.5'`` is expected to truncate toward
zero (12), as the classic non-ANSI cast did.  The rules, all evaluated
JVM-side inside whole-stage code generation:

* integral targets: surrounding white space is ignored; integer text or
  decimal text with one point truncates toward zero; anything else
  (exponents, words, markers, empty text) and values outside the target's
  range are NULL;
* floating targets: decimal and exponent notation parse, ``NaN`` is NaN,
  other text is NULL;
* non-text sources and all other targets use ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text accepted for integral targets: optional sign, digits with at most one point.
_INTEGRAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
# Text accepted for floating targets: as above plus an optional exponent.
_FLOATING_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_NAN_TEXT = r"^\s*NaN\s*$"
_EDGE_SPACE = r"^\s+|\s+$"

_INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING_TYPES = (T.FloatType, T.DoubleType)


def _as_type(target: str | T.DataType) -> T.DataType:
    if isinstance(target, T.DataType):
        return target
    return T._parse_datatype_string(target)


def lenient_integral(text: Column, target: str | T.DataType = "int") -> Column:
    """Integral value of ``text`` (a string column), truncating decimals, else NULL."""
    sign = F.regexp_extract(text, r"^\s*([+-]?)", 1)
    digits = F.regexp_extract(text, r"^\s*[+-]?(\d*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(text.rlike(_INTEGRAL_TEXT), whole.try_cast(_as_type(target)))


def lenient_double(text: Column, target: str | T.DataType = "double") -> Column:
    """Floating value of ``text`` (a string column); NaN for ``NaN``; else NULL."""
    kind = _as_type(target)
    trimmed = F.regexp_replace(text, _EDGE_SPACE, "")
    return (
        F.when(text.rlike(_FLOATING_TEXT), trimmed.try_cast(kind))
        .when(text.rlike(_NAN_TEXT), F.lit(float("nan")).cast(kind))
    )


def lenient_cast(column: Column, source: T.DataType, target: str | T.DataType) -> Column:
    """Cast ``column`` of type ``source`` to ``target`` without ever failing the job."""
    kind = _as_type(target)
    if isinstance(source, T.StringType):
        if isinstance(kind, _INTEGRAL_TYPES):
            return lenient_integral(column, kind)
        if isinstance(kind, _FLOATING_TYPES):
            return lenient_double(column, kind)
    if source == kind:
        return column
    return column.try_cast(kind)
