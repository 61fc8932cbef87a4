"""Conversion of raw export text to typed values, and the checks a load applies.

A field is NULL when its whole text is empty or one of the null tokens.
Other text must convert exactly:

* integers: optionally signed decimal digits, optionally followed by a zero
  fraction (``12400.0``), within the range of the column type;
* doubles: decimal text (digits with an optional fraction and exponent);
* times: ``YYYY-MM-DD HH:MM:SS`` with ``T`` or a space, up to six fraction
  digits and an optional ``Z`` or ``±HH:MM`` offset; no offset means UTC;
* text keeps its exact characters, untrimmed.

Each converter returns a pair (value, ok) of Columns; ``ok`` is false only
for a non-NULL field that fails to convert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, TimestampType

from standcast.settings import NULL_TOKENS

INTEGER_TEXT = r"^[+-]?[0-9]+(\.0+)?\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIME_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
             r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(raw: Column | str) -> Column:
    """True when the field means NULL: SQL NULL, empty text or a null token."""
    raw = _col(raw)
    return raw.isNull() | raw.isin(*NULL_TOKENS)


def present(raw: Column | str) -> Column:
    """The field's text, or NULL when it is a null token."""
    raw = _col(raw)
    return F.when(is_null_token(raw), F.lit(None).cast("string")).otherwise(raw)


def to_integer(raw: Column | str, dtype: DataType = LongType()) -> tuple[Column, Column]:
    """Integer text (``12``, ``-3``, ``12400.0``) to ``dtype``; out-of-range text fails."""
    text = present(raw)
    digits = F.regexp_replace(text, r"\.0+\z", "")
    value = F.when(text.rlike(INTEGER_TEXT), digits.try_cast(dtype))
    return value, text.isNull() | value.isNotNull()


def to_double(raw: Column | str) -> tuple[Column, Column]:
    """Decimal text to double."""
    text = present(raw)
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast(DoubleType()))
    return value, text.isNull() | value.isNotNull()


def to_instant(raw: Column | str) -> tuple[Column, Column]:
    """Time text to an instant; text without an offset is read as UTC."""
    text = present(raw)
    normal = F.regexp_replace(text, "T", " ")
    with_zone = F.when(normal.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), normal).otherwise(
        F.concat(normal, F.lit("Z")))
    value = F.when(text.rlike(TIME_TEXT), with_zone.try_cast(TimestampType()))
    return value, text.isNull() | value.isNotNull()


def to_text(raw: Column | str) -> tuple[Column, Column]:
    """Text stays exactly as exported (null tokens become NULL)."""
    return present(raw), F.lit(True)


def convert(raw: Column | str, dtype: DataType) -> tuple[Column, Column]:
    """Dispatch on the target type."""
    if isinstance(dtype, (LongType, IntegerType)):
        return to_integer(raw, dtype)
    if isinstance(dtype, DoubleType):
        return to_double(raw)
    if isinstance(dtype, TimestampType):
        return to_instant(raw)
    if isinstance(dtype, StringType):
        return to_text(raw)
    raise TypeError(f"no text conversion for {dtype}")


def is_valid_json(text: Column | str) -> Column:
    """True when the text is one complete JSON value; names may repeat in an object.

    The parser ignores what follows a complete value, so the text must also
    parse as the only element of an array and as the only member of an object.
    """
    text = _col(text)
    inside = [F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"v":'), text, F.lit("}"))]
    return F.try_parse_json(inside[0]).isNotNull() & F.try_parse_json(inside[1]).isNotNull()
