"""Lenient typing of landed text.

Every parser returns NULL for text it does not accept instead of failing, so
that one bad record never stops a batch. The exception is a number that is not
whole where a code is expected: that means the feed changed meaning and the
batch must fail loudly.

All parsing is zone-free: timestamps are built from their wall-clock parts with
``try_make_timestamp_ntz``, so the session time zone never shifts them and
impossible dates (30 February, hour 25) become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: ISO date and time with a 'T', optionally with
# milliseconds, or with a space and no fraction. Both put every part at a
# fixed position, so one match validates and substrings extract.
TIMESTAMP_FORM = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{3})?| \d{2}:\d{2}:\d{2})\z"

# A decimal numeral: optional sign, digits with an optional point, optional
# exponent. 'NaN', 'inf', '1d' and blanks are not numerals.
DECIMAL_NUMERAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_PLAIN_INTEGER = r"^[+-]?\d{1,18}\z"


WHITE_SPACE = " \t\n\x0b\f\r"


def _stripped(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_timestamp(text: Column) -> Column:
    """Text to ``timestamp_ntz`` from the accepted ISO forms, else NULL."""
    accepted = text.rlike(TIMESTAMP_FORM)

    def part(pos: int, length: int, kind: str = "int") -> Column:
        return F.substring(text, pos, length).try_cast(kind)

    seconds = part(18, 6, "decimal(9,6)")
    built = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                     part(15, 2), seconds)
    # make_timestamp accepts second 60 as a leap second; the feed's text never
    # means that, so it is rejected like any other impossible time.
    return F.when(accepted & (seconds < 60), built)


def parse_double(text: Column) -> Column:
    """Text to double when it is a decimal numeral (surrounding white space
    ignored), else NULL. 'NaN' text and numbers beyond a double's range give
    NULL, not NaN or infinity."""
    trimmed = _stripped(text)
    value = F.when(trimmed.rlike(DECIMAL_NUMERAL), trimmed.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def integer_from_number(text: Column, number: Column, name: str | Column = "value") -> Column:
    """Bigint from ``text`` given ``number``, its :func:`parse_double` value.
    Plain integer text is cast directly, keeping every digit, without a look at
    ``number``; a non-whole numeral raises an error that fails the query, and a
    whole number too large for a bigint is NULL."""
    trimmed = _stripped(text)
    named = F.lit(name) if isinstance(name, str) else name
    error = F.raise_error(F.concat(F.lit("non-integral "), named, F.lit(": "), text)).cast("long")
    return (F.when(trimmed.rlike(_PLAIN_INTEGER), trimmed.try_cast("long"))
            .when(number % 1 == 0, number.try_cast("long"))
            .when(number.isNotNull(), error))
