"""String cleaning, padding and strict parsing of dates and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelkpi.functions.columns import Expression, to_column

# U+3000 is the highest Unicode whitespace code point.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip(text: Expression) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` removes only spaces."""
    return F.btrim(to_column(text), F.lit(_WHITE_SPACE))


def is_blank(text: Expression) -> Column:
    """Test whether a string is null, empty or contains only spaces."""
    return F.coalesce(F.trim(to_column(text)) == "", F.lit(True))


def pad_right(text: Expression, width: int) -> Column:
    """Right-pad a string with spaces to ``width`` characters without truncating it."""
    text = to_column(text)
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def iso_date(text: Expression) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; return null for anything else."""
    text = to_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def finite_or_null(number: Expression) -> Column:
    """Replace NaN and infinite values with null."""
    number = to_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def decimal_number(text: Expression) -> Column:
    """Parse a finite decimal number as a double; return null for input such as ``1f`` or ``NaN``."""
    text = to_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
