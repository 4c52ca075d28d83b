"""Type conversions that never fail a job on bad input.

Spark 4 runs with ANSI mode, where a plain ``cast`` of bad text raises. The
pipeline instead turns unusable values into NULL, so every conversion here is a
``try_cast`` guarded by a pattern that states exactly which text counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that is a plain decimal number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

# Leading or trailing white space of any kind (spaces, tabs, newlines).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def numeric_text_to_double(col: Column) -> Column:
    """Text matching :data:`NUMBER_PATTERN` (after stripping) as double, else NULL."""
    text = strip_spaces(col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def to_double(col: Column, source_type: T.DataType) -> Column:
    """Convert a column of any landed type to double."""
    if isinstance(source_type, T.StringType):
        return strip_spaces(col).try_cast("double")
    if isinstance(source_type, T.BooleanType):
        return col.cast("int").cast("double")
    return col.try_cast("double")


def to_int(col: Column, source_type: T.DataType) -> Column:
    """Convert a column of any landed type to int.

    Numbers and numeric text keep their integer part (toward zero); other text
    and values beyond the int range become NULL. Booleans become 1 and 0.
    """
    if isinstance(source_type, T.StringType):
        text = strip_spaces(col)
        return F.when(
            text.rlike(NUMBER_PATTERN),
            text.try_cast("decimal(38,9)").try_cast("int"),
        )
    if isinstance(source_type, T.BooleanType):
        return col.cast("int")
    if isinstance(source_type, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(col), col.try_cast("int"))
    return col.try_cast("int")


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals."""
    return F.round(col, places)
