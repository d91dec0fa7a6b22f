"""Text helpers: file names, numbers in text, list rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fractional part and exponent.
NUMBER_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def file_name(path: Column) -> Column:
    """Last segment of a '/'-separated path."""
    return F.substring_index(path, "/", -1)


def parse_decimal(text: Column) -> Column:
    """Text to double after trimming spaces; NULL unless it is a plain number.

    ``try_cast`` alone would also accept 'Infinity' or 'NaN', so the shape is
    checked first; the cast never throws, whatever the ANSI setting.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_SHAPE), trimmed.try_cast("double"))


def _py_str_repr(x: Column) -> Column:
    """Render one string the way Python's ``repr`` does."""
    body = F.replace(x, F.lit("\\"), F.lit("\\\\"))
    for raw, escaped in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        body = F.replace(body, F.lit(raw), F.lit(escaped))
    double_quoted = (F.instr(x, "'") > 0) & (F.instr(x, '"') == 0)
    return F.when(double_quoted, F.concat(F.lit('"'), body, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(body, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def py_list_repr(arr: Column) -> Column:
    """Render an array of strings like Python prints a list: ``['a', 'b']``."""
    return F.concat(F.lit("["), F.array_join(F.transform(arr, _py_str_repr), ", "), F.lit("]"))
