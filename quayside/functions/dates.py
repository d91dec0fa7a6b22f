"""Date and time checks that never throw, whatever the session's ANSI or
parser-policy settings: the shape is matched by a regular expression and the
calendar is checked by ``try_cast``, which uses neither setting."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd exactly: four digits, two, two.
ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"

# What a plain cast to timestamp is taken to accept: a four-digit year,
# optional -month and -day of one or two digits, optional space or 'T' and
# hh:mm with optional :ss, fraction and zone.
_ZONE = r"(Z|[+-]\d{1,2}(:?\d{2}){0,2}|(UTC|GMT|UT)([+-]\d{1,2}(:?\d{2}){0,2})?|[A-Za-z]+(/[A-Za-z0-9_+-]+)+)"
DATETIME_SHAPE = (
    r"^\d{4}(-\d{1,2}(-\d{1,2}([ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d{1,9})?)? ?" + _ZONE + r"?)?)?)?\z"
)


def iso_date(text: Column) -> Column:
    """The date a yyyy-MM-dd text names, or NULL (bad shape or no such day)."""
    return F.when(text.rlike(ISO_DATE_SHAPE), text.try_cast("date"))


def castable_datetime(text: Column) -> Column:
    """True when the trimmed text reads as a date or timestamp (see DATETIME_SHAPE)."""
    trimmed = F.trim(text)
    return trimmed.rlike(DATETIME_SHAPE) & trimmed.try_cast("timestamp").isNotNull()


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


#: First three letters of the English month names.
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

_FIELD_WIDTHS = {
    "y": {2: r"\d{2}", 4: r"\d{4}"},
    "u": {2: r"\d{2}", 4: r"\d{4}"},
    "M": {1: r"\d{1,2}", 2: r"\d{2}", 3: "[A-Za-z]{3}"},
    "d": {1: r"\d{1,2}", 2: r"\d{2}"},
    "H": {1: r"\d{1,2}", 2: r"\d{2}"},
    "m": {1: r"\d{1,2}", 2: r"\d{2}"},
    "s": {1: r"\d{1,2}", 2: r"\d{2}"},
}


def format_to_regex(fmt: str) -> tuple[str, dict[str, int]]:
    """Translate a datetime pattern (yyyy, yy, MM, MMM, dd, HH, mm, ss, S..,
    quoted text, literals) into an anchored regex and the group number of each
    field.

    Raises ValueError for pattern letters it does not know, so a rule with an
    unsupported format fails when the rules load, not in the middle of a job.
    """
    out: list[str] = ["^"]
    groups: dict[str, int] = {}
    i, n = 0, len(fmt)
    while i < n:
        ch = fmt[i]
        if ch == "'":
            end = fmt.find("'", i + 1)
            if end == -1:
                raise ValueError(f"unterminated quote in date format {fmt!r}")
            literal = fmt[i + 1 : end] or "'"
            out.append(re.escape(literal))
            i = end + 1
            continue
        if ch.isalpha():
            j = i
            while j < n and fmt[j] == ch:
                j += 1
            width = j - i
            if ch == "S":
                pattern = r"\d{%d}" % width
                key = "S"
            elif ch in _FIELD_WIDTHS and width in _FIELD_WIDTHS[ch]:
                pattern = _FIELD_WIDTHS[ch][width]
                key = "y" if ch == "u" else ch
            else:
                raise ValueError(f"unsupported field {fmt[i:j]!r} in date format {fmt!r}")
            if key in groups:
                raise ValueError(f"field {key!r} repeats in date format {fmt!r}")
            groups[key] = len(groups) + 1
            out.append(f"({pattern})")
            i = j
            continue
        out.append(re.escape(ch))
        i += 1
    out.append(r"\z")
    return "".join(out), groups


def _iso_text(text: Column, fmt: str) -> tuple[Column, Column]:
    """Whether text has the shape of ``fmt``, and the same date and time
    written yyyy-MM-dd HH:mm:ss. Two-digit years are of this century."""
    regex, groups = format_to_regex(fmt)
    letters = re.sub("'[^']*'", "", fmt)

    def part(key: str, default: str) -> Column:
        if key in groups:
            return F.regexp_extract(text, regex, groups[key])
        return F.lit(default)

    year, month = part("y", "1970"), part("M", "01")
    if "y" in groups and not re.search("yyyy|uuuu", letters):
        year = F.concat(F.lit("20"), year)
    if "MMM" in letters:
        names = F.array(*[F.lit(m) for m in MONTHS])
        month = F.lpad(F.array_position(names, F.upper(month)).cast("string"), 2, "0")
    written = F.concat(
        year, F.lit("-"), month, F.lit("-"), part("d", "01"),
        F.lit(" "), part("H", "00"), F.lit(":"), part("m", "00"), F.lit(":"), part("s", "00"),
    )
    return text.rlike(regex), written


def matches_format(text: Column, fmt: str) -> Column:
    """True when text matches the datetime pattern exactly and names a real
    date and time. No trimming; every field must have its stated width."""
    shaped, written = _iso_text(text, fmt)
    return shaped & written.try_cast("timestamp").isNotNull()


def date_in_format(text: Column, fmt: str) -> Column:
    """The date that text names in ``fmt``, or NULL."""
    shaped, written = _iso_text(text, fmt)
    return F.when(shaped, F.substring_index(written, " ", 1).try_cast("date"))


def time_in_format(text: Column, fmt: str) -> Column:
    """The point in time that text names in ``fmt``, read as UTC, or NULL."""
    shaped, written = _iso_text(text, fmt)
    return F.when(shaped, F.concat(written, F.lit("Z")).try_cast("timestamp"))


def format_of(text: Column, formats: Sequence[str]) -> Column:
    """The first of ``formats`` that text matches, or NULL."""
    return F.coalesce(*[F.when(matches_format(text, f), F.lit(f)) for f in formats])
