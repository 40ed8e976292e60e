"""Order date parsing and UTC timestamp helpers.

All timestamps are ``timestamp_ntz``, so results do not depend on the session time zone or time
parser policy.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported order date formats, in order of precedence.
DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "dd/MM/yyyy",
    "MM/dd/yyyy",
    "MMM-dd-yyyy",
    "dd-MMM-yyyy",
    "yyyy/MM/dd",
)

_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "|".join(_MONTHS + _SHORT_MONTHS),
    "MM": "1[0-2]|0?[1-9]",
    "dd": "3[01]|[12][0-9]|0?[1-9]",
    " HH:mm:ss": " (?:2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]",
}
_FIELD = re.compile("|".join(_FIELD_PATTERNS))


def _build_date_regex(formats: Sequence[str]) -> str:
    """Build a Java regex with one group per field. Trailing text must not start with a digit."""
    alternatives = _FIELD.sub(
        lambda field: f"({_FIELD_PATTERNS[field[0]]})", "|".join(formats)
    )
    return rf"(?is)\A(?:{alternatives})(?![0-9]).*"


def matches_date_format(text: Column, *formats: str) -> Column:
    """Check whether a prefix of ``text`` matches any of ``formats``, ignoring month length."""
    return text.rlike(_build_date_regex(formats))


def parse_with_formats(text: Column, *formats: str) -> Column:
    """Parse the leading timestamp in ``text`` with the first matching format; null if invalid.

    Fields are rearranged into ISO order and cast. Either all ``formats`` use ``MMM`` or none do.
    """
    fields = _FIELD.findall("|".join(formats))

    def build_group_refs(field: re.Match[str]) -> str:
        # Capture groups of non-matching formats are empty.
        return "".join(f"${n}" for n, name in enumerate(fields, 1) if name == field[0])

    template = "yyyy-#-dd" if "MMM" in fields else "yyyy-MM-dd HH:mm:ss"
    iso = F.regexp_replace(
        text, _build_date_regex(formats), _FIELD.sub(build_group_refs, template)
    )
    if "MMM" in fields:
        month_name = F.lower(F.regexp_extract(text, "[A-Za-z]{3}", 0))
        month = F.find_in_set(month_name, F.lit(",".join(_SHORT_MONTHS)))
        iso = F.replace(iso, F.lit("#"), month.cast("string"))
    return F.when(matches_date_format(text, *formats), iso.try_cast("timestamp_ntz"))


def order_timestamp(text: Column) -> Column:
    """Parse an order timestamp with the first matching format, so 05/01/2024 is 5 January.

    Using two regexes instead of seven keeps the generated code small enough for the JVM to compile.
    The result is the same: a day that is out of range for its month is invalid in every format.
    """
    numeric_formats = [fmt for fmt in DATE_FORMATS if "MMM" not in fmt]
    month_name_formats = [fmt for fmt in DATE_FORMATS if "MMM" in fmt]
    return F.coalesce(
        parse_with_formats(text, *numeric_formats),
        parse_with_formats(text, *month_name_formats),
    )


def to_date_key(timestamp: Column) -> Column:
    """Convert a date or timestamp to an integer yyyyMMdd date key."""
    return (
        F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )


def month_index(day: Column) -> Column:
    """Return the number of whole months since January of year 0, for month arithmetic."""
    return F.year(day) * 12 + F.month(day) - 1


def to_utc(instant: Column) -> Column:
    """Convert ``instant`` to a UTC ``timestamp_ntz``. Safe during session time zone DST overlaps."""
    epoch = timestamp_literal(datetime(1970, 1, 1))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal, avoiding ``lit``'s system-to-session time zone shift."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")
