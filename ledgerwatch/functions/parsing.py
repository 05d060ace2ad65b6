"""Parsers for the text columns of the exports; unreadable text gives null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.text import trim_unicode

# Year-first form `yyyy-M-d H:m:s` and day-first form `d/M/yyyy H:m`; one or
# two digits are accepted where the pattern letter is single.
ISO_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$"

# A plain decimal number with an optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole number, optionally written with a zero fraction such as `37.0`.
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_parts(trimmed: Column) -> Column:
    """The fields of trimmed time text between its separators, as whole numbers."""
    return F.split(trimmed, r"[-/ :]").try_cast("array<int>")


def parse_timestamp(c: str | Column, trimmed: Column | None = None, parts: Column | None = None) -> Column:
    """Parse export time text to `timestamp_ntz`, in the year-first or the day-first form.

    Impossible dates, a `T` separator, fractions of seconds and seconds in the
    day-first form give null. No time zone is involved at any point. Each
    value costs two pattern matches and one split; callers parsing many rows
    pass ``trimmed`` and ``parts`` as precomputed columns so that neither is
    evaluated more than once per row.

    Both forms share one set of fields and one call that makes the timestamp. The code that Spark
    generates for a row then stays short enough for the JVM to compile; longer code is interpreted.
    """
    text = trimmed if trimmed is not None else trim_unicode(c)
    if parts is None:
        parts = timestamp_parts(text)
    first, month, third, hour, minute, second = (F.get(parts, F.lit(i)) for i in range(6))
    year_first = F.size(parts) == 6
    # make_timestamp rolls a 60th second into the next minute; reject it.
    seconds = F.when(text.rlike(ISO_PATTERN), F.when(second < 60, second)).when(text.rlike(DAY_FIRST_PATTERN), F.lit(0))
    year, day = F.when(year_first, first).otherwise(third), F.when(year_first, third).otherwise(first)
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)


def parse_amount(c: str | Column, dtype: str = "decimal(18,6)", trimmed: Column | None = None) -> Column:
    """Parse amount text as a decimal; anything that is not a number gives null."""
    text = trimmed if trimmed is not None else trim_unicode(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))


def parse_tenure(c: str | Column, trimmed: Column | None = None) -> Column:
    """Parse tenure text such as `37` or `37.0` as an int; other text gives null."""
    text = trimmed if trimmed is not None else trim_unicode(c)
    whole = F.regexp_replace(text, r"\.0*$", "")
    return F.when(text.rlike(WHOLE_PATTERN), whole.try_cast("int"))
