"""Text cleanup expressions for the categorical export columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the exports use for a missing value, compared after trimming and
# lower-casing.
NULL_TOKENS = ("", "nan", "na", "n/a", "null", "none")

# Acronyms that title-casing breaks and that are restored to upper case.
ACRONYMS = ("UK", "USA", "POS", "ATM")

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000 to U+200A, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: str | Column) -> Column:
    """Remove surrounding Unicode whitespace, not only ASCII spaces.

    A plain character-set trim: no regular expression runs per row.
    """
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def is_null_token(c: str | Column) -> Column:
    """True when the text is null, blank or a null-like token in any case."""
    col = _col(c)
    return col.isNull() | F.lower(trim_unicode(col)).isin(*NULL_TOKENS)


def null_if_token(c: str | Column) -> Column:
    """The value unchanged, or null when it is a null-like token."""
    col = _col(c)
    return F.when(~is_null_token(col), col)


def title_case(c: str | Column, trimmed: Column | None = None) -> Column:
    """Trimmed and title-cased text, with the known acronyms restored."""
    titled = F.initcap(trimmed if trimmed is not None else trim_unicode(c))
    restore = {a.capitalize(): a for a in ACRONYMS}
    return F.coalesce(F.create_map(*[F.lit(x) for kv in restore.items() for x in kv])[titled], titled)


def standardize_text(c: str | Column, trimmed: Column | None = None) -> Column:
    """Trimmed, title-cased text with acronyms restored; null-like tokens give null.

    ``trimmed`` may pass the already trimmed text as a column, so that the trim
    runs once per value.
    """
    text = trimmed if trimmed is not None else trim_unicode(c)
    return F.when(_col(c).isNotNull() & ~F.lower(text).isin(*NULL_TOKENS), title_case(c, text))
