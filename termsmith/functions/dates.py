"""Python-``strptime``-compatible date parsing, compiled to Spark expressions.

A source's date format is a pattern of %-directives.  It is translated once,
on the driver, into an anchored regular expression whose groups are then
validated and assembled into a calendar date by built-in functions, so every
row is parsed inside whole-stage codegen.  The matching rules follow Python:
the whole value must match, a space in the format matches any run of white
space, numeric fields other than %Y and %y take one or two digits, a one-digit
day may have a space before it, %y maps 69-99 to 19xx and 00-68 to 20xx, and a
date that does not exist fails.  Decimal digits of any script count wherever a
field allows every digit.
"""

from __future__ import annotations

import re
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field patterns of Python's strptime for the numeric directives, with the
# alternatives in the order Python tries them.
_FIELD_PATTERNS = {
    "Y": r"(\p{Nd}{4})",
    "y": r"(\p{Nd}{2})",
    "m": r"(1[0-2]|0[1-9]|[1-9])",
    "d": r"(3[01]|[12]\p{Nd}|0[1-9]|[1-9]| [1-9])",
    "H": r"(2[0-3]|[01]\p{Nd}|\p{Nd})",
    "M": r"([0-5]\p{Nd}|\p{Nd})",
    "S": r"(6[01]|[0-5]\p{Nd}|\p{Nd})",
    "b": r"(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)",
    "B": r"(january|february|march|april|may|june|july|august|september|october|november|december)",
    "I": r"(1[0-2]|0[1-9]|[1-9])",
    "p": r"(am|pm)",
    "f": r"([0-9]{1,6})",
    "j": r"(36[0-6]|3[0-5][0-9]|[12][0-9][0-9]|0[1-9][0-9]|00[1-9]|[1-9][0-9]|0[1-9]|[1-9])",
}
# Decimal digits outside ASCII, and the ASCII digit that each stands for.
_DIGITS = [chr(c) for c in range(128, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
_ASCII_DIGITS = "".join(str(unicodedata.decimal(d)) for d in _DIGITS)
_MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"


def compile_format(date_format: str) -> tuple[str, list[str]]:
    """Translate a strptime format into a Java regex and its group order."""
    parts: list[str] = ["(?i)\\A"]
    groups: list[str] = []
    i = 0
    while i < len(date_format):
        ch = date_format[i]
        if ch == "%":
            if i + 1 >= len(date_format):
                raise ValueError(f"stray % at the end of date format {date_format!r}")
            directive = date_format[i + 1]
            if directive == "%":
                parts.append("%")
            elif directive in _FIELD_PATTERNS:
                if directive in groups:
                    raise ValueError(f"directive %{directive} repeated in {date_format!r}")
                parts.append(_FIELD_PATTERNS[directive])
                groups.append(directive)
            else:
                raise ValueError(f"unsupported directive %{directive} in {date_format!r}")
            i += 2
        elif ch.isspace():
            while i < len(date_format) and date_format[i].isspace():
                i += 1
            parts.append("(?U)\\s+")
        else:
            parts.append(re.escape(ch))
            i += 1
    parts.append("\\z")
    return "".join(parts), groups


def is_usable_format(date_format: str | None) -> bool:
    """Whether dates can be parsed by ``date_format``; no format is usable, as dates then stay as they are."""
    try:
        compile_format(date_format or "")
    except ValueError:
        return False
    return True


def _number(digits: Column) -> Column:
    ascii_digits = F.when(digits.rlike(r"[^\x00-\x7F]"), F.translate(digits, "".join(_DIGITS), _ASCII_DIGITS)).otherwise(digits)
    return F.trim(ascii_digits).cast("int")


def parse_date(value: Column, date_format: str) -> Column:
    """The calendar date ``value`` denotes under ``date_format``, else null."""
    pattern, groups = compile_format(date_format)

    def field(name: str, default: int) -> Column:
        if name not in groups:
            return F.lit(default)
        return _number(F.regexp_extract(value, pattern, groups.index(name) + 1))

    if "Y" in groups:
        year = field("Y", 1900)
    elif "y" in groups:
        short = field("y", 0)
        year = F.when(short >= 69, short + 1900).otherwise(short + 2000)
    else:
        year = F.lit(1900)
    month = field("m", 1)
    for name in {"b", "B"}.intersection(groups):
        letters = F.lower(F.substring(F.regexp_extract(value, pattern, groups.index(name) + 1), 1, 3))
        month = F.floor((F.position(letters, F.lit(_MONTHS)) + 2) / 3).cast("int")
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, field("d", 1)), "yyyy-MM-dd")
    if "j" in groups and not {"m", "b", "B", "d"}.intersection(groups):
        date = F.date_add(date, field("j", 1) - 1)
    return F.when(value.rlike(pattern), date)


def iso_or_raw(value: Column, date_format: str | None) -> Column:
    """YYYY-MM-DD when ``value`` parses by the format, else ``value`` itself."""
    if not date_format:
        return value
    return F.coalesce(F.date_format(parse_date(value, date_format), "yyyy-MM-dd"), value)


def per_source(source: Column, formats: dict[str, str | None], fn) -> Column:
    """Apply ``fn(fmt)`` chosen by the row's source; sources sharing a format share a branch."""
    by_format: dict[str, list[str]] = {}
    for name, fmt in formats.items():
        if fmt:
            by_format.setdefault(fmt, []).append(name)
    expr = None
    for fmt, names in sorted(by_format.items()):
        branch_cond = source.isin(sorted(names))
        expr = F.when(branch_cond, fn(fmt)) if expr is None else expr.when(branch_cond, fn(fmt))
    return expr


def is_iso_date(c: Column) -> Column:
    """True for text of the form YYYY-MM-DD."""
    return c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
