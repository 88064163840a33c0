"""Text cleaning as Spark column expressions.

Everything here stays on the JVM except the HTML character reference decoder,
which runs as an Arrow-batched pandas UDF and is only ever applied to a
dictionary of distinct values that contain an ampersand.
"""

from __future__ import annotations

import html
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# The code points with the Unicode White_Space property: TAB, LF, VT, FF, CR,
# SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD .. HAIR SPACE,
# LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE,
# MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.  ZERO WIDTH SPACE (U+200B) and
# ZERO WIDTH NO-BREAK SPACE (U+FEFF) do not have the property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def unicode_trim(c: Column | str) -> Column:
    """Strip Unicode white space from both ends; inner white space is kept."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def clean_cell(c: Column | str) -> Column:
    """A missing cell becomes '' and the rest loses surrounding white space."""
    col = F.col(c) if isinstance(c, str) else c
    return unicode_trim(F.coalesce(col, F.lit("")))


@pandas_udf(StringType())
def html_unescape(values: pd.Series) -> pd.Series:
    """Replace each HTML5 character reference once (Python's html.unescape)."""
    return values.map(lambda v: None if v is None else html.unescape(v))


def _fold_text(value: str) -> str:
    folded = value.casefold()
    return "".join(
        ch for ch in folded if unicodedata.category(ch)[0] == "L" or unicodedata.category(ch) == "Nd"
    )


@pandas_udf(StringType())
def fold_label(values: pd.Series) -> pd.Series:
    """Full Unicode case folding, then only letters and decimal digits kept."""
    return values.map(lambda v: None if v is None else _fold_text(v))


class _Separators(dict):
    """Maps every character that is neither letter nor decimal digit to a blank; filled as characters turn up."""

    def __missing__(self, code: int) -> int:
        category = unicodedata.category(chr(code))
        self[code] = code if category[0] == "L" or category == "Nd" else 32
        return self[code]


@pandas_udf(ArrayType(StringType()))
def text_words(values: pd.Series) -> pd.Series:
    """The words of each text: runs of letters and decimal digits after full Unicode case folding."""
    separators = _Separators()
    return values.map(lambda v: None if v is None else v.casefold().translate(separators).split())


def value_shape(c: Column | str) -> Column:
    """Digits become '9' and letters 'a'; every other character is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(col, r"\p{Nd}", "9"), r"\p{L}", "a")
