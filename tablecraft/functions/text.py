"""Unicode-aware text cleaning. All functions propagate nulls."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.columns import ColumnOrName, column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(column(text), F.lit(WHITE_SPACE))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Strip the text and collapse consecutive whitespace into a single space."""
    return F.regexp_replace(strip_text(text), r"\p{IsWhite_Space}+", " ")


def title_text(text: ColumnOrName) -> Column:
    """Title-case each sequence of letters, so ``o'neil-SMITH`` becomes ``O'Neil-Smith``.

    Spark's ``initcap`` splits words only on spaces. Here, a combining accent also ends a word.
    """
    tokens = F.regexp_extract_all(column(text), F.lit(r"\p{L}+|\P{L}+"), 0)
    capitalized = F.transform(
        tokens,
        lambda token: F.when(token.rlike(r"^\p{L}"), F.initcap(token)).otherwise(token),
    )
    return F.array_join(capitalized, "")


def digits_only(text: ColumnOrName) -> Column:
    """Remove everything except decimal digits, returning an empty string if there are none."""
    return F.regexp_replace(column(text), r"\P{Nd}+", "")


def contains_text(text: ColumnOrName, substring: str) -> Column:
    """Return whether the text contains the literal ``substring``, ignoring case."""
    return column(text).rlike("(?iu)" + re.escape(substring))
