"""Tokenizers as column expressions.

Three splitting rules occur in the jobs:

* ``split_keep_leading``: cut at every occurrence of a literal separator; trailing
  empty pieces are dropped, leading and inner ones kept. An empty string gives
  one empty piece, a string of only separators gives none. (This is the rule of
  Java's ``String.split`` with a one-character pattern.)
* ``split_runs``: cut at runs of given characters, empty pieces removed.
* ``split_all``: cut at every separator, every empty piece kept.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space by the word tokenizer: space, tab, newline,
# carriage return and form feed.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_all(c, sep: str) -> Column:
    """Every piece between literal ``sep`` characters, empty pieces kept."""
    return F.split(_col(c), re.escape(sep), -1)


def split_keep_leading(c, sep: str) -> Column:
    """Pieces between a one-character ``sep``; trailing empties dropped, leading/inner kept."""
    c = _col(c)
    esc = re.escape(sep)
    stripped = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def split_runs(c, chars_class: str) -> Column:
    """Pieces between runs of the characters in ``chars_class``, empties removed."""
    return F.array_remove(F.split(_col(c), f"{chars_class}+", -1), "")


def whitespace_words(c) -> Column:
    """Words separated by runs of white space (space, tab, newline, CR, form feed)."""
    return split_runs(c, WHITESPACE_CLASS)


def space_words(c) -> Column:
    """Words separated by runs of spaces only (tabs stay inside words)."""
    return split_runs(c, "[ ]")


def utf8_text(c) -> Column:
    """Decode bytes as UTF-8, invalid sequences becoming U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


# Integer text: optional minus, then digits.
INTEGER_RE = r"^-?[0-9]+\z"
# Decimal text: optional sign, digits, optional fraction.
DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Plain unsigned digits.
DIGITS_RE = r"^[0-9]+\z"


def parse_long(c, pattern: str = INTEGER_RE) -> Column:
    """``c`` as a 64-bit integer when it matches ``pattern`` and fits, else null."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("bigint"))
