"""Text cleaning expressions.

Words are separated by the space character (U+0020) only; tabs and other
whitespace belong to the word they touch.  All of these stay inside Spark's
generated code: no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c: Column | str) -> Column:
    """Normalize a code-like value: trim spaces, then lower case; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def title_case(c: Column | str) -> Column:
    """Title-case a name: NULL becomes '', outer spaces go, each space-separated
    piece gets its first character upper-cased and the rest lower-cased.

    Inner runs of spaces survive because ``initcap`` only starts a word after
    a space character, which is exactly a split-capitalize-join on single
    spaces that keeps empty pieces.
    """
    return F.initcap(F.trim(F.coalesce(_col(c), F.lit(""))))


def text_length(c: Column | str) -> Column:
    """Characters (code points) after removing trailing spaces; NULL stays NULL."""
    return F.length(F.rtrim(_col(c)))


def split_keep_empty(c: Column | str, sep: str = " ") -> Column:
    """Split on a literal separator, keeping empty pieces."""
    return F.split(_col(c), re.escape(sep), -1)
