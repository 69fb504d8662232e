"""Helpers the corpus operators share: whole texts, letter case and row wrapping."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.session import small_batches


def text_function(returns: str) -> Callable:
    """Turns a function over a series of texts into a column function, fed in small batches."""
    small_batches()
    return F.pandas_udf(returns)


def whole_text(column: Column | str = "text") -> Column:
    """The text; null counts as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z only; every other letter stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def wrap_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole row as ``row``.

    Operators that return the rows they were given work on this form, so that
    no column of the input can clash with one of theirs; ``select("row.*")``
    gives the rows back.
    """
    return docs.select("doc_id", whole_text().alias("text"), F.struct("*").alias("row"))


#: ASCII bytes that are neither digits nor letters, turned into spaces.
_SPACED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def plain_words(text: str) -> list[bytes]:
    """The words of a text in UTF-8, A to Z lower-cased.

    Words are runs of digits, ASCII letters and any other non-ASCII characters.
    """
    return text.encode().lower().translate(_SPACED).split()
