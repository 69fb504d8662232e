"""Text helpers that stay inside the JVM (whole-stage code generation)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters in the lowercased text.
TOKEN_PATTERN = r"\p{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Trim spaces and lowercase; null stays null."""
    return F.lower(F.trim(_col(c)))


def tokens(c: Column | str) -> Column:
    """Array of tokens of the lowercased text; repeats kept, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def first_non_empty(*cols: Column | str) -> Column:
    """The first value that is neither null nor empty, else ''."""
    expr = F.lit("")
    for c in reversed(cols):
        c = _col(c)
        expr = F.when(c.isNotNull() & (F.length(c) > 0), c).otherwise(expr)
    return expr


def scored_text(body: Column | str, summary: Column | str, headline: Column | str) -> Column:
    """The text an article is scored on: body, else summary, else headline."""
    return first_non_empty(body, summary, headline)


def whole_number(c: Column | str) -> Column:
    """An int when the text is a run of digits (as a JSON integer is), else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))
