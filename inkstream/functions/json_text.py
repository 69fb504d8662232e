"""Whether a text is JSON, strictly.

Spark's JSON functions stop reading after the first value and take single
quotes, so a broken response can look whole to them. Here the text is read as
the only element of an array: anything after it makes the array unreadable.
Repeated keys are allowed, as publishers' own readers allow them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value of any kind; false for null."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(values) == 1, F.lit(False))


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object; false for null."""
    # The first test is cheap and rules out most of what isn't an object.
    return F.json_object_keys(text).isNotNull() & is_json(text)
