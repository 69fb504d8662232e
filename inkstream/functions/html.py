"""HTML to plain text.

The text nodes of the document are joined by single spaces, script and style
contents and comments are dropped, character references are decoded once
(also legacy ones lacking their semicolon, such as ``&amp``), every run of
white space (non-breaking space included) becomes one space, and the ends are
trimmed. Null or empty input gives ''.

Entity decoding needs the full HTML5 entity table, which only Python's
standard library carries, so the conversion runs as an Arrow-batched pandas
UDF. It is the one Python step of the silver load; callers apply it after
deduplication so each stored text is converted once.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstream.session import small_batches

# Ship this module's code inside the UDF, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"\s+")
_SKIPPED = frozenset({"script", "style"})


class _TextCollector(HTMLParser):
    """Collects text nodes outside script and style elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self._skip_depth = 0
        self._open = False  # whether the last part's text node goes on

    def reset(self) -> None:
        super().reset()
        self.parts = []
        self._skip_depth = 0
        self._open = False

    def handle_starttag(self, tag, attrs):
        self._open = False
        if tag in _SKIPPED:
            self._skip_depth += 1

    def handle_comment(self, data):
        self._open = False

    handle_decl = handle_pi = unknown_decl = handle_comment

    def handle_endtag(self, tag):
        self._open = False
        if tag in _SKIPPED and self._skip_depth:
            self._skip_depth -= 1

    def handle_data(self, data):
        if self._skip_depth:
            return
        # The parser hands a text node over in pieces where it holds a bare "<" or "&".
        if self._open:
            self.parts[-1] += data
        else:
            self.parts.append(data)
        self._open = True


def html_to_text_value(raw: str | None, parser: _TextCollector | None = None) -> str:
    """Convert one HTML string to text (see the module docstring)."""
    if raw is None or raw == "":
        return ""
    if "<" not in raw and "&" not in raw:
        return _WHITESPACE.sub(" ", raw).strip()
    parser = parser or _TextCollector()
    parser.reset()
    parser.feed(raw)
    parser.close()
    return _WHITESPACE.sub(" ", " ".join(parser.parts)).strip()


@F.pandas_udf(T.StringType())
def _html_to_text_udf(values: pd.Series) -> pd.Series:
    parser = _TextCollector()
    return values.map(lambda v: html_to_text_value(None if pd.isna(v) else v, parser))


def html_to_text(c: Column | str, spark: SparkSession | None = None) -> Column:
    """Column expression converting HTML text to plain text.

    ``spark`` is the session of the table that it is used on, which need not be
    the active one: that session gives Python the texts, in small batches.
    """
    small_batches(spark)
    return _html_to_text_udf(F.col(c) if isinstance(c, str) else c)
