"""Column functions: keys, text, times and HTML conversion."""

from inkstream.functions.keys import KEY_SEPARATOR, surrogate_key
from inkstream.functions.text import norm, scored_text, tokens, whole_number
from inkstream.functions.times import instant, utc_date, utc_hour

__all__ = [
    "KEY_SEPARATOR", "surrogate_key", "norm", "scored_text", "tokens",
    "whole_number", "instant", "utc_date", "utc_hour",
]
