"""Paths of the fields present in JSON result elements.

A path joins object keys from the element down with '.', and marks a key
whose value is an array with '[]' (``tags[].type``). Only keys with a
non-null value count. Walking arbitrary JSON needs a few lines of Python per
payload; it runs as an Arrow-batched pandas UDF and everything else (repeats,
counting, comparison) stays in Spark.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstream.session import small_batches
from inkstream.sources.adapters import ADAPTERS

# Ship this module's code inside the UDF, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _walk(value, prefix: str, out: set) -> None:
    for key, child in value.items():
        if child is None:
            continue
        path = prefix + key
        if isinstance(child, list):
            path += "[]"
            out.add(path)
            for item in child:
                if isinstance(item, dict):
                    _walk(item, path + ".", out)
        else:
            out.add(path)
            if isinstance(child, dict):
                _walk(child, path + ".", out)


def element_paths(payload: str | None, source: str | None,
                  result_paths: dict[str, tuple[str, ...]]) -> list[list[str]] | None:
    """Per result element, the sorted distinct paths with a non-null value."""
    path = result_paths.get(source)
    if payload is None or path is None:
        return None
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    for name in path:
        doc = doc.get(name) if isinstance(doc, dict) else None
    if not isinstance(doc, list):
        return None
    result = []
    for element in doc:
        paths: set = set()
        if isinstance(element, dict):
            _walk(element, "", paths)
        result.append(sorted(paths))
    return result


def element_paths_udf(payload: Column | str, source: Column | str, adapters=ADAPTERS) -> Column:
    """Column of per-element path lists for each page payload."""
    small_batches()
    result_paths = {a.source: a.results_path for a in adapters}

    @F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
    def paths(payloads: pd.Series, sources: pd.Series) -> pd.Series:
        return pd.Series([element_paths(None if pd.isna(p) else p, s, result_paths)
                          for p, s in zip(payloads, sources)])

    return paths(payload, source)
