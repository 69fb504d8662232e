"""Licence texts and notices in documents, by a suffix automaton over licence templates.

The automaton holds every run of words that occurs in any template. Reading a
document word by word, it gives the longest run that ends at each word and
also occurs in a template. Runs of ``LONG`` words or more, or of a whole
template, are chained per template in the order they have there, so that a
licence with changed words or left-out lines is still recognised. A template's
coverage is the share of its words in the chain; a label is given at
``COVERED``. In a template of up to ``SHORT`` words each word decides, such as a
version or "NonCommercial", so these must stand in the text as they are: their
coverage is that of the longest run.

Three phrases are always reported where their words stand in a row. They are
templates too, so the automaton finds them, and an exact comparison confirms
each place.

Defined results: a null text counts as empty and has no words, no label and
score 0; repeated rows get equal results; other columns play no part; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import takewhile
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.llm.texts import plain_words, text_function, whole_text
from inkstream.plans.common import read

LONG = 4
COVERED = 0.6
SHORT = 12
# Most words between two runs of one chain.
GAP = 50

#: Phrases that are always reported, with their labels.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)

#: Names and passages of public licences, with their labels.
TEMPLATES = (
    ("mit", "the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("mit", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
            "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
            "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY"),
    ("apache-1.1", "Apache License, Version 1.1"),
    ("apache-1.1", "Apache Software License, Version 1.1"),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "Apache License 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
            "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License "
            "for more details"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("bsd", "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
            "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
            "PARTICULAR PURPOSE ARE DISCLAIMED"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl-2.0", "Mozilla Public License, v. 2.0"),
    ("mpl-2.0", "Mozilla Public License, version 2.0"),
    ("unlicense", "free and unencumbered software released into the public domain"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by", "Creative Commons Attribution 3.0"),
    ("cc-by", "Creative Commons Attribution License"),
)


class State(NamedTuple):
    """A state of the automaton: the longest run it stands for, where to go next, and where runs end."""

    length: int
    after: dict[bytes, int]
    ends: dict[int, int]


class Scan(NamedTuple):
    """What a document holds: its words, the phrases' places, and each template's coverage."""

    n_words: int
    phrases: list[tuple[int, str]]
    coverage: dict[int, float]
    spans: dict[int, list[tuple[int, int]]]


def automaton(templates: tuple[tuple[bytes, ...], ...]) -> tuple[list[State], list[int]]:
    """The generalised suffix automaton of the templates, and each state's link to its longest shorter run."""
    states, links = [State(0, {}, {})], [-1]

    def split(at: int, word: bytes, to: int) -> int:
        """The state for runs of the length after ``at``, split off ``to`` if that stands for longer ones."""
        if states[to].length == states[at].length + 1:
            return to
        states.append(State(states[at].length + 1, dict(states[to].after), {}))
        links.append(links[to])
        links[to] = new = len(states) - 1
        while at >= 0 and states[at].after.get(word) == to:
            states[at].after[word] = new
            at = links[at]
        return new

    for number, words in enumerate(templates):
        last = 0
        for end, word in enumerate(words, 1):
            known = states[last].after.get(word)
            if known is not None:
                last = split(last, word, known)
            else:
                states.append(State(states[last].length + 1, {}, {}))
                links.append(0)
                new, at = len(states) - 1, last
                while at >= 0 and word not in states[at].after:
                    states[at].after[word] = new
                    at = links[at]
                if at >= 0:
                    links[new] = split(at, word, states[at].after[word])
                last = new
            states[last].ends.setdefault(number, end)
    for at in sorted(range(1, len(states)), key=lambda s: -states[s].length):
        for number, end in states[at].ends.items():
            states[links[at]].ends.setdefault(number, end)
    return states, links


def _chain(matches: list[tuple[int, int, int]]) -> tuple[int, list[tuple[int, int]]]:
    """The most template words covered by matches (end, template end, length) that keep their order, and their spans."""
    best: list[tuple[int, list[tuple[int, int]]]] = []
    for i, (end, at, length) in enumerate(matches):
        start, begin = end - length, at - length
        near = takewhile(lambda j: start - matches[j][0] <= GAP, range(i - 1, -1, -1))
        earlier = max((best[j] for j in near if matches[j][0] <= start and matches[j][1] <= begin),
                      key=lambda b: b[0], default=(0, []))
        best.append((earlier[0] + length, [*earlier[1], (start, end)]))
    return max(best, key=lambda b: b[0], default=(0, []))


def scan(text: str, templates: tuple[tuple[bytes, ...], ...], phrases: tuple[tuple[tuple[bytes, ...], str], ...],
         states: list[State], links: list[int]) -> Scan:
    """Reads one text with the templates' automaton; ``phrases`` must be templates as well."""
    words = plain_words(text)
    matches: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    found: list[tuple[int, str]] = []
    closing = {phrase[-1] for phrase, _ in phrases}
    start = states[0].after
    at = length = 0

    def close(end: int) -> None:
        for number, place in states[at].ends.items():
            if length >= min(LONG, len(templates[number])):
                matches[number].append((end, place, length))

    for i, word in enumerate(words):
        if not at and word not in start:
            continue
        if word not in states[at].after:
            close(i)
            while at and word not in states[at].after:
                at = links[at]
                length = states[at].length
        at = states[at].after.get(word, 0)
        length = length + 1 if at else 0
        if word in closing:
            found += [(i + 1 - len(p), label) for p, label in phrases
                      if len(p) <= length and tuple(words[i + 1 - len(p):i + 1]) == p]
    if at:
        close(len(words))
    chains = {number: _chain(runs if len(templates[number]) > SHORT else [max(runs, key=lambda run: run[2])])
              for number, runs in matches.items()}
    return Scan(len(words), found, {n: covered / len(templates[n]) for n, (covered, _) in chains.items()},
                {n: spans for n, (_, spans) in chains.items()})


def licences(text: Column, templates: tuple[tuple[str, str], ...] = TEMPLATES,
             phrases: tuple[tuple[str, str], ...] = PHRASES) -> Column:
    """A struct for each text: n_words, phrase places, all labels, score and the covered spans in words."""
    known = tuple((tuple(plain_words(p)), label) for p, label in phrases)
    words = tuple(tuple(plain_words(t)) for _, t in templates) + tuple(p for p, _ in known)
    states, links = automaton(words)

    @text_function("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
                  "labels array<string>, score double, spans array<struct<label: string, start: long, end: long>>")
    def column(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            seen = scan(text, words, known, states, links)
            places, base = [p for p, _ in seen.phrases], {label for _, label in seen.phrases}
            covered = {n: c for n, c in seen.coverage.items() if n < len(templates)}
            given = {n for n, c in covered.items() if c >= (COVERED if len(words[n]) > SHORT else 1)}
            rows.append((seen.n_words, len(places), min(places, default=None), max(places, default=None), sorted(base),
                         sorted(base | {templates[n][0] for n in given}),
                         max([*covered.values(), float(bool(base))], default=0.0),
                         [{"label": templates[n][0], "start": a, "end": b} for n in sorted(given) for a, b in seen.spans[n]]))
        frame = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
                                            "score", "spans"])
        return frame.astype({"first_word": "Int64", "last_word": "Int64"})
    return column(text)


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    found = read(spark, root, "documents").select("doc_id", licences(whole_text()).alias("found"))
    return found.select("doc_id", "found.n_words", "found.n_base", "found.first_word", "found.last_word",
                        F.array_join("found.base_labels", ",").alias("base_labels"),
                        F.array_join("found.labels", ",").alias("labels"), F.least("found.score", F.lit(1.0)).alias("score"))
