"""inkstream: a Spark-native news analytics engine.

Raw publisher API pages land as a bronze store with their lineage, are turned
into a keyed, deduplicated star schema of articles, text, sections, authors,
tags and media (silver), kept current by upserts, replays and incremental
loads, and scored for sentiment and emotion to report trends and compare
publishers (gold).

Every operator is a plain ``DataFrame -> DataFrame`` function; jobs in
``inkstream.plans`` wire them to stored tables.
"""

__version__ = "0.1.0"
