"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents are tokenized and ended with an end token. Longer ones are cut into
pieces of a whole sequence, of which the first may be shorter. Pieces are then
packed by hierarchical residual packing:

1. Every task packs the pieces it has made by best fit, longest first: a piece
   goes where it leaves the least room. Nearly full sequences are done.
2. The underfull rest are items of the next round. They are far fewer, so they
   meet in fewer tasks, and are packed by best fit again. What has no room for
   even the shortest of them is done as well.
3. Rounds go on until one task has seen the last of them, or until none of them
   fits another one in its task.

A task packs at most ``MAX_ITEMS`` items at a time, whatever the table's size.
Every round is written to the shared folder, so a lost executor repeats no
earlier round.

Sequences are numbered by the place that their longest piece had in the input,
so documents that were mixed stay mixed when sequences are read by number.

Defined results: a null or empty text is the end token alone; repeated rows
are packed as often as they occur; other columns play no part; an empty table
gives an empty result. The string of a special token in a text is that token.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inkstream.llm.texts import small_batches, whole_text
from inkstream.plans.common import materialize, read

CAPACITY = 1024
END_TOKEN = 2
# Room up to which a sequence counts as nearly full.
SLACK = 2
MAX_ITEMS = 100_000

# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """The byte-level tokenizer in a folder, as ``byte_bpe_50k.json`` defines it.

    Texts are encoded from the rank file beside it, which gives the same ids several
    times as fast. It gives up on very long runs of white space, which the slower
    tokenizer takes.
    """

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        special = {token.content: number for number, token in self.whole.get_added_tokens_decoder().items()}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)


def cut(count: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``count`` tokens."""
    starts = [0, *range(count % capacity or capacity, count, capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], count])]


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest items first, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when a bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        by_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins


def _packed(items: pa.Array, capacity: int) -> pa.RecordBatch:
    """Best fit over ``items``, lists of pieces: a row (length, pieces) for each sequence."""
    lengths = items.flatten().field("length").to_numpy()
    ends = np.concatenate(([0], np.cumsum(lengths)))
    edges = np.concatenate(([0], np.cumsum(pc.list_value_length(items).to_numpy())))
    bins = best_fit(np.diff(ends[edges]), capacity)
    items = items.take(pa.array(np.fromiter((i for b in bins for i in b), np.int64)))
    counts = np.concatenate(([0], np.cumsum(pc.list_value_length(items).to_numpy())))
    edges = counts[np.concatenate(([0], np.cumsum([len(b) for b in bins])))]
    pieces = items.flatten()
    ends = np.concatenate(([0], np.cumsum(pieces.field("length").to_numpy())))
    begins = ends[edges]
    fields = {f.name: pieces.field(f.name) for f in pieces.type}
    fields["offset"] = pa.array(ends[:-1] - np.repeat(begins[:-1], np.diff(edges)))
    return pa.record_batch({
        "length": pa.array(np.diff(begins)),
        "pieces": pa.ListArray.from_arrays(pa.array(edges, pa.int32()),
                                           pa.StructArray.from_arrays(list(fields.values()), list(fields)))})


def _pack_batches(batches: Iterator[pa.Array], capacity: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.Array] = []
    for items in batches:
        held.append(items)
        if sum(map(len, held)) >= MAX_ITEMS:
            yield _packed(pa.concat_arrays(held), capacity)
            held = []
    if sum(map(len, held)):
        yield _packed(pa.concat_arrays(held), capacity)


def _tokenized(batch: pa.RecordBatch, tokenizer: ByteTokenizer, capacity: int, place: int) -> pa.Array:
    """The pieces of a batch of documents, each as a list of one; places are counted from ``place``."""
    rows, pieces = [], []
    for row, text in enumerate(batch.column("text")):
        ids = np.append(tokenizer.encode(text.as_py()), END_TOKEN).astype("<u4")
        for piece, (start, length) in enumerate(cut(len(ids), capacity)):
            rows.append(row)
            pieces.append((piece, start, length, zlib.crc32(ids[start:start + length].tobytes())))
    numbers = np.array(pieces, np.int64).reshape(-1, 4).T
    ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
    struct = pa.StructArray.from_arrays(
        [ids, pa.array(numbers[0].astype(np.int32)), *map(pa.array, numbers[1:]), pa.array(np.zeros(len(rows), np.int64)),
         pa.array(np.arange(place, place + len(rows)))],
        ["doc_id", "piece", "start", "length", "ids_crc32", "offset", "place"])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1), pa.int32()), struct)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Packs documents (doc_id, text); one row per piece with its sequence and offset there."""
    small_batches()
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = docs.select("doc_id", whole_text().alias("text"))
    schema = (f"length long, pieces array<struct<doc_id: {docs.schema['doc_id'].dataType.simpleString()}, "
              "piece: int, start: long, length: long, ids_crc32: long, offset: long, place: long>>")

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(folder)

        def items() -> Iterator[pa.Array]:
            place = TaskContext.get().partitionId() << 40
            for batch in batches:
                pieces = _tokenized(batch, tokenizer, capacity, place)
                place += len(pieces)
                yield pieces

        return _pack_batches(items(), capacity)

    packed = materialize(docs.mapInArrow(pack_task, schema), "packed")
    done, before = [], None
    while True:
        shortest, items = packed.where(F.col("length") < capacity - SLACK).agg(F.min("length"), F.count(F.lit(1))).first()
        full = F.col("length") > capacity - max(SLACK + 1, shortest or 0)
        count = packed.where(~full).count()
        if count <= 1 or items == before:
            break
        done.append(packed.where(full))
        before = count
        tasks = -(-count // MAX_ITEMS)
        packed = materialize(packed.where(~full).select("pieces").repartition(tasks).mapInArrow(
            lambda it: _pack_batches((b.column("pieces") for b in it), capacity), schema), "packed")
        if tasks == 1:
            break
    return (reduce(DataFrame.unionByName, [*done, packed]).select(F.col("pieces")[0]["place"].alias("sequence_id"), "pieces")
            .select("sequence_id", F.explode("pieces").alias("piece"))
            .select("piece.doc_id", "piece.piece", "piece.start", "piece.length", "piece.ids_crc32",
                    "sequence_id", "piece.offset"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of all ``documents``, piece by piece, in sequences of 1024 tokens."""
    return pack(read(spark, root, "documents"))
