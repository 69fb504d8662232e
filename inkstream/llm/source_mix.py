"""Mixing sources to target weights with the windows of Pfair scheduling.

Every source is cut into blocks of equal size, ``BLOCKS`` in all for a corpus.
Time is counted in slots of one block. Block i (from 0) of a source with
weight w may not be placed before its release, floor(i / w), and must be
placed by its deadline, ceil((i + 1) / w). In each slot the released block with
the earliest deadline is placed. Each source then has, after any number of
slots, less than one block more or less than its weight asks for.

Releases and deadlines follow from the exact weights over the whole mix, so no
source drifts from its share, however small it is or however long the mix. The
order is worked out for blocks only. As their number is fixed and their size
follows the corpus, that takes the same few seconds and bytes for any corpus.

Blocks of a large corpus are large, so documents are interleaved more finely:
``FRAME`` slots in a row make a frame, and its blocks are read side by side, each
from its beginning to its end. At both ends of a frame every source is within a
block of its share, and in between it moves evenly from one to the other. There
it can be off by some documents more, as up to ``FRAME`` of them, one of each
block, stand at the same place and come one after the other.

Where documents lie in their source is found without gathering the source in
one task: documents are dealt into buckets, each bucket is summed up on its
own, and only the buckets' totals are added up along the source.

No document is left out. The mix ends when every source has been placed once;
sources that are through earlier start over, up to ``max_epochs`` times, after
which their slots stay empty. Without given weights a source weighs its size
to the power ``smoothing``, so that small sources are seen more often.

Defined results: a null text counts as empty; a null source is a source of its
own; sources without a given weight (or with 0) get ``LEAST_SHARE`` of the given
ones' total; repeated rows are placed one after the other. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from inkstream.llm.texts import whole_text
from inkstream.plans.common import materialize, read

BLOCKS = 1 << 14
FRAME = 64
LEAST_SHARE = 1 / 400
SMOOTHING = 0.8
MAX_EPOCHS = 4
# Rows of all sources that are numbered together; a source that holds most rows fills its buckets alone.
ROWS_PER_BUCKET = 2_000

# Weights are whole numbers that add up to about this, which shifts a source by a block in some 2**32 slots.
_WHOLE = 2**32
# Steps whose blocks are listed together, as appending to a long list copies it.
_STEPS = 512

# Earliest deadline first. ``sources`` holds each source's units (of ``whole``),
# its blocks and the most blocks it may get; there are ``steps`` blocks to place.
# A step takes the released block with the earliest deadline or, if none is
# released, goes on to the next release. The state holds the next free slot, the
# blocks placed of each source, the slot by which the last source was placed
# once, and the order.
_STEP = """
transform(
  array(array_min(transform(sources, (x, s) -> CASE WHEN state.done[s] < x.most THEN named_struct(
    'slot', greatest(state.done[s] * whole div x.units, state.free),
    'deadline', ((state.done[s] + 1) * whole + x.units - 1) div x.units,
    's', s, 'block', state.done[s]) END))),
  next -> named_struct(
    'free', next.slot + 1,
    'done', transform(state.done, (d, s) -> d + IF(s = next.s, 1L, 0L)),
    'last', IF(next.block = sources[next.s].blocks - 1, next.slot, state.last),
    'placed', concat(state.placed, array(named_struct('s', next.s, 'block', next.block, 'slot', next.slot)))))[0]
"""
_NONE = "array_repeat(named_struct('s', 0, 'block', 0L, 'slot', 0L), 0)"
_ORDER = f"""
aggregate(
  sequence(0L, steps - 1, {_STEPS}L),
  named_struct('free', 0L, 'done', transform(sources, x -> 0L), 'last', 0L, 'parts', array_repeat({_NONE}, 0)),
  (whole_state, begin) -> transform(
    array(aggregate(
      sequence(begin, least(begin + {_STEPS}, steps) - 1),
      named_struct('free', whole_state.free, 'done', whole_state.done, 'last', whole_state.last, 'placed', {_NONE}),
      (state, step) -> {_STEP})),
    part -> named_struct('free', part.free, 'done', part.done, 'last', part.last,
                         'parts', concat(whole_state.parts, array(part.placed))))[0],
  end -> named_struct('last', end.last, 'placed', flatten(end.parts)))
"""


def _weights(weights: dict[str | None, float] | None, smoothing: float, max_epochs: int) -> Column:
    """The weight of a source of ``size``, where ``most`` is the largest source's size."""
    if weights is None:
        even = F.pow("size", F.lit(smoothing))
        return F.least(even, F.lit(max_epochs) * F.col("size") * F.pow("most", F.lit(smoothing - 1)))
    given = F.lit(0.0)
    for source, weight in weights.items():
        given = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(weight))).otherwise(given)
    return given


def mixing_plan(sizes: DataFrame, weights: dict[str | None, float] | None = None, block_size: int = 65536,
                smoothing: float = SMOOTHING, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Where each source's blocks go, from rows (source, size).

    A row per placed block: source, blocks (of the whole source), share (of the
    mix), block (its number, counted on when the source starts over) and slot.
    """
    everything = W.partitionBy(F.lit(1))
    total = F.greatest(F.sum("weight").over(everything), F.lit(1e-300))
    shares = (sizes.withColumn("size", F.greatest("size", F.lit(1)))
              .withColumn("most", F.max("size").over(everything))
              .withColumn("weight", _weights(weights, smoothing, max_epochs))
              .withColumn("weight", F.when(F.col("weight") > 0, F.col("weight") / total).otherwise(LEAST_SHARE))
              .withColumn("share", F.col("weight") / total)
              .withColumn("units", F.greatest(F.round(F.col("share") * _WHOLE).cast("long"), F.lit(1)))
              .withColumn("whole", F.sum("units").over(everything))
              .withColumn("blocks", F.ceil(F.col("size") / block_size)))
    # No source is placed later than its last block's deadline, so none gets more blocks than are released by then.
    latest = F.max(F.col("blocks") * F.col("whole") / F.col("units")).over(everything)
    most = F.least(F.col("blocks") * max_epochs, F.ceil(latest * F.col("units") / F.col("whole")) + 1)
    listed = (shares.withColumn("most", most).groupBy("whole")
              .agg(F.sort_array(F.collect_list(F.struct("source", "share", "units", "blocks", "most"))).alias("sources"),
                   F.sum("most").alias("steps")))
    return (listed.withColumn("order", F.expr(_ORDER))
            .select("sources", "order.last", F.explode("order.placed").alias("placed"))
            .where("placed.slot <= last")
            .select(F.expr("sources[placed.s]").alias("of"), "placed.block", "placed.slot")
            .select("of.source", "of.blocks", "of.share", "block", "slot"))


def mix(rows: DataFrame, weights: dict[str | None, float] | None = None, block_size: int | None = None,
        smoothing: float = SMOOTHING, max_epochs: int = MAX_EPOCHS,
        rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Places rows (doc_id, source, size, and any others) in the mix.

    Returns the rows with epoch (0 for the first time), slot, start (the row's
    place in its source), frame and place (how far into its block the row is, 0
    to 1); the mix is the order by frame, place and slot. ``block_size`` follows
    from the rows' sizes unless it is given.
    """
    narrow = rows.select("doc_id", "source", "size")
    buckets = -(-narrow.count() // rows_per_bucket) or 1
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket")
    totals = materialize(narrow.select("source", "size", bucket).groupBy("source", "bucket")
                         .agg(F.sum("size").alias("total")), "source-buckets")
    earlier = W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    before = totals.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
                           F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("_before"))
    if block_size is None:
        block_size = max(1, -(-(totals.agg(F.sum("total")).first()[0] or 0) // BLOCKS))
    plan = materialize(mixing_plan(totals.groupBy("source").agg(F.sum("total").alias("size")), weights,
                                   block_size, smoothing, max_epochs), "mixing-plan")
    sources = (plan.groupBy(F.col("source").alias("_source"), F.col("blocks").alias("_blocks"))
               .agg(F.expr("max(block) div first(blocks) + 1").alias("_epochs")))
    slots = plan.select(F.col("source").alias("_source"), F.col("block").alias("_place"), "slot")

    inside = (W.partitionBy("source", "bucket").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "size")
              .rowsBetween(W.unboundedPreceding, -1))
    placed = (rows.select("*", bucket).withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
              .withColumn("start", F.col("start") + F.col("_before")).drop("_source", "_bucket", "_before", "bucket"))
    within = F.expr(f"least(start div {block_size}, _blocks - 1)")
    return (placed.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_epochs") - 1)))
            .withColumn("_block", F.col("epoch") * F.col("_blocks") + within)
            .join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_place")))
            .select(*rows.columns, "epoch", "slot", "start", F.floor(F.col("slot") / FRAME).alias("frame"),
                    ((F.col("start") - within * block_size) / block_size).alias("place")))


def mix_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The rows of ``docs`` in the order of the mix; rows of repeated sources come again."""
    rows = docs.select("doc_id", "source", F.length(whole_text()).cast("long").alias("size"),
                       F.struct("*").alias("row"))
    order = ["frame", "place", "slot"]
    return mix(rows, **options).repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The place of all ``documents`` in a mix of their sources, by characters of text."""
    docs = read(spark, root, "documents")
    rows = materialize(docs.select("doc_id", "source", F.length(whole_text()).cast("long").alias("size")), "sizes")
    return mix(rows).select("doc_id", "source", "epoch", "slot", "start", "frame", "place")
