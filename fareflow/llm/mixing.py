"""Mix documents of many sources to target weights with a low-discrepancy schedule.

The documents of each source are shuffled and laid end to end, and the line of
words is cut into equal blocks. Points of the golden-ratio sequence are mapped
through the cumulative target shares, so each point names a source and every
stretch of the schedule has the sources in their proportions. The n-th slot of
a source takes the n-th of its shuffled blocks and starts over when all are
used. Running sums and ranks are taken in pieces with offsets, so the largest
source is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.common import stored, text_slices
from fareflow.llm.repeated_passages import _WORD
from fareflow.operators.joins import broadcast_if_small

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 4096
GOLDEN = 0.6180339887498949
# Pieces in which a source's running sums are taken.
PIECES = 1024
# Primes for stepping through a source's blocks; the second where the first divides their number.
STEPS = (1_000_003, 1_000_033)


def running_sum(df: DataFrame, key: str, piece: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the key's earlier rows by (piece, order)."""
    df = df.withColumn("_v", value)
    inner = Window.partitionBy(key, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(key).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(key, piece).agg(F.sum("_v").alias("_t")).select(key, piece, F.coalesce(F.sum("_t").over(outer), F.lit(0)).alias("_before"))
    return (
        df.withColumn("_inner", F.coalesce(F.sum("_v").over(inner), F.lit(0)))
        .join(offsets, [key, piece])
        .withColumn(name, F.col("_inner") + F.col("_before")).drop("_v", "_inner", "_before")
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: its number, words, and the words the mix shall take from it.

    Sources in code-point order (null last) weigh 5, 2, 1, repeating, and share
    ``TOTAL_SHARE`` of all words. None gets over ``MOST_REPEATS`` times its own
    words; what is left over is shared out again by weight. One row per source
    is small enough for ordered windows.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = sources.withColumn("source_no", number).withColumn("weight", F.get(weights, F.col("source_no") % len(WEIGHTS)))
    most = MOST_REPEATS * F.col("source_size")
    # Sources reach their limit in the order of limit over weight. The level at which the
    # words run out is the highest of those that follow from each number of full sources.
    full = Window.orderBy(most / F.col("weight"), "source_no")
    level = (F.sum(TOTAL_SHARE * F.col("source_size")).over(Window.partitionBy()) - F.sum(most).over(full) + most) / F.sum("weight").over(
        full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return (
        sources.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
        .select("source", "source_no", "source_size", F.least(F.col("level") * F.col("weight"), most.cast("double")).alias("target"))
    )


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as a list of slots: slot, source_no, turn (0: first pass), start and stop.

    ``start`` and ``stop`` are word positions on the source's line of shuffled
    documents. The last slot of a source is cut where its target is reached.
    """
    wanted = sources.where("source_size > 0").withColumn("slots", F.ceil(F.col("target") / block_words) + 2)
    share = F.col("slots") / F.sum("slots").over(Window.partitionBy())
    upto = F.sum("slots").over(Window.orderBy("source_no")) / F.sum("slots").over(Window.partitionBy())
    wanted = stored(wanted.withColumn("upto", upto).withColumn("since", F.col("upto") - share), "sources")
    n, count = wanted.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count(F.lit(1))).first()
    # A point finds its source by way of a cell of the unit interval, so no table is broadcast.
    cells = max(64, 4 * count)
    ranges = wanted.select("source_no", "since", "upto", F.explode(F.sequence(F.floor(F.col("since") * cells), F.least(F.floor(F.col("upto") * cells), F.lit(cells - 1)))).alias("cell"))
    point = (F.col("id") * GOLDEN) % 1.0
    points = wanted.sparkSession.range(n).select(F.col("id").alias("slot"), point.alias("point"), F.floor(point * cells).alias("cell"))
    placed = points.join(broadcast_if_small(ranges), "cell").where("point >= since and point < upto").select("slot", "source_no")
    placed = placed.withColumn("piece", F.floor(F.col("slot") * PIECES / max(n, 1)))
    ranked = stored(running_sum(placed, "source_no", "piece", ["slot"], F.lit(1), "rank").select("slot", "source_no", "rank"), "slots")
    # The sequence gives each source its share to within a few slots; the few that lack come last.
    given = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("given"))
    lacking = (
        wanted.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < slots")
        .select((F.lit(n) + F.col("source_no")).alias("slot"), "source_no", F.explode(F.sequence(F.col("given"), F.col("slots") - 1)).alias("rank"))
    )
    slots = ranked.union(lacking).join(broadcast_if_small(wanted.select("source_no", "source_size", "target")), "source_no")
    blocks = F.ceil(F.col("source_size") / block_words)
    step = F.when(blocks % STEPS[0] == 0, STEPS[1]).otherwise(STEPS[0])
    slots = slots.withColumn("turn", F.floor(F.col("rank") / blocks)).withColumn("block", ((F.col("rank") % blocks) * step) % blocks)
    slots = slots.withColumn("start", F.col("block") * block_words).withColumn("stop", F.least(F.col("start") + block_words, "source_size"))
    # The short block at the end of the line may have been taken before.
    short = blocks * block_words - F.col("source_size")
    slots = slots.withColumn("piece", F.floor(F.col("rank") / PIECES))
    slots = running_sum(slots, "source_no", "piece", ["rank"], F.when(F.col("block") == blocks - 1, short).otherwise(0), "less")
    left = F.round("target").cast("long") - (F.col("rank") * block_words - F.col("less"))
    return slots.withColumn("stop", F.least("stop", F.col("start") + left)).where("stop > start").select("slot", "source_no", "turn", "start", "stop")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block_words: int = BLOCK_WORDS, row_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Choose words of all documents so that sources come near their targets.

    Returns two tables. The first has a row per row of ``docs``: doc_id, size (its
    words), source_size, target, and taken, the words taken from it, repeats
    counted, never over twice its size. The second lists the pieces: doc_id,
    slot, turn, the document's words from ``start`` up to ``stop``, its size, and
    ``row``, the value of ``row_col`` (the id if not given). Null and
    blank texts have no words and give no piece; a null source is a source.
    The same documents give the same mix, however they are partitioned.
    """
    words = F.size(F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), "[ \\t-\\r]+"), lambda w: w != ""))
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.cast("long").alias("size"), F.xxhash64(text_col).alias("print"), F.col(row_col or id_col).alias("row")), "sizes")
    sources = stored(source_targets(sizes), "targets")
    placed = sizes.withColumnRenamed("source", "_s").join(broadcast_if_small(sources), F.col("_s").eqNullSafe(F.col("source"))).drop("_s", "source")
    placed = placed.withColumn("mixed", F.xxhash64("doc_id", F.lit("order"))).withColumn("piece", F.pmod("mixed", F.lit(PIECES)))
    placed = stored(running_sum(placed, "source_no", "piece", ["mixed", "doc_id", "size", "print"], F.col("size"), "at"), "line")
    per_block = F.sequence(F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words))
    on_line = placed.where("size > 0").select("doc_id", "row", "source_no", "at", "size", F.explode(per_block).alias("block"))
    slots = schedule(sources, block_words).withColumn("block", F.floor(F.col("start") / block_words))
    pieces = stored(
        on_line.join(slots, ["source_no", "block"])
        .select("doc_id", "row", "size", "source_no", "at", "slot", "turn", F.greatest(F.col("start") - F.col("at"), F.lit(0)).alias("start"), F.least(F.col("stop") - F.col("at"), "size").alias("stop"))
        .where("stop > start"),
        "pieces",
    )
    taken = pieces.groupBy("source_no", "at").agg(F.sum(F.col("stop") - F.col("start")).alias("taken"))
    # Documents without words share their place on the line with the next one.
    report = placed.join(taken, ["source_no", "at"], "left").select(
        "doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken")
    )
    return report, pieces.select("doc_id", "slot", "turn", "start", "stop", "size", "row")


def keep_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The words from start up to stop of each span, with the space between them as it was."""
    found = [m.span() for m in _WORD.finditer(text)]
    merged: list[list[int]] = []
    for start, stop in sorted(spans):
        if merged and merged[-1][1] == start:
            merged[-1][1] = stop
        else:
            merged.append([start, stop])
    return b"\n".join(text[found[a][0] : found[b - 1][1]] for a, b in merged)


def _take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        texts = [
            t if whole else keep_words(t, [(s["start"], s["stop"]) for s in spans])
            for t, whole, spans in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("_whole").to_pylist(), batch.column("_spans").to_pylist(), strict=True)
        ]
        names = [c for c in batch.schema.names if c not in ("_spans", "_whole", "_slot")]
        yield pa.record_batch([pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(batch.schema.field("text").type) if c == "text" else batch.column(c) for c in names], names)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", row_col: str | None = None) -> DataFrame:
    """The mix as documents, in the order of the schedule.

    A row per document and turn, with ``docs``' columns and the words taken in that
    turn as ``text``; a document that is taken twice comes twice.
    If ids repeat or are missing, ``row_col`` must name a column that is unique.
    """
    pieces = mix(docs, id_col, row_col=row_col)[1]
    whole = F.sum(F.col("stop") - F.col("start")) == F.max("size")
    turns = pieces.groupBy(F.col("row").alias("_id"), "turn").agg(F.min("slot").alias("_slot"), F.collect_list(F.struct("start", "stop")).alias("_spans"), whole.alias("_whole"))
    joined = docs.join(stored(turns.drop("turn"), "turns"), docs[row_col or id_col] == F.col("_id")).drop("_id")
    return joined.repartitionByRange("_slot", id_col).sortWithinPartitions("_slot", id_col).mapInArrow(_take, docs.schema)
