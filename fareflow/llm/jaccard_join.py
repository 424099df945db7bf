"""Groups of documents whose word-shingle sets are nearly equal (PartEnum signatures).

Documents link when the Jaccard similarity of their sets of distinct four-word
shingles is at least a given percentage. Two such sets of similar size differ
in a bounded number of shingles. So the shingle domain is cut into more parts
than there can be differences, arranged in groups, and every subset of a
group's parts that leaves one part out gives a signature: the hash of the
shingles that fall into it. Sets that are similar enough share several
signatures, for certain. So each set leaves out some that most others have, and
unrelated texts with a passage in common practically never meet.

Documents with a shared signature are then compared exactly. Equal sets are
one node from the start. Each bucket has a pivot, the member that shares most
buckets with others (the text that the others were made from), and every text
is compared with the best of its pivots. Where a bucket's members are still
apart, all texts around it are compared with one common pivot. Two of them that
may link although the pivot doesn't join them must differ from it in the same
shingles: were x not similar to the pivot and b had few of x's differences, x and
b would be further apart than x and the pivot. So only members that share one of
their rarest differences are compared with each other. A group of a thousand near
copies thus costs about a thousand comparisons, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.common import connected_components, discard, free_shuffles, list_column, mix64, stored, text_slices
from fareflow.operators.joins import broadcast_if_small

# Random odd 64-bit numbers: one for each word of a shingle (as many as the longest shingle).
WORD_FACTORS = mix64(np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
# Rows that say which texts to compare are broadcast up to this many (48 bytes each), else joined by a shuffle.
MOST_BROADCAST_ROWS = 500_000
# Texts that are compared with one pivot in one go.
TEXTS_A_SLICE = 2000
# One spare group of parts for so many that are needed. More of them cost signatures, but tell more texts apart.
SPARE = 4


def shingle_set(text: str | bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``width``-word shingles.

    A-Z are lower-cased and words are runs of characters other than ASCII white
    space. A text with fewer words is one shingle; without words the set is empty.
    """
    raw = text.encode() if isinstance(text, str) else text or b""
    words = raw.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = min(width, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for j in range(n):
        out += h[j : len(words) - n + 1 + j] * WORD_FACTORS[j]
    return np.unique(mix64(out))


def size_bands(percent: int, largest: int) -> list[int]:
    """Lower ends of size bands such that similar sets lie in one band or in neighbouring ones."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(ends[-1] * 100 // percent + 1)
    return ends


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """PartEnum signatures of one set, for pairs in which it is the smaller or the larger."""
    return spared_signatures(shingles, percent)[0]


def spared_signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of one set, each with its ``spare``.

    Of the set's signatures with the same ``spare`` so many may be left out, if
    all sets leave out those that come first in one order.
    """
    n = len(shingles)
    ends = size_bands(percent, n)
    own = len(ends) - 2
    half = mix64(shingles + np.uint64(0x632BE59BD9B4E019))
    low, high = (half & np.uint64(0xFFFFFFFF)).astype(float), (half >> np.uint64(32)).astype(float)
    place = (shingles >> np.uint64(32)).astype(np.uint64)
    out, spares = [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
    for band in (own - 1, own):  # as the larger set of a pair, then as the smaller
        if band < 0:
            continue
        differences = (ends[band + 1] - 1) * (100 - percent) // percent
        if not differences:
            continue  # only equal sets can link, and those are one node already
        parts = 3 if differences < 12 else 2
        # At most one differing part is left out of a subset, so a group stands one difference.
        # Similar sets share a signature in one group and in all spare ones, at least.
        groups = differences // 2 + 1
        spare = 1 + groups // SPARE
        groups += spare
        part = ((place * np.uint64(groups * parts)) >> np.uint64(32)).astype(np.int64)
        sums = np.stack([np.bincount(part, x, groups * parts).astype(np.uint64).reshape(groups, parts) for x in (low, high)])
        counts = np.bincount(part, minlength=groups * parts).reshape(groups, parts)
        subsets = list(combinations(range(parts), parts - 1))
        chosen = np.stack([sums[:, :, s].sum(axis=2) for s in subsets], axis=2)
        empty = np.stack([counts[:, s].sum(axis=1) == 0 for s in subsets], axis=1)
        label = np.arange(groups * len(subsets), dtype=np.uint64).reshape(groups, -1) + np.uint64((band + 1) << 40)
        found = mix64(mix64(chosen[0] + label * np.uint64(0x9E3779B97F4A7C15)) + chosen[1] * np.uint64(0xC2B2AE3D27D4EB4F))
        # Empty subsets are the first to leave out, as they tell the least.
        left = spare - int(empty.any(axis=1).sum())
        out.append(found[~empty] if left >= 0 else found.ravel())
        spares.append(np.full(len(out[-1]), max(left, 0), np.int32))
    return np.concatenate(out).view(np.int64), np.concatenate(spares)


def fingerprint(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(mix64(np.sum(mix64(shingles), dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64))


def _sign(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Two kinds of rows: one for each document, with its details, and one for each signature of its set."""
    seen: set[int] = set()
    rows = 0
    with np.errstate(over="ignore"):
        for batch in text_slices(batches, "text"):
            sizes, prints, owners, signs, spares = [], [], [], [], []
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                s = shingle_set(text, width)
                f = fingerprint(s) if len(s) else None
                sizes.append(len(s))
                prints.append(f)
                # A copy met before in this task needs no signatures of its own.
                if f is not None and f not in seen:
                    found, spare = spared_signatures(s, percent)
                    signs.append(found)
                    spares.append(spare)
                    owners.append(np.full(len(found), f))
                    seen.add(f)
            details = pa.StructArray.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64())], ["doc_id", "text_key", "n_shingles"])
            # Documents travel with the signatures, spread evenly by their place in the task.
            spread = mix64(np.arange(rows, rows + batch.num_rows, dtype=np.uint64)).view(np.int64)
            rows += batch.num_rows
            yield pa.record_batch([pa.array(spread), pa.array(prints, pa.int64()), pa.nulls(len(prints), pa.int32()), details], ["signature", "print", "spare", "document"])
            if signs:
                found = np.concatenate(signs)
                yield pa.record_batch([pa.array(found), pa.array(np.concatenate(owners)), pa.array(np.concatenate(spares)), pa.nulls(len(found), details.type)], ["signature", "print", "spare", "document"])


def _measured(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare texts with the pivot that comes before them; see ``_compared``."""
    pivot, base = None, np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        for batch in text_slices(batches, "text"):
            rows = []
            for b, a, text in zip(*(batch.column(n).to_pylist() for n in ("b", "a")), batch.column("text").cast(pa.large_binary()).to_pylist(), strict=True):
                s = shingle_set(text, width)
                if not len(s) or fingerprint(s) != a:
                    continue  # another text with the same key
                if a == b:
                    pivot, base = b, s
                elif b == pivot:
                    at = np.minimum(np.searchsorted(base, s), len(base) - 1)
                    common = base[at] == s
                    both = int(common.sum())
                    linked = 100 * both >= percent * (len(s) + len(base) - both)
                    own = np.ones(len(base), bool)
                    own[at[common]] = False
                    diffs = np.concatenate([s[~common], base[own]]).view(np.int64)
                    most = len(s) * (100 - percent) // percent
                    rows.append((a, b, linked, most, diffs))
            if rows:
                a, b, linked, most, diffs = zip(*rows, strict=True)
                yield pa.record_batch(
                    [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(linked), pa.array(most, pa.int32()), list_column(diffs, pa.int64())],
                    ["a", "b", "linked", "most", "diffs"],
                )


def _compared(pairs: DataFrame, texts: DataFrame, places: DataFrame, width: int, percent: int, keep: tuple[str, ...] = ("a", "b", "linked", "most", "diffs")) -> DataFrame:
    """Compare text a of each pair with its pivot b, and keep the shingles that only one of them has.

    ``places`` says for the fingerprint of each set which row of ``texts`` has
    it. Every text is sent to its pivots, ``TEXTS_A_SLICE`` to a slice, and a
    pivot to all of its slices, so no task depends on the size of one group.

    ``most`` is how many shingles may differ between a and any text it links with.
    """
    slices = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / TEXTS_A_SLICE).alias("slices"))
    members = pairs.join(slices, "b").select("b", F.col("a").alias("print"), F.pmod(F.xxhash64("a"), "slices").alias("slice"))
    pivots = slices.select("b", F.col("b").alias("print"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    sent = stored(members.union(pivots).join(places, "print"), "sent")
    y = broadcast_if_small(sent, MOST_BROADCAST_ROWS).alias("y")
    same = F.col("x.doc_id").eqNullSafe(F.col("y.doc_id")) & (F.col("x.text_key") == F.col("y.text_key"))
    met = texts.alias("x").join(y, same).select("b", "slice", F.col("print").alias("a"), "text")
    met = met.repartition("b", "slice").sortWithinPartitions("b", "slice", F.col("a") != F.col("b"))
    out = stored(met.mapInArrow(partial(_measured, width=width, percent=percent), "a long, b long, linked boolean, most int, diffs array<long>").select(*keep), "met")
    discard(sent)
    free_shuffles(pairs.sparkSession)
    return out


def _beside_pivots(met: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of texts in different components that may link, from their differences to a common pivot.

    A text that a links with shares all but ``most`` of a's differences at
    least, and over ``percent / 2`` percent of them if only a is similar to the
    pivot. So the first difference that both have, in an order common to all
    texts beside the pivot, is among the first few of each. The order begins
    with the differences that fewest texts have. Texts that share only a passage,
    or only lack what the pivot has, thus don't meet.
    """
    known = met.join(labels.withColumnRenamed("print", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    # Where all texts beside a pivot are one component already, nothing is left to find.
    open_pivots = known.groupBy("b").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("b")
    texts = known.join(open_pivots, "b").select(F.col("b").alias("pivot"), F.col("a").alias("print"), "linked", "component", "most", F.size("diffs").alias("n_diffs"), "diffs")
    each = stored(texts.withColumn("diff", F.explode("diffs")).drop("diffs"), "differences")
    # A difference within one component can't lead to a new link, but it takes its place in the order.
    spread = each.groupBy("pivot", "diff").agg(F.count(F.lit(1)).alias("n_texts"), (F.min("component") < F.max("component")).alias("open"))
    order = Window.partitionBy("pivot", "print").orderBy("n_texts", "diff")
    needed = F.greatest(F.lit(1), F.col("n_diffs") - F.col("most"), F.when(F.col("linked"), F.floor(F.col("n_diffs") * percent / 200) + 1).otherwise(0))
    placed = each.join(spread, ["pivot", "diff"]).withColumn("at", F.row_number().over(order) - 1)
    rows = stored(placed.where((F.col("at") <= F.col("n_diffs") - needed) & F.col("open")), "first-differences")
    x, y = rows.where("not linked").alias("x"), rows.alias("y")
    # Shared differences that the two sizes ask for, and those that may follow from here on.
    shared = F.greatest((F.col("x.n_diffs") + F.col("y.n_diffs") - F.least("x.most", "y.most")) / 2, F.col("y.n_diffs") * percent / 200)
    left = F.least(F.col("x.n_diffs") - F.col("x.at"), F.col("y.n_diffs") - F.col("y.at"))
    may_link = (F.col("x.component") != F.col("y.component")) & (F.col("y.linked") | (F.col("x.print") < F.col("y.print"))) & (left >= shared)
    same = (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.diff") == F.col("y.diff"))
    pairs = stored(x.join(y, same & may_link).select(F.col("x.print").alias("a"), F.col("y.print").alias("b")).distinct(), "pairs")
    discard(each, rows)
    return pairs


def _telling(signed: DataFrame) -> DataFrame:
    """The buckets (signature, print) without the most crowded ones of each set, as many as its signatures can spare.

    Similar sets share more signatures than either leaves out, and both leave
    out the most crowded, so they still meet. Unrelated texts with a passage in
    common mostly don't: they share few signatures, and others have those too.
    """
    own = Window.partitionBy("print", "spare").orderBy(F.desc("members"), "signature")
    return signed.select("signature", "print", "spare", "members").distinct().withColumn("place", F.row_number().over(own)).where("place > spare").select("signature", "print")


def _pivot_pairs(buckets: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's pivot: the member that shares most buckets with others."""
    bucket = Window.partitionBy("signature")
    reach = buckets.withColumn("others", F.count(F.lit(1)).over(bucket)).groupBy("print").agg(F.sum("others").alias("reach"))
    pivots = buckets.join(reach, "print").withColumn("pivot", F.max(F.struct("reach", "print")).over(bucket))
    return pivots.where("print <> pivot.print").select(F.col("print").alias("a"), F.col("pivot.print").alias("b"), F.col("pivot.reach").alias("reach")).distinct()


def _common_pivots(pairs: DataFrame) -> DataFrame:
    """One pivot for all texts that hang together by pairs: (a, b) with the pivot as b.

    What two texts differ in from a third tells whether they may link, whichever
    the third is. So it need not share a bucket with both. A text is linked with
    its farthest-reaching pivot alone, and that with the text's other pivots. Texts
    that share their pivots thus repeat the same links, which count once.
    """
    hub = F.max(F.struct("reach", "b")).over(Window.partitionBy("a"))["b"]
    hubs = pairs.select("a", "b", hub.alias("hub"))
    nodes = connected_components(hubs.select("a", F.col("hub").alias("b")).union(hubs.select("hub", "b")))
    pivots = pairs.groupBy("b").agg(F.max("reach").alias("reach"))
    firsts = pivots.join(nodes, pivots.b == nodes.node).groupBy("component").agg(F.max(F.struct("reach", "b"))["b"].alias("b"))
    return nodes.join(firsts, "component").where("node <> b").select(F.col("node").alias("a"), "b")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest id reachable over links of at least
    ``percent`` Jaccard similarity. Texts that are null or blank link with
    nothing and form a component of their own. Rows that repeat an id, or have
    none, count as documents of their own and link others all the same; a null
    id is never a component's id unless no document of it has one.
    """
    given = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    kinds = "signature long, print long, spare int, document struct<doc_id: long, text_key: long, n_shingles: long>"
    bucket = Window.partitionBy("signature")
    signed = given.mapInArrow(partial(_sign, width=width, percent=percent), kinds)
    signed = signed.withColumn("low", F.min("print").over(bucket)).withColumn("high", F.max("print").over(bucket)).withColumn("members", F.count(F.lit(1)).over(bucket))
    signed = stored(signed.where("document is not null or low <> high").select("signature", "print", "spare", "members", "document"), "signatures")
    free_shuffles(docs.sparkSession)
    prints = signed.where("document is not null").select("document.*", "print")
    buckets = stored(_telling(signed.where("document is null")), "buckets")
    places = prints.where("n_shingles > 0").groupBy("print").agg(F.min(F.struct("doc_id", "text_key")).alias("place")).select("print", "place.*")

    # First each text meets the one pivot that most others share. That joins most groups.
    pairs = stored(_pivot_pairs(buckets), "pairs")
    nearest = pairs.groupBy("a").agg(F.max(F.struct("reach", "b")).alias("best")).select("a", "best.b")
    met = _compared(nearest, given, places, width, percent)
    labels = connected_components(met.where("linked").select("a", "b")).withColumnRenamed("node", "print")
    # Buckets whose members are one group by now need no more. All texts of the others that
    # hang together by such buckets meet one pivot, which tells those apart that may still link.
    grouped = buckets.join(labels, "print", "left").withColumn("component", F.coalesce("component", "print"))
    still = grouped.withColumn("low", F.min("component").over(bucket)).withColumn("high", F.max("component").over(bucket)).where("low <> high")
    open_pairs = stored(_pivot_pairs(still.select("signature", "print")), "pairs")
    rest = stored(_common_pivots(open_pairs), "pairs")
    links = met.where("linked").select("a", "b")
    done = [buckets, pairs, met, open_pairs, rest]
    if not rest.isEmpty():
        more = _compared(rest.join(nearest, ["a", "b"], "left_anti"), given, places, width, percent)
        known = met.join(rest, ["a", "b"], "left_semi").union(more)
        links = links.union(more.where("linked").select("a", "b"))
        others = _beside_pivots(known, labels, percent)
        done += [more, others]
        if not others.isEmpty():
            beside = _compared(others, given, places, width, percent, keep=("a", "b", "linked"))
            links = links.union(beside.where("linked").select("a", "b"))
            done.append(beside)
        labels = connected_components(links).withColumnRenamed("node", "print")

    smallest = prints.where("n_shingles > 0").groupBy("print").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    smallest = smallest.join(labels, "print", "left").withColumn("component", F.coalesce("component", "print"))
    groups = smallest.groupBy("component").agg(F.min("least").alias("component_id"), F.sum("copies").alias("n_docs")).where("n_docs > 1")
    classes = stored(smallest.join(groups, "component").select(F.col("print"), "component_id"), "classes")
    discard(*done)
    return prints.select("doc_id", "n_shingles", "print").join(classes, "print", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
