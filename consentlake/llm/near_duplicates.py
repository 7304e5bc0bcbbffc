"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct five-word shingles. Documents are linked when their
sets' Jaccard similarity reaches a threshold, and grouped by links.

1. Every set gets a sketch: 252 registers, each the smallest of the shingles' exponential
   values on a logarithmic scale, truncated to a byte. Sketches of two sets merge by taking
   the larger registers, and the more similar the sets, the more registers agree.
2. Equal sets are one class from here on, so a text copied many times is one row.
3. Classes whose registers agree on one of 36 bands of seven meet in a bucket. Two sets at
   the threshold of 0.85 miss each other in all bands once in a million times.
4. A member is compared with one other of its first bucket, then with one of each group that
   its further buckets lead to. This joins up most groups with about one link a member.
5. What then still lies in different groups is compared by registers, block by block,
   without making a row of each pair; a pair goes on only if the likelihood of the
   threshold, given both sizes and all registers, isn't negligible.

Links are confirmed on the full sets of shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.llm import words as W
from consentlake.llm.components import components, united
from consentlake.llm.storage import stored
from consentlake.llm.vectorized import arrow_column

SHINGLE = 5
BANDS, ROWS = 36, 7
REGISTERS = BANDS * ROWS
#: Ratio of neighbouring register steps, and the step of the value 1.
STEP, ZERO = 1.1, 40
#: Members of a bucket that are compared with each other at once.
BLOCK = 256
#: A pair is left out if its registers are e**12 times likelier under another similarity.
DOUBT = 12.0

_random = np.random.Generator(np.random.PCG64(11))
_FACTORS = _random.integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**64, REGISTERS, dtype=np.uint64)


def _sets(texts: pa.Array):
    """Yield each text's distinct shingles as sorted hashes. A text of one to four words has one."""
    for block in W.blocks(texts):
        words = W.find_words(block, W.NON_SPACE, W.FOLDED)
        first = np.searchsorted(words.text, np.arange(len(block) + 1))
        at, hashed = W.ngrams(words, SHINGLE)
        begin = np.searchsorted(at, first)
        for row in range(len(block)):
            count = first[row + 1] - first[row]
            if 0 < count < SHINGLE:
                short = W.Words(np.zeros(count, np.int64), *[x[first[row] : first[row + 1]] for x in (words.start, words.end, words.hash)])
                yield W.ngrams(short, count)[1]
            else:
                yield np.unique(hashed[begin[row] : begin[row + 1]])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a set of hashes. Those of a union are the larger of both sets'."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[at : at + 2048, None] * _FACTORS + _SHIFTS).min(0), out=least)
    # the hash as a uniform number, and that as an exponential value
    value = -np.log1p(-np.minimum((least.astype(np.float64) + 0.5) / 2.0**64, 1 - 2**-53))
    return np.clip(np.floor(1 - np.log(value) / np.log(STEP)) + ZERO, 0, 255).astype(np.uint8)


def _sketches(texts: pa.Array) -> pa.Array:
    sizes, first, second, registers = [], [], [], []
    for shingles in _sets(texts):
        sizes.append(len(shingles))
        first.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
        second.append(int(W.mix(shingles ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64).view(np.int64)))
        registers.append(sketch(shingles).tobytes() if len(shingles) else None)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(registers, pa.binary())],
        ["size", "sum1", "sum2", "registers"],
    )


def _shingles(texts: pa.Array) -> pa.Array:
    return pa.array([x.tobytes() for x in _sets(texts)], pa.binary())


def log_likelihood(similarity, sizes_a, sizes_b, more, fewer, size=REGISTERS):
    """Log-likelihood of a Jaccard similarity, given both sets' sizes and in how many
    registers the first sketch has the larger or the smaller value."""
    share_a, share_b = sizes_a / (sizes_a + sizes_b), sizes_b / (sizes_a + sizes_b)
    above = lambda x: -np.log1p(-np.clip(x, 0, 1) * (STEP - 1) / STEP) / np.log(STEP)
    p_more, p_fewer = above(share_a - share_b * similarity), above(share_b - share_a * similarity)
    p_equal = np.clip(1 - p_more - p_fewer, 1e-9, 1)
    return more * np.log(np.maximum(p_more, 1e-9)) + fewer * np.log(np.maximum(p_fewer, 1e-9)) + (size - more - fewer) * np.log(p_equal)


def plausible(sizes_a, sizes_b, more, fewer, threshold: float) -> np.ndarray:
    """Whether a pair may reach the threshold: it is the likeliest similarity or near it."""
    most = np.minimum(sizes_a, sizes_b) / np.maximum(sizes_a, sizes_b)
    best = np.max([log_likelihood(np.minimum(j, most), sizes_a, sizes_b, more, fewer) for j in np.linspace(0, 1, 21)], axis=0)
    above = np.max([log_likelihood(np.minimum(j, most), sizes_a, sizes_b, more, fewer) for j in np.linspace(threshold, 1, 6)], axis=0)
    return (most >= threshold) & (above >= best - DOUBT)


def _screen(threshold: float):
    """Compare two blocks of a bucket's members: plausible pairs from different groups.

    A pair that meets in several bands is left to the first of them.
    """

    def screen(left: pa.Array, right: pa.Array, bands: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(8)]
        counts = []
        for one, other, band in zip(left, right, bands.to_pylist(), strict=True):
            (a, group_a, size_a, reg_a), (b, group_b, size_b, reg_b) = _members(one), _members(other)
            apart = group_a[:, None] != group_b
            apart &= np.minimum(size_a[:, None], size_b) >= threshold * np.maximum(size_a[:, None], size_b)
            if a[0] in b:  # a block with itself
                apart &= a[:, None] < b
            row, column = np.nonzero(apart)
            meet = band * ROWS
            here = (reg_a[row, meet : meet + ROWS] == reg_b[column, meet : meet + ROWS]).all(1)
            row, column = row[here], column[here]
            first, second = reg_a[row], reg_b[column]
            equal = first == second
            new = equal.reshape(-1, BANDS, ROWS).all(2).argmax(1) == band
            row, column, above, below = row[new], column[new], (first > second)[new].sum(1), (first < second)[new].sum(1)
            for values, found in zip(columns, (a[row], b[column], group_a[row], group_b[column], size_a[row], size_b[column], above, below), strict=True):
                values.append(found)
            counts.append(len(row))
        a, b, group_a, group_b, size_a, size_b, above, below = map(np.concatenate, columns)
        kept = plausible(size_a, size_b, above, below, threshold)
        ends = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]
        pairs = pa.StructArray.from_arrays([pa.array(x[kept], pa.int64()) for x in (a, b, group_a, group_b)], ["a", "b", "group_a", "group_b"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    return arrow_column(screen, f"array<{_PAIR}>")


_PAIR = "struct<a:bigint,b:bigint,group_a:bigint,group_b:bigint>"


def _members(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids, groups, sizes = (block.values.field(name).to_numpy() for name in ("id", "component", "size"))
    return ids, groups, sizes, np.frombuffer(b"".join(block.values.field("registers").to_pylist()), np.uint8).reshape(-1, REGISTERS)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate((a, b)))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _connect(percent: int):
    """Confirm a block's pairs on full sets, leaving out those that are connected by then."""

    def connect(blocks: pa.Array, members: pa.Array) -> pa.Array:
        result = []
        for pairs, sets in zip(blocks, members, strict=True):
            shingles = {one["id"].as_py(): np.frombuffer(one["shingles"].as_buffer(), np.uint64) for one in sets}
            leader: dict[int, int] = {}

            def lead(group: int, leader: dict[int, int] = leader) -> int:
                while (above := leader.get(group, group)) != group:
                    leader[group] = group = leader.get(above, above)
                return group

            links = []
            for a, b, group_a, group_b in zip(*(pairs.values.field(n).to_pylist() for n in ("a", "b", "group_a", "group_b")), strict=True):
                group_a, group_b = lead(group_a), lead(group_b)
                if group_a != group_b and _similar(shingles[a], shingles[b], percent):
                    leader[group_a] = group_b
                    links.append({"a": a, "b": b})
            result.append(links)
        return pa.array(result, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return arrow_column(connect, "array<struct<a:bigint,b:bigint>>")


def _alike(percent: int):
    """Confirm a link on the full sets of shingles."""

    def confirm(left: pa.Array, right: pa.Array) -> pa.Array:
        sets = ((np.frombuffer(one.as_buffer(), np.uint64) for one in pair) for pair in zip(left, right, strict=True))
        result = [_similar(a, b, percent) for a, b in sets]
        return pa.array(result, pa.bool_())

    return arrow_column(confirm, "boolean")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    pairs = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
    pairs = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b")
    return pairs.select("a", "b", _alike(percent)("one", "other").alias("alike")).where("alike").select("a", "b")


def group_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Words lie between white space; A-Z count as a-z. ``component_id`` is the smallest
    doc_id that links lead to, and ``kept`` marks the document that has it. Documents
    without words, and rows without doc_id, are linked with nothing and kept. Of a
    doc_id that repeats, each row is returned.
    """
    threshold = percent / 100
    sketches = stored(
        docs.select("doc_id", arrow_column(_sketches, "struct<size:bigint,sum1:bigint,sum2:bigint,registers:binary>")("text").alias("s"))
        .select("doc_id", "s.*")
    )
    same = ["size", "sum1", "sum2"]
    named = sketches.where("doc_id is not null and size > 0")
    classes = stored(named.groupBy(*same).agg(F.min("doc_id").alias("id")))

    # One row per class, with its registers, and one per class and band.
    members = stored(
        named.join(classes.select("id"), named.doc_id == F.col("id"), "left_semi")
        .select(F.col("doc_id").alias("id"), "size", "registers").dropDuplicates(["id", "size"])
    )
    bands = members.select("id", F.posexplode(F.array(
        *[F.xxhash64(F.substring("registers", 1 + band * ROWS, ROWS), F.lit(band)) for band in range(BANDS)]
    )).alias("band", "bucket"))
    # Another member comes first in each band: ids are ordered after flipping bits.
    flip = F.xxhash64("band").bitwiseAND(F.lit(2**62 - 1))
    bands = bands.withColumn("order", F.col("id").bitwiseXOR(flip))
    buckets = bands.groupBy("bucket").agg(F.min("order").bitwiseXOR(F.first(flip)).alias("pivot"), F.first("band").alias("band"), F.count("*").alias("members")).where("members > 1")
    shared = stored(bands.select("id", "bucket").join(buckets, "bucket"))

    involved = shared.select("id").distinct()
    texts = docs.select("doc_id", "text").join(involved, F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id"])
    sets = stored(texts.select(F.col("doc_id").alias("id"), arrow_column(_shingles, "binary")("text").alias("shingles")))

    # Most members are joined up by their first bucket's pivot; only pairs that this leaves in
    # different groups are looked at again, one for each group that a member may belong to.
    label = lambda frame, name="id": frame.join(groups, frame[name] == groups.node, "left").select(frame["*"], F.coalesce("component", name).alias("component"))
    stars = shared.where("id <> pivot")
    first = stars.groupBy("id").agg(F.min_by("pivot", "band").alias("pivot"))
    links = _confirmed(first.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct(), sets, percent)
    groups = components(links)
    between = label(label(stars.select("id", "pivot", "band")).withColumnRenamed("component", "own"), "pivot").where("own <> component")
    again = between.groupBy("id", "component").agg(F.min_by("pivot", "band").alias("pivot")).select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    groups = united(groups, _confirmed(again, sets, percent))

    # Buckets that still hold several groups, in pairs of blocks.
    open_rows = label(shared.select("id", "bucket", "band", "members"))
    split = open_rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    count = F.ceil(F.col("members") / BLOCK)
    key = ["bucket", "i", "j"]
    # A fixed number of partitions: the blocks are small, but the work on them isn't.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (
        open_rows.join(split, "bucket").join(members, "id")
        .select("bucket", "band", F.struct("id", "component", "size", "registers").alias("member"), count.alias("n"), F.pmod(F.xxhash64("id"), count).alias("own"))
        .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("other"))
        .select("bucket", "band", "member", "own", "other", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .repartition(partitions, *key).groupBy(*key)
        .agg(
            F.first("band").alias("band"),
            F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("member"))).alias("left"),
            F.collect_list(F.when(F.col("own") >= F.col("other"), F.col("member"))).alias("right"),
        ).where((F.size("left") > 0) & (F.size("right") > 0))
    )
    pairs = stored(blocks.select(*key, _screen(threshold)("left", "right", "band").alias("pairs")).where(F.size("pairs") > 0))
    ends = F.array_distinct(F.concat("pairs.a", "pairs.b"))
    their_sets = pairs.select(*key, F.explode(ends).alias("id")).join(sets, "id").repartition(partitions, *key).groupBy(*key).agg(F.collect_list(F.struct("id", "shingles")).alias("sets"))
    linked = pairs.join(their_sets, key).select(F.explode(_connect(percent)("pairs", "sets")).alias("link"))
    more = stored(linked.select("link.*").distinct())
    groups = united(groups, more) if not more.isEmpty() else groups

    named_classes = label(classes).select(*same, "component")
    return sketches.join(named_classes, same, "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group, unchanged; rows without doc_id all stay.

    Of a doc_id that repeats, one row stays.
    """
    kept = group_documents(docs, percent).where("kept and doc_id is not null").select(F.col("doc_id").alias("kept_id")).distinct()
    named = docs.join(kept, docs.doc_id == kept.kept_id, "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))
