"""Phrases whose words keep company, mined with sorted relations of their occurrences.

1. Words are counted, and frequent ones get a number. No phrase crosses a punctuation mark
   or line end.
2. The occurrences of frequent words are a relation sorted by text and position. It is merged
   with itself: an occurrence and the one at the next position of its piece make an occurrence
   of a phrase that is one word longer. These are counted by phrase, over all texts.
3. The next length merges only the occurrences of phrases that turned out to be frequent, and
   so on for each length.

The relation of a text is made anew from the text for each length, in the task that reads it.
So occurrences are neither stored nor shuffled, only counts are. A phrase is known by the
numbers of its words, packed into as few 64-bit keys as they need, and its count is exact.
Words are matched to their numbers by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentlake.llm import words as W
from consentlake.llm.files import open_folder
from consentlake.llm.storage import new_folder, stored
from consentlake.llm.vectorized import arrow_column

#: Bytes that no phrase crosses, and bytes of words.
ENDS = np.isin(W.BYTE, list(b".,;:!?\n\v\f\r"))
INSIDE = ~ENDS & ~np.isin(W.BYTE, list(b" \t"))
#: Each byte with A-Z as a-z.
SMALL = np.where((W.BYTE >= 0x41) & (W.BYTE <= 0x5A), W.BYTE + 32, W.BYTE).astype(np.uint8)

#: Occurrences that a task counts at once, and counts that it hands over at once.
PENDING, HANDED = 1 << 22, 1 << 18
#: Occurrences per partition of the counts.
PER_PARTITION = 2_000_000
#: Most bits of a sieve, 32 MB. A fuller one lets more rare phrases through to be counted.
SIEVE_BITS = 1 << 28


def _find(block: W.Block, seeds: np.ndarray) -> W.Words:
    """The words of a block; the hashes differ by language, which ``seeds`` gives for each text."""
    words = W.find_words(block, INSIDE, W.FOLDED)
    words.hash = W.mix(words.hash ^ seeds[block.row + words.text])
    return words


def _seeds(seeds: pa.Array) -> np.ndarray:
    return seeds.to_numpy(zero_copy_only=False).view(np.uint64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words by language: lang, word (A-Z as a-z), n."""
    for batch in batches:
        seeds = _seeds(batch["seed"])
        for block in W.blocks(batch["text"]):
            words = _find(block, seeds)
            _, first, count = np.unique(words.hash, return_index=True, return_counts=True)
            start, size = words.start[first], words.end[first] - words.start[first]
            ends = np.concatenate(([0], np.cumsum(size)))
            data = SMALL[block.data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]]
            text = pa.StringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(block.row + words.text[first])), text, pa.array(count)], ["lang", "word", "n"])


def _hashes(words: pa.Array, seeds: pa.Array) -> pa.Array:
    """The hash of each word, given the seed of its language."""
    found = [_find(block, _seeds(seeds)).hash for block in W.blocks(words)]
    return pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))


@lru_cache(maxsize=1)
def _vocabulary(folder: str) -> np.ndarray:
    """The sorted hashes of all frequent words; a word's number is its place here."""
    system, path = open_folder(folder)
    return np.sort(pq.read_table(path, filesystem=system, columns=["hash"])["hash"].to_numpy().view(np.uint64))


def _numbers(folder: str, hashes: np.ndarray) -> np.ndarray:
    """The numbers of words; -1 for rare ones."""
    known = _vocabulary(folder)
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def _packed(number: np.ndarray, at: np.ndarray, length: int, bits: int) -> list[np.ndarray]:
    """Keys of the phrases at the given positions: as many numbers in each as 63 bits hold."""
    keys = []
    for step in range(length):
        if step % (63 // bits):
            keys[-1] = keys[-1] << bits | number[at + step]
        else:
            keys.append(number[at + step])
    return keys


def _unpacked(length: int, bits: int) -> Column:
    """The numbers in the columns ``key0``, ``key1`` and so on."""
    each = 63 // bits
    last = lambda step: min(step - step % each + each, length) - 1
    return F.array(*[F.shiftright(f"key{step // each}", bits * (last(step) - step)).bitwiseAND(F.lit(2**bits - 1)) for step in range(length)])


def _place(keys: list[np.ndarray], size: int) -> np.ndarray:
    """The bit of a sieve that stands for a phrase."""
    value = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        value = W.mix(value ^ W.mix(key.view(np.uint64) + np.uint64(1)))
    return (value & np.uint64(size - 1)).view(np.int64)


@lru_cache(maxsize=4)
def _sieve(folder: str, size: int) -> np.ndarray:
    system, path = open_folder(folder)
    rows = pq.read_table(path, filesystem=system, columns=["at", "bits"])
    bits = np.zeros(size // 64, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits


def _make_sieve(level: DataFrame, keys: list[str]) -> tuple[str, int]:
    """Store a bit array that has the bits of all phrases of ``level``; return its folder and size."""
    size = min(SIEVE_BITS, 1 << (16 * level.count() + 64).bit_length())
    place = arrow_column(lambda *values: pa.array(_place([value.to_numpy() for value in values], size)), "bigint")
    folder = new_folder(level.sparkSession)
    placed = level.select(place(*keys).alias("place"))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    placed.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).write.parquet(folder)
    return folder, size


def _counted(keys: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys and how often each occurs."""
    if len(keys) == 1:
        found, count = np.unique(keys[0], return_counts=True)
        return [found], count
    order = np.lexsort(keys)
    keys = [key[order] for key in keys]
    new = np.concatenate(([True], np.any([key[1:] != key[:-1] for key in keys], axis=0)))[: len(order)]
    first = np.flatnonzero(new)
    return [key[first] for key in keys], np.diff(np.append(first, len(order)))


def _count_phrases(vocabulary: str, sieves: list[tuple[str, int]], length: int, bits: int):
    """Count the phrases of ``length`` words whose parts are frequent: their keys and n."""

    def occurrences(block: W.Block, seeds: np.ndarray) -> list[np.ndarray]:
        words = _find(block, seeds)
        number = _numbers(vocabulary, words.hash)
        # Both grow along the block, so the sum is equal only within a piece of one text.
        piece = np.cumsum(ENDS[block.data])[words.start] + words.text
        at = np.flatnonzero(number >= 0)
        for size in range(2, length + 1):
            at = at[:-1][at[1:] == at[:-1] + 1]  # the next position is there as well
            at = at[piece[at] == piece[at + size - 1]]
            keys = _packed(number, at, size, bits)
            if size < length:
                folder, room = sieves[size - 2]
                place = _place(keys, room)
                at = at[_sieve(folder, room)[place >> 6] >> (place & 63) & 1 == 1]
        return keys

    def counts(pending: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, count = _counted([np.concatenate(parts) for parts in zip(*pending, strict=True)])
        for first in range(0, len(count), HANDED):
            part = [pa.array(values[first : first + HANDED]) for values in (*keys, count)]
            yield pa.RecordBatch.from_arrays(part, [*(f"key{at}" for at in range(len(keys))), "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, waiting = [], 0
        for batch in batches:
            seeds = _seeds(batch["seed"])
            for block in W.blocks(batch["text"]):
                pending.append(occurrences(block, seeds))
                waiting += len(pending[-1][0])
                if waiting >= PENDING:
                    yield from counts(pending)
                    pending, waiting = [], 0
        if pending:
            yield from counts(pending)

    return count


def _named(level: DataFrame, below: DataFrame) -> DataFrame:
    """Phrases of a level, given the two phrases each was merged from.

    ``firsts`` and ``rests`` count, for a cut after one word, two words and so on, the
    occurrences of what is before and after the cut.
    """
    part = lambda name: below.select(*[F.col(column).alias(f"{name}_{column}") for column in below.columns])
    joined = level.join(part("left"), F.col("left") == F.col("left_id")).join(part("right"), F.col("right") == F.col("right_id"))
    return joined.select(
        "id", F.col("left_lang").alias("lang"), F.concat_ws(" ", "left_phrase", "right_last").alias("phrase"), F.col("right_last").alias("last"), "a",
        F.concat("left_firsts", F.array("left_a")).alias("firsts"), F.concat(F.array("right_a"), "right_rests").alias("rests"),
    )


#: The cut with the lowest score, then with the fewest words before it. Products pass 64 bits.
WEAKEST_CUT = """
    array_min(transform(firsts, (l, at) -> struct(
        1000000 * cast(a as decimal(19,0)) * a div (cast(l as decimal(19,0)) * rests[at]) as score, at, l, rests[at] as r)))
"""


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50) -> DataFrame:
    """Phrases of two words or more with at least ``least`` occurrences: lang, phrase, a, l, r, n, score.

    ``a`` counts the phrase's occurrences, ``l`` and ``r`` those of its parts at its weakest
    cut, ``n`` all words of the language. The score is a*a / (l*r) in millionths. A phrase is
    left out if a longer one has at least ``share`` percent of its occurrences. Null and empty
    texts have no words; repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), "text")
    counts = texts.mapInArrow(_count_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("a"))
    # The rare words of a language become one row without word.
    counts = stored(counts.groupBy("lang", F.when(F.col("a") >= least, F.col("word")).alias("word")).agg(F.sum("a").alias("a")))
    sizes = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    vocabulary = new_folder(spark)
    counts.where("word is not null").withColumn("hash", arrow_column(_hashes, "bigint")("word", F.xxhash64("lang"))).write.parquet(vocabulary)
    words = spark.read.parquet(vocabulary)
    frequent, total = words.agg(F.count("*"), F.coalesce(F.sum("a"), F.lit(0))).first()
    bits = max(1, frequent.bit_length())
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // PER_PARTITION)

    number = arrow_column(lambda hashes: pa.array(_numbers(vocabulary, hashes.to_numpy().view(np.uint64))), "bigint")
    nothing = F.array().cast("array<bigint>")
    below = stored(words.select(
        F.array(number("hash")).alias("id"), "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "a", nothing.alias("firsts"), nothing.alias("rests"),
    ))
    found, sieves = [], []
    for length in range(2, longest + 1):
        keys = [f"key{at}" for at in range(-(-length // (63 // bits)))]
        columns = ", ".join(f"{name} bigint" for name in (*keys, "n"))
        occurring = texts.select("seed", "text").mapInArrow(_count_phrases(vocabulary, list(sieves), length, bits), columns)
        # Tasks have counted already, so rows go straight to where they are summed.
        level = stored(occurring.repartition(partitions, *keys).groupBy(*keys).agg(F.sum("n").alias("a")).where(F.col("a") >= least))
        if length < longest:
            sieves.append(_make_sieve(level, keys))
        level = level.select(_unpacked(length, bits).alias("id"), "a").select("id", "a", F.slice("id", 1, length - 1).alias("left"), F.slice("id", 2, length - 1).alias("right"))
        below = stored(_named(level, below))
        if found:  # a phrase's most frequent extension by one word
            longer = level.select("a", F.explode(F.array("left", "right")).alias("id")).groupBy("id").agg(F.max("a").alias("longer"))
            found[-1] = found[-1].join(longer, "id", "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True))).drop("longer")
        found.append(below)

    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)
    scored = phrases.select("lang", "phrase", "a", F.expr(WEAKEST_CUT).alias("cut"))
    return scored.join(sizes, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(docs: DataFrame, count: int = 2000, **limits: int) -> DataFrame:
    """Each language's best phrases: those of :func:`mine_phrases`, with their ``rank``.

    Equal scores go by occurrences, then by the phrase's bytes.
    """
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return mine_phrases(docs, **limits).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
