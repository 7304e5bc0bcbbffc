"""Benchmark passages in training documents, found by joins of winnowed fingerprints.

1. Of every window of consecutive 5-word hashes, the smallest is kept as a fingerprint. Two
   texts that share ten words share a whole window, and so the same fingerprint.
2. The fingerprints of documents and benchmark items are joined. This leaves few documents.
3. In these, the ten-word windows around each shared fingerprint are spelled out and joined
   with the items' own windows, word by word. So hits are exact and none is missed.

Items of fewer than ten words are one window, found by the hash of all their words.
Both tables are worked off in Spark tasks. Copies of a text are searched once.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentlake.llm import words as W
from consentlake.llm.storage import stored
from consentlake.llm.vectorized import arrow_column

SPAN = 10
GRAM = 5
#: Consecutive n-grams in a span of ten words.
WINDOW = SPAN - GRAM + 1

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOLD = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def split_words(text: str | None) -> list[str]:
    """Words of letters, digits and non-ASCII characters; A-Z as a-z."""
    return _WORD.findall((text or "").translate(_FOLD))


def _fingerprints(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the n-grams that are smallest in a window of their text."""
    at, grams = W.ngrams(words, GRAM)
    count = len(grams) - WINDOW + 1
    if count <= 0:
        return at[:0], grams[:0]
    least = grams[:count].copy()
    for step in range(1, WINDOW):
        np.minimum(least, grams[step : count + step], out=least)
    whole = at[WINDOW - 1 :] == at[:count] + WINDOW - 1  # else it spans two texts
    kept = np.zeros(len(grams), bool)
    for step in range(WINDOW):
        kept[step : count + step] |= whole & (grams[step : count + step] == least)
    return at[kept], grams[kept]


def _lists(texts: list[np.ndarray], values: list[np.ndarray], count: int) -> pa.ListArray:
    """One list per text, of values whose texts are given."""
    text, value = np.concatenate(texts), np.concatenate(values)
    order = np.argsort(text, kind="stable")
    ends = np.searchsorted(text[order], np.arange(count + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value[order].view(np.int64)))


def _prints(sizes: list[int]):
    """Fingerprints of texts, with the hashes of all word sequences of the given sizes."""

    def prints(texts: pa.Array) -> pa.Array:
        at_text, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for block in W.blocks(texts):
            words = W.find_words(block, W.ALPHANUMERIC, W.FOLDED)
            for at, grams in (_fingerprints(words), *(W.ngrams(words, size) for size in sizes)):
                at_text.append(words.text[at] + block.row)
                found.append(grams)
        return _lists(at_text, found, len(texts))

    return arrow_column(prints, "array<bigint>")


def _count(texts: pa.Array) -> pa.Array:
    counts = [np.bincount(W.find_words(block, W.ALPHANUMERIC, W.FOLDED).text, minlength=len(block)) for block in W.blocks(texts)]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())


def _windows(sizes: list[int]):
    """Spell out the windows of texts around given fingerprints: position of the first word, words."""

    def windows(texts: pa.Array, prints: pa.Array) -> pa.Array:
        found = []
        for text, known in zip(texts, prints, strict=True):
            block = next(W.blocks(pa.array([text.as_py()])))
            words, known = W.find_words(block, W.ALPHANUMERIC, W.FOLDED), known.values.to_numpy().view(np.uint64)
            spelled = split_words(text.as_py())
            at, grams = _fingerprints(words)
            # the fingerprint is anywhere in the window
            first = np.unique((at[np.isin(grams, known)][:, None] - np.arange(WINDOW)).ravel())
            starts = [(at, SPAN) for at in first[(first >= 0) & (first + SPAN <= len(spelled))].tolist()]
            for size in sizes:
                at, grams = W.ngrams(words, size)
                starts += [(at, size) for at in at[np.isin(grams, known)].tolist()]
            found.append([{"at": at, "words": " ".join(spelled[at : at + size])} for at, size in starts])
        return pa.array(found, pa.list_(pa.struct([("at", pa.int32()), ("words", pa.string())])))

    return arrow_column(windows, "array<struct<at:int,words:string>>")


def _item_windows(texts: pa.Array) -> pa.Array:
    """All windows of benchmark items, and their numbers of words."""
    found = []
    for text in texts:
        words = split_words(text.as_py())
        size = min(SPAN, len(words))
        found.append([{"words": " ".join(words[at : at + size]), "size": size} for at in range(len(words) - size + 1 if words else 0)])
    return pa.array(found, pa.list_(pa.struct([("words", pa.string()), ("size", pa.int32())])))


def _key(text: Column) -> list[Column]:
    """128 bits that stand for a text."""
    return [F.xxhash64(text).alias("key1"), F.xxhash64(F.lit(1), text).alias("key2")]


def _hits(docs: DataFrame, benchmark: DataFrame, shortest: int) -> DataFrame:
    """One row per text with hits: key1, key2, hits, items."""
    spelled = arrow_column(_item_windows, "array<struct<words:string,size:int>>")
    windows = stored(
        benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(spelled("text")).alias("window"))
        .where(F.col("window.size") >= shortest).groupBy("window.words", "window.size").agg(F.collect_set("item").alias("items"))
    )
    sizes = sorted(row.size for row in windows.where(F.col("size") < SPAN).select(F.col("size").alias("size")).distinct().toLocalIterator())
    wanted = stored(windows.select(F.explode(_prints(sizes)("words")).alias("print")).distinct())

    texts = docs.where("text is not null").select(*_key(F.col("text")), "text")
    shared = texts.select("key1", "key2", F.explode(_prints(sizes)("text")).alias("print")).join(wanted, "print")
    known = stored(shared.groupBy("key1", "key2").agg(F.collect_set("print").alias("prints")))
    near = texts.join(known, ["key1", "key2"]).dropDuplicates(["key1", "key2"])
    found = near.select("key1", "key2", F.explode(_windows(sizes)("text", "prints")).alias("window")).select("key1", "key2", "window.*").join(windows, "words")
    covered = F.sequence("at", F.col("at") + F.col("size") - 1)
    distinct = lambda lists: F.array_sort(F.array_distinct(F.flatten(F.collect_list(lists))))
    return stored(found.groupBy("key1", "key2").agg(distinct(covered).alias("hits"), distinct("items").alias("items")))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``row`` (its columns), ``n_words``, ``hits`` and ``items``.

    ``hits`` are the positions of words inside any occurrence of a ten-word window of a
    benchmark item, or of a whole item that is shorter; ``items`` are those items' ids as
    text. Null texts have no words; an item without id counts for hits alone. Repeated rows
    are all returned.
    """
    found = _hits(docs, benchmark, shortest=1)
    # Columns stay apart until after the join, so that it moves only those the caller reads.
    own = {column: f"row_{at}" for at, column in enumerate(docs.columns)}
    rows = docs.select(*[F.col(f"`{column}`").alias(name) for column, name in own.items()], arrow_column(_count, "bigint")("text").alias("n_words"), *_key(F.col("text")))
    none = lambda name, kind: F.coalesce(name, F.array().cast(f"array<{kind}>")).alias(name)
    joined = rows.join(found, ["key1", "key2"], "left").select(*own.values(), "n_words", none("hits", "int"), none("items", "string"))
    return joined.select(F.struct(*[F.col(name).alias(column) for column, name in own.items()]).alias("row"), "n_words", "hits", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any ten-word passage of the benchmark, unchanged.

    Items of fewer words are left out: their words also meet by chance.
    """
    found = _hits(docs, benchmark, shortest=SPAN).select("key1", "key2")
    rows = docs.select(F.struct("*").alias("row"), *_key(F.col("text")))
    return rows.join(found, ["key1", "key2"], "left_anti").select("row.*")
