"""Ranked search for a set of queries over all documents, as products of dense matrices.

1. Every document becomes a vector of its distinct terms with their numbers. These vectors
   are stored, so that texts are read once.
2. The terms of the queries get weights by the documents that hold them.
3. The queries are dealt into blocks with a compact vocabulary. A task multiplies a block's
   weights by the impacts of some documents at a time, and keeps the best of each such tile.
4. The tiles' best are ranked together.

Scores are whole numbers. Matrix products are made in float64, which is exact below 2**53:
a weight's digit and an impact are below 2**20, and a product adds up 2**13 terms at most.

Blocks are written to the shared folder and read by the tasks one at a time, so neither the
driver nor a task ever holds all queries. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consentlake.llm import words as W
from consentlake.llm.files import open_folder
from consentlake.llm.storage import new_folder, stored
from consentlake.llm.vectorized import arrow_column

#: Queries, and terms of queries, that a block holds on average at most.
BLOCK_QUERIES, BLOCK_TERMS = 256, 16_384
#: Terms and documents in a tile of impacts.
TILE_TERMS, TILE_DOCS = 2**13, 256
DIGIT = 20


def _terms(texts: pa.Array) -> pa.Array:
    """Each text's number of terms, its distinct terms' hashes, and how often each occurs."""
    lengths, offsets, terms, counts = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in W.blocks(texts):
        words = W.find_words(block, W.ALPHANUMERIC, W.FOLDED)
        order = np.lexsort((words.hash, words.text))
        text, hashed = words.text[order], words.hash[order]
        new = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (hashed[1:] != hashed[:-1])))[: len(text)])
        lengths.append(np.bincount(words.text, minlength=len(block)))
        offsets.append(offsets[-1][-1] + np.searchsorted(text[new], np.arange(len(block)), "right"))
        terms.append(hashed[new])
        counts.append(np.diff(np.append(new, len(text))))
    ends = pa.array(np.concatenate(offsets), pa.int32())
    return pa.StructArray.from_arrays(
        [
            pa.array(np.concatenate(lengths), pa.int64()),
            pa.ListArray.from_arrays(ends, pa.array(np.concatenate(terms).view(np.int64))),
            pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts), pa.int64())),
        ],
        ["n_terms", "terms", "counts"],
    )


def term_vectors(rows: DataFrame) -> DataFrame:
    """The rows without ``text``, with ``n_terms``, ``terms`` and ``counts``.

    Terms are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
    """
    kept = [column for column in rows.columns if column != "text"]
    found = arrow_column(_terms, "struct<n_terms:bigint,terms:array<bigint>,counts:array<bigint>>")
    return rows.select(*kept, found("text").alias("found")).select(*kept, "found.*")


class QueryBlock:
    """Some queries' weights: a dense matrix of queries by terms."""

    def __init__(self, rows: pa.Table):
        query, term, weight = (rows[name].to_numpy() for name in ("query", "term", "weight"))
        self.queries, row = np.unique(query, return_inverse=True)
        self.terms, column = np.unique(term, return_inverse=True)
        self.digits = []
        while weight.any():
            digit = np.zeros((len(self.queries), len(self.terms)))
            digit[row, column] = weight & (2**DIGIT - 1)
            self.digits.append(digit)
            weight = weight >> DIGIT

    def scores(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int) -> np.ndarray:
        """Scores of all queries for a tile of documents, given the impacts of their terms."""
        total = np.zeros((len(self.queries), docs), np.int64)
        for first in range(0, len(self.terms), TILE_TERMS):
            inside = (term >= first) & (term < first + TILE_TERMS)
            tile = np.zeros((min(TILE_TERMS, len(self.terms) - first), docs))
            tile[term[inside] - first, doc[inside]] = impact[inside]
            for place, digit in enumerate(self.digits):
                total += (digit[:, first : first + TILE_TERMS] @ tile).astype(np.int64) << (DIGIT * place)
        return total


@lru_cache(maxsize=1)
def _read_block(folder: str, number: int) -> QueryBlock | None:
    system, path = open_folder(f"{folder}/block={number}")
    if system.get_file_info(path).type == fs.FileType.NotFound:
        return None
    return QueryBlock(pq.read_table(path, filesystem=system, columns=["query", "term", "weight"], partitioning=None))


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The highest scores of each query; equal ones go by document."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < count
    return query[kept], doc[kept], score[kept]


def _search(folder: str, blocks: int, docs_total: int, terms_total: int, count: int):
    """Score batches of document vectors against all blocks; the best of each batch."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, length = batch["doc_id"].to_numpy(), batch["n_terms"].to_numpy()
            ends = batch["terms"].offsets.to_numpy()
            term, tf = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
            doc = np.repeat(np.arange(len(ids)), np.diff(ends))
            m = 25 + 75 * length * docs_total // terms_total
            impact = 10**9 * tf // (1000 * tf + 8 * m[doc])
            for number in range(blocks):
                block = _read_block(folder, number)
                if block is None:
                    continue
                column = np.minimum(np.searchsorted(block.terms, term), len(block.terms) - 1)
                known = np.flatnonzero(block.terms[column] == term)
                own_doc, own_term, own_impact = doc[known], column[known], impact[known]
                found = [(np.zeros(0, np.int64),) * 3]
                for first in range(0, len(ids), TILE_DOCS):
                    size = min(TILE_DOCS, len(ids) - first)
                    part = slice(*np.searchsorted(own_doc, (first, first + size)))
                    scores = block.scores(own_doc[part] - first, own_term[part], own_impact[part], size)
                    least = np.partition(scores, size - min(count, size), axis=1)[:, [size - min(count, size)]]
                    row, at = np.nonzero((scores >= least) & (scores > 0))
                    found.append(_best(block.queries[row], ids[first + at], scores[row, at], count))
                best = _best(*map(np.concatenate, zip(*found, strict=True)), count)
                yield pa.RecordBatch.from_arrays([pa.array(values) for values in best], ["query", "doc_id", "score"])

    return search


def rank_documents(docs: DataFrame, queries: DataFrame, key: str = "item_id", count: int = 10) -> DataFrame:
    """The best documents of each query: ``key``, rank, doc_id, score.

    ``queries`` has the columns ``key`` and ``text``. Scores follow BM25 in whole numbers; a
    document needs a score above 0, and of equal scores the smaller doc_id comes first.
    Documents without terms or without doc_id aren't ranked, queries without terms have no
    result. Equal queries count once; different texts under one key are ranked apart.
    """
    spark = docs.sparkSession
    vectors = stored(term_vectors(docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")).where("n_terms > 0"))
    asked = stored(term_vectors(queries.select(F.col(key).alias("key"), "text").distinct()).withColumn("query", F.monotonically_increasing_id()))
    wanted = stored(asked.select("query", F.explode(F.arrays_zip("terms", "counts")).alias("t")).select("query", F.col("t.terms").alias("term"), F.col("t.counts").alias("repeats")))

    docs_total, terms_total = vectors.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = vectors.select(F.explode("terms").alias("term")).join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.ln(F.lit(2.0 * docs_total + 2) / (2 * F.col("df") + 1))) * F.col("repeats")
    terms, texts = wanted.agg(F.count("*"), F.count_distinct("query")).first()
    blocks = max(1, -(-texts // BLOCK_QUERIES), -(-terms // BLOCK_TERMS))
    folder = new_folder(spark)
    weighted = wanted.join(holding, "term").select("query", "term", weight.alias("weight"), F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"))
    weighted.where("weight > 0").repartition("block").write.partitionBy("block").parquet(folder)

    found = vectors.mapInArrow(_search(folder, blocks, docs_total, terms_total, count), "query bigint, doc_id bigint, score bigint")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.join(asked.select("query", "key"), "query").select(F.col("key").alias(key), "rank", "doc_id", "score")
