"""Ranked search, phrases and shards against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from consentlake.llm import byte_shards, collocations, lexical_search
from consentlake.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, query string, row string, shard string"


def _texts() -> list[str | None]:
    rng = random.Random(8)
    word = lambda: f"{rng.choice('abcÉ')}{min(rng.randrange(40), rng.randrange(40))}"
    texts = [" ".join(word() + rng.choice(["", "", "", ".", ",\t", "\n"]) for _ in range(rng.randrange(120))) for _ in range(150)]
    return [*texts, *texts[:20], None, "", " .\n;", "One", "日本語 c1", "c1 c2 " * 3000, *["same text again, same text again"] * 90]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, [None, "de", "en"][n % 3], "x", "y", "z") for n, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _ranked(texts: dict[int, str | None], query: str | None, count: int) -> list[tuple[int, int, int]]:
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _fold(text))
    terms = {doc: split(text) for doc, text in texts.items()}
    total, length = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    holding = Counter(term for words in terms.values() for term in set(words))
    asked, scores = Counter(split(query)), {}
    for doc, words in terms.items():
        tf, m = Counter(words), 25 + 75 * len(words) * total // length
        weight = lambda term: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[term] + 1)))
        scores[doc] = sum(weight(term) * (10**9 * tf[term] // (1000 * tf[term] + 8 * m)) * repeats for term, repeats in asked.items() if tf[term])
    best = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:count]
    return [(rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]


@pytest.mark.parametrize("small", [False, True])
def test_ranked_documents(spark, docs, monkeypatch, small):
    if small:  # many blocks, read by this process
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 8)
    texts = dict(enumerate(_texts()))
    queries = ["c1 a3 A3 b7", "same again", "nowhere", None, "", "One é5 É5", " ".join(filter(None, texts.values())), "c1 " * 2_000_000]
    frame = spark.createDataFrame([*enumerate(queries), (0, queries[0])], "item_id long, text string")
    found = defaultdict(list)
    for row in lexical_search.rank_documents(docs, frame, count=7).collect():
        found[row.item_id].append((row["rank"], row.doc_id, row.score))
    for item, query in enumerate(queries):
        assert sorted(found[item]) == _ranked(texts, query, 7)


def test_search_without_rows(docs, empty):
    queries = docs.select("doc_id", "text")
    assert lexical_search.rank_documents(empty, queries, "doc_id").count() == 0
    assert lexical_search.rank_documents(docs, queries.limit(0), "doc_id").count() == 0


def test_partial_sums_stay_exact():
    rng = np.random.default_rng(1)
    weight, impact = rng.integers(2**39, 2**40, 9000), rng.integers(10**6 - 99, 10**6, 9000)
    import pyarrow as pa

    block = lexical_search.QueryBlock(pa.table({"query": np.zeros(9000, np.int64), "term": np.arange(9000), "weight": weight // 9000}))
    found = block.scores(np.zeros(9000, np.int64), np.arange(9000), impact, 1)
    assert found.tolist() == [[sum(int(w) // 9000 * int(i) for w, i in zip(weight, impact, strict=True))]]


def _phrases(docs: list[tuple[str | None, str]], longest: int, least: int) -> dict[tuple[str, str], tuple]:
    count: Counter = Counter()
    total: Counter = Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _fold(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[at : at + size]) for size in range(1, longest + 1) for at in range(len(words) - size + 1))
    frequent = {phrase: a for phrase, a in count.items() if len(phrase) > 2 and a >= least}
    found = {}
    for (lang, *words), a in frequent.items():
        inside = lambda long, words=words: any(list(long[at : at + len(words)]) == words for at in range(1, len(long)))
        if any(other[0] == lang and len(other) > len(words) + 1 and 2 * n >= a and inside(other) for other, n in frequent.items()):
            continue
        cuts = [(10**6 * a * a // (count[lang, *words[:k]] * count[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found[lang, " ".join(words)] = (a, count[lang, *words[:k]], count[lang, *words[k:]], total[lang], score)
    return found


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases(docs, empty, longest):
    expected = _phrases([(text, ["und", "de", "en"][n % 3]) for n, text in enumerate(_texts())], longest, 4)
    found = collocations.mine_phrases(docs, longest=longest, least=4).collect()
    assert {(row.lang, row.phrase): (row.a, row.l, row.r, row.n, row.score) for row in found} == expected and len(found) == len(expected) > 5
    assert collocations.mine_phrases(empty, longest=longest).count() == 0


def test_phrases_move_counts_only(docs, monkeypatch):
    """However many words are frequent, their occurrences are neither stored nor joined."""
    rows = []
    monkeypatch.setattr(collocations, "stored", lambda frame: rows.append((kept := stored(frame)).count()) or kept)
    repeated = docs.limit(0).union(docs.sparkSession.createDataFrame([(n, "c1 c2 c3 " * 500, "en", "x", "y", "z") for n in range(40)], SCHEMA))
    assert collocations.mine_phrases(repeated).count() == 3
    assert max(rows) <= 4


def test_phrases_of_several_keys():
    number, bits = np.arange(2**30, 2**30 + 9), 31
    keys = collocations._packed(number, np.array([0, 5, 0]), 3, bits)
    assert len(keys) == 2
    (first, second), count = collocations._counted(keys)
    assert sorted(zip(first.tolist(), second.tolist(), count.tolist(), strict=True)) == [
        (2**30 + at << bits | 2**30 + at + 1, 2**30 + at + 2, times) for at, times in ((0, 2), (5, 1))
    ]


def test_best_phrases(docs):
    found = collocations.top_phrases(docs, count=5, least=4).collect()
    expected = _phrases([(text, ["und", "de", "en"][n % 3]) for n, text in enumerate(_texts())], 3, 4)
    for lang in ("und", "de", "en"):
        best = sorted((-values[4], -values[0], phrase.encode()) for (own, phrase), values in expected.items() if own == lang)[:5]
        assert [row.phrase.encode() for row in sorted(found, key=lambda row: row["rank"]) if row.lang == lang] == [phrase for *_, phrase in best]


def _sizes(rows) -> list[int]:
    total = Counter()
    for row in rows:
        total[row.shard] += row.size
    return [total[shard] for shard in range(max(total) + 1)]


def test_shards(docs, empty):
    texts = _texts()
    rows = byte_shards.write_shards(docs, shards=4).collect()
    assert [row.row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))] == list(range(len(texts)))
    assert all(row.size == len((texts[row.row.doc_id] or "").encode()) + 1 and row.row.text == texts[row.row.doc_id] for row in rows)
    for shard in range(4):
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(sum(row.shard == shard for row in rows)))
    assert max(_sizes(rows)) - min(_sizes(rows)) <= max(row.size for row in rows)
    assert byte_shards.write_shards(empty).count() == 0


def test_copies_and_null_keys_are_split(spark):
    rows = spark.createDataFrame([(None, "copy")] * 500 + [(7, "copy")] * 500 + [(8, None)], "doc_id long, text string").repartition(4)
    placed = byte_shards.shard_documents(rows, shards=5).collect()
    assert max(_sizes(placed)) - min(_sizes(placed)) <= 10
    assert [row.row.doc_id for row in sorted(placed, key=lambda row: (row.shard, row.slot))] == [None] * 500 + [7] * 500 + [8]


def test_one_document_larger_than_a_shard(spark):
    placed = byte_shards.shard_documents(spark.createDataFrame([(1, "a"), (2, "b" * 999), (3, "c")], "doc_id long, text string"), shards=8).collect()
    assert {row.row.doc_id: (row.shard, row.slot) for row in placed} == {1: (0, 0), 2: (4, 0), 3: (7, 0)}
