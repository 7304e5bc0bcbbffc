"""Packing of documents into training sequences, in their order, by dynamic programming.

Each partition's documents form one stream of ids. It is cut into sequences of at most
1,024 ids so that padding plus penalties for cuts within a document or within a sentence
is least. The best cut before a position is the smallest value in a sliding window over
earlier positions. A monotone queue would give it one position at a time; here running
minima from both sides of a block give it for 512 positions at once.

Documents never leave their partition, so there is no shuffle, and a lost task packs the
same input again in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from consentlake.llm.token_ids import encoder

LENGTH, HALF = 1024, 512
#: Cost of a cut, in tokens of padding: after a document, after a sentence, elsewhere.
AFTER_DOCUMENT, AFTER_SENTENCE, ELSEWHERE = 0, 2, 8
#: Ids that are cut at once, at least.
STRETCH = 1 << 18

_PLACE = 32  # bits of a position, below the cost in one integer
_FAR = 1 << 29  # cost of a position that no sequence ends at

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])


def _tail(length: int) -> tuple[int, list[int]]:
    """Cost and lengths of the sequences that hold the last ids of a stream.

    A power of two needs no padding, so the ids may be split into such lengths.
    """
    powers = [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]
    split = ELSEWHERE * (len(powers) - 1)
    return (split, powers) if split <= LENGTH - length else (LENGTH - length, [length])


def cut(penalty: np.ndarray, last: bool) -> list[int]:
    """Ends of the sequences for a stream, given the cost of a cut after each id.

    Unless it is the stream's last part, what follows the last end is left for later.
    """
    count = len(penalty)
    blocks = count // HALF + 1
    cost = np.full(LENGTH + blocks * HALF, _FAR, np.int64)  # index: position + LENGTH
    cost[LENGTH] = 0
    came = np.zeros(blocks * HALF, np.int64)
    price = np.zeros(blocks * HALF, np.int64)
    price[1 : count + 1] = penalty[: len(price) - 1]
    place = np.arange(-LENGTH, blocks * HALF, dtype=np.int64)
    for begin in range(HALF, blocks * HALF, HALF):
        source = place[begin : begin + LENGTH]
        value = (cost[begin : begin + LENGTH] + source + LENGTH << _PLACE) + source + LENGTH
        best = np.minimum(np.minimum.accumulate(value[HALF - 1 :: -1])[::-1], np.minimum.accumulate(value[HALF:]))
        here = place[LENGTH + begin : LENGTH + begin + HALF]
        origin = (best & (1 << _PLACE) - 1) - LENGTH
        padded = (best >> _PLACE) - here
        exact = cost[begin + HALF : begin + LENGTH]  # 512 ids need no padding
        shorter = exact < padded
        came[here] = np.where(shorter, here - HALF, origin)
        cost[LENGTH + begin : LENGTH + begin + HALF] = np.where(shorter, exact, padded) + price[here]
    ends: list[int] = []
    if last:
        options = [(int(cost[LENGTH + at]) + _tail(count - at)[0], at) for at in range(max(0, count - LENGTH), count)]
        at = min(options)[1] if options else 0
        for length in reversed(_tail(count - at)[1]) if count else []:
            ends.append(count)
            count -= length
    else:
        at = max(0, count - LENGTH) + int(np.argmin(cost[LENGTH + max(0, count - LENGTH) : LENGTH + count + 1]))
    while at > 0:
        ends.append(at)
        at = int(came[at])
    return ends[::-1]


class _Stream:
    """The documents of one partition on their way into sequences."""

    def __init__(self, closing: np.ndarray, partition: int):
        self.closing = closing
        self.sequence = partition << 32
        self.docs: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, start, all ids, ids left
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, len(ids), ids))
        self.held += len(ids)

    def pieces(self, last: bool) -> Iterator[tuple]:
        if not self.docs:
            return
        stream = np.concatenate([ids for *_, ids in self.docs])
        penalty = np.where(self.closing[stream], AFTER_SENTENCE, ELSEWHERE)
        penalty[np.cumsum([len(ids) for *_, ids in self.docs]) - 1] = AFTER_DOCUMENT
        docs = iter(self.docs)
        doc_id, start, total, ids = next(docs)
        begin = 0
        for end in cut(penalty, last):
            offset = 0
            while offset < end - begin:
                if not len(ids):
                    doc_id, start, total, ids = next(docs)
                taken = ids[: end - begin - offset]
                yield doc_id, start, len(taken), total, self.sequence, offset, taken.astype("<u4").tobytes()
                start, ids, offset = start + len(taken), ids[len(taken) :], offset + len(taken)
            self.sequence += 1
            begin = end
        self.docs = ([(doc_id, start, total, ids)] if len(ids) else []) + list(docs)
        self.held = len(stream) - begin


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, plain: bool = True) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    ``ids`` are little-endian 32-bit integers. Each document ends with ``end_id``; null and
    empty texts have it alone. A sequence's pieces follow each other by ``offset``; it is
    padded to 1,024 unless its length is a power of two. Repeated rows are packed one by one. For ``plain`` see
    :func:`~consentlake.llm.token_ids.encoder`.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, plain)
        stream = _Stream(encode.closing(), TaskContext.get().partitionId())
        end = np.array([end_id], encode.dtype)

        def rows(last: bool) -> pa.RecordBatch:
            columns = list(zip(*stream.pieces(last), strict=True)) or [[] for _ in PIECES]
            return pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, PIECES, strict=True)], schema=PIECES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                stream.add(doc_id, np.concatenate((encode.ids(text.as_py()), end)))
                if stream.held >= STRETCH:
                    yield rows(last=False)
        yield rows(last=True)

    types = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return docs.select("doc_id", "text").mapInArrow(pack, types)
