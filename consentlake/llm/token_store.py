"""Token ids of documents in binary shard files with constant-time access by doc_id.

A shard file holds, all little-endian:

* ``TOKENS01``, then the ids of its documents in ascending doc_id order, 2 or 4 bytes each;
* per document its doc_id and the place of its first id, as 64-bit integers, one more place
  for the end, and a byte per document that says whether it has a doc_id;
* the levels of a minimal perfect hash of the doc_ids, and per hash number the document's
  row in the file and a 32-bit fingerprint, which tells unknown doc_ids from known ones;
* a JSON directory of these parts, its length in 8 bytes, and ``TOKENS01`` again.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from consentlake.llm import perfect_hash
from consentlake.llm.files import NewFile, open_folder
from consentlake.llm.storage import stored
from consentlake.llm.token_ids import encoder
from consentlake.llm.words import mix

MAGIC = b"TOKENS01"
#: Bytes of ids after which a shard is closed.
SHARD = 64 << 20


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA5A5A5A5)) >> np.uint64(32)).astype("<u4")


class ShardWriter:
    """Writes one shard; documents are added in their final order."""

    def __init__(self, folder: str, name: str, dtype: np.dtype):
        self.name, self.dtype = name, dtype
        self._file = NewFile(folder, name)
        self._file.write(MAGIC)
        self._keys: list[int | None] = []
        self._places = [0]

    @property
    def size(self) -> int:
        return self._file.size

    @property
    def documents(self) -> int:
        return len(self._keys)

    @property
    def tokens(self) -> int:
        return self._places[-1]

    @property
    def range(self) -> tuple[int | None, int | None]:
        """The smallest and the largest doc_id."""
        return next((key for key in self._keys if key is not None), None), self._keys[-1]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._file.write(ids.astype(self.dtype).tobytes())
        self._keys.append(doc_id)
        self._places.append(self._places[-1] + len(ids))

    def close(self) -> None:
        keys = np.array([key or 0 for key in self._keys], "<i8")
        named = np.array([key is not None for key in self._keys], np.uint8)
        rows = np.flatnonzero(named)
        distinct, first = np.unique(keys[rows].view(np.uint64), return_index=True)
        levels = perfect_hash.build(distinct)
        number = perfect_hash.look_up(levels, perfect_hash.ranks(levels), distinct)
        slots, prints = np.zeros(len(distinct), "<i8"), np.zeros(len(distinct), "<u4")
        slots[number], prints[number] = rows[first], _fingerprint(distinct)
        parts = {"keys": keys, "places": np.array(self._places, "<i8"), "named": named, "slots": slots, "prints": prints}
        parts |= {f"level{n}": np.packbits(level) for n, level in enumerate(levels)}
        directory = {"dtype": self.dtype.str, "bits": [len(level) for level in levels], "parts": {}}
        for name, values in parts.items():
            directory["parts"][name] = [self._file.size, len(values), values.dtype.str]
            self._file.write(values.tobytes())
        tail = json.dumps(directory).encode()
        self._file.write(tail + len(tail).to_bytes(8, "little") + MAGIC)
        self._file.close()


class Shard:
    """A shard file opened for reading."""

    def __init__(self, folder: str, name: str):
        system, path = open_folder(folder)
        self._file = system.open_input_file(f"{path}/{name}")
        size = self._file.size()
        length, magic = np.frombuffer(self._file.read_at(16, size - 16), "<u8")[0], self._file.read_at(8, size - 8)
        if magic != MAGIC:
            raise ValueError(f"{name} is not a complete shard")
        directory = json.loads(self._file.read_at(int(length), size - 16 - int(length)))
        self.dtype = np.dtype(directory["dtype"])
        parts = {}
        for part, (at, count, kind) in directory["parts"].items():
            parts[part] = np.frombuffer(self._file.read_at(count * np.dtype(kind).itemsize, at), kind)
        self.keys, self.places, self.named, self._slots, self._prints = (parts[n] for n in ("keys", "places", "named", "slots", "prints"))
        self._levels = [np.unpackbits(parts[f"level{n}"], count=bits).astype(bool) for n, bits in enumerate(directory["bits"])]
        self._ranks = perfect_hash.ranks(self._levels)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Each doc_id's row in the file, or -1. Of a doc_id that repeats, the first row."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        number = perfect_hash.look_up(self._levels, self._ranks, keys)
        known = number >= 0
        known[known] = self._prints[number[known]] == _fingerprint(keys[known])
        return np.where(known, self._slots[number] if len(self._slots) else -1, -1)

    def ids(self, row: int) -> np.ndarray:
        """A document's ids, by its row."""
        begin, end = int(self.places[row]), int(self.places[row + 1])
        width = self.dtype.itemsize
        return np.frombuffer(self._file.read_at((end - begin) * width, len(MAGIC) + begin * width), self.dtype)


@dataclass
class Manifest:
    """The shards of a stored table in ascending doc_id order.

    Each has its name, the number of ids before it, and its smallest and largest doc_id
    (None if no document in it has one).
    """

    folder: str
    shards: list[tuple[str, int, int | None, int | None]]
    _opened: tuple[str, Shard] | None = field(default=None, repr=False, compare=False)

    def ids(self, doc_id: int) -> np.ndarray | None:
        """A document's ids, or None if there is no such document. Of a doc_id that repeats, the first.

        Opens the one shard that can hold it; the shard stays open for the next call.
        """
        # Shards without any doc_id come first.
        at = bisect_left(self.shards, True, key=lambda shard: shard[3] is not None and shard[3] >= doc_id)
        if at == len(self.shards) or self.shards[at][2] > doc_id:
            return None
        name = self.shards[at][0]
        if self._opened is None or self._opened[0] != name:
            self._opened = name, Shard(self.folder, name)
        shard = self._opened[1]
        row = int(shard.rows(np.array([doc_id]))[0])
        return shard.ids(row) if row >= 0 and shard.keys[row] == doc_id else None


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, plain: bool = True) -> Manifest:
    """Encode every text, add ``end_id``, and write shards in ascending doc_id order.

    Null and empty texts have the end id alone; rows without doc_id come first and can't
    be looked up. Only the name, size and doc_id range of each shard come back to the caller.
    For ``plain`` see :func:`~consentlake.llm.token_ids.encoder`.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, plain)
        partition, number, shard = TaskContext.get().partitionId(), 0, None
        end = np.array([end_id], encode.dtype)

        def closed() -> pa.RecordBatch:
            shard.close()
            low, high = shard.range
            return pa.RecordBatch.from_pydict({"name": [shard.name], "tokens": pa.array([shard.tokens], pa.int64()), "low": pa.array([low], pa.int64()), "high": pa.array([high], pa.int64())})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if shard is None:
                    shard = ShardWriter(folder, f"{partition:06d}-{number:06d}.tokens", encode.dtype)
                shard.add(doc_id, np.concatenate((encode.ids(text.as_py()), end)))
                if shard.size >= SHARD:
                    yield closed()
                    shard, number = None, number + 1
        if shard is not None:
            yield closed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = stored(ordered.mapInArrow(write, "name string, tokens bigint, low bigint, high bigint"))
    shards, before = [], 0
    for name, tokens, low, high in written.orderBy("name").toLocalIterator():
        shards.append((name, before, low, high))
        before += tokens
    return Manifest(folder, shards)


def read_tokens(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Read all documents back, each found through the hash index.

    Returns doc_id, start (ids before it in the whole store), n_tokens, and ids as
    little-endian 32-bit integers.
    """
    folder = manifest.folder

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                shard = Shard(folder, name)
                found = shard.rows(shard.keys)
                # repeated doc_ids share an entry, and rows without one have none
                first = (shard.keys != np.roll(shard.keys, 1)) & (shard.named == 1)
                rows = np.where(first, found, np.arange(len(found)))
                for at in range(0, len(rows), 1000):
                    some = rows[at : at + 1000]
                    ids = [shard.ids(int(row)) for row in some]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(shard.keys[some], pa.int64(), mask=shard.named[some] == 0),
                        "start": pa.array(shard.places[some] + before, pa.int64()),
                        "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                        "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    })

    shards = spark.createDataFrame([shard[:2] for shard in manifest.shards], "name string, before bigint")
    return shards.repartition(max(1, len(manifest.shards))).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
