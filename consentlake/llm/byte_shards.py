"""Balanced shards of documents, cut from one order by global prefix sums of their sizes.

Documents are sorted by a key into many partitions. The partitions' total sizes, added up
in order, tell where each begins on a line of all bytes. The line is cut at equal targets,
so a shard is one unbroken range of the order. Only the few partitions that hold a cut are
added up document by document; all others lie in one shard as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from consentlake.llm.storage import new_folder, stored

#: Bits of ``monotonically_increasing_id`` that count a partition's rows.
_IN_PART = 2**33 - 1


def shard_documents(docs: DataFrame, shards: int = 8, key: str = "doc_id") -> DataFrame:
    """One row per document: ``row`` (its columns), ``size``, ``shard`` and ``slot``.

    A document's size is its text's UTF-8 bytes and one more; a null text has none. It lies
    in the shard that its middle byte falls into, so shards differ by one document's size at
    most. Shards follow the key (nulls first) and slots count each shard's documents from 0.
    Rows with equal keys, copies included, may lie on both sides of a cut. A shard that a
    single document would fill several times over leaves its neighbours empty.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint")
    # The row number makes every place in the order unique, so that one key can be split.
    rows = docs.select(F.struct("*").alias("row"), size.alias("size"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("tie"))
    ordered = stored(
        rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")
        .select("row", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(_IN_PART).alias("at"))
    )

    # One row per partition, whatever the number of documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    line = stored(
        ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
            "part", "bytes", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"), F.sum("bytes").over(Window.partitionBy()).alias("total"),
        )
    )
    low, high = (F.expr(f"cast({point} as decimal(38,0)) * {shards} div total").cast("int") for point in ("start", "start + bytes"))
    whole = line.where(low == high).select(low.alias("shard"), "first")
    running = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = ordered.select("part", "at", "size").join(F.broadcast(line.where(low < high)), "part").withColumn("middle", 2 * (F.col("start") + F.sum("size").over(running)) - F.col("size"))
    cut = middle.select(F.expr(f"cast(middle as decimal(38,0)) * {shards} div (2 * total)").cast("int").alias("shard"), (F.col("first") + F.col("at")).alias("first"))
    begins = whole.union(cut).groupBy("shard").agg(F.min("first").alias("first")).orderBy("shard").collect()  # one row per shard

    place = F.col("first") + F.col("at")
    known = F.array(*[F.struct(F.lit(row.shard).alias("shard"), F.lit(row["first"]).cast("bigint").alias("begin")) for row in begins or [Row(shard=0, first=0)]])
    own = F.element_at(F.filter(known, lambda shard: shard["begin"] <= F.col("place")), -1)
    return (
        ordered.join(F.broadcast(line.select("part", "first")), "part").select("row", "size", place.alias("place"))
        .select("row", "size", "place", own.alias("own")).select("row", "size", F.col("own.shard").alias("shard"), (F.col("place") - F.col("own.begin")).alias("slot"))
    )


def write_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", folder: str | None = None) -> DataFrame:
    """Write each shard's documents into a folder ``shard=N`` of its own; return a read of them.

    The files hold the columns of :func:`shard_documents`. A task writes the part of the
    order that it holds, so nothing is shuffled again.
    """
    placed = shard_documents(docs, shards, key)
    folder = folder or new_folder(docs.sparkSession)
    placed.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)
