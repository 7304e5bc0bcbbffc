"""Secrets in documents, weak candidates included where other credential parts are near.

Some strings are secrets by their form alone: keyword assignments, access identifiers and
long hexadecimal runs. Others, such as 40 random characters or an account name, mean
something only next to their counterpart. The parts of every text are laid out by position
and joined by scope: a weak secret is reported if an identifier or an endpoint is near, a
weak identifier if a secret is. Near are parts on different lines of one block (lines
without a blank one between them), whatever their distance, and parts with at most
``reach`` characters between the end of one and the start of the other. A single line may be
a long paragraph, so within it only the distance counts.

All work is done by Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentlake.llm.storage import stored

#: Kinds in the order in which spans with the same start are listed.
#: pattern, fewest characters of the group, group, what the part is, whether it counts alone.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, "secret", True),
    "access": (r"AKIA[A-Z0-9]{16,}", 20, 0, "identifier", True),
    "hex": (r"[0-9a-f]{24,}", 24, 0, "secret", True),
    "key": (r"(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 40, 0, "secret", False),
    "account": (r"""(?i:\b(?:user|account|client|key)_?(?:id|name))["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{4,}""", 4, 0, "identifier", False),
    "endpoint": (r"""(?i:\b(?:https?|s?ftp|postgres|mysql|mongodb|redis|amqp)://)[^\x20\x09-\x0D"'<>]+""", 4, 0, "endpoint", False),
}
BASE = [kind for kind, rule in KINDS.items() if rule[4]]
PLACEHOLDER = "[REDACTED]"
#: White space with a blank line in it. No part has a line break inside.
BLANK = r"\n\s*\n"


def _parts(text: Column, kind: str) -> Column:
    """Matches of a kind in order: text before it since the last match (its length, line breaks
    and blank lines), the match's length, and whether it is long enough."""
    pattern, fewest, group, _, _ = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    part = lambda row, at: F.struct(
        F.lit(kind).alias("kind"), at.alias("at"), F.length(row["gap"]).alias("gap"),
        F.regexp_count(row["gap"], F.lit("\n")).alias("lines"), F.regexp_count(row["gap"], F.lit(BLANK)).alias("blocks"),
        F.length(row["whole"]).alias("length"), (F.length(row["value"]) >= fewest).alias("valid"),
    )
    found = F.filter(F.transform(rows, part), lambda row: row["length"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<kind:string,at:int,gap:int,lines:int,blocks:int,length:int,valid:boolean>>"))


def find_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """One row per document: doc_id, text_hash and ``spans``.

    A span has ``kind``, ``start`` and ``end`` in characters, the end exclusive; spans are
    sorted by start and then by kind. ``before`` is where the text not covered by earlier
    spans begins. Null texts count as empty; repeated rows are searched one by one.
    """
    text = F.coalesce("text", F.lit(""))
    # Stored, so that every row keeps its number whatever is computed again.
    found = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
        F.concat(*[_parts(text, kind) for kind in KINDS]).alias("parts"),
    ))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order")
    parts = found.where(F.size("parts") > 0).select("row", F.inline("parts")).repartition("row")
    so_far = lambda size: F.sum(size).over(Window.partitionBy("row", "kind").orderBy("at"))
    ends = parts.withColumns({"end": so_far(F.col("gap") + F.col("length")), "line": so_far("lines"), "block": so_far("blocks")})
    placed = ends.where("valid").select("row", "kind", order, (F.col("end") - F.col("length")).alias("start"), "end", "line", "block")

    by_start = Window.partitionBy("row").orderBy("start")
    until, since = by_start.rangeBetween(Window.unboundedPreceding, 0), by_start.rangeBetween(0, Window.unboundedFollowing)
    block = Window.partitionBy("row", "block")

    def near(*roles: str) -> Column:
        of = lambda name: F.when(F.col("kind").isin([kind for kind, rule in KINDS.items() if rule[3] in roles]), F.col(name))
        close = (F.col("start") - F.max(of("end")).over(until) <= reach) | (F.min(of("start")).over(since) - F.col("end") <= reach)
        return close | (F.min(of("line")).over(block) < F.col("line")) | (F.max(of("line")).over(block) > F.col("line"))

    linked = placed.withColumns({"context": near("identifier", "endpoint"), "secret": near("secret")}).where(
        F.col("kind").isin(BASE) | ((F.col("kind") == "key") & F.col("context")) | ((F.col("kind") == "account") & F.col("secret"))
    )
    earlier = Window.partitionBy("row").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    spans = linked.withColumn("before", F.coalesce(F.max("end").over(earlier), F.lit(0))).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "order", "end", "kind", "before"))).alias("spans")
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return found.select("row", "doc_id", "text_hash").join(spans, "row", "left").select("doc_id", "text_hash", F.coalesce("spans", none).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """The documents with every reported span replaced; ``n_chars``, if there, follows.

    No document is dropped, and texts without secrets stay as they are.
    """
    spans = stored(find_secrets(docs, reach).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"]).withColumnRenamed("doc_id", "id"))
    piece = lambda s: F.substring(F.col("row.text"), s["before"] + 1, s["start"] - s["before"])
    gaps = F.filter("spans", lambda s: s["start"] >= s["before"])
    tail = F.substring(F.col("row.text"), F.array_max(F.transform("spans", lambda s: s["end"])) + 1, F.length("row.text"))
    text = F.concat(F.array_join(F.transform(gaps, piece), PLACEHOLDER), F.lit(PLACEHOLDER), tail)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"))
    joined = rows.join(spans, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash")), "left")
    clean = joined.select("row", F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(text).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.when(F.col("row.text").isNull(), F.col("row.n_chars")).otherwise(F.length("clean").cast("bigint")) if "n_chars" in docs.columns else None}
    return clean.select(*[new[name].alias(name) if name in new else F.col("row").getField(name).alias(name) for name in docs.columns])
