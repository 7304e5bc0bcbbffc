"""Quality rules judged per document and per host.

Each document is measured and held against rules. The failures of every rule are then
added up per host. A host with few documents says little about itself, so its failure
rate is drawn towards the other hosts' by a beta prior fitted to all hosts. A host whose
rate stays above a limit is rejected, with all its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.llm import words as W
from consentlake.llm.storage import stored
from consentlake.llm.vectorized import arrow_column

SYMBOLS = np.isin(W.BYTE, list(b"#*$%&|<>"))
WINDOW = 8

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint"


def _measure(texts: pa.Array) -> pa.Array:
    found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(6)]
    for block in W.blocks(texts):
        words = W.find_words(block, W.NON_SPACE, W.EXACT)
        per_text = lambda texts, n=len(block): np.bincount(texts, minlength=n)
        inside = W.NON_SPACE[block.data]

        lines = W.find_words(block, W.NOT_NEWLINE, W.EXACT)
        filled = np.concatenate(([0], np.cumsum(inside)))
        filled = filled[lines.end] > filled[lines.start]
        line_text = lines.text[filled]
        copied, _ = W.repeated(line_text, lines.hash[filled])

        at, hashed = W.ngrams(words, WINDOW)
        earlier, later = W.repeated(words.text[at], hashed)
        at = at[earlier | later]
        change = np.zeros(len(words.text) + 1, np.int64)
        change[at] += 1
        change[at + WINDOW] -= 1
        covered = np.cumsum(change[:-1]) > 0

        for values, new in zip(found, (
            per_text(words.text),
            block.count(inside & ((block.data & 0xC0) != 0x80)),
            block.count(SYMBOLS[block.data]),
            per_text(line_text),
            per_text(line_text[copied]),
            per_text(words.text[covered]),
        ), strict=True):
            values.append(new)
    names = [column.split()[0] for column in MEASURES.split(", ")]
    return pa.StructArray.from_arrays([pa.array(np.concatenate(values), pa.int64()) for values in found], names)


def measure(text: str = "text"):
    """Column expression: a text's measures. Null and empty texts have no words.

    ``word_chars``: characters in words; ``n_dup_lines``: lines equal to an earlier one;
    ``n_repeat_words``: words in windows of eight that the text holds more than once.
    """
    return arrow_column(_measure, f"struct<{MEASURES.replace(' bigint', ':bigint')}>")(text).alias("measures")


def rules(measures: str = "measures") -> dict[str, object]:
    """The rules by name; a true value means the document fails."""
    m = F.col(measures)
    return {
        "short": m.n_words < 20,
        "repetitive": 100 * m.n_repeat_words > 30 * m.n_words,
        "symbols": 100 * m.n_symbols > 30 * m.n_words,
        "copied_lines": 100 * m.n_dup_lines > 30 * m.n_lines,
        "word_length": (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words),
    }


#: A document that fails one of these is rejected whatever its host.
REJECTING = ("short", "repetitive")


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """One row per host: documents, and per rule the shrunk failure rate.

    ``measured`` needs the host column and ``measures``. Rows without a host don't count.
    The prior of a rule has the mean and the between-host variance of its failure rates,
    by the method of moments.
    """
    failures = [F.count_if(failed).alias(name) for name, failed in rules().items()]
    hosts = stored(measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(F.count("*").alias("documents"), *failures))
    fitted = []
    for name in rules():
        rate = F.col(name) / F.col("documents")
        total = F.sum("documents")
        mean = F.sum(name) / total
        fitted += [
            mean.alias(f"{name}_mean"),
            (F.sum(F.col("documents") * rate * rate) / total - mean * mean).alias(f"{name}_variance"),
            (F.sum(rate * (1 - rate)) / total).alias(f"{name}_noise"),
        ]
    row = hosts.agg(*fitted).first()
    rates = []
    for name in rules():
        mean, variance, noise = (row[f"{name}_{part}"] or 0.0 for part in ("mean", "variance", "noise"))
        between = max(variance - noise, 1e-9)
        weight = min(max(mean * (1 - mean) / between - 1, 1.0), 1e6)
        rates.append(((F.col(name) + F.lit(mean * weight)) / (F.col("documents") + F.lit(weight))).alias(name))
    return hosts.select("host", "documents", *rates)


def host_verdicts(measured: DataFrame, host: str, limit: float = 0.6) -> DataFrame:
    """One row per host: its highest shrunk failure rate, and whether it is above ``limit``."""
    worst = F.greatest(*rules())
    return host_rates(measured, host).select("host", worst.alias("host_failure_rate"), (worst > limit).alias("host_rejected"))


def judge(measured: DataFrame, verdicts: DataFrame, host: str) -> DataFrame:
    """Add ``base_failed``, ``host_failure_rate``, ``host_rejected`` and ``kept`` to measured rows.

    Rows without a host are judged by their own rules alone.
    """
    checks = rules()
    failed = checks[REJECTING[0]]
    for name in REJECTING[1:]:
        failed = failed | checks[name]
    rejected = F.coalesce("host_rejected", F.lit(False))
    joined = measured.join(verdicts, measured[host] == verdicts["host"], "left")
    return joined.drop(verdicts["host"]).withColumns(
        {"base_failed": failed, "host_rejected": rejected, "kept": ~failed & ~rejected}
    )


def judged_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure and judge every document: doc_id, host, measures, verdicts.

    Repeated rows are judged one by one; an empty table gives no rows.
    """
    measured = stored(docs.select("doc_id", F.col(host).alias("source"), measure("text")))
    return judge(measured, stored(host_verdicts(measured, "source")), "source")


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, unchanged, extra columns included.

    Texts are measured twice, once for the hosts and once for the documents, so that they
    never pass through a shuffle.
    """
    verdicts = stored(host_verdicts(docs.select(F.col(host).alias("source"), measure("text")), "source"))
    row = docs.select(F.struct("*").alias("row"), F.col(host).alias("source"), measure("text"))
    return judge(row, verdicts, "source").where("kept").select("row.*")
