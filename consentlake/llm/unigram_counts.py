"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word; dynamic programming over
the word's characters carries the best score and the number of pieces on the way to it.
A later candidate wins only by a higher score, and longer pieces come first, as in
unigram tokenizers. Pieces may begin with a run of spaces or be one, but none goes on to a
space after another character. So words count independently, each with all spaces before it,
and each distinct one is worked out once per process.
"""

from __future__ import annotations

import functools
import math
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from consentlake.llm.vectorized import arrow_column

SPACE = "▁"
#: An unknown character's score below the lowest piece's.
UNKNOWN = 10.0
#: Scores are multiples of this, so sums are exact and ties are real ties.
GRAIN = 2.0**-20
REMEMBERED = 400_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and log-probabilities of a SentencePiece model file, in id order.

    A BPE model has merge ranks for scores. They are turned into log-probabilities by
    Zipf's law: the piece of rank r has one in proportion to 1 / (r + 1).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    if min(score for _, score in pieces) < -1000:
        total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
        pieces = [(piece, -math.log(1 - score) - total) for piece, score in pieces]
    return [(piece, round(score / GRAIN) * GRAIN) for piece, score in pieces]


def split_words(text: str) -> list[str]:
    """Cut a text at the first space after each word; further spaces begin the next word."""
    text = text.replace(SPACE, " ")
    return re.split("(?<=[^ ]) ", text) if "  " in text or text.startswith(" ") else text.split(" ")


class WordCounter(dict):
    """Best score and number of pieces of words, worked out on first use.

    A word comes without the first space before it. An unknown character counts as a piece per UTF-8 byte.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        if crossing := [piece for piece, _ in pieces if re.search(f"[^{SPACE}]{SPACE}", piece)]:
            raise ValueError(f"pieces reach over words: {crossing[:5]}")
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(score for _, score in pieces) - UNKNOWN

    def __missing__(self, word: str) -> tuple[float, int]:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = best = self.count(SPACE + word.replace(" ", SPACE))
        return best

    def count(self, text: str) -> tuple[float, int]:
        scores, counts = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        done = 0

        def unknown(until: int) -> None:
            """Let the characters before ``until`` stand alone where no piece does."""
            nonlocal done
            while done < until:
                if not alone[done] and scores[done] + self._unknown > scores[done + 1]:
                    scores[done + 1] = scores[done] + self._unknown
                    counts[done + 1] = counts[done] + len(text[done].encode("utf-8", "surrogatepass"))
                done += 1

        alone = [False] * len(text)
        for last, (length, score) in self._automaton.iter(text):
            unknown(last)
            start = last + 1 - length
            if length == 1:
                alone[last] = True
            if scores[start] + score > scores[last + 1]:
                scores[last + 1] = scores[start] + score
                counts[last + 1] = counts[start] + 1
        unknown(len(text))
        return scores[-1], counts[-1]


@functools.lru_cache(1)
def _counter(path: str) -> WordCounter:
    return WordCounter(read_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, and score, the best segmentation's.

    A space begins each word, the first included. Null and empty texts have no tokens.
    Repeated rows are counted one by one.
    """

    def count(texts: pa.Array) -> pa.Array:
        words = _counter(vocabulary)
        scores, counts = [], []
        for text in texts:
            found = [words[word] for word in split_words(text.as_py())] if text.is_valid and len(text.as_py()) else []
            scores.append(sum(score for score, _ in found) + 0.0)
            counts.append(sum(number for _, number in found))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(scores, pa.float64())], ["n_tokens", "score"])

    counted = docs.select("doc_id", arrow_column(count, "struct<n_tokens:bigint,score:double>")("text").alias("found"))
    return counted.select("doc_id", "found.n_tokens", "found.score")
