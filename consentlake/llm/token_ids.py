"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import gc
import os
import re
from array import array

import numpy as np

#: Words whose ids a process remembers; beyond that it starts anew.
REMEMBERED = 1_000_000


#: Letters that word-splitting patterns surely take as such.
_LETTERS = "".join(chr(c) for c in [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x180)] if chr(c).isalpha())
_STEM = re.compile(f"[{_LETTERS}]+")


class _Crossing(Exception):
    """White space meets a space, so words can't be encoded one by one."""


class Encoder(dict):
    """Encodes texts word by word, remembering the ids of words.

    A byte-level tokenizer splits texts before a single space between two words, so a
    word's ids never depend on its neighbours, nor do those of its first letters on what
    follows them. Texts with other white space around their spaces are encoded in one piece.
    """

    def __init__(self, path: str, plain: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain
        special = [] if plain else [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values() if token.special]
        self._special = re.compile("|".join(special)) if special else None
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._as_bytes = {ord(c): to_bytes.pre_tokenize_str(c)[0][0] for c in _LETTERS + " "}
        self._model = self._tokenizer.model
        self._ends: dict[str, bytes] = {}
        self.dtype = np.dtype(np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self._code = self.dtype.char

    def _encode(self, text: str) -> bytes:
        return array(self._code, self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Crossing
        if len(self) + len(self._ends) >= REMEMBERED:
            self.clear()
            self._ends.clear()
        stem = _STEM.match(word)
        if stem is None:
            ids = self._encode(" " + word)
        elif stem.end() == len(word):  # one piece, ready for the model
            tokens = self._model.tokenize((" " + word).translate(self._as_bytes))
            ids = array(self._code, [token.id for token in tokens]).tobytes()
        else:
            end = word[stem.end() :]
            if end not in self._ends:
                self._ends[end] = self._encode(end)
            ids = self[stem[0]] + self._ends[end]
        self[word] = ids
        return ids

    def ids(self, text: str | None) -> np.ndarray:
        """A text's ids; none for null and empty texts."""
        if self._special and self._special.search(text or ""):
            return np.frombuffer(self._encode(text), self.dtype)
        first, *words = (text or "").split(" ")
        try:
            if words and (not first or first[-1].isspace()):
                raise _Crossing
            return np.frombuffer(self._encode(first) + b"".join(map(self.__getitem__, words)), self.dtype)
        except _Crossing:
            return np.frombuffer(self._encode(text), self.dtype)

    def closing(self) -> np.ndarray:
        """Per id, whether a sentence or a line ends with it."""
        tokens = [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]
        return np.array([token.endswith((".", "!", "?", "Ċ")) for token in tokens])


@functools.lru_cache(1)
def encoder(path: str, plain: bool = True) -> Encoder:
    """The process's encoder for a tokenizer file.

    With ``plain``, the name of a special token in a text is text like any other, so no
    document can end a sequence. Otherwise it gives that token.
    """
    encode = Encoder(path, plain)
    gc.freeze()  # else every garbage collection walks through all remembered words
    return encode
