"""Fast text encoding with public tokenizers: each distinct word is encoded once.

The tokenizers used here never merge across white space, so a text's ids are
the ids of its words one after another.  A worker remembers the words it has
met, and only new ones go through the tokenizer.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words remembered in each of two generations by a worker, and the longest of them.
REMEMBERED_WORDS = 400_000
REMEMBERED_CHARS = 64
IDS = np.dtype("<u4")


#: Words of visible ASCII characters, but for the apostrophe, and accented Latin letters.
PLAIN_WORD = re.compile("[!-&(-~À-ÖØ-öø-ÿ]+")
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"


class _Irregular(ValueError):
    """A text has white space that its words don't account for."""


class _Memory(dict):
    """Ids of words; a new word is looked up in the older memory or encoded."""

    def __init__(self, encode: Callable[[str], bytes], older: dict[str, bytes]) -> None:
        super().__init__()
        self._encode = encode
        self.older = older

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self._encode(word)
        if len(word) <= REMEMBERED_CHARS:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids, word by word.

    ``encode`` turns any text into ids, and ``merge`` one part of a word: a run
    of letters, digits or other characters.  ``spaces`` says that the tokenizer
    keeps white space: a word then takes the single space or line break before
    it along, and texts with other white space are encoded as a whole.
    Otherwise digits are parts of their own.
    """

    def __init__(self, encode: Callable[[str], list[int]], merge: Callable[[str], list[int]],
                 spaces: bool) -> None:
        self._encode, self._merge, self._spaces = encode, merge, spaces
        digits = "[0-9]+" if spaces else "[0-9]"
        self._parts = re.compile(f"[{LETTERS}]+|{digits}|[^{LETTERS}0-9]+").findall
        self._tails: dict[str, bytes] = {}
        self._known = _Memory(self._placed_word, {})

    def whole(self, text: str) -> bytes:
        """The ids of a text that is encoded at once."""
        return array("I", self._encode(text)).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none if it is null."""
        if not text:
            return b""
        if len(self._known) > REMEMBERED_WORDS:
            self._known.older = {}
            self._known = _Memory(self._placed_word, self._known)
        known = self._known
        words = text.replace("\n", " \n" if self._spaces else " ").split(" ")
        try:
            first = self._word(words.pop(0), "") if self._spaces else b""
            return first + b"".join([known[word] for word in words])
        except _Irregular:
            return self.whole(text)

    def _placed_word(self, word: str) -> bytes:
        """The ids of a word and of the space or line break before it, if that counts."""
        if not self._spaces:
            return self._word(word, "") if word else b""
        if word[:1] == "\n":
            return self.whole("\n") + self._word(word[1:], "")
        return self._word(word, " ")

    def _word(self, word: str, space: str) -> bytes:
        """The ids of a word after ``space``."""
        if not PLAIN_WORD.fullmatch(word):
            if word.split() != [word]:
                raise _Irregular
            return self.whole(space + word)
        head, *tails = self._parts(word)
        if not tails:
            return array("I", self._merge(space + head)).tobytes()
        ids = self._known.get(head) if space or not self._spaces else None
        if ids is None:
            ids = array("I", self._merge(space + head)).tobytes()
        for tail in tails:
            if tail not in self._tails:
                if len(self._tails) > REMEMBERED_WORDS:
                    self._tails.clear()
                self._tails[tail] = array("I", self._merge(tail)).tobytes()
            ids += self._tails[tail]
        return ids


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def library_encoder(path: str) -> WordEncoder:
    """An encoder by the tokenizers library for one of its files.

    The file holds a byte-level tokenizer that splits text into letters, digits
    and other characters: one that keeps case and white space, or one that
    lower-cases, drops white space and parts digits.  Plain words are split here
    and merged by the library's model; anything else takes its full path.
    Strings of special tokens in a text are ordinary text.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenize, letters = tokenizer.model.tokenize, byte_letters()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    spaces = bool(encode(" \n"))

    def merge(part: str) -> list[int]:
        part = part if spaces else part.lower()
        if part.isascii():
            part = part.replace(" ", letters[32])
        else:
            part = part.encode().decode("latin-1").translate(letters)
        return [token.id for token in tokenize(part)]

    return WordEncoder(encode, merge, spaces)
