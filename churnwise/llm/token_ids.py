"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import re
import struct
from functools import cache

from tokenizers import Tokenizer

# Letters that no tokenizer here splits or recombines, and marks that always stand apart from them.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")
# Words on both sides of a line break; the break is a piece of its own.
BROKEN_LINE = re.compile(rf"({PLAIN_WORD.pattern})(\n{PLAIN_WORD.pattern})")
# A space before a visible character always starts a new piece, so texts may be cut there.
WORD_START = re.compile(r" (?=[^\s᠎])")
OTHER_SPACE = re.compile(r" (?:[\s᠎]|\Z)")
LETTERS = [chr(c) for c in range(32, 256) if chr(c).isalpha() or chr(c) in " .,;:!?"]


class WordIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers.

    A byte-level vocabulary keeps the space before a word, so there the keys stand for the
    word with its space, or with the line break they begin with. When there are ``most_words``,
    only those that come up again before the next such moment are kept.
    """

    def __init__(self, tokenizer_file: str, most_words: int = 350_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.most_words = most_words
        self.earlier: dict[str, bytes] = {}
        self.letters = {ord(c): self._pieces(c) for c in LETTERS}
        self.space = self.letters[ord(" ")]
        self.line_break = self.encode("\n")

    def _pieces(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _model_ids(self, piece: str) -> bytes:
        ids = [token.id for token in self.tokenizer.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if (known := self.earlier.get(word)) is not None:
            self[word] = known
            return known
        plain = PLAIN_WORD.fullmatch(word)
        if plain is None and self.space and (lines := BROKEN_LINE.fullmatch(word)):
            return self[lines[1]] + self[lines[4]]  # most such pairs occur once
        if plain is None and word[:1] == "\n":
            plain = PLAIN_WORD.fullmatch(word, 1)
            ids = self.line_break + self._model_ids(plain[1].translate(self.letters))
            if plain[2]:
                ids += self._model_ids(self.letters[ord(plain[2])])
        elif plain is None:
            ids = self.encode(" " + word if self.space else word)
        elif plain[2]:
            ids = self[plain[1]] + self._model_ids(self.letters[ord(plain[2])])
        else:
            ids = self._model_ids(self.space + word.translate(self.letters))
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids of ``text``, equal to those of encoding it in one piece."""
        if len(self) > self.most_words:
            self.earlier = dict(self)
            self.clear()
        if not self.space:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        first, *words = WORD_START.split(text) if OTHER_SPACE.search(text) else text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One vocabulary per Python worker."""
    return WordIds(tokenizer_file)
