"""Token ids of whole texts, remembering the ids of words seen before.

A byte-pair tokenizer first splits a text into words and then works on each
word alone, so a text's ids are those of its words, one after another. Words
repeat all the time, and looking one up is many times faster than encoding it.
A new word of letters only goes straight to the tokenizer's byte-pair model;
signs behind it are looked up apart, so that "word," and "word" are one.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
from tokenizers import Tokenizer

# Below two thirds of a power of two, where the table would double.
REMEMBERED = 640_000
# White space other than the blank and the line feed, and signs that only Python splits at.
_ODD_SPACE = re.compile("[\\t\\x0b-\\r\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")
# Signs that are a word of their own behind letters.
_SIGNS = ".,!?;:"


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is visible in Latin-1, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()


class TextEncoder(dict):
    """Texts to ids, as ``encode`` of the tokenizer in ``path`` gives them; itself the table of the words it knows.

    Ids are little-endian unsigned integers of ``kind``: 16 bits, or 32 for
    vocabularies that need them. No special tokens are added, and their names
    in a text are ordinary text. ``keeps_space`` tells byte-level tokenizers,
    whose words include the blank before them, from tokenizers that drop white
    space and capitals. A text with unusual white space is encoded as a whole.
    """

    def __init__(self, path: str, keeps_space: bool, kind: str | None = None):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.keeps_space = keeps_space
        self.kind = kind or ("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.kind == "<u2" else "I"
        self.line = self._encode("\n") if keeps_space else b""

    def _encode(self, text: str) -> bytes:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, dtype=self.kind).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        """The ids of what the tokenizer takes for one word."""
        letters = piece.replace(" ", _LETTERS[32]) if piece.isascii() else piece.encode().decode("latin-1").translate(_LETTERS)
        return array(self.code, [t.id for t in self.model.tokenize(letters)]).tobytes()

    def _plain(self, letters: str) -> str | None:
        """A word of letters as the model gets it; None if that takes the tokenizer's own rules."""
        if not letters.isalpha():
            return None
        if self.keeps_space or letters.isascii():
            return letters if self.keeps_space else letters.lower()
        lower = "".join(map(str.lower, letters))
        return lower if lower.isalpha() and unicodedata.is_normalized("NFC", letters) else None

    def __missing__(self, word: str) -> bytes:
        """The ids of a word; a line feed before it marks the first word of a line where white space counts."""
        first = word[0] == "\n"
        own = word[first:]
        letters = own.rstrip(_SIGNS)
        before = " " if self.keeps_space and not first else ""
        if (plain := self._plain(letters)) is None:
            ids = self.line * first + self._encode(before + own)
        elif len(letters) < len(own):
            ids = self[word[: len(letters) - len(own)]] + self._sign_ids(own[len(letters) :])
        else:
            ids = self.line * first + self._encode_piece(before + plain)
        if len(self) < REMEMBERED:  # frequent words come early
            self[word] = ids
        return ids

    def _sign_ids(self, signs: str) -> bytes:
        key = f" {signs}"  # no word has a blank
        if key not in self:
            self[key] = self._encode_piece(signs)
        return self[key]

    def _words(self, text: str) -> list[str] | None:
        """The words of a text, or None if they can't be told apart so simply."""
        if _ODD_SPACE.search(text):
            return None
        if not self.keeps_space:
            return text.split()
        words = f"\n{text}".replace("\n", " \n").split(" ")[1:]
        return None if "" in words or "\n" in words else words

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; a null text has none."""
        for text in texts:
            words = self._words(text or "")
            yield self._encode(text or "") if words is None else b"".join(map(self.__getitem__, words))[len(self.line) :]


@cache
def text_encoder(path: str, keeps_space: bool, kind: str | None = None) -> TextEncoder:
    """One encoder for each tokenizer and process, so that tasks profit from the words of earlier ones."""
    return TextEncoder(path, keeps_space, kind)
