"""Token ids of many texts with the tokenizers library."""

from __future__ import annotations

import os
import unicodedata

import numpy as np

#: Distinct words that a worker remembers before it starts anew.
WORDS = 650_000

_CLOSING = ".,;:!?"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + k) for k, byte in enumerate(rest)}


class _Numbered(dict):
    """Gives each new key the next number, and lists the keys that are new."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number

    def numbers(self, keys: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))

    def taken(self) -> list[str]:
        new, self.new = self.new, []
        return new


class WordEncoder:
    """Encode texts word by word, each distinct word once.

    A text is cut before each blank, and a word of letters before its closing
    punctuation.  Where a vocabulary treats a blank as the start of the next
    word, or drops it, and keeps letters apart from punctuation, no token
    reaches over such a cut, so the ids end to end are those of the text.
    That does not hold for a run of blanks or a blank at the end; such texts
    are encoded whole.  Strings that look like special tokens are ordinary text.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._merges = self._tokenizer.model
        self._letters = _byte_letters()
        self._folds = self._tokenizer.encode("A").ids == self._tokenizer.encode("a").ids
        self._drops_blanks = self._tokenizer.encode(" a").ids == self._tokenizer.encode("a").ids
        self._closings: dict[str, list[int]] = {"": []}
        self._forget()

    def _forget(self) -> None:
        self._words = _Numbered()
        self._ids = np.zeros(0, np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _encode_word(self, word: str) -> list[int]:
        """Ids of a word and the blank before it; letters go straight to the vocabulary's merges."""
        blank = " "
        if word[:1] == "\0":  # the start of a text
            blank, word = "", word[1:]
        stem = word.rstrip(_CLOSING)
        # The last letter of a Greek word has a form of its own, which Python's lower() knows and tokenizers don't.
        if not stem.isalpha() or "\u03a3" in stem or not (stem.isascii() or unicodedata.is_normalized("NFC", stem)):
            return self._tokenizer.encode(blank + word, add_special_tokens=False).ids
        closing = word[len(stem) :]
        if closing not in self._closings:
            self._closings[closing] = self._tokenizer.encode(closing, add_special_tokens=False).ids
        letters = ("" if self._drops_blanks else blank) + (stem.lower() if self._folds else stem)
        letters = letters if letters.isascii() else letters.encode().decode("latin-1")
        return [x.id for x in self._merges.tokenize(letters.translate(self._letters))] + self._closings[closing]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start; a null has none."""
        if len(self._words) > WORDS:
            self._forget()
        words: list[str] = []
        first = [0]
        for text in texts:
            if text:
                if "  " in text or "\0" in text or text[-1] == " ":
                    words.append("\0" + text)
                else:
                    words += ("\0" + text).split(" ")
            first.append(len(words))
        word = self._words.numbers(words)
        found: list[int] = []
        ends: list[int] = []
        for new in self._words.taken():
            found += self._encode_word(new)
            ends.append(len(found))
        self._ids = np.concatenate([self._ids, np.array(found, self._ids.dtype)])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.array(ends, np.int64)])
        start, size = self._ends[word], self._ends[word + 1] - self._ends[word]
        bounds = np.concatenate([[0], np.cumsum(size)])
        ids = self._ids[np.repeat(start - bounds[:-1], size) + np.arange(bounds[-1])]
        return ids.astype(np.uint32), bounds[first]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file; it keeps what it has learnt from one task to the next."""
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
