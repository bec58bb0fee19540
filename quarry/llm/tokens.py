"""Fast tokenizing of many texts with a word-based vocabulary."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

import numpy as np
from tokenizers import Tokenizer

#: Characters that Python splits at but the vocabulary's own splitting does not.
NOT_SPACE = re.compile("[\x1c-\x1f]")
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ſ"
NUMBERS = "0-9²³¹¼½¾"
#: How the vocabulary splits lower-case words of Latin letters (below U+0180) before merging.
LATIN_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^\\s{LETTERS}{NUMBERS}]+")
#: The capital dotted I lowers to two characters, so it is left out here.
NOT_LATIN = re.compile("[^\x21-\x7e\xa1-įı-ſ]|<\\|")
#: Words remembered at most. The common ones come early, and most others never come again.
MEMO = 50_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, equal to encoding each text whole.

    For ``word_bpe_49k.json``, which lowers case, drops white space and never joins
    across it: each distinct word is then encoded once and remembered. Words of
    Latin letters go to the merge model directly, in the pieces that the
    vocabulary splits them into; all others take the tokenizer's full path.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        shown = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(shown)])
        if len(self.pieces) < MEMO:
            self.pieces[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if NOT_LATIN.search(word):
            return self._whole(word)
        known = self.pieces.get
        return b"".join([known(p) or self._piece(p) for p in LATIN_PIECES.findall(word.lower())])

    def forget(self) -> None:
        """Free the remembered words, as between two tasks of a worker that lives on."""
        self.words.clear()
        self.pieces.clear()

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        words, encoded = self.words, []
        for text in texts:
            if NOT_SPACE.search(text):
                encoded.append(self._whole(text))
                continue
            split = text.split()
            new = {w: self._word(w) for w in set(split).difference(words)}
            if len(words) < MEMO:
                words.update(new)
                new = {}
            encoded.append(b"".join([new[w] if w in new else words[w] for w in split] if new else [words[w] for w in split]))
        return encoded
