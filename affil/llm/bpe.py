"""Token ids of whole texts at the speed of a table lookup per word.

A tokenizer first cuts a text into pre-tokens and then encodes each on its own,
so a worker encodes every distinct pre-token once with the library and looks the
others up.  The plain cut below covers Latin-1 texts; others are cut by the library.
Texts with strings that look like special tokens go to the library whole, so the ids
are always the library's.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

KNOWN_PIECES = 1 << 18

# How each kind of tokenizer file cuts a Latin-1 text into pre-tokens.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_NUMBER = "0-9²³¹¼-¾"
_SPACE = r"\t-\r \x85\xa0"
_END = "'s|'t|'re|'ve|'m|'ll|'d"
_CUTS = {
    "words": f"[{_LETTER}]+|[{_NUMBER}]|{_END}|[^{_SPACE}{_LETTER}{_NUMBER}]+",
    "bytes": (f" ?[{_LETTER}]+| ?[{_NUMBER}]+|{_END}| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
              f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"),
}

# Byte-level vocabularies write each byte as a visible character: printable
# Latin-1 bytes as themselves, the others as the characters from 256 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_VISIBLE = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}
_HIDDEN = {c: b for b, c in _VISIBLE.items()}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Pieces(dict):
    """Pre-token -> its ids as little-endian 32-bit integers.

    Once full it takes no more, so the common ones, which come first, stay."""

    def __init__(self, tokenizer: Tokenizer, most: int):
        super().__init__()
        self.most = most
        self.tokenize = tokenizer.model.tokenize
        self.used = self.missed = 0

    def tokens(self, piece: str) -> list:
        return self.tokenize(piece.encode().decode("latin-1").translate(_VISIBLE))

    def __missing__(self, piece: str) -> bytes:
        found = array("I", [token.id for token in self.tokens(piece)]).tobytes()
        if len(self) < self.most:
            self[piece] = found
        else:
            self.missed += 1
        return found

    def of(self, pieces: list[str]) -> bytes:
        found = b"".join(map(self.__getitem__, pieces))
        self.used += len(pieces)
        if self.used > 1 << 20:
            if self.missed * 4 > self.used:
                # The texts have changed, for example to another language.
                self.clear()
            self.used = self.missed = 0
        return found


class Encoder:
    """Encodes texts as the library does, without begin or end tokens."""

    def __init__(self, path: str, known_pieces: int | None = None):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lower = self.tokenizer.normalizer is not None
        self.cut = re.compile(_CUTS["words" if self.lower else "bytes"]).findall
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = _Pieces(self.tokenizer, known_pieces or KNOWN_PIECES)

    def pre_tokens(self, text: str) -> list[str] | None:
        """The pre-tokens of ``text``, or None where only the library can tell."""
        if "<|" in text and any(s in text for s in self.special):
            return None
        if not text.isascii():
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                if self.lower:
                    text = self.tokenizer.normalizer.normalize_str(text)
                return [piece.translate(_HIDDEN).encode("latin-1").decode()
                        for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return self.cut(text.lower() if self.lower else text)

    def ids(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for a null."""
        if not text:
            return b""
        pieces = self.pre_tokens(text)
        if pieces is None:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.pieces.of(pieces)

    def count(self, piece: str) -> int:
        """Number of tokens of one pre-token."""
        return len(self.pieces.tokens(piece))

    def sentence_ends(self) -> np.ndarray:
        """By id: whether the token closes a sentence."""
        vocabulary = self.tokenizer.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 2, bool)
        ends[[i for t, i in vocabulary.items() if t.removesuffix("</w>").endswith((".", "!", "?"))]] = True
        return ends


@lru_cache(maxsize=4)
def encoder(path: str, known_pieces: int | None = None) -> Encoder:
    """One encoder per file and Python worker, which remembers so many pre-tokens (about 200 bytes each)."""
    return Encoder(path, known_pieces)
