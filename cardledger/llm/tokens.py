"""Token ids of whole texts with a public BPE vocabulary whose tokens end with words.

The vocabulary's tokenizer treats every white-space-separated word on its own,
so a task encodes each word once and joins the ids of known words. Plain words
go straight to the BPE model; all others take the tokenizer's whole path.
"""

from __future__ import annotations

import os
import string
import sys
from array import array

TOKENIZER_FILE = "word_bpe_49k.json"
#: Bytes of words and ids that a process remembers, from one task to the next; beyond that it drops half.
#: That is some 600,000 words, which take about 100 MB in all.
REMEMBERED_BYTES = 16 << 20
#: Punctuation after a word is a unit of its own; an apostrophe may start a contraction instead.
_PUNCTUATION = string.punctuation.replace("'", "").encode()


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class WordEncoder(dict):
    """Maps a word (UTF-8, A-Z lower-cased) to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.held = 0
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Byte-level BPE shows bytes as characters: printable ones as themselves, the others from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in set(shown)]
        self.shown = {b: 0x100 + i for i, b in enumerate(hidden)}

    def __missing__(self, word: bytes) -> bytes:
        if self.held > REMEMBERED_BYTES:
            self.make_room()
        stem = word.rstrip(_PUNCTUATION)
        if stem != word and stem.isalpha():
            ids = self[stem] + self._any(word[len(stem):])
        else:
            ids = self._plain(word) or self._any(word)
        self.held += len(word) + len(ids)
        self[word] = ids
        return ids

    def make_room(self) -> None:
        """Drop the half of the words that came last: frequent ones come early."""
        words = list(self)
        for word in words[len(words) // 2:]:
            self.held -= len(word) + len(self.pop(word))

    def _plain(self, word: bytes) -> bytes | None:
        """Ids of a word of Latin letters only, which is one unit for the BPE model."""
        if not word.isalpha():
            text = word.decode().lower()
            if not text.isalpha() or max(text) >= "ɐ":
                return None
            word = text.encode()
        tokens = self.model.tokenize(word.decode("latin-1").translate(self.shown))
        return _packed([t.id for t in tokens])

    def _any(self, word: bytes) -> bytes:
        return _packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text."""
        return b"".join(map(self.__getitem__, text.lower().split()))


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, shared by the tasks that it runs."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
