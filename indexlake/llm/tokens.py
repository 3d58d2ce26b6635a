"""Token ids of whole texts by a public tokenizer file."""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

# The joined words of one call to the tokenizer; bounds its working memory.
CALL_CHARS = 1 << 18
# Python's split() drops these, tokenizers keep them.
SEPARATORS = re.compile("[\x1c-\x1f]")
MARK = "\x01"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts, remembering the ids of words where the tokenizer allows it.

    A tokenizer that drops white space gives every word the same ids wherever it
    stands, so its ids are remembered. About ``max_words`` words are kept, in two
    halves: when the newer one is full, it takes the older one's place, and words
    that weren't used since the last change go. Other tokenizers encode the text as it is.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.max_words = max_words
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        alone = [self._plain(t) for t in ("a", "b", " a\n b ", MARK)]
        self.by_word = alone[0] + alone[1] == alone[2] and len(alone[3]) == 4
        self.mark = int(np.frombuffer(alone[3], "<u4")[0])

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words in a few long calls, with a mark between the words."""
        start = size = 0
        for end, word in enumerate(words, 1):
            size += len(word) + 3
            if size < CALL_CHARS and end < len(words):
                continue
            joined = f" {MARK} ".join(words[start:end])
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            marks = (np.flatnonzero(ids == self.mark) * 4).tolist()
            raw = ids.tobytes()
            for word, a, b in zip(words[start:end], [-4, *marks], [*marks, len(raw)]):
                self.words[word] = raw[a + 4 : b]
            start, size = end, 0

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, without special tokens; NULL gives none."""
        split = [
            text.split() if text and self.by_word and MARK not in text and not SEPARATORS.search(text) else None
            for text in texts
        ]
        if len(self.words) > self.max_words // 2:
            self.words, self.older = {}, self.words
        known, older = self.words, self.older
        missing = {word for words in split if words for word in words if word not in known}
        known.update((word, older[word]) for word in missing if word in older)
        new = [word for word in missing if word not in known]
        if new:
            self._learn(new)
        return [
            b"".join(map(known.__getitem__, words)) if words is not None else self._plain(text) if text else b""
            for text, words in zip(texts, split)
        ]


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The process's encoder for a file; a worker keeps it from task to task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
