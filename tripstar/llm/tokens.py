"""Token ids of whole texts, encoded word by word through a memo of words already seen.

A byte-pair tokenizer splits a text into words before it merges anything, and no word spans
the step from a non-blank character to a blank one. A text cut at those steps therefore has
the ids of its pieces in a row. Natural text repeats its words, so looking a piece up is
several times cheaper than encoding it again.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Blanks, then everything up to the next blank; or the blanks that end a text.
_PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
# White space other than the blanks above; around it the step rule is not checked by _PIECE.
_MARKS = ".,;:!?*$%&#()-\""  # no apostrophe: it can belong to the letters after it
_OTHER_SPACE = re.compile(r"[^\S \n]")


class WordEncoder(dict):
    """Little-endian 32-bit ids of texts under the tokenizer file ``path``.

    The memo holds at most ``max_words`` pieces and starts afresh beyond that. A text that holds the
    name of an added token, such as ``<|endoftext|>``, is encoded whole, since such names may span words.
    """

    def __init__(self, path: str, max_words: int = 700_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # Words without such a name are encoded faster when the tokenizer does not look for any.
        self.tokenizer.encode_special_tokens = True
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_words = max_words

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        # Marks that follow a letter are a word of their own, so the word before is looked up.
        word = piece.rstrip(_MARKS)
        if word != piece and word[-1:].isalpha():
            ids = self[word] + self[piece[len(word) :]]
        else:
            ids = self._encode(piece)
        if len(piece) <= 64:
            if len(self) >= self.max_words:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text``, four bytes each; none for a missing or empty text."""
        if not text:
            return b""
        if any(name in text for name in self.added):
            self.tokenizer.encode_special_tokens = False
            ids = self._encode(text)
            self.tokenizer.encode_special_tokens = True
            return ids
        if _OTHER_SPACE.search(text):
            return self._encode(text)
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


@lru_cache(maxsize=2)
def worker_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, so that tasks run one after another share its memo."""
    return WordEncoder(path)
