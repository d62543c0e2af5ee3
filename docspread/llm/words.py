"""Ids of white-space separated words from the ``tokenizers`` library, each word encoded once while it stays known."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from .recent import Recent

# White space to Python but ordinary characters to the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")
PUNCTUATION = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"
SPECIAL = "<|"


class WordIds(Recent):
    """Packed token ids by word, for vocabularies that lower-case texts and drop white space.

    Such a vocabulary also ends a token between a letter or digit and the
    punctuation after it, so both are looked up apart and fewer words are new.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        super().__init__(self.new)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.width = array(self.kind).itemsize

    def pack(self, ids: list[int]) -> bytes:
        return array(self.kind, ids).tobytes()

    def new(self, word: str) -> bytes:
        if SPECIAL not in word:
            plain = word.lower() if word.isascii() else word
            stem = plain.rstrip(PUNCTUATION)
            if stem != word and stem[-1:].isalnum():
                return self[stem] + (self[plain[len(stem):]] if len(stem) < len(plain) else b"")
            if word.isascii() and word.isalpha():
                return self.pack([token.id for token in self.model.tokenize(word)])
        return self.pack(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; NULL counts as empty."""
        if not text:
            return b""
        if SEPARATORS.search(text):
            return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def words_of(spec: str) -> WordIds:
    """The vocabulary's words, one collection per Python worker."""
    return WordIds(spec)
