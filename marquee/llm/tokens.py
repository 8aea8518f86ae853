"""Token ids of whole texts by a public tokenizer file, with a cache of words."""

from __future__ import annotations

import os
import unicodedata
from array import array

import regex
from tokenizers import Tokenizer

# At most about 150 MB in each Python process; a full cache starts anew.
CACHED_WORDS, CACHED_PARTS = 300_000, 800_000

# What the tokenizer encodes one by one within a word: contractions, letters, single digits, other marks.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content, to be shipped to tasks; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _byte_characters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer(dict):
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, as little-endian 32-bit ids.

    The tokenizer must drop white space and split words into the parts above,
    so that what stands between white space is encoded by itself.  This
    dictionary holds the ids of words seen before, and ``parts`` those of
    their parts, of which new words mostly consist.
    """

    def __init__(self, content: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(content)
        self.normalize, self.merge = self.tokenizer.normalizer.normalize_str, self.tokenizer.model.tokenize
        self.characters = _byte_characters()
        self.parts: dict[str, bytes] = {}
        # Special tokens, and white space to str.split that the tokenizer keeps.
        self.apart = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] + list("\x1c\x1d\x1e\x1f")

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.apart):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text.lower() if text.isascii() else text).split()))

    def __missing__(self, word: str) -> bytes:
        if not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
            # Libraries differ in which of the characters that Unicode hasn't assigned yet are letters.
            self[word] = found = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
            return found
        parts = _PARTS.findall(word.lower() if word.isascii() else self.normalize(word))
        try:
            found = b"".join([self.parts[part] for part in parts])
        except KeyError:
            found = b"".join([self.parts.get(part) or self._merged(part) for part in parts])
        self[word] = found
        return found

    def _merged(self, part: str) -> bytes:
        if len(self.parts) > CACHED_PARTS:
            self.parts.clear()
        text = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(self.characters)
        self.parts[part] = found = array("I", [token.id for token in self.merge(text)]).tobytes()
        return found
