"""Word-level BPE tokenizer files (lower case, word-end marks): ids of single words.

Such a tokenizer drops white space and never joins text across it, so a
text's ids are those of its blank-separated words, one after the other. Words
repeat, so each is encoded once and remembered.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import regex
from tokenizers import Tokenizer
from shelfwise.llm.common import Memo

# The pre-tokens of this family of tokenizers: contractions, letters, single digits, other signs.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"

# Byte-level vocabularies write visible Latin-1 characters as they are and number the other bytes from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def words_of(text: str) -> list[str]:
    """Parts of the text between blanks and line feeds; some may be empty."""
    return text.replace("\n", " ").split(" ")


def normalise(word: str) -> str:
    """Unicode NFC, then each character lower-cased by itself (no final sigma)."""
    return word.lower() if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()


class WordPieces:
    """Encoder for single words, built from the content of a tokenizers JSON file."""

    def __init__(self, spec: bytes):
        tokenizer = Tokenizer.from_str(spec.decode())
        self.vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self._at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")" if self.special else "(?!)")
        self._tokenize = tokenizer.model.tokenize

    def pre_tokens(self, word: str) -> list[str | int]:
        """Normalised pre-tokens of a word; special strings inside it appear as their ids."""
        if "<" not in word:
            word = normalise(word)
            if word.isalpha():
                return [word]
            return [word[:-1], word[-1]] if word[:-1].isalpha() and word[-1] in ",." else PRE_TOKEN.findall(word)
        out: list[str | int] = []
        for part in self._at_special.split(word):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += PRE_TOKEN.findall(normalise(part))
        return out

    def merge(self, pre_token: str) -> list[int]:
        """Ids of one pre-token by the tokenizer's merges."""
        letters = pre_token.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [t.id for t in self._tokenize(letters)]

    def whole_tokens(self) -> frozenset[str]:
        """Every string that encodes, as a pre-token of its own, to exactly one token.

        Each word-final entry of the vocabulary is tried: it counts if it is
        one pre-token, unchanged by normalisation, and its merges end in one token.
        """
        byte_of = {letter: b for b, letter in BYTE_LETTERS.items()}
        texts = [e.removesuffix(WORD_END).translate(byte_of).encode("latin-1").decode(errors="replace")
                 for e in self.vocabulary if e.endswith(WORD_END)]
        return frozenset(t for t in texts if self.pre_tokens(t) == [t] and len(self.merge(t)) == 1)


@lru_cache(maxsize=1)
def id_encoder(spec: bytes) -> Memo:
    """Words to their ids, as little-endian 32-bit numbers.

    It lives as long as the Python process, so a worker's later tasks find the
    words of its earlier ones. Both caches together stay under about 100 MB.
    """
    pieces = WordPieces(spec)
    merged = Memo(lambda p: b"".join(i.to_bytes(4, "little") for i in pieces.merge(p)), limit=150_000)
    return Memo(lambda word: b"".join(p.to_bytes(4, "little") if isinstance(p, int) else merged[p]
                                      for p in pieces.pre_tokens(word)), limit=300_000)
