"""Token ids of whole texts, encoding each distinct word once per worker."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# White space as tokenizers see it: the Unicode property, which leaves out \x1c to \x1f.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[^{WHITE}]+")
# A worker forgets its words beyond this many, which bounds the memory they take.
MAX_WORDS = 1_000_000
# Latin letters, maybe with a space before and punctuation after them: word patterns always cut before the punctuation.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
# Byte-level vocabularies write each byte as a printable character: itself, or one from 256 on.
PRINTABLE = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_OF = {b: chr(b) for b in PRINTABLE} | {b: chr(256 + k) for k, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


def byte_chars(text: str) -> str:
    """The UTF-8 bytes of ``text`` as a byte-level vocabulary writes them."""
    return text.encode().decode("latin-1").translate(CHAR_OF)


class WordEncoder(dict):
    """Ids, as little-endian unsigned 32-bit bytes, by white-space separated word.

    For tokenizers that drop white space, lower-case the text and treat each run
    of letters as one word; a text's ids are then those of its words, in order.
    Plain words of letters go straight to the tokenizer's merge model, unless
    their lower-case form is known already.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        if plain := PLAIN.fullmatch(word):
            letters, marks = plain[1].lower(), plain[2]
            packed = self.get(letters) or array("I", [t.id for t in self.merge(byte_chars(letters))]).tobytes()
            if marks:
                packed += self[marks]
        else:
            packed = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = packed
        return packed

    def encode(self, text: str, end_id: int) -> np.ndarray:
        """Ids of the whole text, then ``end_id``."""
        # str.split is faster, but it also splits at the four separators.
        words = WORD.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        ids = b"".join(map(self.__getitem__, words))
        return np.frombuffer(ids + array("I", [end_id]).tobytes(), "<u4")


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """This worker's encoder, which keeps its words from task to task."""
    return WordEncoder(tokenizer_file)
