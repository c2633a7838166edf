"""How many tokens a text has, by merging symbol pairs and counting merges.

Every merge of byte-pair encoding turns two symbols into one, so a word has as
many tokens as it has symbols, less the merges.  No token ids are made.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from starling.llm.common import Memo

#: Counts kept in each Python worker, about 100 bytes each.
KEPT_WORDS = 600_000


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte:
    itself where it is printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens as a ``tokenizers`` file with word-end marks defines them.

    ``path`` names a byte-level BPE file whose normalizer composes characters
    and lower-cases them, and whose pre-tokenizer is one split pattern.
    Special tokens that stand in a text count as one token each.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.merges = {tuple(m if isinstance(m, list) else m.split(" ")): k for k, m in enumerate(model["merges"])}
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = "|".join(regex.escape(t["content"]) for t in spec["added_tokens"])
        self.special = regex.compile(f"({special})")
        self.symbols = byte_symbols()
        self.words = Memo(self.count_word, KEPT_WORDS)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null counts as empty.

        No token crosses white space, so each word is counted by itself.
        """
        return sum(map(self.words.__getitem__, (text or "").encode().split()))

    def count_word(self, word: bytes) -> int:
        total = 0
        for k, part in enumerate(self.special.split(word.decode())):
            if k % 2:
                total += 1
            elif part:
                # The files lower-case character by character, without the
                # word-final form that str.lower() gives a capital sigma.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                total += sum(self.count_piece(p) for p in self.pattern.findall(plain))
        return total

    def count_piece(self, piece: str) -> int:
        """Symbols less merges: pop the lowest-ranked adjacent pair until none is left.

        ``after`` and ``before`` link the symbols that are left; a pair on the
        heap is out of date when either of its symbols has changed since.
        """
        symbol = [self.symbols[b] for b in piece.encode()]
        symbol[-1] += self.end
        n = left = len(symbol)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = self.merges.get
        heap = [(r, i, pair) for i, pair in enumerate(zip(symbol, symbol[1:])) if (r := rank(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (symbol[i], symbol[j]) != pair:
                continue
            symbol[i] += symbol[j]
            symbol[j] = ""
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank(pair := (symbol[i], symbol[k]))) is not None:
                    heapq.heappush(heap, (r, i, pair))
            if (h := before[i]) >= 0 and (r := rank(pair := (symbol[h], symbol[i]))) is not None:
                heapq.heappush(heap, (r, h, pair))
        return left


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter for all tasks of a Python worker."""
    return TokenCounter(path)


def token_count(text: Column, path: str) -> Column:
    """Number of tokens (long) of each text by the vocabulary file at ``path``,
    which every executor must be able to open.  Null and empty texts have 0."""

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(path)
        for batch in texts:
            yield pd.Series([tokens.count(t) for t in batch], dtype="int64")

    return count(text)
