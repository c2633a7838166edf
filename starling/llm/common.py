"""Small helpers that several corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer keys are computed each time: they hardly ever come back.
LONGEST_KEPT_KEY = 64


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose values are computed exactly once per row.

    Catalyst copies an expensive expression into every later expression and
    filter that uses it; the values that a generator returns are not copied.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


class Memo(dict):
    """Results of ``compute`` by key, at most ``limit`` of them.

    Words repeat so often that a few hundred thousand results serve most of a
    text; the limit bounds the memory of a Python worker.  Whenever half of it
    is new, the older half goes, except results that were asked for again: rare
    words do not drive out frequent ones.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.pop(key) if key in self.older else self.compute(key)
        if len(key) <= LONGEST_KEPT_KEY:
            if len(self) >= self.limit // 2:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value
