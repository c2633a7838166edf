"""Column expressions for review text: tokens, words and letter counts.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens of the word-rating analysis, matched on lower-cased text: one of six
# punctuation marks, or a word of ASCII letters, digits, '_' and '-' with an
# optional leading '#' or '@' and an optional contraction of 1-3 letters.
TOKEN_PATTERN = r"""[.,!?;"]|[#@]?[a-z0-9_-]+(?:'[a-z]{1,3})?"""

# Words of the word count: maximal runs of characters that are neither Unicode
# white space nor the separators U+001C-U+001F (what Python's str.split()
# splits on).  ``(?U)`` makes Java's ``\s`` follow the Unicode definition.
WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"

LETTERS = string.ascii_lowercase


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text``, in text order; null for null text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def explode_values(array: Column, name: str):
    """``(select_expr, filter)`` that explode ``array`` into column ``name``.

    ``explode_outer`` plus a null filter, rather than ``explode``: for
    ``explode`` the optimizer infers a ``size(array) > 0`` filter that repeats
    the whole array expression (a regular expression over the text) once more
    per row.
    """
    return F.explode_outer(array).alias(name), F.col(name).isNotNull()


def has_tokens(text: Column | str) -> Column:
    """True when ``text`` holds at least one token (null for null text).

    Stops at the first match, so it is cheap enough to run as a pushed-down
    filter, unlike counting all tokens.
    """
    return F.lower(_col(text)).rlike(TOKEN_PATTERN)


def words(text: Column | str) -> Column:
    """Array of the lower-cased, white-space separated words of ``text``."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def with_letter_counts(df, text: str, keep: list[str] | None = None):
    """26 rows per non-null text, one per letter a-z: ``(keep..., letter, n)``
    with ``n`` the letter's occurrences in the lower-cased text.

    Non-letters are stripped once per text.  The stripped text passes through
    a one-element ``explode_outer``, which the optimizer cannot inline into
    the 26 counts (inlining would strip the text 52 times per row).
    """
    keep = keep or []
    stripped = F.regexp_replace(F.lower(F.col(text)), "[^a-z]", "")
    once = df.where(F.col(text).isNotNull()).select(*keep, F.explode_outer(F.array(stripped)).alias("_letters"))
    counts = F.array(
        *[
            F.struct(
                F.lit(c).alias("letter"),
                (F.length("_letters") - F.length(F.replace(F.col("_letters"), F.lit(c), F.lit("")))).cast(
                    "bigint"
                ).alias("n"),
            )
            for c in LETTERS
        ]
    )
    return once.select(*keep, F.inline_outer(counts))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_token_occurrences(df, tokens: str = "tokens", out: str = "occurrences"):
    """Add ``out``: each distinct token of the ``tokens`` array with its number
    of occurrences, as an array of ``(token, occ)`` structs in token order.

    Computed inside the row: sort the tokens once, find where each run of
    equal tokens ends, and take run lengths from consecutive ends.  The sorted
    array and the run ends are stored as columns first, so the lambdas only
    read them.  A document's counts never need a shuffle keyed by document.
    """
    s, e = "_sorted_tokens", "_run_ends"
    n = F.size(F.col(s))
    ends = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i == n) | (F.try_element_at(F.col(s), i) != F.try_element_at(F.col(s), i + 1)),
    )
    runs = F.zip_with(
        F.col(e),
        F.concat(F.array(F.lit(0)), F.col(e)),
        lambda end, prev: F.struct(
            F.try_element_at(F.col(s), end).alias("token"), (end - prev).cast("bigint").alias("occ")
        ),
    )
    return (
        df.withColumn(s, F.array_sort(F.col(tokens)))
        .withColumn(e, F.when(n > 0, ends).otherwise(F.array().cast("array<int>")))
        .withColumn(out, F.filter(runs, lambda r: r["occ"].isNotNull()))
        .drop(s, e)
    )
