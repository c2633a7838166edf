"""Line-first cleaning: judge every line, drop the bad ones, then the documents
that lose too much.

Everything here is column expressions; a text never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.common import computed_once

#: White space that separates words.
BLANKS = " \t\n\x0b\f\r"
#: Characters that prose hardly uses.
SYMBOLS = "#*$%&|<>"
#: Phrases of notices that sites repeat under every text.  They only count in short lines.
BOILERPLATE = [
    "all rights reserved",
    "licensed under",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "we use cookies",
    "enable javascript",
    "click here",
    "sign up for",
    "subscribe to",
    "share this",
]
LONGEST_NOTICE = 200

#: Separators of menus and breadcrumbs; ``>`` is one between blanks only, as in "Home > News".
SEPARATORS = "|»›•·"
#: A line is navigation if it has two separators or more, and no more words than this for each entry between them.
WORDS_PER_ENTRY = 4
#: A word that ends in a run of marks which end no sentence; two asterisks only end bold text.
MARKED_WORD = r"(?<=[^\s#*$%&!?])(?:[#$%&]{2,}|[#*$%&]{3,}|[!?]{2,})(?!\S)"
#: What every line of these two kinds has; cheap to find, and most lines have none of it.
HINT = rf"[{SEPARATORS}]| > |[#*$%&!?]{{2}}"
#: A line has punctuation in excess if two of its words or more are marked, and at least one in this many.
WORDS_PER_MARK = 6


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def word_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts over the whole text of each row; a null text has no words.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in three-word windows that the text has twice or
    more, the first one included.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(F.translate(whole, BLANKS[1:], " " * 5), " "), "")
    # A window is one long: its hash above, its place below.  The places need
    # no more bits than the length of the text has, which leaves the hash over
    # 40 even in a text of 16 million characters.
    docs = computed_once(docs, _words=words, _bits=F.length(F.bin(F.length(whole))))
    windows = F.expr(
        """IF(size(_words) < 3, array(), sort_array(transform(sequence(1, size(_words) - 2),
           i -> shiftleft(xxhash64(_words[i - 1], _words[i], _words[i + 1]), _bits) | i)))"""
    )
    docs = computed_once(docs, _windows=windows)
    repeated = F.expr(
        """sort_array(transform(
             filter(_windows, (w, k) ->
               (k > 0 AND shiftright(w, _bits) = shiftright(_windows[greatest(k - 1, 0)], _bits))
               OR (k < size(_windows) - 1
                   AND shiftright(w, _bits) = shiftright(_windows[least(k + 1, size(_windows) - 1)], _bits))),
             w -> w & (shiftleft(1L, _bits) - 1)))"""
    )
    # Each repeated window adds its words that the one before did not cover.
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("at")),
        lambda a, at: F.struct((a["n"] + F.least(F.lit(3), at - a["at"])).alias("n"), at.alias("at")),
        lambda a: a["n"],
    )
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    docs = computed_once(docs, _lines=lines)
    return docs.select(
        *[c for c in docs.columns if c not in ("_words", "_bits", "_windows", "_lines")],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate(whole, BLANKS, "")).cast("long").alias("word_chars"),
        _count_of(whole, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, a notice, or breaks the rules of punctuation.

    Separators and marks are judged by their share of the line, so a short menu
    fails and a long text with a few of them passes.
    """
    notice = (F.length(line) <= LONGEST_NOTICE) & F.lower(line).rlike("|".join(BOILERPLATE))
    # Each replacement is one character shorter.
    pointers = F.length(line) - F.length(F.replace(line, F.lit(" > "), F.lit("  ")))
    separators = _count_of(line, SEPARATORS) + pointers
    words = F.regexp_count(line, F.lit(rf"[^\s>{SEPARATORS}]+"))
    navigation = (separators >= 2) & (words <= WORDS_PER_ENTRY * (separators + 1))
    marked = F.regexp_count(line, F.lit(MARKED_WORD))
    excess = (marked >= 2) & (WORDS_PER_MARK * marked >= words)
    return notice | (line.rlike(HINT) & (navigation | excess))


def clean_lines(docs: DataFrame, text: str = "text", out: str = "clean_text") -> DataFrame:
    """Add the text without its failing lines (null for a null text), and the
    share of its characters that was kept (1 for a text without any)."""
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda line: ~line_fails(line)), "\n")
    docs = computed_once(docs, **{out: kept})
    share = F.coalesce(F.length(out) / F.nullif(F.length(text), F.lit(0)), F.lit(1.0))
    return docs.withColumn("kept_share", share)


def judge_documents(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_kept_share: float = 0.5,
) -> DataFrame:
    """Add word statistics, the cleaned text and the verdict on each document.

    ``base_failed``: it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them lie in repeated windows.  ``kept``: it has
    not, and its clean lines hold at least ``min_kept_share`` of its text.
    Columns of the same names in ``docs`` are replaced; repeated rows are
    judged alike; null and empty texts fail.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "kept_share", "base_failed", "kept"]
    docs = docs.drop(*[c for c in added if c != text])
    judged = clean_lines(word_statistics(docs, text), text)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("kept_share") >= min_kept_share)
    )
