"""Column expressions shared by the operators."""

from starling.functions.hashing import bucket_count, exact_sample_size, key_hash
from starling.functions.numeric import bonferroni, round_half_even, student_t_two_sided_p
from starling.functions.text import TOKEN_PATTERN, WORD_PATTERN, tokens, with_letter_counts, with_token_occurrences, words

__all__ = [
    "TOKEN_PATTERN",
    "WORD_PATTERN",
    "bonferroni",
    "bucket_count",
    "exact_sample_size",
    "key_hash",
    "round_half_even",
    "student_t_two_sided_p",
    "tokens",
    "with_letter_counts",
    "with_token_occurrences",
    "words",
]
