"""Column expressions shared by the cleaning, checking and reporting jobs."""

from reelcat.functions.nulls import NULL_TOKENS, null_tokens_to_null, apply_null_tokens
from reelcat.functions.casts import (
    coerce_integer,
    coerce_integer_violation,
    strict_integer,
    strict_integer_violation,
    strict_rating,
    strict_rating_violation,
    strict_boolean,
    strict_boolean_violation,
    flag_is_one,
)
from reelcat.functions.lists import split_trim_list, split_trim_list_or_empty, strip_unicode_space, is_blank
from reelcat.functions.text import normalise_text, word_tokens

__all__ = [
    "NULL_TOKENS",
    "null_tokens_to_null",
    "apply_null_tokens",
    "coerce_integer",
    "coerce_integer_violation",
    "strict_integer",
    "strict_integer_violation",
    "strict_rating",
    "strict_rating_violation",
    "strict_boolean",
    "strict_boolean_violation",
    "flag_is_one",
    "split_trim_list",
    "split_trim_list_or_empty",
    "strip_unicode_space",
    "is_blank",
    "normalise_text",
    "word_tokens",
]
