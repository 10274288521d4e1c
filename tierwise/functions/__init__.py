"""Column expressions: rounding, clipping and comma-list language functions."""

from tierwise.functions.columns import clip, ln1p, round_half_even, safe_div, zero_if_null
from tierwise.functions.language import (
    distinct_language_count,
    language_entropy,
    language_tokens,
    primary_language,
)

__all__ = [
    "clip", "ln1p", "round_half_even", "safe_div", "zero_if_null",
    "distinct_language_count", "language_entropy", "language_tokens", "primary_language",
]
