"""Column expressions: parsing raw text, numeric guards, rounding and dates."""

from daypanel.functions.parsing import (
    MISSING_TOKENS,
    coerce_date,
    is_missing_token,
    null_missing_tokens,
    parse_day,
    parse_number,
)
from daypanel.functions.numeric import (
    clip_lower,
    finite_or_null,
    rate_per,
    round_half_even,
    safe_ratio,
    to_nullable_long,
)
from daypanel.functions.dates import days_ahead, format_date, resolve_as_of

__all__ = [
    "MISSING_TOKENS",
    "clip_lower",
    "coerce_date",
    "days_ahead",
    "finite_or_null",
    "format_date",
    "is_missing_token",
    "null_missing_tokens",
    "parse_day",
    "parse_number",
    "rate_per",
    "resolve_as_of",
    "round_half_even",
    "safe_ratio",
    "to_nullable_long",
]
