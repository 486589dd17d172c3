"""Column-level helpers shared by the operators."""

from fieldhouse.functions.conditions import first_match
from fieldhouse.functions.rounding import ratio, round_ratio
from fieldhouse.functions.text import NA_TOKENS, is_present, na_to_null, or_nan

__all__ = ["NA_TOKENS", "first_match", "is_present", "na_to_null", "or_nan", "ratio", "round_ratio"]
