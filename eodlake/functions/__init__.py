"""Column-level helpers: exact decimal rounding, text cleanup and null-safe comparisons."""

from eodlake.functions.numeric import (
    half_even,
    half_up,
    percent_change,
    percent_of,
    ratio_half_up,
)
from eodlake.functions.text import strip_unicode_space

__all__ = [
    "half_even",
    "half_up",
    "percent_change",
    "percent_of",
    "ratio_half_up",
    "strip_unicode_space",
]
