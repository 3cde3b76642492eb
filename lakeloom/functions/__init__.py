"""Column expressions shared by the operators and marts."""

from lakeloom.functions.casts import lenient_cast, lenient_double, lenient_integral
from lakeloom.functions.stats import exact_lower_median, lower_median, mean_rounded
from lakeloom.functions.buckets import label_ranges, label_position

__all__ = [
    "lenient_cast",
    "lenient_double",
    "lenient_integral",
    "lower_median",
    "exact_lower_median",
    "mean_rounded",
    "label_ranges",
    "label_position",
]
