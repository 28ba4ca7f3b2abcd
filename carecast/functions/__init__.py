"""Column-level building blocks: text cleaning, number parsing, calendar maths, claim types."""

from carecast.functions.calendar import age_years, elapsed_days, elapsed_micros, week_end, week_start
from carecast.functions.claims import CLAIM_COSTS, claim_cost, normalize_claim_type
from carecast.functions.text import clean_label, is_complete_status, parse_decimal, strip_space

__all__ = [
    "age_years", "elapsed_days", "elapsed_micros", "week_end", "week_start",
    "CLAIM_COSTS", "claim_cost", "normalize_claim_type",
    "clean_label", "is_complete_status", "parse_decimal", "strip_space",
]
