"""Column expressions built from Spark's native functions (no Python UDFs)."""

from crashlens.functions.arithmetic import rounded_ratio, truncated_ratio
from crashlens.functions.buckets import hour_bucket_label, hour_bucket_order, state_abbrev
from crashlens.functions.casts import code_flag, digits_only_int, lenient_int
from crashlens.functions.labels import (
    label_flag,
    label_in,
    label_key,
    label_like,
    normalize_text,
    yes_flag,
)

__all__ = [
    "code_flag", "digits_only_int", "hour_bucket_label", "hour_bucket_order",
    "label_flag", "label_in", "label_key", "label_like", "lenient_int",
    "normalize_text", "rounded_ratio", "state_abbrev", "truncated_ratio", "yes_flag",
]
