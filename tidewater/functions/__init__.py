"""Column expressions shared by the operators."""

from tidewater.functions.formatting import (
    count_text,
    currency_text,
    epoch_minute_text,
    fixed_text,
    minute_text,
    percent_text,
)
from tidewater.functions.numeric import (
    as_rate,
    bias_corrected_kurtosis,
    bias_corrected_skewness,
    log1p_safe,
    nan_to_null,
    percent_of,
    round_half_even,
    safe_ratio,
)
from tidewater.functions.text import normalize_text, strip_unicode

__all__ = [
    "as_rate",
    "bias_corrected_kurtosis",
    "bias_corrected_skewness",
    "count_text",
    "currency_text",
    "epoch_minute_text",
    "fixed_text",
    "log1p_safe",
    "minute_text",
    "nan_to_null",
    "normalize_text",
    "percent_of",
    "percent_text",
    "round_half_even",
    "safe_ratio",
    "strip_unicode",
]
