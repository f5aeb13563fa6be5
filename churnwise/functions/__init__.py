"""Column expressions shared by the operators. All are Spark built-ins."""

from churnwise.functions.columns import (
    half_up,
    minmax_scaled,
    numpy_round2,
    safe_ratio,
    whole_days,
)

__all__ = ["half_up", "minmax_scaled", "numpy_round2", "safe_ratio", "whole_days"]
