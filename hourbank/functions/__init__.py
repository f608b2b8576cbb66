"""Column -> Column helpers; all of them compile to JVM expressions."""

from hourbank.functions.calendar import days_truncated, month_start, whole_years
from hourbank.functions.numeric import half_up_mean, half_up_share, int_div, ratio

__all__ = ["days_truncated", "month_start", "whole_years",
           "half_up_mean", "half_up_share", "int_div", "ratio"]
