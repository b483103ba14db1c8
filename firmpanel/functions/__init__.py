"""Column expressions shared by the operators; all run inside the JVM."""

from firmpanel.functions.aggregates import mode_with_nulls, month_index, nan_to_null
from firmpanel.functions.statements import in_cohort, safe_ratio, stability_ratios
from firmpanel.functions.text import source_tag

__all__ = [
    "in_cohort", "mode_with_nulls", "month_index", "nan_to_null",
    "safe_ratio", "source_tag", "stability_ratios",
]
