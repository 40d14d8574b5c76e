"""Column expressions for the six delivery counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from adtally.model import COUNTERS


def map_counters(template: str) -> list[Column]:
    """Apply a SQL template to each counter, keeping its name. ``{c}`` is the placeholder for the counter."""
    return [expr(f"{template.format(c=counter)} AS {counter}") for counter in COUNTERS]


def any_counter(template: str) -> Column:
    """Check whether a SQL predicate is true for any counter. ``{c}`` is the placeholder for the counter."""
    return expr(" OR ".join(f"({template.format(c=counter)})" for counter in COUNTERS))


def counter_sums() -> list[Column]:
    return map_counters("sum({c})")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(col(denominator) > 0, col(numerator) / col(denominator))


def has_monotonic_views() -> Column:
    """Check that counts are non-increasing from impressions through each video quartile."""
    return expr(
        "impression_count >= viewed25_count AND viewed25_count >= viewed50_count"
        " AND viewed50_count >= viewed75_count AND viewed75_count >= viewed100_count"
    )


def has_valid_click_rate() -> Column:
    """Check that the click-through rate is defined and between 0 and 1."""
    return expr(
        "impression_count > 0 AND click_count >= 0 AND click_count <= impression_count"
    )
