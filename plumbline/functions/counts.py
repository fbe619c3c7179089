"""Overflow-safe combination counts, which can exceed 64 bits with a few thousand duplicate rows.

Counts are decimals that are exact below 2**63 and otherwise stay at or above it, even when summed.
Overflow therefore never fails a job, and `as_bigint` nulls exactly the counts that overflow.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_OVERFLOW_BOUND = f"{2**63}BD"


def widen_count(count: Column) -> Column:
    """Cast a bigint to an overflow-safe decimal count."""
    return count.cast("decimal(19,0)")


def product(*factors: Column) -> Column:
    """Multiply bigint counts, saturating at 2**63. A null factor represents an overflowed count."""
    saturated = F.coalesce(
        reduce(F.try_multiply, factors), F.expr(_BIGINT_OVERFLOW_BOUND)
    )
    return F.when(F.least(*factors) == 0, 0).otherwise(saturated)


def count_failing_combinations(
    total_counts: Sequence[Column], pass_counts: Sequence[Column]
) -> Column:
    """Count the combinations in a Cartesian product that contain at least one failing item.

    Each is counted by its first failing item, so the result is exact even if the total overflows.
    """
    return sum(
        product(
            *pass_counts[:i], total_counts[i] - pass_counts[i], *total_counts[i + 1 :]
        )
        for i in range(len(total_counts))
        if total_counts[i] is not pass_counts[i]
    )


def as_bigint(count: Column) -> Column:
    """Cast a count to bigint, returning null on overflow."""
    return count.try_cast("bigint")
