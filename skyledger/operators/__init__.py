"""Generic DataFrame operators the jobs are built from."""

from skyledger.operators.ranking import (
    bottom_k,
    largest_k,
    top_k,
    top_k_per_group,
    competition_rank,
    ordinal_rank,
)
from skyledger.operators.aggregates import (
    count_by_key,
    mean_by_key,
    argmin_by_key,
    stack_endpoints,
    with_grand_total,
    linear_fit,
)

__all__ = [
    "bottom_k",
    "largest_k",
    "top_k",
    "top_k_per_group",
    "competition_rank",
    "ordinal_rank",
    "count_by_key",
    "mean_by_key",
    "argmin_by_key",
    "stack_endpoints",
    "with_grand_total",
    "linear_fit",
]
