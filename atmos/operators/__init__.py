"""Generic DataFrame -> DataFrame operators the jobs are composed of."""

from atmos.operators.aggregates import (
    count_unique,
    dedupe,
    kept_value,
    most_frequent,
)
from atmos.operators.filters import any_present, exclude, threshold
from atmos.operators.joins import outer_merge
from atmos.operators.regression import grouped_slope
from atmos.operators.windows import (
    rank_overall,
    rank_within,
    rolling_stddev,
    sequence_number,
    top_k,
    top_per_group,
)

__all__ = [
    "any_present",
    "count_unique",
    "dedupe",
    "exclude",
    "grouped_slope",
    "kept_value",
    "most_frequent",
    "outer_merge",
    "rank_overall",
    "rank_within",
    "rolling_stddev",
    "sequence_number",
    "threshold",
    "top_k",
    "top_per_group",
]
