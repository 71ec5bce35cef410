"""Schema-agnostic DataFrame operators the models are composed from."""

from cabflow.operators.conform import LossyCastError, conform
from cabflow.operators.dedup import keep_first_per_key
from cabflow.operators.dimension import attach
from cabflow.operators.percentiles import approx_percentiles, continuous_percentiles, discrete_percentiles
from cabflow.operators.ranking import nth_rank_per_group, previous_present, top_k_per_group

__all__ = [
    "LossyCastError",
    "approx_percentiles",
    "attach",
    "conform",
    "continuous_percentiles",
    "discrete_percentiles",
    "keep_first_per_key",
    "nth_rank_per_group",
    "previous_present",
    "top_k_per_group",
]
