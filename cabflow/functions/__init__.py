"""Column expressions used by the models.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from cabflow.functions.expressions import (
    PAYMENT_DESCRIPTIONS,
    date_of,
    duration_seconds,
    month_label,
    payment_description,
    round_half_up,
    safe_int,
    source_month,
    surrogate_key,
    to_money,
)

__all__ = [
    "PAYMENT_DESCRIPTIONS",
    "date_of",
    "duration_seconds",
    "month_label",
    "payment_description",
    "round_half_up",
    "safe_int",
    "source_month",
    "surrogate_key",
    "to_money",
]
