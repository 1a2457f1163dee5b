"""Column-level helpers shared by the operators."""

from shelfwise.functions.columns import (
    clean_id,
    clean_text,
    frac_cmp,
    idiv,
    ratio_round,
    utc_date,
    utc_midnight_seconds,
)

__all__ = ["clean_id", "clean_text", "frac_cmp", "idiv", "ratio_round", "utc_date", "utc_midnight_seconds"]
