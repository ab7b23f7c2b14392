"""DataFrame operators the loads are built from."""

from strata.operators.keys import (
    assign_surrogate_keys,
    drop_null_keys,
    duplicate_keys,
    rows_with_unseen_keys,
    upsert_rows,
)
from strata.operators.lineage import apply_column_defaults, stamp_cleaned_at, stamp_lineage
from strata.operators.validation import (
    LoadRejected,
    first_duplicate_key,
    first_length_violation_in,
    length_violations,
)

__all__ = [
    "apply_column_defaults",
    "drop_null_keys",
    "upsert_rows",
    "assign_surrogate_keys",
    "duplicate_keys",
    "rows_with_unseen_keys",
    "stamp_cleaned_at",
    "stamp_lineage",
    "LoadRejected",
    "first_duplicate_key",
    "first_length_violation_in",
    "length_violations",
]
