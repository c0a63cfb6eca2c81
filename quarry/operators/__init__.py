"""Reusable DataFrame -> DataFrame steps the jobs are composed from."""

from quarry.operators.aggregates import count_by, int_mean, ratio_of_sums, register_int_mean, share_of_total
from quarry.operators.cleaning import drop_empty_keys, drop_sparse_rows, require_present
from quarry.operators.joins import broadcast_if_small
from quarry.operators.latest import latest_per_key
from quarry.operators.projection import select_by_position, split_fields
from quarry.operators.ranking import extremes, rows_at_group_top, top_k
from quarry.operators.reuse import reuse
from quarry.operators.running import prior_running_max
from quarry.operators.sessions import sessionize

__all__ = [
    "count_by", "int_mean", "ratio_of_sums", "register_int_mean", "share_of_total",
    "drop_empty_keys", "drop_sparse_rows", "require_present",
    "broadcast_if_small", "latest_per_key", "select_by_position", "split_fields",
    "extremes", "rows_at_group_top", "top_k", "reuse", "prior_running_max", "sessionize",
]
