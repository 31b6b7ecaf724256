"""Relational building blocks: version selection, ranking, shares, quantiles and joins."""
from devpulse.operators.ranking import top_k, top_k_per_group
from devpulse.operators.shares import with_share_of_total
from devpulse.operators.versions import latest_per_key, version_order

__all__ = [
    "latest_per_key",
    "top_k",
    "top_k_per_group",
    "version_order",
    "with_share_of_total",
]
