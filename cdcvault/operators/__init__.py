"""DataFrame operators: window filter, projection, change detection, loaders, contract."""

from cdcvault.operators.change_detection import (
    changed_rows_filter,
    detect_changes,
    first_version_matches,
    lag_prev_hash,
    latest_per_key,
    version_number,
)
from cdcvault.operators.contract import (
    ContractViolation,
    contract_violations,
    enforce_contract,
    split_quarantine,
)
from cdcvault.operators.loaders import (
    anti_join_new_keys,
    group_min_per_key,
    hub_rows,
    link_rows,
    ref_rows,
    sat_rows,
    target_rows,
)
from cdcvault.operators.projection import hash_stage_projection, load_window_filter

__all__ = [
    "ContractViolation",
    "anti_join_new_keys",
    "changed_rows_filter",
    "contract_violations",
    "detect_changes",
    "enforce_contract",
    "first_version_matches",
    "group_min_per_key",
    "hash_stage_projection",
    "hub_rows",
    "lag_prev_hash",
    "latest_per_key",
    "link_rows",
    "load_window_filter",
    "ref_rows",
    "sat_rows",
    "split_quarantine",
    "target_rows",
    "version_number",
]
