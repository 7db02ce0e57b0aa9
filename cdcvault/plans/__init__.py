"""Whole loads built from the operators: batch, narrow, grouped and multi-window."""

from cdcvault.plans.load import (
    LoadResult,
    WindowError,
    compute_delta,
    run_load,
    watermark,
    watermark_lookup,
    window_bounds,
)

__all__ = [
    "LoadResult",
    "WindowError",
    "compute_delta",
    "run_load",
    "watermark",
    "watermark_lookup",
    "window_bounds",
]
