"""Streaming incremental loads."""

__all__ = []
