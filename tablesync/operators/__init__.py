"""Operators: batch shaping, merges and load checks, as DataFrame functions."""

from tablesync.operators import checks, merge, transform

__all__ = ["checks", "merge", "transform"]
