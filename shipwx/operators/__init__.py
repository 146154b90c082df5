"""Operators Spark has no single built-in for, composed from DataFrame ops."""

from shipwx.operators.asof import nearest_asof_join

__all__ = ["nearest_asof_join"]
