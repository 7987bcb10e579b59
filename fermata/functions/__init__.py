"""Column expressions shared by the jobs."""

from fermata.functions import expr

__all__ = ["expr"]
