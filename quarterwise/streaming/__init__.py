"""Structured Streaming versions of the reconciliation totals."""
