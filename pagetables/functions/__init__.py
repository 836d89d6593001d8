"""Scalar column expressions and per-page HTML parsing."""
