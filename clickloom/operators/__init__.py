"""Shared DataFrame transforms that stay parallel under heavy key skew."""
