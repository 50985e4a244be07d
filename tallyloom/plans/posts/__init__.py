"""Profiling of lifetime metrics for social media posts."""
