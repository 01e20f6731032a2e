"""Exact analyses behind the headline metrics: audience, cohorts, content and diagnostics."""
