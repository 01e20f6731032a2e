"""Reusable DataFrame transformations for reports and analyses."""
