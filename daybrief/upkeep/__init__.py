"""Persistent store maintenance: delivery ingestion, event expiry and user erasure."""
