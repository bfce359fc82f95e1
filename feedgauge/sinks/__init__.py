"""Idempotent writers for tables and the outbox."""
