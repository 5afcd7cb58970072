"""Incrementally loaded tables. Loads are idempotent: reapplying one has no effect."""
