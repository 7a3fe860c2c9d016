"""Bulk changes decided from the command log, and the per-slot replay of slot commands."""
