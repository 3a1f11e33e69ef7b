"""Readers for source tables and file drops, and writers for persisted results."""
