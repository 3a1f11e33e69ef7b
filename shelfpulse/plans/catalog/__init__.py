"""Catalog items, owners and listings."""
