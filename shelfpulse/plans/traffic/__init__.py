"""Listing traffic."""
