"""Marketplace, depot and in-transit stock."""
