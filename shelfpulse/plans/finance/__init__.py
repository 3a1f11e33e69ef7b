"""Settlements, VAT, costs and profit."""
