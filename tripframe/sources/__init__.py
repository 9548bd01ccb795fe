"""Readers: trip tables, lookups, CSV files, landing manifests."""
