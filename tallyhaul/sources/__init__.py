"""Readers for the shipment service, its JSON pages, tier CSV files and stored Parquet tables."""
