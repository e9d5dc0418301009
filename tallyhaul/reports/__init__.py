"""Analyses of clean shipments and the tier history."""
