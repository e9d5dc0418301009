"""Forecasting and scoring models for planning and for validating tier assignments."""
