"""Data quality: feed profiling, record outcomes and table reconciliation."""
