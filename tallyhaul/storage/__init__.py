"""Immutable Parquet directories, published to readers through a small version file."""
