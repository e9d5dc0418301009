"""Turn messy shipment and tier feeds into auditable, point-in-time-correct spend reports."""

__version__ = "0.1.0"
