"""Business rules for shipment validation, tier validation and spend attribution."""
