"""Stage name and status constants used in the audit tables."""

# Stage names, in refresh execution order. The two extracts run concurrently.
EXTRACT_SHIPMENTS = "extract_shipments"
EXTRACT_TIERS = "extract_customer_tiers"
TRANSFORM = "transform_data"
LOAD_ANALYTICS = "load_analytics"
STAGES = (EXTRACT_SHIPMENTS, EXTRACT_TIERS, TRANSFORM, LOAD_ANALYTICS)

# Optional stage that only runs on demand.
REPROCESS = "reprocess_rejections"

# Statuses of runs and stage attempts.
RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
