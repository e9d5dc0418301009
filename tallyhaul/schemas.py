"""Explicit schemas as DDL strings. No reader in this package uses schema inference."""

SHIPMENT_FIELDS = (
    "shipment_id",
    "customer_id",
    "shipping_cost",
    "shipment_date",
    "status",
)
SHIPMENT_VALUE_FIELDS = SHIPMENT_FIELDS[1:]
TIER_FIELDS = ("customer_id", "customer_name", "tier", "tier_updated_date")
TIER_KEY = ("customer_id", "tier_updated_date")
ROW_COUNT_FIELDS = ("rows_read", "rows_written", "rows_rejected")

RAW_SHIPMENT_COLUMNS = ", ".join(f"{name} string" for name in SHIPMENT_FIELDS)
RAW_TIER_COLUMNS = ", ".join(f"{name} string" for name in TIER_FIELDS)
ROW_COUNT_COLUMNS = ", ".join(f"{name} bigint" for name in ROW_COUNT_FIELDS)

SHIPMENT_RECORDS = f"load_order bigint, {RAW_SHIPMENT_COLUMNS}"
SHIPMENT_REJECTIONS = f"{SHIPMENT_RECORDS}, rejection_reason_code string"
SHIPMENT_FEED = f"{SHIPMENT_RECORDS}, loaded_at timestamp_ntz"
TIER_FEED = f"source_row_number bigint, {RAW_TIER_COLUMNS}"
TIER_RECORDS = f"file_id bigint, {TIER_FEED}"
TIER_REJECTIONS = f"{TIER_RECORDS}, rejection_reason_code string, error_message string"
FEED_RESPONSES = (
    "page_no bigint, attempt int, requested_at timestamp_ntz, http_status int, "
    "error_text string, body string"
)
TIER_FILES = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, content string"
)

SHIPMENT_LEDGER = f"run_id string, {SHIPMENT_FEED}"
TIER_LEDGER = f"run_id string, {TIER_FEED}, loaded_at timestamp_ntz"

SHIPMENTS = (
    "shipment_id string, customer_id string, shipping_cost decimal(10,2), "
    "shipment_date date, status string"
)
ORDERED_SHIPMENTS = f"{SHIPMENTS}, load_order bigint"
STAGED_SHIPMENTS = f"{SHIPMENTS}, loaded_at timestamp_ntz"
SHIPMENT_VERSIONS = (
    f"{SHIPMENTS}, version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "run_count bigint"
)
STAGED_TIERS = (
    "customer_id string, customer_name string, tier string, tier_updated_date date"
)
ENRICHED_SHIPMENTS = f"{SHIPMENTS}, customer_name string, tier string"
SPEND_REPORT = "tier string, year_month string, total_shipping_spend decimal(12,2), shipment_count bigint"

JOB_RUNS = (
    "run_id string, job_name string, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "status string, error_message string"
)
STAGE_RUNS = (
    "stage_run_id bigint, run_id string, stage_name string, started_at timestamp_ntz, "
    f"finished_at timestamp_ntz, status string, {ROW_COUNT_COLUMNS}, retry_count int, "
    "error_message string"
)
STAGE_EVENTS = (
    "event_id bigint, stage_run_id bigint, run_id string, job_name string, stage_name string, "
    f"status string, event_at timestamp_ntz, {ROW_COUNT_COLUMNS}, retry_count int, "
    "error_message string"
)
