"""Entity-agnostic schemas for feature store ingestion and exports."""

from featureloom.plans.schema import Field, Table

RECORD_ID = Field("record_id", "bigint", required=True)
RECEIVED_AT = Field("received_at", "timestamp", required=True)

# Raw JSON records for the master table or an event log. Delivery is at-least-once: rows with the
# same record_id are duplicates.
LANDED_RECORDS = Table(
    "landed_records",
    (
        RECORD_ID,
        Field("target_table", "string", required=True),
        RECEIVED_AT,
        Field("payload", "string"),
    ),
)

# Files exported to consumers, with their full text content.
EXPORT_FILES = Table(
    "export_files",
    (
        Field("object_name", "string", required=True),
        Field("uploaded_at", "timestamp", required=True),
        Field("content", "string", required=True),
    ),
)
