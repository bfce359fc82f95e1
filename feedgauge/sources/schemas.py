"""Schema definitions for the input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Event and arrival date columns. When a table has them, jobs use them for partition pruning.
EVENT_DAY = "event_day"
ARRIVAL_DAY = "arrival_day"
DAY_COLUMNS = {"time": EVENT_DAY, "ts": EVENT_DAY, "received_at": ARRIVAL_DAY}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table definition. Columns not listed in ``required`` are optional unless a job uses them."""

    name: str
    schema: StructType
    required: tuple[str, ...] = ()


FEED = Table(
    "feed_actions",
    build_schema(
        user_id=LONG,
        action=STRING,
        time=TIMESTAMP_NTZ,
        post_id=LONG,
        os=STRING,
        country=STRING,
        app_version=STRING,
        received_at=TIMESTAMP_NTZ,
    ),
    required=("user_id", "action", "time"),
)
MESSAGES = Table(
    "message_actions",
    build_schema(
        user_id=LONG,
        receiver_id=LONG,
        time=TIMESTAMP_NTZ,
        os=STRING,
        country=STRING,
        received_at=TIMESTAMP_NTZ,
    ),
    required=("user_id", "receiver_id", "time"),
)
USERS = Table(
    "app_users",
    build_schema(
        user_id=LONG,
        registered_at=TIMESTAMP_NTZ,
        acquired_via=STRING,
        age=INT,
        home_country=STRING,
    ),
    required=("user_id",),
)
COLLECTOR_LINES = Table(
    "collector_lines",
    build_schema(line_id=LONG, topic=STRING, payload=STRING, received_at=TIMESTAMP_NTZ),
    required=("line_id", "topic", "payload", "received_at"),
)
READINGS = Table(
    "metric_readings",
    build_schema(
        node_id=LONG,
        metric=STRING,
        ts=TIMESTAMP_NTZ,
        value=DOUBLE,
        received_at=TIMESTAMP_NTZ,
    ),
    required=("node_id", "metric", "ts", "value", "received_at"),
)
CATALOG = Table(
    "metric_catalog",
    build_schema(
        metric=STRING,
        display_name=STRING,
        channel=STRING,
        dashboard_url=STRING,
        fence_width=DOUBLE,
        window_rows=INT,
    ),
    required=("metric", "display_name", "channel", "dashboard_url"),
)
JOB_RUNS = Table(
    "job_runs",
    build_schema(
        run_id=LONG,
        job_name=STRING,
        scheduled_at=TIMESTAMP_NTZ,
        attempt=INT,
        started_at=TIMESTAMP_NTZ,
    ),
    required=("run_id", "job_name", "started_at"),
)
INCIDENTS = Table(
    "incident_labels",
    build_schema(
        incident_id=LONG,
        kind=STRING,
        started_at=TIMESTAMP_NTZ,
        ended_at=TIMESTAMP_NTZ,
        note=STRING,
    ),
    required=("incident_id", "started_at", "ended_at"),
)

_NOTIFICATION = {
    "kind": STRING,
    "period": STRING,
    "metric": STRING,
    "node_id": LONG,
    "channel": STRING,
}
OUTBOX_MESSAGES = Table(
    "outbox_messages",
    build_schema(
        message_id=LONG, **_NOTIFICATION, body=STRING, created_at=TIMESTAMP_NTZ
    ),
    required=(*_NOTIFICATION, "created_at"),
)
DELIVERY_RECEIPTS = Table(
    "delivery_receipts",
    build_schema(
        receipt_id=LONG, **_NOTIFICATION, outcome=STRING, delivered_at=TIMESTAMP_NTZ
    ),
    required=("receipt_id", *_NOTIFICATION, "outcome", "delivered_at"),
)
