"""Parse raw collector lines and validate them against the feed and message log schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUS_OK = "ok"
FEED_TOPIC = "feed"
MESSAGE_TOPIC = "message"

_WRAPPER_SCHEMA = """
    items array<struct<user_id: string, receiver_id: string, action: string, time: string, seal: string>>,
    malformed string"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_INTEGER_PATTERN = r"\A-?\d+\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a validation ``status`` and extract typed fields from the valid ones.

    The status is the first match among ``bad_topic``, ``bad_json``, ``bad_time``, ``bad_id`` and
    ``ok``. Only rejected lines keep their ``payload``, so later shuffles don't carry the raw text.
    The transformation is stateless, so it works on both batch and streaming DataFrames.
    """
    # Spark's JSON parser stops after the first value and ignores trailing content. To verify that the
    # payload is exactly one complete value, wrap it in an array followed by a sentinel item holding
    # the payload's hash, then check that the sentinel is parsed as the second item.
    payload_hash = F.xxhash64("payload").cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":['), "payload", F.lit(',{"seal":"'), payload_hash, F.lit('"}]}')
    )
    parsed_df = lines.withColumn(
        "wrapper", F.from_json(wrapped_json, _WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    is_single_value = F.col("wrapper.malformed").isNull() & (
        F.get("wrapper.items", 1)["seal"] == payload_hash
    )

    event = F.get("wrapper.items", 0)
    is_message = F.col("topic") == MESSAGE_TOPIC
    raw_receiver_id = F.when(is_message, event["receiver_id"])
    typed_df = parsed_df.withColumns(
        {
            "user_id": _strict_cast(event["user_id"], _INTEGER_PATTERN, "long"),
            "action": F.when(~is_message, event["action"]),
            "receiver_id": _strict_cast(raw_receiver_id, _INTEGER_PATTERN, "long"),
            "time": _strict_cast(event["time"], _TIMESTAMP_PATTERN, "timestamp_ntz"),
        }
    )

    is_known_topic = F.col("topic").isin(FEED_TOPIC, MESSAGE_TOPIC)
    is_single_object = F.col("payload").rlike(_OBJECT_START_PATTERN) & is_single_value
    has_invalid_user_id = event["user_id"].isNotNull() & F.col("user_id").isNull()
    has_invalid_receiver_id = (
        raw_receiver_id.isNotNull() & F.col("receiver_id").isNull()
    )
    status = (
        F.when(~is_known_topic.eqNullSafe(True), "bad_topic")
        .when(~is_single_object.eqNullSafe(True), "bad_json")
        .when(F.col("time").isNull(), "bad_time")
        .when(has_invalid_user_id | has_invalid_receiver_id, "bad_id")
        .otherwise(STATUS_OK)
    )

    is_valid = F.col("status") == STATUS_OK
    fields = ("user_id", "action", "receiver_id", "time")
    return typed_df.withColumn("status", status).select(
        "line_id",
        "topic",
        "status",
        *(F.when(is_valid, F.col(name)).alias(name) for name in fields),
        F.when(~is_valid, F.col("payload")).alias("payload"),
        "received_at",
    )


def _strict_cast(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` if it matches ``pattern``, otherwise return null. A plain cast is too permissive."""
    return F.when(text.rlike(pattern), text.try_cast(data_type))
