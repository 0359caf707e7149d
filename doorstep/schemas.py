"""Schemas for the source tables and event feeds."""

from pyspark.sql.types import StructType

# Partition column for the bronze, silver and gold tables.
DATE_PARTITION = "p_creation_date"


def _build_schema(**column_types: str) -> StructType:
    schema = StructType()
    for name, type_name in column_types.items():
        schema.add(name, type_name)
    return schema


def _build_feed_schema(*schemas: StructType) -> StructType:
    envelope = _build_schema(feed_offset="long", received_at="timestamp_ntz")
    return StructType([field for schema in (envelope, *schemas) for field in schema])


ORDER_SCHEMA = _build_schema(
    order_id="long", city_code="string", creation_time="timestamp_ntz"
)

MESSAGE_SCHEMA = _build_schema(
    sender_app_type="string",
    customer_id="long",
    from_id="long",
    to_id="long",
    chat_started_by_message="boolean",
    order_id="long",
    order_stage="string",
    courier_id="long",
    message_sent_time="timestamp_ntz",
)
MESSAGE_COLUMNS = tuple(MESSAGE_SCHEMA.names)

DESCRIPTOR_SCHEMA = _build_schema(order_id="long", p_creation_month="date")

ORDER_FEED_SCHEMA = _build_feed_schema(
    _build_schema(change_type="string", changed_at="timestamp_ntz"), ORDER_SCHEMA
)
MESSAGE_FEED_SCHEMA = _build_feed_schema(MESSAGE_SCHEMA)
PAYLOAD_FEED_SCHEMA = _build_feed_schema(_build_schema(payload="string"))
