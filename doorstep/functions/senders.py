"""Classification of chat message senders as courier, customer or unidentified."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

# Sender labels as published in the gold table. Their alphabetical order breaks ties between equal timestamps.
COURIER = "Courier"
CUSTOMER = "Customer"
UNIDENTIFIED = "Unidentified user type"


def _sender_label(is_courier: Column, is_customer: Column) -> Column:
    return when(is_courier, COURIER).when(is_customer, CUSTOMER).otherwise(UNIDENTIFIED)


def sender_type() -> Column:
    """Classify the sender by id. Courier takes precedence if the id matches both courier and customer."""
    sender_id = col("from_id")
    return _sender_label(
        sender_id == col("courier_id"), sender_id == col("customer_id")
    )


def sender_type_by_app() -> Column:
    """Classify the sender by the prefix of ``sender_app_type``, ignoring ASCII case."""
    app_type = col("sender_app_type")
    return _sender_label(
        app_type.rlike("(?i)^courier"), app_type.rlike("(?i)^customer")
    )


def sent_by(label: str) -> Column:
    """Return whether the sender type equals ``label``. Never null."""
    return sender_type() == label


def message_counts_by_sender_type() -> list[Column]:
    """Return the ``courier_messages`` and ``customer_messages`` aggregate expressions."""
    return [
        count_if(sent_by(COURIER)).alias("courier_messages"),
        count_if(sent_by(CUSTOMER)).alias("customer_messages"),
    ]
