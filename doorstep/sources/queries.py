"""End-to-end query that runs the path-based reader against a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructField, StructType

from doorstep.schemas import DATE_PARTITION
from doorstep.sources.files import load_table, read_lake_folder, write_lake_folder
from doorstep.storage.scratch import new_scratch_path

SCAN_START_DATE = date(2022, 9, 1)

RECENT_LAKE_MESSAGES_SQL = """
SELECT *, message_sent_time::DATE AS p_creation_date
FROM chat_messages
WHERE message_sent_time >= DATE '2022-09-01'
"""


def lake_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages to a date-partitioned lake directory and read the recent partitions back by path."""
    messages = load_table(spark, data_dir, "chat_messages")
    root = new_scratch_path(spark, "lake")
    write_lake_folder(messages, root, "chat/messages", "message_sent_time")
    schema = StructType([*messages.schema, StructField(DATE_PARTITION, DateType())])
    return read_lake_folder(spark, root, "chat/messages", schema).filter(
        col(DATE_PARTITION) >= lit(SCAN_START_DATE)
    )
