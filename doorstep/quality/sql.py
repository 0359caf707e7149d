"""What the checks return, stated in plain DuckDB SQL over the input tables. The tests compare the two."""

from doorstep.plans.sql import MESSAGE_FIELDS, SENDER, conversation_summary_sql
from doorstep.quality.freshness import SOURCE_FRESHNESS_RULES
from doorstep.schemas import MESSAGE_SCHEMA, ORDER_SCHEMA

_STATUS = "CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status"

NULL_DESCRIPTOR_IDS_SQL = f"""
SELECT scope_from, count(p_creation_month) AS rows_checked,
       count(p_creation_month) FILTER (order_id IS NULL) AS failures, {_STATUS}
FROM (VALUES (DATE '2022-11-01'), (DATE '2022-09-01')) scopes(scope_from)
LEFT JOIN order_descriptors ON p_creation_month >= scope_from
GROUP BY scope_from
"""

_REPEATED_IDS = "(SELECT order_id FROM {} WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)"

_FAILING_ROWS = {
    "orders_id_not_null": "delivery_orders WHERE order_id IS NULL",
    "orders_time_not_null": "delivery_orders WHERE creation_time IS NULL",
    "orders_id_unique": _REPEATED_IDS.format("delivery_orders"),
    "messages_id_not_null": "chat_messages WHERE order_id IS NULL",
    "messages_time_not_null": "chat_messages WHERE message_sent_time IS NULL",
    "messages_order_exists": "chat_messages ANTI JOIN delivery_orders USING (order_id) WHERE order_id NOTNULL",
    "messages_sender_known": f"chat_messages WHERE {SENDER} = 'Unidentified user type'",
    "descriptors_id_unique": _REPEATED_IDS.format("order_descriptors"),
    "descriptors_first_of_month": "order_descriptors WHERE day(p_creation_month) > 1",
}

SOURCE_TEST_RESULTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS test_name, count(*) AS failures, {_STATUS} FROM {rows}"
    for name, rows in _FAILING_ROWS.items()
)

SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""
    SELECT '{table}' AS table_name, max(day) FILTER (day <= DATE '2023-01-01') AS latest_day,
           (DATE '2023-01-01' - latest_day)::INTEGER AS age_days,
           count(*) FILTER (day > DATE '2023-01-01') AS future_rows,
           CASE WHEN age_days <= {max_age_days} THEN 'fresh' ELSE 'stale' END AS status
    FROM (SELECT {column}::DATE AS day FROM {table})"""
    for table, column, max_age_days in SOURCE_FRESHNESS_RULES
)

EXTRACT_RECONCILIATION_SQL = """
SELECT creation_time::DATE AS p_creation_date, count(*) AS expected_rows, count(*) AS stored_rows,
       'same' AS verdict
FROM delivery_orders GROUP BY 1
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS num_rows,
           count(*) - count({column}) AS num_nulls, count(DISTINCT {column}) AS num_distinct,
           count(*) FILTER ({column} = (SELECT mode({column}) FROM {table})) AS top_count,
           (max(length({column}::VARCHAR)) FILTER (typeof({column}) = 'VARCHAR'))::INTEGER AS max_length
    FROM {table}"""
    for table, schema in (
        ("delivery_orders", ORDER_SCHEMA),
        ("chat_messages", MESSAGE_SCHEMA),
    )
    for column in schema.names
)

SENDER_LABEL_AGREEMENT_SQL = f"""
SELECT sender_app_type, type_by_id, type_by_app, type_by_id = type_by_app AS agrees, count(*) AS num_messages
FROM (
    SELECT sender_app_type, {SENDER} AS type_by_id,
           translate(sender_app_type, 'CEIMORSTU', 'ceimorstu') AS folded,
           CASE WHEN folded LIKE 'courier%' THEN 'Courier'
                WHEN folded LIKE 'customer%' THEN 'Customer'
                ELSE 'Unidentified user type' END AS type_by_app
    FROM chat_messages
)
GROUP BY ALL
"""

STAGE_RULE_DIFFERENCES_SQL = f"""
SELECT f.last_message_order_stage AS stage_as_written, l.last_message_order_stage AS stage_intended,
       stage_as_written IS DISTINCT FROM stage_intended AS changed, count(*) AS num_conversations
FROM ({conversation_summary_sql(first_stage=True)}) f JOIN ({conversation_summary_sql()}) l USING (order_id)
GROUP BY ALL
"""

MONTH_RECONCILIATION_SQL = """
WITH o AS (
    SELECT order_id, date_trunc('month', min(creation_time))::DATE AS orders_month
    FROM delivery_orders WHERE order_id IS NOT NULL GROUP BY order_id
), d AS (
    SELECT order_id, min(p_creation_month) AS descriptor_month
    FROM order_descriptors WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT CASE WHEN d.order_id IS NULL THEN 'orders_only'
            WHEN o.order_id IS NULL THEN 'descriptors_only'
            WHEN orders_month IS NOT DISTINCT FROM descriptor_month THEN 'same'
            ELSE 'different' END AS outcome,
       orders_month, descriptor_month, count(*) AS num_orders
FROM o FULL JOIN d ON o.order_id = d.order_id
GROUP BY ALL
"""

MESSAGE_ACCOUNTING_SQL = f"""
WITH classed AS (
    SELECT message_sent_time, created_at,
           CASE WHEN m.order_id IS NULL THEN 'no_order_id'
                WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN {SENDER} <> 'Unidentified user type' THEN 'counted'
                ELSE 'unidentified' END AS fate
    FROM chat_messages m
    LEFT JOIN (SELECT order_id, min(creation_time) AS created_at FROM delivery_orders GROUP BY order_id) o
           ON m.order_id = o.order_id
)
SELECT message_sent_time::DATE AS sent_date, count(*) AS num_messages,
       count(*) FILTER (fate = 'no_order_id') AS no_order_id,
       count(*) FILTER (fate = 'unknown_order') AS unknown_order,
       count(*) FILTER (fate = 'counted') AS counted,
       count(*) FILTER (fate = 'unidentified') AS unidentified,
       count(*) FILTER (message_sent_time < created_at) AS before_order
FROM classed
GROUP BY 1
"""

INCONSISTENT_CONVERSATIONS_SQL = """
SELECT order_id, count(DISTINCT customer_id) AS num_customers, count(DISTINCT courier_id) AS num_couriers,
       count(*) FILTER (chat_started_by_message) AS start_flags,
       count(*) FILTER (from_id = to_id) AS self_addressed
FROM (SELECT DISTINCT * FROM chat_messages WHERE order_id IS NOT NULL)
GROUP BY order_id
HAVING [num_customers, num_couriers, start_flags, self_addressed] <> [1, 1, 1, 0]
"""

VOLUME_ANOMALIES_SQL = """
WITH counts AS (
    SELECT table_name, day, count(*) AS n
    FROM (SELECT 'delivery_orders' AS table_name, creation_time::DATE AS day FROM delivery_orders
          UNION ALL SELECT 'chat_messages', message_sent_time::DATE FROM chat_messages)
    WHERE day IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT table_name, day, coalesce(n, 0) AS n
    FROM (SELECT table_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
          FROM counts GROUP BY table_name)
    LEFT JOIN counts USING (table_name, day)
)
SELECT s.table_name, s.day AS p_creation_date, s.n AS num_rows,
       CASE WHEN count(e.n) = 4 THEN avg(e.n) END AS baseline,
       CASE WHEN baseline IS NULL THEN 'unknown'
            WHEN s.n > 2 * baseline THEN 'high'
            WHEN s.n < baseline / 2 THEN 'low'
            ELSE 'normal' END AS verdict
FROM series s LEFT JOIN series e ON e.table_name = s.table_name AND s.day - e.day IN (7, 14, 21, 28)
GROUP BY s.table_name, s.day, s.n
"""

FEED_LATENESS_SQL = f"""
WITH records AS (
    SELECT received_at, epoch_us(received_at) - epoch_us(message_sent_time) AS lag,
           row_number() OVER (PARTITION BY {MESSAGE_FIELDS} ORDER BY received_at, feed_offset) AS delivery,
           order_id IS NOT NULL AND message_sent_time < max(message_sent_time) OVER (
               PARTITION BY order_id ORDER BY received_at, feed_offset) AS overtaken
    FROM message_feed
)
SELECT received_at::DATE AS received_date, count(*) AS num_records,
       count(*) FILTER (lag IS NULL) AS no_time,
       count(*) FILTER (lag < 0) AS early,
       count(*) FILTER (lag BETWEEN 0 AND 3600000000) AS on_time,
       count(*) FILTER (lag > 3600000000) AS late,
       count(*) FILTER (delivery > 1) AS redelivered,
       count(*) FILTER (overtaken) AS out_of_order
FROM records
GROUP BY 1
"""
