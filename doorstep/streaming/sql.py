"""Reference DuckDB queries over complete feeds. Tests compare them with the streaming jobs' final output."""

from doorstep.plans.sql import (
    LIVE_ORDERS,
    MESSAGE_FIELDS,
    SENDER,
    gold_sql,
    monthly_counts_sql,
)
from doorstep.reports.sql import sessionize_sql

_ON_TIME_MESSAGES = f"""(
    SELECT *, {SENDER} AS user_type FROM message_feed
    WHERE received_at BETWEEN message_sent_time AND message_sent_time + INTERVAL 3600 SECONDS
)"""

DISTINCT_ON_TIME_MESSAGES_SQL = (
    f"SELECT DISTINCT {MESSAGE_FIELDS} FROM {_ON_TIME_MESSAGES}"
)

HOURLY_CITY_MESSAGES_SQL = f"""
SELECT date_trunc('hour', message_sent_time) AS hour_start, city_code, count(*) AS num_messages,
       count(*) FILTER (user_type = 'Courier') AS courier_messages,
       count(*) FILTER (user_type = 'Customer') AS customer_messages
FROM {_ON_TIME_MESSAGES}
LEFT JOIN (SELECT order_id, min(city_code) AS city_code FROM delivery_orders GROUP BY 1) USING (order_id)
GROUP BY ALL
"""

FEED_SESSIONS_SQL = f"""
SELECT order_id, min(message_sent_time) AS started_at, max(message_sent_time) AS ended_at,
       count(*) AS num_messages
FROM {sessionize_sql(_ON_TIME_MESSAGES)}
GROUP BY order_id, session_no
"""

UNANSWERED_ALERTS_SQL = f"""
SELECT * FROM (
    SELECT DISTINCT order_id, message_sent_time AS asked_at, asked_at + INTERVAL 300 SECONDS AS due_at
    FROM {_ON_TIME_MESSAGES} WHERE user_type = 'Customer' AND order_id IS NOT NULL
) q
WHERE NOT EXISTS (
    FROM {_ON_TIME_MESSAGES} a
    WHERE a.order_id = q.order_id AND user_type = 'Courier' AND message_sent_time BETWEEN asked_at AND due_at
)
"""

FIRST_CONTACTS_SQL = f"""
SELECT o.order_id, creation_time, min(message_sent_time) AS first_contact_at
FROM order_feed o
LEFT JOIN {_ON_TIME_MESSAGES} m
       ON m.order_id = o.order_id
      AND message_sent_time BETWEEN creation_time AND creation_time + INTERVAL 3600 SECONDS
WHERE change_type = 'insert' AND o.order_id IS NOT NULL
  AND o.received_at BETWEEN creation_time AND creation_time + INTERVAL 3600 SECONDS
GROUP BY ALL
"""

GOLD_FROM_FEEDS_SQL = gold_sql(
    LIVE_ORDERS, f"(SELECT DISTINCT {MESSAGE_FIELDS} FROM message_feed)"
)

LIVE_MONTHLY_COUNTS_SQL = monthly_counts_sql(
    f"(SELECT date_trunc('month', creation_time)::DATE AS p_creation_month FROM {LIVE_ORDERS})"
)
