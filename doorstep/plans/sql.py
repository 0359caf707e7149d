"""Reference DuckDB queries over the input tables. Tests compare their results with the batch job outputs."""

# SQL fragments, also used by queries in other packages.

SENDER = """CASE WHEN from_id = courier_id THEN 'Courier'
                 WHEN from_id = customer_id THEN 'Customer'
                 ELSE 'Unidentified user type' END"""

MESSAGE_FIELDS = """sender_app_type, customer_id, from_id, to_id, chat_started_by_message,
                    order_id, order_stage, courier_id, message_sent_time"""

VALID_CHANGES = """(
    FROM order_feed
    WHERE order_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('insert', 'update', 'delete')
)"""

LATEST_CHANGES = f"""(
    FROM {VALID_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, feed_offset DESC) = 1
)"""

LIVE_ORDERS = f"(SELECT order_id, city_code, creation_time FROM {LATEST_CHANGES} WHERE change_type <> 'delete')"


def clean_text_sql(column: str) -> str:
    """Return SQL that trims and uppercases ``column``, converting empty strings to null.

    DuckDB maps case one character to one character, so the sharp s is explicitly expanded to ``ss``.
    """
    return f"nullif(upper(replace(trim({column}, ' '), 'ß', 'ss')), '')"


def seconds_between_sql(start: str, end: str) -> str:
    return f"(floor(epoch({end})) - floor(epoch({start})))::BIGINT"


def conversation_summary_sql(
    messages: str = "chat_messages", first_stage: bool = False
) -> str:
    stage = (
        "max(order_stage) FILTER (time_rank = 1)"
        if first_stage
        else "last(order_stage ORDER BY sent NULLS FIRST, order_stage) FILTER (order_stage IS NOT NULL)"
    )
    return f"""
    SELECT *, {seconds_between_sql("conversation_started_at", "second_message_sent_at")}
              AS first_response_time_delay_seconds
    FROM (
        SELECT order_id,
               min(sent) FILTER (sender = 'Courier') AS first_courier_message,
               min(sent) FILTER (sender = 'Customer') AS first_customer_message,
               count(*) FILTER (sender = 'Courier') AS num_messages_courier,
               count(*) FILTER (sender = 'Customer') AS num_messages_customer,
               min(sent) AS conversation_started_at,
               max(sent) AS last_message_time,
               min(sender) FILTER (time_rank = 1) AS first_message_by,
               list(sent ORDER BY sent NULLS FIRST)[2] AS second_message_sent_at,
               {stage} AS last_message_order_stage
        FROM (
            SELECT order_id, order_stage, message_sent_time AS sent, {SENDER} AS sender,
                   rank() OVER (PARTITION BY order_id ORDER BY message_sent_time NULLS FIRST) AS time_rank
            FROM {messages}
            WHERE order_id IS NOT NULL
        )
        GROUP BY order_id
    )"""


def gold_sql(
    orders: str = "delivery_orders",
    messages: str = "chat_messages",
    first_stage: bool = False,
) -> str:
    return f"""
    SELECT o.order_id, o.city_code, s.* EXCLUDE (order_id),
           o.creation_time AS order_created_at, o.creation_time::DATE AS p_creation_date
    FROM {orders} o LEFT JOIN ({conversation_summary_sql(messages, first_stage)}) s ON o.order_id = s.order_id"""


def silver_orders_sql(orders: str = "delivery_orders") -> str:
    return f"""
    SELECT *, count(*) OVER (PARTITION BY order_id) AS source_rows, creation_time::DATE AS p_creation_date
    FROM (SELECT order_id, {clean_text_sql("city_code")} AS city_code, creation_time FROM {orders})
    WHERE order_id IS NOT NULL AND creation_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY creation_time, city_code NULLS LAST) = 1"""


def silver_messages_sql(messages: str = "chat_messages") -> str:
    return f"""
    SELECT {MESSAGE_FIELDS}, {SENDER} AS user_type, count(*) AS source_rows,
           message_sent_time::DATE AS p_creation_date
    FROM (
        SELECT * REPLACE ({clean_text_sql("sender_app_type")} AS sender_app_type,
                          {clean_text_sql("order_stage")} AS order_stage)
        FROM {messages}
    )
    WHERE order_id IS NOT NULL AND message_sent_time IS NOT NULL
    GROUP BY {MESSAGE_FIELDS}"""


def monthly_counts_sql(source: str = "order_descriptors") -> str:
    return f"""
    SELECT p_creation_month, count(*) AS num_orders
    FROM {source} WHERE p_creation_month >= DATE '2022-09-01' GROUP BY p_creation_month"""


def published_counts_sql(source: str = "order_descriptors") -> str:
    return f"""
    SELECT * FROM ({monthly_counts_sql(source)})
    WHERE NOT EXISTS (FROM {source} WHERE p_creation_month >= DATE '2022-11-01' AND order_id IS NULL)"""


# Bronze

BRONZE_ORDERS_SQL = (
    "SELECT *, creation_time::DATE AS p_creation_date FROM delivery_orders"
)

BRONZE_MESSAGES_SQL = (
    "SELECT *, message_sent_time::DATE AS p_creation_date FROM chat_messages"
)

BRONZE_DESCRIPTORS_SQL = "SELECT * FROM order_descriptors"

UPSERTED_ORDERS_SQL = f"""
SELECT *, creation_time::DATE AS p_creation_date
FROM (FROM delivery_orders ANTI JOIN {LATEST_CHANGES} USING (order_id) UNION ALL FROM {LIVE_ORDERS})
"""

_NEW_MESSAGES = f"(SELECT {MESSAGE_FIELDS} FROM message_feed EXCEPT FROM chat_messages)"

APPENDED_MESSAGES_PER_DAY_SQL = f"""
SELECT message_sent_time::DATE AS p_creation_date,
       count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_added,
       count(*) AS rows_after
FROM (SELECT *, false AS is_new FROM chat_messages UNION ALL SELECT *, true FROM {_NEW_MESSAGES})
GROUP BY 1
"""

# Silver

SILVER_ORDERS_SQL = silver_orders_sql()

SILVER_MESSAGES_SQL = silver_messages_sql()

ORDER_HISTORY_SQL = f"""
WITH instants AS (
    SELECT *, change_type <> 'delete' AS live
    FROM {VALID_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY feed_offset DESC) = 1
), boundaries AS (
    FROM instants
    WINDOW w AS (PARTITION BY order_id ORDER BY changed_at)
    QUALIFY NOT (live AND lag(live, 1, false) OVER w
                 AND city_code IS NOT DISTINCT FROM lag(city_code) OVER w
                 AND creation_time IS NOT DISTINCT FROM lag(creation_time) OVER w)
)
SELECT order_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) AS valid_to,
       city_code, creation_time, valid_to IS NULL AS is_current
FROM boundaries
QUALIFY live
"""

MESSAGE_ORDER_VERSIONS_SQL = f"""
SELECT feed_offset, m.order_id, message_sent_time, {SENDER} AS user_type, valid_from, city_code, creation_time
FROM message_feed m
LEFT JOIN ({ORDER_HISTORY_SQL}) v
       ON v.order_id = m.order_id
      AND message_sent_time >= valid_from AND message_sent_time < coalesce(valid_to, 'infinity')
"""

# Gold

CONVERSATION_SUMMARY_SQL = conversation_summary_sql()

GOLD_SQL = gold_sql()

GOLD_WITH_FIRST_STAGE_SQL = gold_sql(first_stage=True)

GOLD_FROM_SILVER_SQL = gold_sql(f"({SILVER_ORDERS_SQL})", f"({SILVER_MESSAGES_SQL})")

GOLD_WITH_LATE_MESSAGES_SQL = gold_sql(
    messages=f"(FROM chat_messages UNION ALL FROM {_NEW_MESSAGES})"
)

INCREMENTAL_GOLD_SQL = f"""
WITH changed_orders AS (SELECT * EXCLUDE (p_creation_date) FROM ({UPSERTED_ORDERS_SQL})),
     all_messages AS (FROM chat_messages UNION ALL FROM {_NEW_MESSAGES})
{gold_sql(f"({silver_orders_sql('changed_orders')})", f"({silver_messages_sql('all_messages')})")}
"""

ALL_ORDERS_AND_CONVERSATIONS_SQL = f"""
SELECT coalesce(o.order_id, s.order_id) AS order_id, o.city_code, s.* EXCLUDE (order_id),
       o.creation_time AS order_created_at, o.creation_time::DATE AS p_creation_date,
       CASE WHEN s.order_id IS NULL THEN 'orders_only'
            WHEN o.order_id IS NULL THEN 'messages_only'
            ELSE 'both' END AS found_in
FROM delivery_orders o FULL JOIN ({CONVERSATION_SUMMARY_SQL}) s ON o.order_id = s.order_id
"""

ALL_CONVERSATIONS_SQL = f"SELECT * FROM ({ALL_ORDERS_AND_CONVERSATIONS_SQL}) WHERE found_in <> 'orders_only'"

# Monthly models

LIMITED_MONTHLY_COUNTS_SQL = (
    f"{monthly_counts_sql()} ORDER BY p_creation_month LIMIT 500"
)

PUBLISHED_MONTHLY_COUNTS_SQL = published_counts_sql()

TARGET_PLACEMENTS_SQL = f"""
SELECT target_name, unnest(['internal', 'published']) AS model_name, unnest(schemas) AS schema_name,
       (SELECT coalesce(sum(num_orders), 0)::BIGINT FROM ({monthly_counts_sql()})) AS total_orders
FROM (VALUES ('production', ['refined', 'shared']),
             ('production-sandbox', ['sandbox', 'sandbox']),
             ('development-sandbox', ['sandbox', 'sandbox']),
             ('localhost', ['refined', 'shared']),
             ('staging', ['sandbox', 'sandbox'])) targets(target_name, schemas)
"""

BENCHMARK_MONTHLY_COUNTS_SQL = """
SELECT date_trunc('month', o_orderdate)::DATE AS p_creation_month, count(*) AS num_orders
FROM orders WHERE o_orderdate >= DATE '1998-01-01' GROUP BY 1
"""
