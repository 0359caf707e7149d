"""What the reports return, stated in plain DuckDB SQL over the input tables. The tests compare the two."""

from doorstep.plans.sql import GOLD_SQL, SENDER, clean_text_sql, seconds_between_sql

_GOLD = f"""(
    SELECT *, first_response_time_delay_seconds AS delay,
           date_trunc('month', order_created_at)::DATE AS order_month
    FROM ({GOLD_SQL})
)"""

_LABELLED_MESSAGES = (
    f"(SELECT *, message_sent_time AS sent, {SENDER} AS user_type FROM chat_messages)"
)
_TIMESTAMPED_MESSAGES = (
    f"(FROM {_LABELLED_MESSAGES} WHERE order_id IS NOT NULL AND sent IS NOT NULL)"
)
_PARTICIPANT_MESSAGES = (
    f"(FROM {_TIMESTAMPED_MESSAGES} WHERE user_type IN ('Courier', 'Customer'))"
)


def sessionize_sql(messages: str) -> str:
    return f"""(
    SELECT *, 1 + count(*) FILTER (after_pause) OVER (PARTITION BY order_id ORDER BY message_sent_time)
              AS session_no
    FROM (
        SELECT *, message_sent_time - INTERVAL 1800 SECONDS > lag(message_sent_time) OVER (
                      PARTITION BY order_id ORDER BY message_sent_time) AS after_pause
        FROM {messages} WHERE order_id IS NOT NULL
    ))"""


# Dashboards

CONTACT_RATES_SQL = """
WITH daily AS (
    SELECT city_code, creation_time::DATE AS day, count(*) AS num_orders,
           count(*) FILTER (order_id IN (SELECT order_id FROM chat_messages)) AS num_contacted
    FROM delivery_orders WHERE creation_time IS NOT NULL GROUP BY ALL
)
SELECT d.city_code, d.day AS p_creation_date, d.num_orders, d.num_contacted,
       d.num_contacted / d.num_orders AS contact_rate,
       sum(w.num_contacted) / sum(w.num_orders) AS contact_rate_7d
FROM daily d JOIN daily w ON w.city_code IS NOT DISTINCT FROM d.city_code AND d.day - w.day BETWEEN 0 AND 6
GROUP BY ALL
"""

CONTACT_TOTALS_SQL = f"""
SELECT CASE WHEN grouping(city_code) = 0 AND grouping(order_month) = 0 THEN 'city_month'
            WHEN grouping(city_code) = 0 THEN 'city'
            WHEN grouping(order_month) = 0 THEN 'month'
            ELSE 'total' END AS grain,
       city_code, order_month, count(*) AS num_orders, count(first_message_by) AS num_contacted,
       coalesce(sum(num_messages_courier), 0)::BIGINT AS courier_messages,
       coalesce(sum(num_messages_customer), 0)::BIGINT AS customer_messages,
       avg(delay) AS avg_delay_seconds
FROM {_GOLD}
GROUP BY CUBE (city_code, order_month)
HAVING count(*) > 0
"""

DELAY_PERCENTILES_SQL = f"""
SELECT city_code, n AS num_delays,
       delays[(n * 50 + 99) // 100] AS p50_seconds,
       delays[(n * 90 + 99) // 100] AS p90_seconds,
       delays[(n * 99 + 99) // 100] AS p99_seconds,
       quick / n AS share_within_minute
FROM (
    SELECT city_code, count(*) AS n, list(delay ORDER BY delay) AS delays,
           count(*) FILTER (delay <= 60) AS quick
    FROM {_GOLD} WHERE delay IS NOT NULL GROUP BY city_code
)
"""

STAGES_BY_OPENER_SQL = f"""
SELECT last_message_order_stage,
       count(*) FILTER (first_message_by = 'Courier') AS opened_by_courier,
       count(*) FILTER (first_message_by = 'Customer') AS opened_by_customer,
       count(*) FILTER (first_message_by = 'Unidentified user type') AS opened_by_unidentified,
       count(*) / sum(count(*)) OVER () AS share_of_conversations
FROM {_GOLD} WHERE first_message_by IS NOT NULL
GROUP BY last_message_order_stage
"""

SLOWEST_RESPONSES_SQL = f"""
SELECT city_code, order_month,
       (row_number() OVER (PARTITION BY city_code, order_month ORDER BY delay DESC, order_id))::INT AS place,
       order_id, delay AS delay_seconds
FROM (SELECT DISTINCT city_code, order_month, order_id, delay FROM {_GOLD})
WHERE order_month IS NOT NULL AND delay IS NOT NULL
QUALIFY place <= 10
"""

ORDER_GROWTH_SQL = """
WITH counts AS (
    SELECT date_trunc('month', p_creation_month)::DATE AS order_month, count(*) AS n
    FROM order_descriptors WHERE p_creation_month >= DATE '2022-09-01' GROUP BY 1
), months AS (
    SELECT order_month, coalesce(n, 0) AS num_orders
    FROM (SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
                 AS order_month
          FROM counts)
    LEFT JOIN counts USING (order_month)
)
SELECT *, (sum(num_orders) OVER (ORDER BY order_month))::BIGINT AS running_total,
       lag(num_orders) OVER (ORDER BY order_month) AS previous_orders,
       (num_orders - previous_orders) / nullif(previous_orders, 0) AS growth
FROM months
"""

# Dialogue

TIMELINE_SQL = f"""
WITH placed AS (
    SELECT *, dense_rank() OVER (PARTITION BY order_id ORDER BY sent NULLS FIRST, order_stage) AS recency
    FROM {_LABELLED_MESSAGES} WHERE order_id IS NOT NULL
)
SELECT order_id, message_sent_time, user_type, order_stage,
       first_value(user_type) OVER in_order AS first_message_by,
       lead(sent) OVER in_order AS next_message_at,
       arg_max(order_stage, recency) OVER (PARTITION BY order_id ORDER BY sent NULLS FIRST) AS stage_so_far,
       arg_max(order_stage, recency) OVER (PARTITION BY order_id) AS final_stage
FROM placed
WINDOW in_order AS (PARTITION BY order_id ORDER BY sent NULLS FIRST, user_type, order_stage NULLS FIRST)
"""

FIRST_REPLIES_SQL = f"""
WITH openings AS (
    SELECT order_id, first(user_type ORDER BY sent, user_type) AS opened_by, min(sent) AS opened_at
    FROM {_PARTICIPANT_MESSAGES} GROUP BY order_id
), replies AS (
    SELECT order_id, opened_by, opened_at, min(sent) FILTER (user_type <> opened_by) AS replied_at
    FROM openings JOIN {_PARTICIPANT_MESSAGES} USING (order_id) GROUP BY ALL
)
SELECT replies.*, {seconds_between_sql("opened_at", "replied_at")} AS reply_seconds,
       count(*) FILTER (user_type = opened_by AND (replied_at IS NULL OR sent < replied_at))
           AS messages_before_reply
FROM replies JOIN {_PARTICIPANT_MESSAGES} USING (order_id)
GROUP BY ALL
"""

TURNS_SQL = f"""
WITH marked AS (
    SELECT *, user_type IS DISTINCT FROM lag(user_type) OVER (PARTITION BY order_id ORDER BY sent, user_type)
              AS takes_turn
    FROM {_PARTICIPANT_MESSAGES}
), turns AS (
    SELECT order_id, turn_no, user_type,
           min(sent) AS started_at, max(sent) AS ended_at, count(*) AS num_messages
    FROM (SELECT *, count(*) FILTER (takes_turn) OVER (PARTITION BY order_id ORDER BY sent, user_type)
                    AS turn_no
          FROM marked)
    GROUP BY ALL
)
SELECT *, {seconds_between_sql("lag(ended_at) OVER (PARTITION BY order_id ORDER BY turn_no)", "started_at")}
          AS wait_seconds
FROM turns
"""

SESSIONS_SQL = f"""
SELECT order_id, session_no, min(sent) AS started_at, max(sent) AS ended_at, count(*) AS num_messages,
       first(user_type ORDER BY sent, user_type) AS opened_by
FROM {sessionize_sql(_TIMESTAMPED_MESSAGES)}
GROUP BY ALL
"""

STAGE_TRANSITIONS_SQL = f"""
SELECT from_stage, to_stage, count(*) AS num_transitions, count(DISTINCT order_id) AS num_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share
FROM (
    SELECT *, lag(to_stage) OVER (PARTITION BY order_id ORDER BY sent, to_stage) AS from_stage
    FROM (SELECT order_id, sent, {clean_text_sql("order_stage")} AS to_stage FROM {_TIMESTAMPED_MESSAGES})
    WHERE to_stage IS NOT NULL
)
WHERE from_stage <> to_stage
GROUP BY from_stage, to_stage
"""

# Workload

WEEKLY_LOAD_SQL = f"""
SELECT weekday_no, hour_no,
       count(*) FILTER (user_type = 'Courier') AS courier_messages,
       count(*) FILTER (user_type = 'Customer') AS customer_messages,
       count(*) FILTER (user_type = 'Unidentified user type') AS unidentified_messages,
       count(DISTINCT order_id) AS num_conversations
FROM (SELECT (n // 24 + 1)::INTEGER AS weekday_no, (n % 24)::INTEGER AS hour_no FROM range(168) hours(n))
LEFT JOIN {_LABELLED_MESSAGES} ON isodow(sent) = weekday_no AND hour(sent) = hour_no
GROUP BY ALL
"""

OPEN_CONVERSATION_PEAKS_SQL = f"""
WITH spans AS (
    SELECT order_id, min(sent) AS started_at, max(sent) AS ended_at FROM {_TIMESTAMPED_MESSAGES} GROUP BY order_id
), starts AS (
    SELECT a.order_id, a.started_at, count(*) AS num_open
    FROM spans a JOIN spans b ON b.started_at <= a.started_at AND b.ended_at >= a.started_at
    GROUP BY ALL
)
SELECT started_at::DATE AS start_date, count(*) AS num_started, max(num_open) AS peak_open,
       first(started_at ORDER BY num_open DESC, started_at) AS peak_at
FROM starts
GROUP BY 1
"""

OVERLAPPING_CHATS_SQL = f"""
WITH chats AS (
    SELECT courier_id, order_id, min(sent) AS started_at, max(sent) AS ended_at FROM {_TIMESTAMPED_MESSAGES} GROUP BY ALL
)
SELECT a.*, count(*) AS num_overlapping
FROM chats a JOIN chats b ON a.courier_id = b.courier_id AND a.order_id <> b.order_id
                         AND a.started_at <= b.ended_at AND b.started_at <= a.ended_at
GROUP BY ALL
"""

COURIER_SCORECARDS_SQL = f"""
WITH answered AS (
    SELECT *, min(sent) FILTER (user_type = 'Courier') OVER (
                  PARTITION BY courier_id, order_id ORDER BY sent DESC) AS answered_at
    FROM {_TIMESTAMPED_MESSAGES} WHERE courier_id IS NOT NULL
), waits AS (
    SELECT *, CASE WHEN user_type = 'Customer' THEN {seconds_between_sql("sent", "answered_at")} END AS wait
    FROM answered
)
SELECT courier_id, count(DISTINCT order_id) AS num_orders,
       count(*) FILTER (user_type = 'Courier') AS messages_sent,
       count(*) FILTER (user_type = 'Customer') AS customer_messages,
       count(wait) AS answered,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait_seconds
FROM waits
GROUP BY courier_id
"""

CONTACT_COHORTS_SQL = f"""
WITH written AS (
    SELECT customer_id, sent,
           date_trunc('month', min(sent) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {_LABELLED_MESSAGES} WHERE user_type = 'Customer' AND sent IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, sent)::INTEGER AS months_later,
       count(DISTINCT customer_id) AS num_customers, num_customers / any_value(size) AS share
FROM written
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM written GROUP BY 1) USING (cohort_month)
GROUP BY 1, 2
"""
