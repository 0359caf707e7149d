"""Generate small input tables with many edge cases. All ids, cities and chats are synthetic.

Values are sampled from small pools, so ties, duplicates and nulls occur in every combination. Timestamps fall on
and near the boundaries used by the jobs, on the night daylight saving time starts in the test time zone, and
before the Unix epoch. One order id is a hot key that accounts for a third of the messages.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from doorstep import schemas

SCHEMAS = {
    "delivery_orders": to_arrow_schema(schemas.ORDER_SCHEMA),
    "chat_messages": to_arrow_schema(schemas.MESSAGE_SCHEMA),
    "order_descriptors": to_arrow_schema(schemas.DESCRIPTOR_SCHEMA),
    "order_feed": to_arrow_schema(schemas.ORDER_FEED_SCHEMA),
    "message_feed": to_arrow_schema(schemas.MESSAGE_FEED_SCHEMA),
    "message_payloads": to_arrow_schema(schemas.PAYLOAD_FEED_SCHEMA),
    "orders": pa.schema([("o_orderdate", pa.timestamp("us"))]),
}

_RECENT_HOURS = [
    datetime(2022, 8, 31, 23),
    datetime(2022, 10, 2, 1),
    datetime(2022, 10, 2, 2),
    datetime(2022, 10, 31, 23),
    datetime(2022, 11, 30, 23),
    datetime(2022, 12, 17, 23),
]
_OLD_TIMES = [
    datetime(1969, 12, 31, 23, 40),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
]
_OFFSETS = [
    0,
    0.9,
    1.1,
    60,
    61,
    299.999999,
    300,
    300.000001,
    600,
    1800,
    1800.000001,
    3599.999999,
    3600,
    5400,
]
_LAGS = [0, 0, 2, 2, 40, 900, 3600, 3600, 3600.000001, -0.000001, 200_000]
_CITIES = [
    "AAA",
    "AAA",
    "AAA",
    "aaa",
    " AA",
    "BB ",
    "ÖB",
    "aß",
    "",
    "  ",
    "\tAA",
    "LONG",
    None,
]
_STAGES = [
    "ON_ROUTE",
    "on_route",
    " ON_ROUTE ",
    "AT_DOOR",
    "ASSIGNED",
    "détour",
    "～",
    "😀",
    "",
    " ",
    None,
]
_APPS = [
    "Courier Phone",
    "COURIER lite",
    "customer web",
    " Customer Web",
    "cuſtomer",
    "Desk",
    "",
    None,
]
_ORDER_IDS = [*range(1, 60), -5, 2**40, None, None, None]
_HOT_ORDER_ID = 7


class _RowGenerator(random.Random):
    def order_id(self) -> int | None:
        return _HOT_ORDER_ID if self.random() < 1 / 3 else self.choice(_ORDER_IDS)

    def time(self, order_id: int | None) -> datetime | None:
        if self.random() < 0.06:
            return None
        use_random_hour = order_id in (None, _HOT_ORDER_ID) or self.random() < 0.1
        hour = (
            self.choice(_RECENT_HOURS)
            if use_random_hour
            else _RECENT_HOURS[order_id % len(_RECENT_HOURS)]
        )
        return hour + timedelta(seconds=self.choice(_OFFSETS))

    def order(self) -> dict:
        order_id = self.order_id()
        return {
            "order_id": order_id,
            "city_code": self.choice(_CITIES),
            "creation_time": self.time(order_id),
        }

    def message(self) -> dict:
        order_id = self.order_id()
        customer_id = self.choice([10, 11, 12, 13, 20, None])
        courier_id = self.choice([20, 20, 21, 22, None])
        return {
            "sender_app_type": self.choice(_APPS),
            "customer_id": customer_id,
            "from_id": self.choice(
                [
                    customer_id,
                    customer_id,
                    customer_id,
                    courier_id,
                    courier_id,
                    courier_id,
                    99,
                    None,
                ]
            ),
            "to_id": self.choice([customer_id, courier_id, None]),
            "chat_started_by_message": self.choice([True, False, False, None]),
            "order_id": order_id,
            "order_stage": self.choice(_STAGES),
            "courier_id": courier_id,
            "message_sent_time": self.time(order_id),
        }

    def change(self) -> dict:
        order = self.order()
        if self.random() < 0.5:
            order.update(city_code=None, creation_time=_RECENT_HOURS[2])
        change_type = self.choice(
            ["insert"] * 4 + ["update"] * 3 + ["delete"] * 2 + ["INSERT", None]
        )
        return {
            **order,
            "change_type": change_type,
            "changed_at": self.time(order["order_id"]),
        }

    def descriptor(self) -> dict:
        months = [
            date(2022, 8, 1),
            date(2022, 9, 1),
            date(2022, 10, 1),
            date(2022, 10, 31),
            date(2023, 1, 1),
        ]
        month = self.choice([*months, None])
        order_id = self.choice([*_ORDER_IDS, 70, 71])
        return {
            "order_id": order_id or 72 if month == months[-1] else order_id,
            "p_creation_month": month,
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def delivered(self, rows: list[dict], time_column: str) -> list[dict]:
        offsets = self.sample(range(len(rows)), len(rows))
        return [
            {
                **row,
                "feed_offset": offset,
                "received_at": (row[time_column] or _RECENT_HOURS[1])
                + timedelta(seconds=self.choice(_LAGS)),
            }
            for offset, row in zip(offsets, rows, strict=True)
        ]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    messages = [generator.message() for _ in range(450)]
    feed_messages = generator.with_repeats(
        messages[:150] + [generator.message() for _ in range(300)]
    )
    message_feed = generator.delivered(feed_messages, "message_sent_time")
    changes = generator.with_repeats([generator.change() for _ in range(300)])
    epoch_messages = [
        {**generator.message(), "order_id": 80, "message_sent_time": sent_at}
        for sent_at in _OLD_TIMES
    ]
    epoch_messages.append(
        {
            **epoch_messages[0],
            "message_sent_time": datetime(1970, 1, 1, 0, 29, 59, 900_000),
        }
    )
    orders = generator.with_repeats(
        [generator.order() for _ in range(120)]
        + [{**generator.order(), "order_id": 81}]
    )
    return {
        "delivery_orders": orders,
        "chat_messages": generator.with_repeats(messages) + epoch_messages,
        "order_descriptors": generator.with_repeats(
            [generator.descriptor() for _ in range(100)]
        ),
        "order_feed": generator.delivered(changes, "creation_time"),
        "message_feed": message_feed,
        "message_payloads": [
            {**row, "payload": json.dumps(row, default=str)} for row in message_feed
        ],
        "orders": [{"o_orderdate": order["creation_time"]} for order in orders],
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
