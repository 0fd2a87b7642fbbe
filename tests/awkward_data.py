"""Generate a small synthetic dataset dominated by edge cases.

Values have low cardinality, so ties, nulls and duplicates are frequent. Timestamps fall on, or one
microsecond either side of, the boundaries the plans use. Many payloads are deliberately corrupted.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from shopwire.functions.times import utc
from shopwire.model import ACTIVITY, INVENTORY, ORDERS, SPECS, EventSpec
from shopwire.plans.activity import GUEST_ACCOUNT
from shopwire.plans.stock import BEST_SELLER
from tests.builders import make_archive_path, make_event, make_message

BOUNDARY_TIMES = [
    utc(f"2025-{day}") for day in ("01-13", "02-01", "02-15", "02-22", "02-26", "03-01")
]
TIME_OFFSETS = [
    timedelta(minutes=m) for m in (0, 0, 0, 1, -30, 30, 60, -1440, 1440, -2880, -10080)
]
EXTREME_TIMES = [utc("1969-12-31 23:59:59.5"), utc("1970-01-01"), utc("2031-01-01")]

# These two ids sort in opposite orders by code point and by UTF-16 code unit.
HIGH_CODE_POINT_IDS = ["\N{FULLWIDTH TILDE}", "\N{WRAPPED PRESENT}"]
USERS = [GUEST_ACCOUNT] * 6 + [
    None,
    "",
    "ann",
    "Ann",
    "bo",
    "cy",
    "di",
    *HIGH_CODE_POINT_IDS,
]
PRODUCTS = [BEST_SELLER] * 3 + [None, "", "lamp", "Lamp", "mug", *HIGH_CODE_POINT_IDS]
STATUSES = ["pending", "processing", "shipped", "delivered"] * 2 + [
    "cancelled",
    "Shipped",
    None,
]
ACTIVITY_TYPES = [
    "login",
    "view_product",
    "view_product",
    "add_to_cart",
    "add_to_cart",
    "LOGIN",
    None,
]
MISTYPED_VALUES = [5.5, True, "7", 5.0, "", "2025", [], [None], [{"price": "x"}]]
MISTYPED_VALUES += [{}, {"city": 1}, None]


class EdgeCaseDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        event_tables = {
            spec.table: self._repeat([self._row(spec) for _ in range(300)])
            for spec in SPECS
        }
        messages = [
            make_message(
                n, self._payload(self._row(self._pick(*SPECS, ORDERS))), self._time()
            )
            for n in range(900)
        ]
        files = dict(
            self._file(row) for rows in event_tables.values() for row in rows[20:]
        )
        archive = [{"path": path, "body": body} for path, body in files.items()]
        return {
            **event_tables,
            "raw_messages": self._repeat(messages),
            "event_archive": archive,
        }

    def _pick(self, *choices):
        return self.random.choice(choices)

    def _rarely(self) -> bool:
        return self.random.random() < 0.12

    def _repeat(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 6)
        return self.random.sample(rows, len(rows))

    def _time(self) -> datetime:
        jitter = timedelta(microseconds=self._pick(0, 0, 0, -1, 1))
        return self._pick(*BOUNDARY_TIMES) + self._pick(*TIME_OFFSETS) + jitter

    def _event_time(self) -> datetime | None:
        return (
            self._pick(None, None, *EXTREME_TIMES) if self._rarely() else self._time()
        )

    def _user(self) -> str | None:
        return (
            f"user-{self.random.randrange(30)}"
            if self._rarely()
            else self._pick(*USERS)
        )

    def _order_id(self) -> str:
        return f"order-{self._pick(0, self.random.randrange(90), self.random.randrange(90))}"

    def _row(self, spec: EventSpec) -> dict:
        values = {
            ORDERS: self._order,
            INVENTORY: self._movement,
            ACTIVITY: self._action,
        }[spec]()
        values[spec.time_column] = self._event_time()
        return make_event(spec, ingestion_time=self._time(), **values)

    def _order(self) -> dict:
        address = {"street": self._pick("1 Elm", None), "city": None}
        addresses = [address | {"country": country} for country in ("X", "x", None)]
        return {
            "order_id": self._order_id(),
            "customer_id": self._user(),
            "status": self._pick(*STATUSES),
            "items": self._items(),
            "shipping_address": self._pick(None, *addresses),
            "total_amount": self._pick(None, 0.0, -2.5, 2.5, 2.504, 5.0, 7.5),
        }

    def _items(self) -> list | None:
        if self._rarely():
            return self._pick(
                None, [], [None], [self._item(f"solo-{self.random.randrange(9)}")]
            )
        if self.random.random() < 0.04:
            return [self._item(f"bulk-{n}") for n in self.random.sample(range(90), 66)]
        return [
            self._item(self._pick(*PRODUCTS)) for _ in range(self.random.randint(1, 4))
        ]

    def _item(self, product_id: str | None) -> dict:
        return {
            "product_id": product_id,
            "product_name": self._pick("Café", "Cafe\N{COMBINING ACUTE ACCENT}", None),
            "quantity": self._pick(1, 1, 1, 2, 30, 0, -1, None),
            "price": self._pick(2.5, 2.5, 2.5, 0.0, None),
        }

    def _movement(self) -> dict:
        return {
            "inventory_id": self._pick(self._order_id(), "ORDER-0", "move"),
            "product_id": self._pick(*PRODUCTS, "never ordered"),
            "warehouse_id": self._pick("north", "north", "south", None),
            "quantity_change": self._pick(
                -101, -100, -2, -1, -1, 0, 1, 2, 3, 100, 101, None
            ),
            "reason": self._pick(
                "sale", "sale", "restock", "return", "damage", "Sale", None
            ),
        }

    def _action(self) -> dict:
        session_id = self._pick(
            None, "", *[f"session-{self.random.randrange(150)}"] * 4
        )
        session = {
            "session_id": session_id,
            "platform": self._pick("web", "mobile", "", None),
        }
        return {
            "user_id": self._user(),
            "activity_type": self._pick(*ACTIVITY_TYPES),
            "ip_address": self._pick(
                None, "", "session-1", f"192.0.2.{self.random.randrange(20)}"
            ),
            "user_agent": self._pick("Testfox/1", 'say "hi"\n\\', "", None),
            "metadata": None if self._rarely() else session,
        }

    def _payload(self, row: dict) -> bytes:
        payload = {
            key: value
            for key, value in row.items()
            if value is not None or self._rarely()
        }
        if self._rarely():
            payload[self._pick(*row)] = self._pick(*MISTYPED_VALUES)
        if self._rarely():
            payload[self._pick("coupon_code", "coupon_code", "Status", "a.b")] = (
                self._pick("SAVE", 2**53 + 1, None, {"event_type": "order"}, [1], False)
            )
        if self._rarely() and "metadata" in payload:
            payload["metadata"] = self._pick(
                json.dumps(payload["metadata"]), {"locale": "fi"}, "{} x"
            )
        if self.random.random() < 0.05:
            payload["event_type"] = self._pick(
                f" {row['event_type'].upper()} ", "\torder", "payment"
            )
        encoded = json.dumps(
            payload,
            default=datetime.isoformat,
            ensure_ascii=self._rarely(),
            indent=self._pick(None, 1),
        ).encode()
        if not self._rarely():
            return encoded
        return self._pick(
            b"\xef\xbb\xbf" + encoded,
            b'{"event_type": "other", "status": 1, ' + encoded[1:],
            encoded.replace(b'"order"', rb'"\u006frder"'),
            b" \r\n" + encoded + b"\t\n",
            encoded[:-1],
            encoded + b"]",
            b"[" + encoded + b"]",
            encoded.replace(b"_", b"\xff", 1),
            b"",
        )

    def _file(self, row: dict) -> tuple[str, str]:
        path = make_archive_path(row["event_type"], row["ingestion_time"])
        if self._rarely():
            path = self._pick(
                path + ".tmp",
                path.replace("/2025/", "/2024/"),
                path.replace("/02/22/", "/02/30/").replace("20250222", "20250230"),
                path.replace(row["event_type"], "payment"),
                path.replace(row["event_type"], "order"),
                f"old/{path}",
            )
        return path, self._payload(row).decode(errors="replace")
