"""Generate a small synthetic shop dataset that covers a wide range of data quality issues.

Keys are skewed (a third of the rows share one key), any optional value can be null, and strings may be blank, padded or
inconsistently cased. Rows can be duplicated or have multiple versions. Timestamps and amounts come from a small set of
values so that ties and values exactly at a threshold are common.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from random import Random
from typing import Any

from tests.support import Rows, at

_PADDING = ("", "", "", "", " ", "\t", "\xa0", chr(0x2003), "\r\n")
_MONTH_END = date(2025, 1, 31)
_DAY_OFFSETS = (-70, -41, -40, -6, -1, 0, 1, 2, 21, 25, 26, 27, 28, 49, 50, 62)

_PRODUCT_DOCS = (
    '[{"product_id": "P1", "category": "Books"}, {"id": 2, "product_category": " Toys "}, 7, null, ["P9"]]',
    '{"products": [{"id": 0, "sku": "P3", "category": ""}, {"product_id": "P1", "category": "BOOKS"}, {"sku": "0"}]}',
    '{"products": [\n{"product_id": " P4\\t", "category": "Äpfel"},\n{"product_id": "P4", "category": "Zubehör"}]}',
    '[{"product_id": " ", "category": " "}, {"product_id": false, "id": [], "sku": {}}, {"Product_ID": "P5"}]',
    '[{"product_id": "P6", "category": "Cut o',
    '[{"product_id": "P6", "category": "Trailing"}] and more',
    '{"products": {"product_id": "P6", "category": "Not a list"}}',
    None,
)

_COUPONS = (
    {
        "coupon_id": "SAVE10",
        "max_discount": 50,
        "min_cart_value": 100,
        "end_date": _MONTH_END,
        "discount_pct": 10,
    },
    {
        "coupon_id": " save10",
        "max_discount": 100,
        "new_user_only": 1,
        "end_date": date(2025, 2, 2),
        "discount_pct": 10,
    },
    {
        "coupon_id": "NEW",
        "new_user_only": 1,
        "allowed_category": " bOOKS ",
        "start_date": date(2025, 1, 6),
    },
    {"coupon_id": "ANY", "allowed_category": " ", "new_user_only": 0},
    {"coupon_id": "ANY", "allowed_category": " ", "new_user_only": 0},
    {"coupon_id": " ", "allowed_category": "Unknown"},
    {"coupon_id": "UNUSED", "discount_pct": 5},
    {"coupon_id": "unused", "discount_pct": 6},
)


class _RandomDataGenerator(Random):
    def maybe(self, value: Any) -> Any:
        return None if self.random() < 0.06 else value

    def one_of(self, *values: Any) -> Any:
        return self.maybe(self.choice(values))

    def key(self, max_key: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(2, max_key)

    def dirty(self, *texts: str) -> str | None:
        text = self.choice(texts)
        text = self.choices([text, text.lower(), ""], [20, 2, 1])[0]
        return self.maybe(self.choice(_PADDING) + text + self.choice(_PADDING))

    def time(self, day_offsets: Sequence[int] = _DAY_OFFSETS) -> datetime:
        minutes = self.choice((0, 0, 0, 120)) + 5 * self.randrange(10)
        return at(
            days=self.choice(day_offsets),
            minutes=minutes,
            microseconds=self.choices((0, 1, -1), (10, 1, 1))[0],
        )

    def table(
        self,
        key_column: str,
        num_ids: int,
        make_values: Callable[[], dict],
        version_counts: Sequence[int] = (1,),
    ) -> Rows:
        """Generate rows for IDs 1 to `num_ids`, with a different ingestion time per version and occasional duplicates."""
        rows = []
        for record_id in range(1, num_ids + 1):
            for day in self.sample(
                _DAY_OFFSETS,
                min(
                    (
                        self.choice(version_counts)
                        if record_id > 1
                        else len(version_counts) ** 2
                    ),
                    len(_DAY_OFFSETS),
                ),
            ):
                row = {
                    key_column: record_id,
                    **make_values(),
                    "ingested_at": self.time([day]),
                }
                rows += [row] * self.choices((1, 2), (10, 1))[0]
        return self.sample(rows, len(rows))


def generate_dirty_tables(seed: int = 7) -> dict[str, Rows]:
    rng = _RandomDataGenerator(seed)
    num_users = 200
    num_sessions = 900
    num_orders = 500

    def make_device_id() -> str | None:
        return rng.dirty(f"Dv-{rng.key(400)}") if rng.random() < 0.98 else "unknown"

    def make_user() -> dict:
        signup_ts = rng.time() - timedelta(days=rng.choice((0, 8, 15, 400)))
        location = {
            "home_pincode": rng.dirty("001", "002"),
            "city_tier": rng.one_of(1, 2, 3),
        }
        return {
            "signup_ts": rng.maybe(signup_ts),
            "device_id": make_device_id(),
            **location,
        }

    def make_session() -> dict:
        return {
            "user_id": rng.choice((None, None, rng.key(num_users + 5))),
            "session_ts": rng.maybe(rng.time()),
            "channel": rng.dirty("Ads", "Mail", "UNKNOWN"),
            "device": rng.dirty("Phone", "Desktop"),
            "device_id": make_device_id(),
            "landing_page": rng.dirty("/", '/find?q="a,b"'),
        }

    def make_order() -> dict:
        return {
            "user_id": rng.maybe(rng.key(num_users + 5)),
            "session_id": rng.maybe(rng.key(num_sessions + 20)),
            "order_ts": rng.maybe(rng.time()),
            "gross_amount": rng.one_of(0, 100, 200, 300, 800, -100),
            "discount_amount": rng.one_of(
                0, 0, 0, "24.69", "24.71", 4, 50, 80, 100, 150, -50
            ),
            "net_amount": rng.maybe(
                rng.choices((0, 100, "250.55", -20, 9000), (5, 30, 10, 2, 1))[0]
            ),
            "payment_method": rng.dirty("COD", "CARD", "UPI", "QR_CODE"),
            "coupon_id": rng.dirty(
                "SAVE10", "NEW", "ANY", "FAKE", "NONE", "NONE", "NONE"
            ),
            "shipping_city": rng.dirty("Köln", "ÅRE"),
            "shipping_pincode": rng.dirty(f"{rng.key(40):03}"),
            "order_status": rng.dirty("CONFIRMED", "CONFIRMED", "CANCELLED_BY_BUYER"),
            "delivery_note": rng.dirty(
                'ring "twice",\nplease', "back\\door", "NA", "a\r\nb"
            ),
        }

    def make_order_foreign_key() -> dict:
        return {"order_id": rng.maybe(rng.key(num_orders + 10))}

    def make_payment() -> dict:
        status = rng.dirty(
            "FAILED",
            "AUTH_FAILURE",
            "FAILED",
            "PENDING",
            "SUCCESS",
            "UNSUCCESSFUL_FAIL",
        )
        return make_order_foreign_key() | {
            "payment_ts": rng.maybe(rng.time()),
            "payment_status": status,
            "amount": rng.one_of(5, 70),
        }

    def make_shipment() -> dict:
        status = rng.dirty(
            "DELIVERED", "DELIVERED", "UNDELIVERED", "LOST", "RTO", "RTO_DELIVERED"
        )
        return make_order_foreign_key() | {
            "shipment_ts": rng.maybe(rng.time()),
            "shipment_status": status,
        }

    def make_refund() -> dict:
        text_fields = {
            "refund_reason": rng.dirty("Late", "Broken", "Öde"),
            "refund_status": rng.dirty("OPEN", "DISPUTED"),
        }
        row = (
            make_order_foreign_key()
            | text_fields
            | {"refund_ts": rng.maybe(rng.time())}
        )
        return row | {"refund_amount": rng.one_of(10, 10, "99.95", -10, 0)}

    def make_line_item() -> dict:
        product_id = rng.dirty("P1", "2", "P3", "P4", "P5", "P6", "0")
        return {
            "order_id": rng.key(num_orders + 10),
            "product_id": product_id,
            "qty": rng.one_of(1, 1, 2, 0, -1, 40),
        }

    def make_review(review_id: int) -> dict:
        verdict = rng.dirty("FRAUD", "LEGIT", "UNSURE")
        return {
            "review_id": review_id,
            "order_id": rng.key(num_orders + 10),
            "reviewed_ts": rng.time(),
            "verdict": verdict,
        }

    def make_pilot_assignment() -> dict:
        pilot = rng.choices(
            ("coupon_limit", " Coupon_Limit", "manual_review", "new_user_otp"),
            (40, 10, 40, 1),
        )[0]
        arm = rng.dirty("CONTROL", "Treatment", "holdout")
        return {
            "user_id": rng.key(num_users),
            "pilot": pilot,
            "arm": arm,
            "assigned_ts": rng.time((-1, 0, 21)),
        }

    return {
        "shop_users": rng.table("user_id", num_users, make_user, (1, 1, 2)),
        "shop_sessions": rng.table(
            "session_id", num_sessions, make_session, (1, 1, 1, 2)
        ),
        "shop_orders": rng.table("order_id", num_orders, make_order, (1, 1, 2, 3)),
        "order_items": [make_line_item() for _ in range(1200)],
        "payments": rng.table("payment_id", 1500, make_payment),
        "shipments": rng.table("shipment_id", 600, make_shipment),
        "refunds": rng.table("refund_id", 500, make_refund),
        "coupons": _COUPONS,
        "product_docs": [
            {"doc_id": doc_id, "body": body}
            for doc_id, body in enumerate(_PRODUCT_DOCS)
        ],
        "case_reviews": [make_review(review_id) for review_id in range(400)],
        "pilot_assignments": [make_pilot_assignment() for _ in range(300)],
    }
