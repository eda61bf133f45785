"""The store's fixed code tables, and column expressions that name a code.

Codes are small closed sets, so they are carried as literal maps inside expressions
rather than joined as tables: no shuffle, no broadcast, and the lookup stays inside
whole-stage code generation. An id outside the set maps to null.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status names by id.
ORDER_STATUS = {0: "Pending", 1: "Processing", 2: "Shipped", 3: "Delivered", 4: "Cancelled"}
# Allowed order status moves (from, to); Delivered and Cancelled are final.
ALLOWED_MOVES = [(0, 1), (0, 4), (1, 2), (1, 4), (2, 3)]
# Payment status names by id.
PAYMENT_STATUS = {0: "Pending", 1: "Paid", 2: "Failed", 3: "Refunded", 4: "Partially refunded"}
# Payment attempt status names by id; 2 and 3 are failures.
ATTEMPT_STATUS = {1: "Captured", 2: "Declined", 3: "Gateway error", 4: "Pending"}
ATTEMPT_CAPTURED = 1
ATTEMPT_FAILURES = (2, 3)
# Decline reasons: id -> (code, processor code, retryable).
DECLINE_REASON = {
    1: ("INSUFFICIENT_FUNDS", "51", True),
    2: ("CARD_EXPIRED", "54", False),
    3: ("DO_NOT_HONOR", "05", True),
    4: ("SUSPECTED_FRAUD", "59", False),
    5: ("AUTHENTICATION_FAILED", "R1", True),
    6: ("LIMIT_EXCEEDED", "61", True),
    7: ("INVALID_ACCOUNT", "14", False),
    8: ("PROCESSOR_TIMEOUT", "91", True),
}
RETRYABLE_DECLINES = tuple(k for k, v in DECLINE_REASON.items() if v[2])
# Status change reasons by id.
CHANGE_REASON = {
    1: "ORDER_PLACED", 2: "PAYMENT_CAPTURED", 3: "PAYMENT_FAILED", 4: "CUSTOMER_REQUEST",
    5: "OUT_OF_STOCK", 6: "FRAUD_REVIEW_REJECTED", 7: "ADDRESS_UNDELIVERABLE",
    8: "HANDED_TO_CARRIER", 9: "CARRIER_DELIVERED", 10: "ADMIN_UPDATE",
}
REASON_PAYMENT_FAILED = 3
REASON_ADMIN_UPDATE = 10
# Return reasons and statuses, refund statuses.
RETURN_REASON = {1: "DAMAGED", 2: "WRONG_ITEM", 3: "NOT_AS_DESCRIBED", 4: "NO_LONGER_NEEDED",
                 5: "ARRIVED_LATE", 6: "QUALITY"}
RETURN_STATUS = {1: "Requested", 2: "Received", 3: "Refunded", 4: "Rejected"}
REFUND_STATUS = {1: "Pending", 2: "Succeeded", 3: "Failed"}
REFUND_SUCCEEDED = 2
# Payment method types and card brands.
METHOD_TYPE = {1: "Credit or debit card", 2: "PayPal", 3: "Apple Pay", 4: "Google Pay",
               5: "Bank account (ACH)"}
CARD_METHOD_TYPES = (1, 3, 4)
CARD_BRAND = {1: "Visa", 2: "Mastercard", 3: "American Express", 4: "Discover"}
# Discount kinds.
DISCOUNT_PERCENTAGE = 0
DISCOUNT_FIXED = 1
# Countries the store ships to.
SERVED_COUNTRIES = ["US", "CA", "GB", "AU", "IN", "NZ", "IE", "DE", "FR", "NL", "ES", "IT", "SE",
                    "JP", "SG", "MX", "BR", "ZA", "AE", "CH"]
# Orders with these payment statuses count as paid for sales reports.
PAID_PAYMENT_STATUSES = (1, 3, 4)
LOW_STOCK_LIMIT = 5


def name_of(mapping: dict, key: Column) -> Column:
    """Look ``key`` up in a literal map; unknown or null keys give null."""
    pairs = chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items())
    return F.try_element_at(F.create_map(*pairs), key.cast("int"))


def order_status_name(col: Column) -> Column:
    return name_of(ORDER_STATUS, col)


def payment_status_name(col: Column) -> Column:
    return name_of(PAYMENT_STATUS, col)


def decline_code(col: Column) -> Column:
    return name_of({k: v[0] for k, v in DECLINE_REASON.items()}, col)


def processor_code(col: Column) -> Column:
    return name_of({k: v[1] for k, v in DECLINE_REASON.items()}, col)


def is_allowed_move(from_col: Column, to_col: Column) -> Column:
    """True when (from, to) is an allowed order status move; false otherwise, also for nulls."""
    allowed = F.lit(False)
    for a, b in ALLOWED_MOVES:
        allowed = allowed | ((from_col == a) & (to_col == b))
    return F.coalesce(allowed, F.lit(False))


def next_status_ids(col: Column) -> Column:
    """Ascending array of statuses reachable in one allowed move; empty when none."""
    targets: dict[int, list[int]] = {}
    for a, b in ALLOWED_MOVES:
        targets.setdefault(a, []).append(b)
    expr = F.array().cast("array<smallint>")
    for a in sorted(targets, reverse=True):
        arr = F.array(*[F.lit(b).cast("smallint") for b in sorted(targets[a])])
        expr = F.when(col == a, arr).otherwise(expr)
    return expr
