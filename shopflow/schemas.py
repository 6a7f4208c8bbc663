"""Column names and schemas of the shop tables."""

from __future__ import annotations

# The nine fields of a raw log line, in file order.
LOG_FIELDS = [
    "event_time", "event_type", "product_id", "category_id", "category_code",
    "brand", "price", "user_id", "user_session",
]

# Columns of the landed event table shop_events.
EVENT_COLUMNS = LOG_FIELDS + ["received_at"]

# Columns that identify one event across its repeated deliveries.
EVENT_IDENTITY = LOG_FIELDS

EVENTS_SCHEMA = (
    "event_time timestamp, event_type string, product_id bigint, category_id bigint, "
    "category_code string, brand string, price double, user_id bigint, "
    "user_session string, received_at timestamp"
)

LOG_LINES_SCHEMA = "source_file string, line_no bigint, line string"

CATALOG_SCHEMA = (
    "product_id bigint, category_id bigint, category_code string, brand string, "
    "list_price double, added_at timestamp"
)

LANDED_SCHEMA = (
    "source_file string, line_no bigint, event_time timestamp, event_date date, "
    "event_type string, product_id int, category_id bigint, category_code string, "
    "brand string, price double, user_id bigint, user_session string"
)

# Line statuses, in the order they are tested.
STATUS_BAD_FIELD_COUNT = "bad_field_count"
STATUS_BAD_PRODUCT_ID = "bad_product_id"
STATUS_BAD_PRICE = "bad_price"
STATUS_OK = "ok"

ALL_BRANDS = "all"
