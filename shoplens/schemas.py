"""Declared schemas of the input tables and the stable outputs."""

from pyspark.sql import types as T

RAW_EVENT_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

SHOP_EVENTS = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("session_duration_minutes", T.DoubleType()),
        T.StructField("pages_viewed", T.LongType()),
        T.StructField("is_returning_customer", T.BooleanType()),
        T.StructField("delivery_time_days", T.LongType()),
        T.StructField("customer_rating", T.DoubleType()),
    ]
)

CHAT_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

CHAT_SAVES = T.StructType(
    [
        T.StructField("save_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

CHAT_QUESTIONS = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("history_id", T.StringType()),
        T.StructField("asked_at", T.TimestampNTZType()),
        T.StructField("question", T.StringType()),
        T.StructField("sections", T.ArrayType(T.StringType())),
    ]
)

TABLE_SCHEMAS = {
    "shop_events": SHOP_EVENTS,
    "order_lines": ORDER_LINES,
    "chat_files": CHAT_FILES,
    "chat_saves": CHAT_SAVES,
    "chat_questions": CHAT_QUESTIONS,
}

# The seven session features used for clustering, in model order.
SESSION_FEATURES = [
    "event_count",
    "unique_products",
    "cart_count",
    "purchase_count",
    "session_duration_min",
    "purchase_amount",
    "unique_categories",
]

# The eleven customer features used for clustering, in model order.
CUSTOMER_FEATURES = [
    "total_amount",
    "age",
    "gender_code",
    "returning_code",
    "session_duration_minutes",
    "pages_viewed",
    "delivery_time_days",
    "customer_rating",
    "discount_rate",
    "pages_per_minute",
    "is_weekend",
]
