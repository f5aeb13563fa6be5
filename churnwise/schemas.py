"""Declared schemas: every table is read with one of these, nothing is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_LINES = StructType(
    [
        StructField("invoice", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", LongType()),
        StructField("invoice_date", TimestampNTZType()),
        StructField("price", DoubleType()),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
    ]
)

CLEAN_LINES = StructType(
    [
        StructField("invoice", StringType()),
        StructField("stock_code", StringType()),
        StructField("customer_id", LongType()),
        StructField("price", DoubleType()),
        StructField("quantity", LongType()),
        StructField("description", StringType()),
        StructField("invoice_date", TimestampNTZType()),
        StructField("country", StringType()),
        StructField("total_amount", DoubleType()),
        StructField("is_return", BooleanType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("day_of_week", StringType()),
        StructField("hour", IntegerType()),
        StructField("invoice_date_only", DateType()),
    ]
)

PREDICTORS = (
    "recency",
    "frequency",
    "monetary_net",
    "monetary_gross",
    "unique_products",
    "avg_items_per_basket",
    "avg_units_per_line",
    "days_as_customer",
    "purchase_velocity",
    "avg_days_between_purchases",
    "n_return_invoices",
    "return_amount",
    "return_rate",
    "has_returns",
)

CUSTOMER_FEATURES = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("recency", LongType()),
        StructField("frequency", LongType()),
        StructField("monetary_net", DoubleType()),
        StructField("monetary_gross", DoubleType()),
        StructField("unique_products", LongType()),
        StructField("first_purchase_date", TimestampNTZType()),
        StructField("last_purchase_date", TimestampNTZType()),
        StructField("avg_items_per_basket", DoubleType()),
        StructField("avg_units_per_line", DoubleType()),
        StructField("days_as_customer", LongType()),
        StructField("purchase_velocity", DoubleType()),
        StructField("avg_days_between_purchases", DoubleType()),
        StructField("n_return_invoices", LongType()),
        StructField("return_amount", DoubleType()),
        StructField("return_rate", DoubleType()),
        StructField("has_returns", BooleanType()),
        StructField("churned", IntegerType()),
    ]
)

CUSTOMER_SEGMENTS = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("segment", IntegerType()),
        StructField("segment_name", StringType()),
        StructField("recency", LongType()),
        StructField("frequency", LongType()),
        StructField("monetary_gross", DoubleType()),
        StructField("churned", IntegerType()),
    ]
)

SEGMENT_PROFILES = StructType(
    [
        StructField("segment", IntegerType()),
        StructField("recency_mean", DoubleType()),
        StructField("recency_median", DoubleType()),
        StructField("frequency_mean", DoubleType()),
        StructField("frequency_median", DoubleType()),
        StructField("monetary_mean", DoubleType()),
        StructField("monetary_median", DoubleType()),
        StructField("churn_rate", DoubleType()),
        StructField("customer_count", LongType()),
        StructField("composite_score", DoubleType()),
        StructField("segment_name", StringType()),
        StructField("recommendation", StringType()),
    ]
)

EVALUATION_RECORD = StructType(
    [
        StructField("model", StringType()),
        StructField("accuracy", DoubleType()),
        StructField("precision", DoubleType()),
        StructField("recall", DoubleType()),
        StructField("f1_score", DoubleType()),
        StructField("roc_auc", DoubleType()),
        StructField("cv_roc_auc", DoubleType()),
        StructField("best_params", MapType(StringType(), StringType())),
        StructField("confusion_matrix", ArrayType(ArrayType(LongType()))),
    ]
)

FEATURE_MANIFEST = StructType(
    [
        StructField("feature_names", ArrayType(StringType())),
        StructField("n_features", IntegerType()),
    ]
)

PROFILE_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("requested_by", StringType()),
    ]
)

PERSONA_PLAYBOOK = StructType(
    [
        StructField("persona_rank", IntegerType()),
        StructField("segment_name", StringType()),
        StructField("recommendation", StringType()),
    ]
)

ADMIN_CODES = StructType(
    [
        StructField("stock_code", StringType()),
        StructField("reason", StringType()),
    ]
)

SEARCH_SPACE = StructType(
    [
        StructField("model", StringType()),
        StructField("parameter", StringType()),
        StructField("distribution", StringType()),
        StructField("low", DoubleType()),
        StructField("high", DoubleType()),
        StructField("choices", ArrayType(StringType())),
    ]
)

TABLE_SCHEMAS = {
    "invoice_lines": RAW_LINES,
    "profile_requests": PROFILE_REQUESTS,
    "persona_playbook": PERSONA_PLAYBOOK,
    "admin_codes": ADMIN_CODES,
    "search_space": SEARCH_SPACE,
}
