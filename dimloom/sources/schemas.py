"""Declared schemas of the raw feeds and of the warehouse tables.

Feeds are always read under these schemas; a file whose columns differ is
rejected rather than read with silent nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TARIFF_PLAN = struct(
    ("product_id", LONG), ("product_code", STR), ("product_name", STR),
    ("product_type", STR), ("monthly_fee", dec(10, 2)))

NETWORK_SERVICE = struct(
    ("service_id", LONG), ("service_name", STR), ("unit_of_measure", STR),
    ("unit_price", dec(10, 4)))

SUBSCRIBER_FEED = struct(
    ("customer_id", LONG), ("msisdn", STR), ("customer_name", STR),
    ("region", STR), ("customer_type", STR), ("activation_date", DATE),
    ("deactivation_date", DATE), ("last_updated", TS), ("extracted_at", TS))

SUBSCRIPTION_FEED = struct(
    ("cust_prod_id", LONG), ("customer_id", LONG), ("product_id", LONG),
    ("start_date", DATE), ("end_date", DATE), ("last_updated", TS),
    ("extracted_at", TS))

INVOICE_FEED = struct(
    ("billing_id", LONG), ("customer_id", LONG), ("billing_period_start", DATE),
    ("billing_period_end", DATE), ("total_charge", dec(12, 2)),
    ("amount_paid", dec(12, 2)), ("payment_date", DATE),
    ("invoice_issued_date", DATE), ("extracted_at", TS))

CDRS = struct(
    ("cdr_id", LONG), ("customer_id", LONG), ("service_id", LONG),
    ("usage_start", TS), ("usage_end", TS), ("quantity", dec(12, 3)),
    ("charge", dec(10, 4)), ("received_at", TS))

FEEDS: dict[str, T.StructType] = {
    "tariff_plan": TARIFF_PLAN,
    "network_service": NETWORK_SERVICE,
    "subscriber_feed": SUBSCRIBER_FEED,
    "subscription_feed": SUBSCRIPTION_FEED,
    "invoice_feed": INVOICE_FEED,
    "cdrs": CDRS,
}

# Source system that delivers each feed, recorded on staged rows.
SOURCE_SYSTEMS: dict[str, str] = {
    "tariff_plan": "CRM",
    "subscriber_feed": "CRM",
    "subscription_feed": "CRM",
    "invoice_feed": "BILLING",
    "network_service": "NETWORK",
    "cdrs": "NETWORK",
}

# Column that rises with delivery, used as the high-water mark of each feed.
MARK_COLUMNS: dict[str, str] = {
    "subscriber_feed": "extracted_at",
    "subscription_feed": "extracted_at",
    "invoice_feed": "extracted_at",
    "cdrs": "received_at",
}

DIM_CUSTOMER = struct(
    ("cust_sk", LONG), ("customer_id", LONG), ("msisdn", STR), ("region", STR),
    ("customer_type", STR), ("effective_from", DATE), ("effective_to", DATE),
    ("is_current", BOOL))

FACT_USAGE = struct(
    ("usage_sk", LONG), ("customer_id", LONG), ("cust_sk", LONG),
    ("service_id", LONG), ("service_sk", LONG), ("date_sk", INT),
    ("total_quantity", dec(12, 3)), ("total_revenue", dec(12, 4)))

FACT_BILLING = struct(
    ("billing_sk", LONG), ("billing_id", LONG), ("cust_prod_id", LONG),
    ("cust_sk", LONG), ("cust_prod_sk", LONG), ("date_sk", INT),
    ("total_charge", dec(12, 2)), ("amount_paid", dec(12, 2)),
    ("payment_status", STR))

# Natural keys of the published warehouse tables, in key order.
WAREHOUSE_KEYS: dict[str, list[str]] = {
    "dim_date": ["date_sk"],
    "dim_product": ["product_id"],
    "dim_service": ["service_id"],
    "dim_customer": ["customer_id", "effective_from"],
    "dim_customer_product": ["cust_prod_id", "effective_from"],
    "fact_billing": ["billing_id", "cust_prod_id"],
    "fact_usage": ["customer_id", "service_id", "date_sk"],
}
