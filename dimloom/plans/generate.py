"""Seeded load-test tables of any size with the warehouse's distributions.

Every draw is a hash of (seed, column tag, row id) (see
:mod:`dimloom.functions.draws`), so the same seed and size give the same
rows at any partitioning, and a lost partition is recomputed identically.
Rows start from ``spark.range``, so generation is spread over all tasks.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.functions.dates import ntz
from dimloom.functions.draws import uniform_index, uniform_unit
from dimloom.functions.strings import CUSTOMER_TYPES
from dimloom.operators.calendar import CALENDAR_START
from dimloom.operators.sampling import random_pick
from dimloom.operators.sizing import broadcast_if_small
from dimloom.plans.billing import billing_periods
from dimloom.plans.dimensions import CATALOGUE_ROWS
from dimloom.plans.model import Warehouse

# Day the generated tables end at, and the default seed.
GENERATE_AS_OF = dt.date(2025, 9, 10)
DEFAULT_SEED = 42
# The region that draws half of all customers; the others share the rest.
MAIN_REGION = "Capital"
MAIN_REGION_SHARE = 0.5
PREPAID_SHARE = 0.7
DEACTIVATED_SHARE = 0.1
MAX_DEACTIVATION_DAYS = 100
# Generated phone numbers: this prefix, then the id zero-padded to 10 digits.
MSISDN_PREFIX = "79"
MSISDN_ID_DIGITS = 10
# Invoices: extra charge range, outcome shares and payment delay.
EXTRA_CHARGE_MIN, EXTRA_CHARGE_MAX = 10, 199
UNPAID_SHARE, PARTIAL_SHARE = 0.1, 0.1
PARTIAL_PAID = Decimal("0.8")
MAX_PAYMENT_DELAY_DAYS = 14
# Usage records: window, session length and quantities by service.
CDR_WINDOW_DAYS = 90
MAX_SESSION_SECONDS = 7199
CDR_SERVICES = ("Voice", "Data", "SMS")
MAX_QUANTITY = {"Voice": 120, "Data": 500, "SMS": 1}
PRICE_FACTOR_STEPS = 41  # factors 0.80, 0.81, ... 1.20


def _pick_weighted(u: Column, values: list[str], weights: list[float]) -> Column:
    out = F.lit(values[-1])
    acc = 0.0
    branches = []
    for v, w in zip(values[:-1], weights[:-1]):
        acc += w
        branches.append((acc, v))
    for bound, v in reversed(branches):
        out = F.when(u < F.lit(bound), F.lit(v)).otherwise(out)
    return out


def region_weights(regions: list[str]) -> tuple[list[str], list[float]]:
    """The main region draws half; the other regions share the rest equally."""
    regions = sorted(regions)
    if not regions:
        return [], []
    main = MAIN_REGION if MAIN_REGION in regions else regions[0]
    others = [r for r in regions if r != main]
    if not others:
        return [main], [1.0]
    rest = (1.0 - MAIN_REGION_SHARE) / len(others)
    return [main, *others], [MAIN_REGION_SHARE, *[rest] * len(others)]


def generate_customers(spark: SparkSession, n: int, regions: list[str],
                       as_of: dt.date = GENERATE_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """Customers 1..n with the project's distributions."""
    if n >= 10 ** MSISDN_ID_DIGITS:
        raise ValueError("too many customers for one-to-one phone numbers")
    names, weights = region_weights(regions)
    ids = spark.range(1, n + 1).select(F.col("id").alias("customer_id"))
    cid = F.col("customer_id")
    span = (as_of - CALENDAR_START).days  # activation from the start to as_of - 1
    activation = F.date_add(F.lit(CALENDAR_START),
                            F.floor(uniform_unit(seed, "activation", cid) * span).cast("int"))
    back = 1 + F.floor(uniform_unit(seed, "deactivation_days", cid) * MAX_DEACTIVATION_DAYS).cast("int")
    deact = F.greatest(F.date_sub(F.lit(as_of), back), activation)
    id_text = cid.cast("string")
    return ids.select(
        cid,
        F.concat(F.lit(MSISDN_PREFIX), F.lpad(id_text, MSISDN_ID_DIGITS, "0")).alias("msisdn"),
        F.concat(F.lit("Customer_"), F.when(F.length(id_text) < 5, F.lpad(id_text, 5, "0"))
                 .otherwise(id_text)).alias("customer_name"),
        _pick_weighted(uniform_unit(seed, "region", cid), names, weights).alias("region"),
        F.when(uniform_unit(seed, "type", cid) < PREPAID_SHARE, F.lit("Prepaid"))
        .otherwise(F.lit("Postpaid")).alias("customer_type"),
        activation.alias("activation_date"),
        F.when(uniform_unit(seed, "deactivated", cid) < DEACTIVATED_SHARE, deact)
        .cast("date").alias("deactivation_date"))


def generate_subscriptions(customers: DataFrame, plans: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One plan of the customer's own type for the whole tenure."""
    typed = customers.filter(F.col("customer_type").isin(*CUSTOMER_TYPES))
    # The catalogue is small and fixed: number its plans within each type.
    w = Window.partitionBy("product_type").orderBy("product_id")
    numbered = plans.select("product_id", F.col("product_type").alias("customer_type"),
                            (F.row_number().over(w) - 1).alias("_i"),
                            F.count(F.lit(1)).over(Window.partitionBy("product_type")).alias("_k"))
    sizes = broadcast_if_small(numbered.select("customer_type", "_k").distinct(), CATALOGUE_ROWS)
    picks = broadcast_if_small(numbered.select("customer_type", "_i", "product_id"), CATALOGUE_ROWS)
    drawn = (typed.join(sizes, "customer_type")
             .withColumn("_i", uniform_index(seed, "plan", F.col("_k"), F.col("customer_id"))))
    return (drawn.join(picks, ["customer_type", "_i"])
            .select(F.col("customer_id").alias("cust_prod_id"), "customer_id", "product_id",
                    F.col("activation_date").alias("start_date"),
                    F.col("deactivation_date").alias("end_date")))


def generate_invoices(periods: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One invoice per billing period with seeded charge and payment outcome."""
    month_no = F.year("billing_period_start") * 100 + F.month("billing_period_start")
    bid = (F.col("cust_prod_id") * 1_000_000 + month_no).cast("long")
    extra = EXTRA_CHARGE_MIN + uniform_index(seed, "extra", EXTRA_CHARGE_MAX - EXTRA_CHARGE_MIN + 1, bid)
    charge = (F.col("monthly_fee") + extra.cast("decimal(10,0)")).cast("decimal(12,2)")
    u = uniform_unit(seed, "outcome", bid)
    paid = (F.when(u < UNPAID_SHARE, F.lit(Decimal("0")))
            .when(u < UNPAID_SHARE + PARTIAL_SHARE, F.round(charge * F.lit(PARTIAL_PAID), 2))
            .otherwise(charge)).cast("decimal(12,2)")
    delay = uniform_index(seed, "delay", MAX_PAYMENT_DELAY_DAYS + 1, bid).cast("int")
    return periods.select(
        bid.alias("billing_id"), "cust_prod_id", "customer_id", "billing_period_start",
        "billing_period_end", charge.alias("total_charge"), paid.alias("amount_paid"),
        F.when(u >= UNPAID_SHARE, F.date_add("invoice_issued_date", delay)).alias("payment_date"),
        "invoice_issued_date")


def generate_cdrs(spark: SparkSession, n: int, customers: DataFrame, services: DataFrame,
                  as_of: dt.date = GENERATE_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """Usage records 1..n for customers active at ``as_of`` over the 90 days before it."""
    d = F.col("deactivation_date")
    active = customers.filter(d.isNull() | (d > F.lit(as_of))).select("customer_id")
    svc = services.filter(F.col("service_name").isin(*CDR_SERVICES)).select(
        "service_id", "service_name", "unit_price")
    w = Window.orderBy("service_name")
    # Three fixed services: numbering them in one task is bounded work.
    numbered = broadcast_if_small(svc.withColumn("_s", F.row_number().over(w) - 1), CATALOGUE_ROWS)
    k = len(CDR_SERVICES)
    ids = spark.range(1, n + 1).select(F.col("id").alias("cdr_id"))
    picked = random_pick(ids, "cdr_id", active, "customer_id", seed, "customer", "customer_id")
    cid = F.col("cdr_id")
    with_svc = picked.withColumn("_s", uniform_index(seed, "service", k, cid)).join(numbered, "_s")
    start0 = dt.datetime.combine(as_of - dt.timedelta(days=CDR_WINDOW_DAYS), dt.time())
    window_s = CDR_WINDOW_DAYS * 86_400
    start = F.timestamp_add("SECOND", uniform_index(seed, "start", window_s, cid),
                            ntz(start0))
    length = uniform_index(seed, "length", MAX_SESSION_SECONDS + 1, cid)
    max_q = F.lit(1)
    for name, m in MAX_QUANTITY.items():
        max_q = F.when(F.col("service_name") == name, F.lit(m)).otherwise(max_q)
    qty = (1 + uniform_index(seed, "quantity", max_q, cid)).cast("decimal(12,3)")
    factor = (F.lit(Decimal("0.80")) + uniform_index(seed, "factor", PRICE_FACTOR_STEPS, cid)
              .cast("decimal(4,0)") * F.lit(Decimal("0.01")))
    charge = F.round(qty * F.col("unit_price") * factor, 4).cast("decimal(10,4)")
    return with_svc.select(
        "cdr_id", "customer_id", "service_id", start.alias("usage_start"),
        F.timestamp_add("SECOND", length, start).alias("usage_end"),
        qty.alias("quantity"), charge.alias("charge"))


def feed_regions(w: Warehouse) -> list[str]:
    """Cleaned regions present in the CRM feed (a handful of values)."""
    rows = w.clean_customer.filter(F.col("region").isNotNull()).select("region").distinct().collect()
    return [r["region"] for r in rows]


def run_generate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    n = w.feeds.subscriber_feed.select("customer_id").distinct().count()
    return generate_customers(spark, n, feed_regions(w))


def run_generate_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return generate_subscriptions(w.clean_customer, w.feeds.tariff_plan)


def run_generate_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    periods = billing_periods(w.clean_assignment, w.feeds.tariff_plan, w.feeds.subscriber_feed)
    return generate_invoices(periods)


def run_generate_cdrs(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    n = w.feeds.cdrs.select("cdr_id").distinct().count()
    return generate_cdrs(spark, n, w.clean_customer, w.feeds.network_service)


def run_random_pick(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    d = F.col("deactivation_date")
    candidates = w.clean_customer.filter(d.isNull() | (d > F.lit(GENERATE_AS_OF)))
    events = w.feeds.cdrs.select("cdr_id").distinct()
    return random_pick(events, "cdr_id", candidates, "customer_id", DEFAULT_SEED,
                       "customer", "picked_customer_id")
