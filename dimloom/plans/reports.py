"""Reports over the feeds and the warehouse: counts, distributions, usage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.functions.dates import first_of_month
from dimloom.operators.calendar import CALENDAR_END, CALENDAR_START, fiscal_calendar, in_calendar
from dimloom.operators.sizing import broadcast_if_small
from dimloom.operators.temporal import open_interval_join, point_in_time_join
from dimloom.plans.dimensions import CATALOGUE_ROWS
from dimloom.plans.model import Warehouse

# Day on which the activity reports count customers as active.
ACTIVE_AS_OF = dt.date(2025, 6, 30)
# Number of customers in the usage leaderboard.
TOP_USAGE_N = 10


def usage_revenue_by_region_service(usage: DataFrame) -> DataFrame:
    """Usage revenue and quantity by the region in force on the usage day and by service.

    ``usage`` is the usage fact with each row's version attributes and service.
    """
    return (usage.groupBy("region", "service_name")
            .agg(F.count_distinct("customer_id").alias("n_customers"),
                 F.sum("total_quantity").cast("decimal(18,3)").alias("total_quantity"),
                 F.sum("total_revenue").cast("decimal(18,4)").alias("total_revenue")))


def customer_metrics(customers: DataFrame) -> DataFrame:
    """Total, active, postpaid and prepaid customers as four metric rows."""
    t = F.col("customer_type")
    one = customers.agg(
        F.count(F.lit(1)).alias("Total Customers"),
        F.count_if(F.col("deactivation_date").isNull()).alias("Active Customers"),
        F.count_if(t == "Postpaid").alias("Postpaid Customers"),
        F.count_if(t == "Prepaid").alias("Prepaid Customers"))
    return one.unpivot([], one.columns, "metric", "value")


def record_counts(invoice_feed: DataFrame, cdrs: DataFrame) -> DataFrame:
    """Distinct invoices and usage records; re-deliveries count once."""
    bills = invoice_feed.select("billing_id").distinct().agg(F.count(F.lit(1)).alias("value"))
    calls = cdrs.select("cdr_id").distinct().agg(F.count(F.lit(1)).alias("value"))
    return (bills.select(F.lit("Billing Records").alias("metric"), "value")
            .unionByName(calls.select(F.lit("CDR Records").alias("metric"), "value")))


def postpaid_bill_counts(customers: DataFrame, assignments: DataFrame, plans: DataFrame,
                         invoices: DataFrame) -> DataFrame:
    """Each postpaid customer's current plan and bills across all plans (0 when none)."""
    post = customers.filter(F.col("customer_type") == "Postpaid").select("customer_id", "customer_name")
    current = assignments.filter(F.col("is_current")).select("customer_id", "product_id")
    codes = broadcast_if_small(plans.select("product_id", "product_code"), CATALOGUE_ROWS)
    bills = invoices.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_bills"))
    return (post.join(current, "customer_id").join(codes, "product_id")
            .join(bills, "customer_id", "left")
            .select("customer_id", "customer_name", "product_code",
                    F.coalesce(F.col("n_bills"), F.lit(0)).cast("long").alias("n_bills")))


def customer_distribution(customers: DataFrame) -> DataFrame:
    """Customers and active customers by type and region, largest group first."""
    g = customers.groupBy("customer_type", "region").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("deactivation_date").isNull()).alias("n_active"))
    return g.orderBy(F.desc("n_customers"), F.asc_nulls_last("customer_type"),
                     F.asc_nulls_last("region"))


def active_as_of(customers: DataFrame, as_of: dt.date = ACTIVE_AS_OF) -> DataFrame:
    """Customers not deactivated by ``as_of``; activation is not tested."""
    d = F.col("deactivation_date")
    return (customers.filter(d.isNull() | (d > F.lit(as_of)))
            .select("customer_id", "customer_type", "region"))


def postpaid_without_plan(customers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Active postpaid customers without a current plan assignment."""
    post = customers.filter((F.col("customer_type") == "Postpaid")
                            & F.col("deactivation_date").isNull())
    current = assignments.filter(F.col("is_current")).select("customer_id")
    return post.join(current, "customer_id", "left_anti").select("customer_id", "msisdn", "region")


def payment_status_summary(invoices: DataFrame) -> DataFrame:
    """Invoices, billed, paid and outstanding amounts by issue month and status."""
    g = invoices.groupBy(first_of_month(F.col("invoice_issued_date")).alias("issue_month"),
                         "payment_status").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.sum("total_charge").alias("_billed"), F.sum("amount_paid").alias("_paid"))
    return g.select("issue_month", "payment_status", "n_invoices",
                    F.col("_billed").cast("decimal(18,2)").alias("billed"),
                    F.col("_paid").cast("decimal(18,2)").alias("paid"),
                    (F.col("_billed") - F.col("_paid")).cast("decimal(18,2)").alias("outstanding"))


def top_usage_customers(records: DataFrame, n: int = TOP_USAGE_N) -> DataFrame:
    """The ``n`` customers with the highest usage revenue (all-null revenue ranks as 0).

    Per-customer sums are combined map-side, so a heavy customer costs one
    row per task; the top-n is taken per partition before the final merge.
    """
    per = records.groupBy("customer_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,4)").alias("revenue"),
        F.count(F.lit(1)).alias("n_records"))
    top = per.orderBy(F.desc("revenue"), F.asc("customer_id")).limit(n)
    w = Window.orderBy(F.desc("revenue"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "customer_id", "revenue", "n_records")


def hourly_network_load(records: DataFrame, services: DataFrame) -> DataFrame:
    """Records and quantity by service and start hour (known services only)."""
    svc = broadcast_if_small(services.select("service_id", "service_name"), CATALOGUE_ROWS)
    return (records.join(svc, "service_id")
            .groupBy("service_name", F.hour("usage_start").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum("quantity").cast("decimal(18,3)").alias("total_quantity")))


def late_arrivals(records: DataFrame) -> DataFrame:
    """Per usage month: records, records arriving after the next day, worst delay."""
    delay = F.datediff(F.to_date("received_at"), F.to_date("usage_start"))
    return (records.select(first_of_month(F.to_date("usage_start")).alias("month"),
                           delay.alias("_delay"))
            .groupBy("month").agg(F.count(F.lit(1)).alias("n_records"),
                                  F.count_if(F.col("_delay") > 1).alias("n_late"),
                                  F.max("_delay").cast("int").alias("max_delay_days")))


def usage_outside_active_dates(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Usage of each customer dated before activation or on/after deactivation.

    Records are reduced to one row per customer and day before the join, so
    a customer with a large share of all usage does not make a hot join key.
    """
    daily = (records.groupBy("customer_id", F.to_date("usage_start").alias("d"))
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_r")))
    c = customers.select("customer_id", "activation_date", "deactivation_date")
    outside = ((F.col("d") < F.col("activation_date"))
               | (F.col("deactivation_date").isNotNull() & (F.col("d") >= F.col("deactivation_date"))))
    return (daily.join(c, "customer_id").filter(outside)
            .groupBy("customer_id")
            .agg(F.sum("_n").alias("n_records"),
                 F.sum("_r").cast("decimal(18,4)").alias("total_revenue")))


def fiscal_periods_of_issue_dates(invoice_feed: DataFrame) -> DataFrame:
    """Fiscal month, quarter and year of every distinct invoice issue date."""
    days = invoice_feed.select("invoice_issued_date").distinct()
    return fiscal_calendar(days, "invoice_issued_date")


def invoice_versions(invoices: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each invoice with the customer version in force on its issue date."""
    v = dim_customer.select("customer_id", "effective_from", "effective_to", "region", "customer_type")
    j = point_in_time_join(invoices.select("billing_id", "customer_id", "invoice_issued_date"),
                           v, "customer_id", "invoice_issued_date")
    return j.select("billing_id", "customer_id", "invoice_issued_date", "effective_from",
                    "region", "customer_type")


def invoice_assignments(invoices: DataFrame, assignments: DataFrame) -> DataFrame:
    """Every assignment of the invoice's customer covering its issue date."""
    a = assignments.select("cust_prod_id", "customer_id", "product_id", "start_date", "end_date")
    j = open_interval_join(invoices.select("billing_id", "customer_id", "invoice_issued_date"),
                           a, "customer_id", "invoice_issued_date")
    return j.select("billing_id", "cust_prod_id", "customer_id", "product_id", "invoice_issued_date")


def unmatched_invoices(invoices: DataFrame, assignments: DataFrame) -> DataFrame:
    """Invoices matching no assignment, or several, on their issue date."""
    matches = (invoice_assignments(invoices, assignments)
               .groupBy("billing_id").agg(F.count(F.lit(1)).alias("_m")))
    j = (invoices.select("billing_id", "customer_id", "invoice_issued_date")
         .join(matches, "billing_id", "left")
         .withColumn("n_matches", F.coalesce(F.col("_m"), F.lit(0)).cast("long")))
    return (j.filter(F.col("n_matches") != 1)
            .select("billing_id", "customer_id", "invoice_issued_date", "n_matches",
                    F.when(F.col("n_matches") == 0, F.lit("unmatched"))
                    .otherwise(F.lit("multiple")).alias("problem")))


def calendar_coverage(assignments: DataFrame, invoices: DataFrame, records: DataFrame,
                      cal_start: dt.date = CALENDAR_START,
                      cal_end: dt.date = CALENDAR_END) -> DataFrame:
    """Distinct dates outside the calendar per source column, with row counts."""
    sources = [
        ("subscription_feed.start_date", assignments, F.col("start_date")),
        ("subscription_feed.end_date", assignments, F.col("end_date")),
        ("invoice_feed.invoice_issued_date", invoices, F.col("invoice_issued_date")),
        ("cdrs.usage_start", records, F.to_date("usage_start")),
    ]
    parts = []
    for name, df, d in sources:
        parts.append(df.select(d.alias("outside_date"))
                     .filter(F.col("outside_date").isNotNull()
                             & ~in_calendar(F.col("outside_date"), cal_start, cal_end))
                     .groupBy("outside_date").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("source_column"), "outside_date", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_usage_revenue_by_region_service(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return usage_revenue_by_region_service(w.usage_in_force)


def run_customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_metrics(Warehouse.from_dir(spark, source_dir).clean_customer)


def run_record_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return record_counts(w.feeds.invoice_feed, w.feeds.cdrs)


def run_postpaid_bill_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return postpaid_bill_counts(w.clean_customer, w.clean_assignment, w.feeds.tariff_plan,
                                w.clean_invoice)


def run_customer_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_distribution(Warehouse.from_dir(spark, source_dir).clean_customer)


def run_active_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_as_of(Warehouse.from_dir(spark, source_dir).clean_customer)


def run_postpaid_without_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return postpaid_without_plan(w.clean_customer, w.clean_assignment)


def run_payment_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_status_summary(Warehouse.from_dir(spark, source_dir).clean_invoice)


def run_top_usage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_usage_customers(Warehouse.from_dir(spark, source_dir).clean_cdr)


def run_hourly_network_load(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return hourly_network_load(w.clean_cdr, w.feeds.network_service)


def run_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrivals(Warehouse.from_dir(spark, source_dir).clean_cdr)


def run_usage_outside_active_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return usage_outside_active_dates(w.clean_cdr, w.clean_customer)


def run_fiscal_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return fiscal_periods_of_issue_dates(Warehouse.from_dir(spark, source_dir).feeds.invoice_feed)


def run_point_in_time_join(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return invoice_versions(w.clean_invoice, w.versions)


def run_open_interval_join(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return invoice_assignments(w.clean_invoice, w.clean_assignment)


def run_unmatched_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return unmatched_invoices(w.clean_invoice, w.clean_assignment)


def run_calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.from_dir(spark, source_dir)
    return calendar_coverage(w.clean_assignment, w.clean_invoice, w.clean_cdr)


# Relative standard error of the distinct-customer estimate.
DISTINCT_RSD = 0.01
# Rank accuracy of the usage percentiles (rank error at most n / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_active_subscribers(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++) and exact records per day and service."""
    return (records.groupBy(F.to_date("usage_start").alias("usage_date"), "service_id")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"),
                 F.count(F.lit(1)).alias("n_records")))


def usage_quantiles(records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of record quantity per service.

    ``percentile_approx`` returns values from the data and merges partial
    summaries across tasks, so a dominant service is not sorted in one task.
    """
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    g = (records.filter(F.col("quantity").isNotNull()).groupBy("service_id")
         .agg(F.count(F.lit(1)).alias("n_records"), q.alias("_q")))
    return g.select("service_id", "n_records",
                    *[F.col("_q")[i].cast("decimal(12,3)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# Rows shown per table by the load smoke check.
PREVIEW_ROWS = 3


def table_preview(tables: dict[str, tuple[DataFrame, list[str]]], n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` rows of each table in key order, each rendered as JSON."""
    parts = []
    for name, (df, keys) in tables.items():
        top = df.orderBy(*keys).limit(n)
        w = Window.orderBy(*keys)
        parts.append(top.select(F.lit(name).alias("table_name"),
                                F.row_number().over(w).cast("int").alias("position"),
                                F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                                          {"ignoreNullFields": "false"}).alias("row_json")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_tables(w: Warehouse) -> dict[str, tuple[DataFrame, list[str]]]:
    """The seven published tables with their key columns."""
    from dimloom.sources.schemas import WAREHOUSE_KEYS
    return {
        "dim_date": (w.dim_date, WAREHOUSE_KEYS["dim_date"]),
        "dim_product": (w.dim_product, WAREHOUSE_KEYS["dim_product"]),
        "dim_service": (w.dim_service, WAREHOUSE_KEYS["dim_service"]),
        "dim_customer": (w.dim_customer, WAREHOUSE_KEYS["dim_customer"]),
        "dim_customer_product": (w.dim_customer_product, WAREHOUSE_KEYS["dim_customer_product"]),
        "fact_billing": (w.fact_billing, WAREHOUSE_KEYS["fact_billing"]),
        "fact_usage": (w.fact_usage, WAREHOUSE_KEYS["fact_usage"]),
    }


def run_approx_active_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_active_subscribers(Warehouse.from_dir(spark, source_dir).clean_cdr)


def run_usage_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return usage_quantiles(Warehouse.from_dir(spark, source_dir).clean_cdr)


def run_table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_preview(warehouse_tables(Warehouse.from_dir(spark, source_dir)))
