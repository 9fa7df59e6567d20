"""The warehouse's data-quality rules, the quality report and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.dates import date_key
from dimloom.functions.strings import CUSTOMER_TYPES
from dimloom.operators.calendar import in_calendar
from dimloom.operators.sizing import broadcast_if_small
from dimloom.plans.dimensions import CATALOGUE_ROWS
from dimloom.operators.quality import (
    DomainRule, check_domain, check_foreign_key, check_not_null, check_unique, union_all)
from dimloom.plans.model import Warehouse
from dimloom.plans.reports import postpaid_without_plan, unmatched_invoices
from dimloom.sources.store import replace_table

# Required columns of each raw feed.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "subscriber_feed": ("msisdn", "customer_name", "region", "customer_type", "activation_date"),
    "subscription_feed": ("customer_id", "product_id", "start_date"),
    "invoice_feed": ("customer_id", "billing_period_start", "billing_period_end", "total_charge",
                     "amount_paid", "invoice_issued_date"),
    "cdrs": ("customer_id", "service_id", "usage_start", "usage_end", "quantity", "charge"),
}

# Declared value sets and lengths of the customer and plan tables.
CUSTOMER_DOMAIN = (
    DomainRule("type_domain", "customer_type", allowed=CUSTOMER_TYPES),
    DomainRule("msisdn_length", "msisdn", max_length=15),
    DomainRule("name_length", "customer_name", max_length=100),
    DomainRule("region_length", "region", max_length=50),
)
PLAN_DOMAIN = (
    DomainRule("product_type_domain", "product_type", allowed=CUSTOMER_TYPES),
    DomainRule("code_length", "product_code", max_length=10),
)

# (child table, child id, reference column, parent table, parent key)
FOREIGN_KEYS = (
    ("subscription_feed", "cust_prod_id", "customer_id", "subscriber_feed", "customer_id"),
    ("subscription_feed", "cust_prod_id", "product_id", "tariff_plan", "product_id"),
    ("invoice_feed", "billing_id", "customer_id", "subscriber_feed", "customer_id"),
    ("cdrs", "cdr_id", "customer_id", "subscriber_feed", "customer_id"),
    ("cdrs", "cdr_id", "service_id", "network_service", "service_id"),
)


def not_null_checks(w: Warehouse) -> DataFrame:
    return union_all([check_not_null(w.feeds[t], t, cols) for t, cols in REQUIRED_COLUMNS.items()])


def unique_rules(w: Warehouse) -> list[tuple[str, DataFrame, list[str]]]:
    """(table, rows, key) for every primary and unique key rule."""
    return [
        ("subscriber_feed", w.clean_customer, ["customer_id"]),
        ("subscriber_feed", w.clean_customer, ["msisdn"]),
        ("tariff_plan", w.feeds.tariff_plan, ["product_id"]),
        ("tariff_plan", w.feeds.tariff_plan, ["product_code"]),
        ("network_service", w.feeds.network_service, ["service_id"]),
        ("network_service", w.feeds.network_service, ["service_name"]),
        ("cdrs", w.feeds.cdrs, ["cdr_id"]),
    ]


def unique_checks(w: Warehouse) -> DataFrame:
    return union_all([check_unique(df, t, k) for t, df, k in unique_rules(w)])


def domain_checks(w: Warehouse) -> DataFrame:
    return (check_domain(w.clean_customer, "subscriber_feed", "customer_id", CUSTOMER_DOMAIN)
            .unionByName(check_domain(w.feeds.tariff_plan, "tariff_plan", "product_id", PLAN_DOMAIN)))


def foreign_key_checks(w: Warehouse) -> DataFrame:
    return union_all([check_foreign_key(w.feeds[c], c, cid, col, w.feeds[p], pk)
                      for c, cid, col, p, pk in FOREIGN_KEYS])


def _rule_rows(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(rules, "rule string, severity string")


def quality_report(w: Warehouse) -> DataFrame:
    """Failure counts of every rule, zero counts included."""
    spark = w.spark
    nn = not_null_checks(w).select(
        F.concat(F.lit("not_null:"), "table_name", F.lit("."), "column_name").alias("rule"),
        F.col("n_null").alias("n_failed"))
    uq = unique_checks(w).groupBy(
        F.concat(F.lit("unique:"), "table_name", F.lit("."), "key_columns").alias("rule")
    ).agg(F.count(F.lit(1)).alias("n_failed"))
    dm = domain_checks(w).groupBy(F.concat(F.lit("domain:"), "rule").alias("rule")) \
        .agg(F.count(F.lit(1)).alias("n_failed"))
    fk = foreign_key_checks(w).groupBy(
        F.concat(F.lit("fk:"), "child_table", F.lit("."), "child_column").alias("rule")
    ).agg(F.sum("n_rows").alias("n_failed"))
    # Both usage rules in one pass over the cleaned records.
    services = broadcast_if_small(w.feeds.network_service.select(
        "service_id", F.lit(True).alias("_known")), CATALOGUE_ROWS)
    cdr_rules = (w.clean_cdr.join(services, "service_id", "left")
                 .agg(F.count_if(~in_calendar(F.to_date("usage_start"), w.cal_start, w.cal_end))
                      .alias("cdr_outside_calendar"),
                      F.count_if(F.col("_known").isNull()).alias("cdr_unknown_service"))
                 .unpivot([], ["cdr_outside_calendar", "cdr_unknown_service"], "rule", "n_failed"))
    no_plan = postpaid_without_plan(w.clean_customer, w.clean_assignment) \
        .agg(F.count(F.lit(1)).alias("n_failed")).select(F.lit("postpaid_without_plan").alias("rule"), "n_failed")
    um = unmatched_invoices(w.clean_invoice, w.clean_assignment).agg(
        F.count_if(F.col("problem") == "unmatched").alias("invoice_unmatched"),
        F.count_if(F.col("problem") == "multiple").alias("invoice_multi_matched"))
    um = um.unpivot([], ["invoice_unmatched", "invoice_multi_matched"], "rule", "n_failed")
    gap = w.clean_assignment.filter(F.col("end_date").isNotNull()
                                    & ~in_calendar(F.col("end_date"), w.cal_start, w.cal_end)) \
        .agg(F.count(F.lit(1)).alias("n_failed")).select(F.lit("calendar_gap_end_date").alias("rule"), "n_failed")

    rules: list[tuple[str, str]] = []
    for t, cols in REQUIRED_COLUMNS.items():
        rules += [(f"not_null:{t}.{c}", "warning") for c in cols]
    rules += [(f"unique:{t}.{','.join(k)}", "error") for t, _, k in unique_rules(w)]
    rules += [(f"domain:{r.name}", "warning") for r in (*CUSTOMER_DOMAIN, *PLAN_DOMAIN)]
    rules += [(f"fk:{c}.{col}", "error") for c, _, col, _, _ in FOREIGN_KEYS]
    rules += [(r, "warning") for r in ("cdr_outside_calendar", "cdr_unknown_service",
                                       "postpaid_without_plan", "invoice_unmatched",
                                       "invoice_multi_matched", "calendar_gap_end_date")]
    counts = union_all([nn, uq, dm, fk, cdr_rules, no_plan, um, gap])
    return (_rule_rows(spark, rules).join(counts, "rule", "left")
            .select("rule", F.coalesce(F.col("n_failed"), F.lit(0)).cast("long").alias("n_failed"),
                    "severity"))


def _pivot_parts(parts: list[DataFrame], id_col: str, kinds: list[str], value_type: str) -> DataFrame:
    """Stack (id, kind, value) rows and spread the kinds into columns."""
    stacked = union_all(parts)
    return stacked.groupBy(id_col).agg(*[
        F.coalesce(F.sum(F.when(F.col("_kind") == k, F.col("_v"))), F.lit(0)).cast(value_type).alias(k)
        for k in kinds])


def revenue_reconciliation(w: Warehouse) -> DataFrame:
    """Source totals against fact totals, rejected and duplicated amounts.

    Billing: source sums the cleaned invoices; fact sums all rows of the fact,
    so an invoice on several plans counts several times; rejected sums
    invoices absent from it; duplicated is what such invoices add beyond
    their first row.  Usage: source
    sums cleaned record revenue; fact sums the usage fact; rejected is the
    revenue of records the fact leaves out.
    """
    amt = "decimal(18,4)"

    def total(value) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(amt)

    def stacked(df: DataFrame, measure: str, sums: dict) -> list[DataFrame]:
        """One aggregate pass over ``df`` giving several (measure, kind, value) rows."""
        one = df.agg(*[total(v).alias(k) for k, v in sums.items()])
        return [one.select(F.lit(measure).alias("measure"), F.lit(k).alias("_kind"),
                           F.col(k).alias("_v")) for k in sums]

    fact_ids = w.billing_in_force.groupBy("billing_id").agg(F.count(F.lit(1)).alias("_n"))
    b = w.clean_invoice.select("billing_id", "total_charge").join(fact_ids, "billing_id", "left")
    charge, n = F.col("total_charge"), F.col("_n")
    parts = stacked(b, "billing", {
        "source": charge,
        "fact": charge * n,
        "rejected": F.when(n.isNull(), charge),
        "dup": F.when(n > 1, charge * (n - 1))})
    outside = ~in_calendar(F.to_date("usage_start"), w.cal_start, w.cal_end)
    parts += stacked(w.clean_cdr, "usage", {
        "source": F.col("revenue"), "rejected": F.when(outside, F.col("revenue"))})
    # Revenue of in-calendar records the fact leaves out (unknown service or
    # no customer version on the usage day).
    in_fact = w.usage_in_force.select("customer_id", "service_id", "date_sk")
    dropped = (w.daily_usage.withColumn("date_sk", date_key(F.col("usage_date")))
               .join(in_fact, ["customer_id", "service_id", "date_sk"], "left_anti"))
    parts += stacked(w.usage_in_force, "usage", {"fact": F.col("total_revenue")})
    parts += stacked(dropped, "usage", {"rejected": F.col("_r")})
    out = _pivot_parts(parts, "measure", ["source", "fact", "rejected", "dup"], amt)
    return out.select(
        "measure", F.col("source").alias("source_total"), F.col("fact").alias("fact_total"),
        F.col("rejected").alias("rejected_total"), F.col("dup").alias("duplicated_total"),
        (F.col("source") == (F.col("fact") - F.col("dup") + F.col("rejected"))).alias("balanced"))


def load_row_counts(w: Warehouse) -> DataFrame:
    """Rows read, written and rejected by each warehouse load."""
    def counts(name: str, read: DataFrame, written: DataFrame, rejected: DataFrame) -> list[DataFrame]:
        return [df.agg(F.count(F.lit(1)).alias("_v")).select(
                    F.lit(name).alias("load_name"), F.lit(kind).alias("_kind"), "_v")
                for kind, df in (("n_read", read), ("n_written", written), ("n_rejected", rejected))]

    plans, services = w.feeds.tariff_plan, w.feeds.network_service
    # Row counts do not depend on surrogate keys: count the key-free forms.
    versions = w.versions.select("customer_id")
    bridge_ids = w.bridge_in_force.select("cust_prod_id")
    billed_ids = w.billing_in_force.select("billing_id")
    fact_keys = w.usage_in_force.select("customer_id", "service_id", "date_sk")
    records = w.clean_cdr.select("customer_id", "service_id",
                                 date_key(F.to_date("usage_start")).alias("date_sk"))
    parts = (
        counts("dim_product", plans, w.dim_product, plans.join(w.dim_product, "product_id", "left_anti"))
        + counts("dim_service", services, w.dim_service,
                 services.join(w.dim_service, "service_id", "left_anti"))
        + counts("dim_customer", w.clean_customer, w.versions,
                 w.clean_customer.join(versions, "customer_id", "left_anti"))
        + counts("dim_customer_product", w.clean_assignment, w.bridge_in_force,
                 w.clean_assignment.join(bridge_ids, "cust_prod_id", "left_anti"))
        + counts("fact_billing", w.clean_invoice, w.billing_in_force,
                 w.clean_invoice.join(billed_ids, "billing_id", "left_anti"))
        + counts("fact_usage", w.clean_cdr, w.usage_in_force,
                 records.join(fact_keys, ["customer_id", "service_id", "date_sk"], "left_anti")))
    out = _pivot_parts(parts, "load_name", ["n_read", "n_written", "n_rejected"], "long")
    return out.select("load_name", "n_read", "n_written", "n_rejected")


def run_check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return not_null_checks(Warehouse.from_dir(spark, source_dir))


def run_check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return unique_checks(Warehouse.from_dir(spark, source_dir))


def run_check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return domain_checks(Warehouse.from_dir(spark, source_dir))


def run_check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return foreign_key_checks(Warehouse.from_dir(spark, source_dir))


def run_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(quality_report(Warehouse.from_dir(spark, source_dir)), "quality_report")


def run_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_reconciliation(Warehouse.from_dir(spark, source_dir))


def run_load_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_row_counts(Warehouse.from_dir(spark, source_dir))
