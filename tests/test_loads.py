"""Laws of the incremental and versioned loads, generators and estimates."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from dimloom.plans import generate, history
from dimloom.plans.dimensions import dim_customer_scd2
from dimloom.plans.model import Warehouse
from dimloom.plans.reports import approx_active_subscribers, usage_quantiles
from dimloom.session import scratch_path
from dimloom.sources.feeds import SchemaMismatch, read_feed
from dimloom.sources.schemas import CDRS
from dimloom.sources.staging import stage_sources
from dimloom.sources.store import WarehouseStore

TS = dt.datetime


def _no_keys(df, *keys):
    return df.select(*[c for c in df.columns if c not in keys])


def test_daily_merge_equals_full_build_and_keeps_keys(spark, sf_small):
    feed = read_feed(spark, sf_small, "subscriber_feed")
    day = feed.select(F.to_date(F.max("extracted_at")).alias("d")).first()["d"]
    before = dim_customer_scd2(history.extracted_before(feed, day))
    merged = history.merge_customer_day(before, feed, day)
    full = dim_customer_scd2(history.extracted_through(feed, day))
    assert diff(spark_rows(_no_keys(merged, "cust_sk")), spark_rows(_no_keys(full, "cust_sk"))) is None
    old = {(r["customer_id"], r["effective_from"]): r["cust_sk"] for r in before.collect()}
    new = {(r["customer_id"], r["effective_from"]): r["cust_sk"] for r in merged.collect()}
    top = max(old.values())
    assert all(new[k] == v for k, v in old.items() if k in new)
    assert all(v > top for k, v in new.items() if k not in old)
    again = history.merge_customer_day(merged, feed, day)
    assert diff(spark_rows(again), spark_rows(merged)) is None
    with pytest.raises(ValueError):
        history.merge_customer_day(merged, feed, day - dt.timedelta(days=1), last_applied=day)


def test_feed_with_missing_column_is_rejected(spark, tmp_path):
    # A made-up usage file that lacks the charge column.
    bad = spark.createDataFrame([(1, 2, 3)], "cdr_id long, customer_id long, service_id long")
    bad.write.parquet(str(tmp_path / "cdrs.parquet"))
    with pytest.raises(SchemaMismatch):
        read_feed(spark, str(tmp_path), "cdrs", CDRS)


def test_one_faulty_file_of_a_folder_feed_is_rejected(spark, sf_small, tmp_path):
    target = str(tmp_path / "cdrs.parquet")
    good = read_feed(spark, sf_small, "cdrs").limit(50)
    good.write.parquet(target)
    assert read_feed(spark, str(tmp_path), "cdrs").count() == 50
    # Later files of the same feed: one more good one, then one without charges.
    good.write.mode("append").parquet(target)
    assert read_feed(spark, str(tmp_path), "cdrs").count() == 100
    good.drop("charge").write.mode("append").parquet(target)
    with pytest.raises(SchemaMismatch, match="charge"):
        read_feed(spark, str(tmp_path), "cdrs")


def test_staging_appends_every_delivered_row(spark, sf_small):
    root = scratch_path(spark, "stage")
    first = {r["table_name"]: r["n_rows"] for r in
             stage_sources(spark, sf_small, root, TS(2025, 9, 11)).collect()}
    stage_sources(spark, sf_small, root, TS(2025, 9, 12))
    staged = spark.read.parquet(f"{root}/cdrs")
    assert staged.count() == 2 * first["cdrs"] == 2 * read_feed(spark, sf_small, "cdrs").count()
    assert staged.select("load_date").distinct().count() == 2


def _share_ok(k: int, n: int, p: float) -> bool:
    return abs(k / n - p) <= 3 * math.sqrt(p * (1 - p) / n)


def test_generated_customers_follow_the_distributions(spark):
    regions = ["Capital", "Eastmarch", "Highvale", "Lakeshore", "Northfield", "Southport"]
    df = generate.generate_customers(spark, 20000, regions, seed=5)
    rows = df.collect()
    n = len(rows)
    assert n == 20000 and len({r["msisdn"] for r in rows}) == n
    assert all(len(r["msisdn"]) == 12 for r in rows)
    assert _share_ok(sum(r["region"] == "Capital" for r in rows), n, 0.5)
    assert _share_ok(sum(r["region"] == "Highvale" for r in rows), n, 0.1)
    assert _share_ok(sum(r["customer_type"] == "Prepaid" for r in rows), n, 0.7)
    assert _share_ok(sum(r["deactivation_date"] is not None for r in rows), n, 0.1)
    as_of = generate.GENERATE_AS_OF
    assert all(r["activation_date"] < as_of for r in rows)
    assert all(r["deactivation_date"] is None or r["deactivation_date"] >= r["activation_date"] for r in rows)
    same = generate.generate_customers(spark, 20000, regions, seed=5).repartition(3)
    assert diff(spark_rows(same), spark_rows(df)) is None


def test_generated_invoices_and_cdrs(spark, sf_small):
    inv = generate.run_generate_invoices(spark, sf_small).collect()
    assert len({(r["cust_prod_id"], r["billing_period_start"]) for r in inv}) == len(inv)
    for r in inv:
        assert r["amount_paid"] in (0, r["total_charge"]) or r["amount_paid"] == round(r["total_charge"] * 8 / 10, 2)
        assert (r["payment_date"] is None) == (r["amount_paid"] == 0)
    cdrs = generate.run_generate_cdrs(spark, sf_small).collect()
    assert len({r["cdr_id"] for r in cdrs}) == len(cdrs)
    assert all(0 <= (r["usage_end"] - r["usage_start"]).total_seconds() <= 7199 for r in cdrs)


def test_estimates_within_tolerance(spark, sf_small):
    w = Warehouse.from_dir(spark, sf_small)
    exact = {(r["d"], r["service_id"]): r["n"] for r in
             w.clean_cdr.groupBy(F.to_date("usage_start").alias("d"), "service_id")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in approx_active_subscribers(w.clean_cdr).collect():
        true = exact[(r["usage_date"], r["service_id"])]
        assert abs(r["approx_customers"] - true) <= max(1, 0.06 * true)
    q = {r["service_id"]: r for r in usage_quantiles(w.clean_cdr).collect()}
    values = {}
    for r in w.clean_cdr.filter(F.col("quantity").isNotNull()).select("service_id", "quantity").collect():
        values.setdefault(r["service_id"], []).append(r["quantity"])
    for sid, vals in values.items():
        vals.sort()
        n = len(vals)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q[sid][name]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_churn_scores_every_active_customer(spark):
    import os
    from dimloom.plans import churn
    w = Warehouse.from_dir(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    scores, auc = churn.churn_propensity(w)
    rows = scores.collect()
    d = F.col("deactivation_date")
    as_of = churn.SCORE_AS_OF
    active = (w.clean_customer.filter((F.col("activation_date") < F.lit(as_of))
                                      & (d.isNull() | (d > F.lit(as_of)))).count())
    assert len(rows) == active == len({r["customer_id"] for r in rows})
    assert all(0.0 <= r["churn_score"] <= 1.0 for r in rows)
    assert auc is not None and auc > 0.5  # held-out month ranks churners above chance
    # Usage and invoices were summed once and stored, not read again for each pass of the fit.
    assert not any(name in file for file in scores.inputFiles() for name in ("cdrs.parquet", "invoice_feed"))


def test_redelivered_micro_batch_changes_nothing(spark, sf_small):
    from dimloom.streaming.usage_ingest import usage_batch_handler
    w = Warehouse.from_dir(spark, sf_small)
    store = WarehouseStore(spark, scratch_path(spark, "batch-replay"))
    handle = usage_batch_handler(store, w.dim_customer, w.dim_service)
    batch = read_feed(spark, sf_small, "cdrs").dropDuplicates(["cdr_id"])
    handle(batch, 0)
    once = store.latest()
    handle(batch, 0)  # the same batch delivered again after a failure
    assert store.latest().version == once.version
    got = store.read_table(once.tables["fact_usage"])
    assert diff(spark_rows(got), spark_rows(w.fact_usage)) is None
