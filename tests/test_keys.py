"""Keys that stay unique and unchanged through incremental loads, with no bounds on their parts."""

from __future__ import annotations

import datetime as dt

from dimloom.operators.keys import lasting_keys, row_position
from dimloom.plans import facts
from dimloom.plans.model import Warehouse
from dimloom.plans.reports import run_table_preview


def test_late_rows_get_new_keys_and_old_ones_stay(spark):
    first = lasting_keys(spark.createDataFrame([(7, 20), (9, 1)], "a long, b long"), ["a", "b"], "sk")
    again = lasting_keys(spark.createDataFrame([(7, 10), (7, 20), (9, 1), (8, 2)], "a long, b long"),
                         ["a", "b"], "sk", first)
    old = {(r.a, r.b): r.sk for r in first.collect()}
    new = {(r.a, r.b): r.sk for r in again.collect()}
    assert len(set(new.values())) == 4 and {k: new[k] for k in old} == old
    assert min(new[k] for k in new if k not in old) > max(old.values())


def test_keys_without_an_order_need_no_sort(spark):
    rows = spark.range(0, 5000, 1, 7).selectExpr("id as a")
    first = lasting_keys(rows, ["a"], "sk", ordered=False)
    assert sorted(r.sk for r in first.collect()) == list(range(1, 5001))
    again = lasting_keys(spark.range(4000, 6000).selectExpr("id as a"), ["a"], "sk", first, ordered=False)
    old, new = ({r.a: r.sk for r in df.collect()} for df in (first, again))
    assert all(new[a] == old[a] for a in range(4000, 5000))
    assert len(set(new.values())) == 2000 and min(new[a] for a in range(5000, 6000)) > 5000
    assert lasting_keys(rows.limit(0), ["a"], "sk", ordered=False).count() == 0


def test_positions_split_one_leading_value(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = row_position(spark.range(2000).selectExpr("1 as k", "id"), ["k", "id"], "p")
        assert [r.p for r in rows.orderBy("id").collect()] == list(range(2000))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_usage_of_many_services_and_late_days(spark):
    """300 services and a day after 2031 have keys like any other."""
    day = dt.date(2032, 5, 1)
    services = spark.range(1, 301).selectExpr("id as service_id", "id as service_sk")
    versions = spark.createDataFrame([(1, 1, dt.date(2020, 1, 1), dt.date(9999, 12, 31))],
                                     "customer_id long, cust_sk long, effective_from date, effective_to date")
    daily = services.selectExpr("1L as customer_id", "service_id", f"date'{day}' as usage_date",
                                "cast(1 as decimal(12,3)) as _q", "cast(1 as decimal(10,4)) as _r")
    keys = [r.usage_sk for r in facts.fact_usage_from_daily(daily, versions, services).collect()]
    assert sorted(keys) == list(range(1, 301))


def test_preview_rows_have_every_column(spark, sf_small):
    columns = Warehouse.from_dir(spark, sf_small).dim_customer_product.columns
    rows = run_table_preview(spark, sf_small).filter("table_name = 'dim_customer_product'").collect()
    assert rows and all(f'"{c}":' in r.row_json for r in rows for c in columns)
