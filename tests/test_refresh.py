"""What a refresh and a day's load keep of the published warehouse."""

from __future__ import annotations

import datetime as dt
import threading

import pytest

from compare import diff
from dimloom.operators.scd2 import keep_history
from dimloom.sources.feeds import Feeds

D = dt.date
KEYS = {"dim_product": ["product_sk"], "dim_service": ["service_sk"], "dim_customer": ["cust_sk"],
        "dim_customer_product": ["cust_prod_sk", "cust_sk", "product_sk"],
        "fact_billing": ["billing_sk", "cust_sk", "cust_prod_sk"], "fact_usage": ["usage_sk", "cust_sk", "service_sk"]}


def without(feeds: Feeds, extreme) -> Feeds:
    """The feeds whose catalogues lack the plan and the service of the least or greatest id."""
    keys = {"tariff_plan": "product_id", "network_service": "service_id"}

    def cut(name, df):
        return df if name not in keys else df.join(
            df.agg(extreme(keys[name]).alias(keys[name])), keys[name], "left_anti").select(df.columns)
    return feeds.restricted(cut)


def test_history_continues_with_the_rebuilt_versions(spark):
    kind = "id int, state string, effective_from date, effective_to date"
    start, end = D(2020, 1, 1), D(9999, 12, 31)
    published = spark.createDataFrame([
        (1, "a", start, D(2023, 4, 30)), (1, "b", D(2023, 5, 1), end), (2, "a", start, end), (3, None, start, end),
        (4, "a", start, D(2024, 5, 31)), (4, "b", D(2024, 6, 1), end)], kind)
    rebuilt = spark.createDataFrame([  # from rows since 2024 only; the last load day was 1 June
        (1, "b", start, D(2024, 6, 9)), (1, "c", D(2024, 6, 10), end), (3, "x", start, end),
        (4, "z", D(2024, 6, 1), end), (5, "n", start, end)], kind)
    found = [tuple(r) for r in keep_history(published, rebuilt, D(2024, 6, 1), "id", ["state"]).select(
        "id", "state", "effective_from", "effective_to", "is_current").orderBy("id", "effective_from").collect()]
    assert found == [
        (1, "a", start, D(2023, 4, 30), False), (1, "b", D(2023, 5, 1), D(2024, 6, 9), False),
        (1, "c", D(2024, 6, 10), end, True), (2, "a", start, end, True),
        (3, None, start, D(2024, 5, 31), False), (3, "x", D(2024, 6, 1), end, True),
        (4, "a", start, D(2024, 5, 31), False), (4, "z", D(2024, 6, 1), end, True), (5, "n", start, end, True)]
