"""The warehouse as lazily built DataFrames over one set of feeds.

Each cleansed view, dimension and fact is planned once per model and
shared by every report built from it, so a job that needs the usage fact and
the customer dimension plans the dimension once.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dimloom.operators.calendar import CALENDAR_END, CALENDAR_START, dim_date
from dimloom.plans import cleanse, dimensions, facts
from dimloom.sources.feeds import Feeds


class Warehouse:
    """Cleansed views, dimensions and facts of one source folder."""

    def __init__(self, feeds: Feeds, cal_start: dt.date = CALENDAR_START,
                 cal_end: dt.date = CALENDAR_END):
        self.feeds = feeds
        self.spark = feeds.spark
        self.cal_start = cal_start
        self.cal_end = cal_end

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        return cls(Feeds(spark, source_dir))

    # cleansed views
    @cached_property
    def clean_customer(self) -> DataFrame:
        return cleanse.cleanse_customer(self.feeds.subscriber_feed)

    @cached_property
    def clean_assignment(self) -> DataFrame:
        return cleanse.cleanse_customer_product(self.feeds.subscription_feed)

    @cached_property
    def clean_invoice(self) -> DataFrame:
        return cleanse.cleanse_billing(self.feeds.invoice_feed)

    @cached_property
    def clean_cdr(self) -> DataFrame:
        return cleanse.cleanse_cdr(self.feeds.cdrs)

    # dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark, self.cal_start, self.cal_end)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.feeds.tariff_plan)

    @cached_property
    def dim_service(self) -> DataFrame:
        return dimensions.dim_service(self.feeds.network_service)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer_scd2(self.feeds.subscriber_feed, self.cal_start)

    @cached_property
    def bridge(self) -> DataFrame:
        """Bridge rows with keys plus the dates the billing fact matches on."""
        return dimensions.keyed_bridge_rows(self.clean_assignment, self.dim_customer,
                                            self.dim_product, self.cal_start, self.cal_end)

    @cached_property
    def dim_customer_product(self) -> DataFrame:
        return self.bridge.select("cust_prod_sk", "cust_prod_id", "customer_id", "effective_from",
                                  "cust_sk", "product_sk", "start_date_sk", "end_date_sk",
                                  "is_current")

    # facts
    @cached_property
    def daily_usage(self) -> DataFrame:
        return facts.daily_usage(self.clean_cdr, self.cal_start, self.cal_end)

    # The same facts tied to the version in force by its natural key
    # (customer, start day) instead of its surrogate key.  Reports that need
    # the version's attributes but not its key use these, which saves the
    # passes that number the versions.
    @cached_property
    def versions(self) -> DataFrame:
        """Customer versions without keys."""
        return dimensions.dim_customer_versions(self.feeds.subscriber_feed, self.cal_start)

    @cached_property
    def usage_in_force(self) -> DataFrame:
        """Daily usage with the service and the region and type in force that day."""
        return facts.usage_in_force(self.daily_usage, self.versions, self.feeds.network_service)

    @cached_property
    def bridge_in_force(self) -> DataFrame:
        return dimensions.bridge_rows(self.clean_assignment, self.versions, self.dim_product,
                                      self.cal_start, self.cal_end)

    @cached_property
    def billing_in_force(self) -> DataFrame:
        """Invoice fact rows with the plan and the region and type in force at issue."""
        return facts.billing_matches(self.clean_invoice, self.bridge_in_force,
                                     self.cal_start, self.cal_end)

    @cached_property
    def fact_usage(self) -> DataFrame:
        return facts.fact_usage_from_daily(self.daily_usage, self.dim_customer, self.dim_service)

    @cached_property
    def fact_billing(self) -> DataFrame:
        return facts.fact_billing(self.clean_invoice, self.bridge)
