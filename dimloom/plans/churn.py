"""Churn propensity: a logistic model of deactivation in the next month.

Training examples are (customer, month start s) for customers active at s,
labelled 1 when they deactivate before the next month starts.  Features
describe the customer at s: tenure, plan type, usage in the calendar month
before s and invoices in the three months before s.  Usage and invoices are
first summed per customer and month, then attached with equi-joins on the
month, so no join fans out over dates.  The model is fitted with Spark ML
(distributed logistic regression) and scores every customer active at the
as-of day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.sizing import broadcast_if_small
from dimloom.plans.dimensions import CATALOGUE_ROWS
from dimloom.plans.model import Warehouse
from dimloom.session import stored

# Month starts used as training snapshots, and the day customers are scored at.
TRAIN_FIRST = dt.date(2025, 4, 1)
TRAIN_LAST = dt.date(2025, 8, 1)
SCORE_AS_OF = dt.date(2025, 9, 10)
INVOICE_MONTHS = 3
FEATURES = ("tenure_days", "is_postpaid", "usage_records", "usage_revenue", "voice_minutes",
            "data_mb", "sms", "invoices", "unpaid_invoices", "outstanding")


def monthly_usage(records: DataFrame, services: DataFrame) -> DataFrame:
    """Usage per customer and calendar month (combined map-side per customer)."""
    svc = broadcast_if_small(services.select("service_id", "unit_of_measure"), CATALOGUE_ROWS)
    unit = F.col("unit_of_measure")
    q = F.col("quantity").cast("double")
    return (records.join(svc, "service_id", "left")
            .groupBy("customer_id", F.trunc(F.to_date("usage_start"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("usage_records"),
                 F.coalesce(F.sum(F.col("revenue").cast("double")), F.lit(0.0)).alias("usage_revenue"),
                 F.coalesce(F.sum(F.when(unit == "MIN", q)), F.lit(0.0)).alias("voice_minutes"),
                 F.coalesce(F.sum(F.when(unit == "MB", q)), F.lit(0.0)).alias("data_mb"),
                 F.coalesce(F.sum(F.when(unit == "SMS", q)), F.lit(0.0)).alias("sms")))


def invoice_windows(invoices: DataFrame) -> DataFrame:
    """Invoice counts per customer for each snapshot month they fall before.

    An invoice issued in month m counts for the snapshots m+1 .. m+3, so
    each invoice yields exactly three rows.
    """
    m = F.trunc("invoice_issued_date", "month")
    rows = invoices.select(
        "customer_id",
        F.explode(F.sequence(F.add_months(m, 1), F.add_months(m, INVOICE_MONTHS),
                             F.expr("INTERVAL 1 MONTH"))).alias("snapshot"),
        (F.col("payment_status") == "Unpaid").cast("int").alias("_unpaid"),
        (F.col("total_charge") - F.col("amount_paid")).cast("double").alias("_due"))
    return rows.groupBy("customer_id", "snapshot").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("_unpaid").alias("unpaid_invoices"),
        F.sum("_due").alias("outstanding"))


def training_snapshots(customers: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(customer, snapshot) for every month start s in [first, last] the customer is active at.

    Active at s: activated before s and not deactivated before s.  Each
    customer's snapshots are expanded from its own dates (at most the
    number of months in the range), so no join pairs customers with months.
    """
    a, e = F.col("activation_date"), F.col("deactivation_date")
    lo = F.greatest(F.add_months(F.trunc(a, "month"), 1), F.lit(first))
    hi = F.least(F.coalesce(F.trunc(e, "month"), F.lit(last)), F.lit(last))
    return (customers.filter(lo <= hi)
            .withColumn("snapshot", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))))
            .withColumn("at_date", F.col("snapshot"))
            .withColumn("label", (e.isNotNull() & (e < F.add_months("snapshot", 1))).cast("double")))


def feature_rows(base: DataFrame, usage: DataFrame, bills: DataFrame) -> DataFrame:
    """Features of (customer, snapshot) rows: usage of the month before the
    snapshot month, invoices of the three months before it, tenure at ``at_date``."""
    prev_month = usage.withColumn("snapshot", F.add_months("month", 1)).drop("month")
    out = (base.join(prev_month, ["customer_id", "snapshot"], "left")
           .join(bills, ["customer_id", "snapshot"], "left")
           .fillna(0, subset=list(FEATURES[2:])))
    # A missing value (unknown type, no usage) counts as 0 so every row can be scored.
    return out.select(
        "customer_id", "snapshot",
        F.coalesce(F.datediff(F.col("at_date"), F.col("activation_date")).cast("double"),
                   F.lit(0.0)).alias("tenure_days"),
        F.coalesce((F.col("customer_type") == "Postpaid").cast("double"), F.lit(0.0)).alias("is_postpaid"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES[2:]],
        "label")


def churn_model():
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr])


def score_column(fitted) -> Column:
    """The fitted model's probability of churn as a plain column expression.

    The scaler's means and deviations and the coefficients are a handful of
    numbers, so scoring is ordinary arithmetic inside whole-stage code
    generation, with no model object shipped to the executors.
    """
    scaler, lr = fitted.stages[1], fitted.stages[2]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    coef = lr.coefficients.toArray()
    logit = F.lit(float(lr.intercept))
    for name, m, sd, w in zip(FEATURES, mean, std, coef):
        if sd > 0:
            logit = logit + F.lit(float(w / sd)) * (F.col(name) - F.lit(float(m)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))


def churn_propensity(w: Warehouse, as_of: dt.date = SCORE_AS_OF) -> tuple[DataFrame, float | None]:
    """Scores of customers active at ``as_of`` and the model's held-out AUC.

    The last training snapshot is held out to measure ranking quality; the
    scoring model is then fitted on all snapshots.
    """
    # Fitting reads the examples many times, so the feeds are summed and joined only once.
    usage = stored(monthly_usage(w.clean_cdr, w.feeds.network_service), "monthly-usage")
    bills = stored(invoice_windows(w.clean_invoice), "invoice-windows")
    cols = ["customer_id", "customer_type", "activation_date", "deactivation_date"]
    train = stored(feature_rows(training_snapshots(w.clean_customer.select(*cols), TRAIN_FIRST, TRAIN_LAST),
                                usage, bills), "churn-examples")
    auc = None
    fit_part = train.filter(F.col("snapshot") < F.lit(TRAIN_LAST))
    held = train.filter(F.col("snapshot") == F.lit(TRAIN_LAST))
    has_pos = F.col("label") == 1
    if fit_part.filter(has_pos).limit(1).count() and held.filter(has_pos).limit(1).count():
        probe = score_column(churn_model().fit(fit_part))
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="_score").evaluate(
            held.withColumn("_score", probe))
    score = score_column(churn_model().fit(train))
    d = F.col("deactivation_date")
    now = (w.clean_customer.select(*cols)
           .filter((F.col("activation_date") < F.lit(as_of)) & (d.isNull() | (d > F.lit(as_of))))
           .withColumn("snapshot", F.lit(dt.date(as_of.year, as_of.month, 1)))
           .withColumn("at_date", F.lit(as_of))
           .withColumn("label", F.lit(0.0)))
    scored = feature_rows(now, usage, bills)
    return (scored.select("customer_id", "tenure_days", "usage_records", "usage_revenue",
                          score.alias("churn_score")), auc)


def run_churn_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    scores, _ = churn_propensity(Warehouse.from_dir(spark, source_dir))
    return scores
