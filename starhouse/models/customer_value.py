"""Customer churn and spend prediction over a twelve-month horizon.

The cutoff is one year before ``as_of``. The models are trained on features as of an earlier snapshot
date, labelled with outcomes up to the cutoff, and then score features as of the cutoff. The training
snapshot date is the later of one year before the cutoff and the median purchase date. Labels cover
two horizons, so the models can extrapolate to a full year even when the history is shorter.
"""

from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
    sqrt,
    when,
    zip_with,
)

from starhouse.functions import all_not_null
from starhouse.functions.arithmetic import sum_or_zero
from starhouse.functions.dates import date_literal
from starhouse.operators.frames import union_all
from starhouse.plans.warehouse import Warehouse
from starhouse.session import run_concurrently
from starhouse.sources.schemas import SALES
from starhouse.sources.scratch import materialize

_YEAR_DAYS = 365
_REGULARIZATION = 1e-3
# The logarithm of the largest amount that a 64-bit total can hold.
_MAX_LOG_SALES = 43.0


def predict_customer_churn(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each customer's probability of no purchase in the year after the cutoff, with the actual outcome."""
    training_df, scoring_df = _build_snapshots(Warehouse.open(spark, location, as_of))
    return _with_churn_probability(training_df, scoring_df).select(
        "customer_id", "days_since_order", "churned", "churn_probability"
    )


def predict_customer_spend(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each customer's predicted spend for the year after the cutoff, with prior-year and actual spend.

    The estimate is the retention probability times the predicted spend if retained. It is computed
    on a log scale so that a few very large customers do not dominate the fit.
    """
    training_df, scoring_df = _build_snapshots(Warehouse.open(spark, location, as_of))
    scored_df = _with_churn_probability(training_df, scoring_df)
    retained_df = training_df.filter("NOT churned").withColumn(
        "label", log1p("actual_sales")
    )
    if retained_df.isEmpty():
        scored_df = scored_df.withColumn("log_sales", log1p("previous_sales"))
    else:
        regression = LinearRegression(regParam=_REGULARIZATION, solver="normal")
        scored_df = scored_df.withColumn(
            "log_sales", _linear_score(regression.fit(retained_df))
        )
    log_sales = least(greatest("log_sales", lit(0.0)), lit(_MAX_LOG_SALES))
    predicted_sales = expm1((1 - col("churn_probability")) * log_sales)
    return scored_df.select(
        "customer_id",
        "previous_sales",
        "actual_sales",
        predicted_sales.alias("predicted_sales"),
    )


def _build_snapshots(warehouse: Warehouse) -> list[DataFrame]:
    """Build the training set and the scoring set of customers as of the cutoff."""
    daily_sales_df = materialize(
        warehouse.silver(SALES)
        .filter(all_not_null("sls_cust_id", "sls_order_dt"))
        .groupBy(
            col("sls_cust_id").alias("customer_id"), col("sls_order_dt").alias("day")
        )
        .agg(sum_or_zero("sls_sales").alias("sales"))
    )
    cutoff = add_months(date_literal(warehouse.as_of), -12)
    median_age_days = (
        daily_sales_df.filter(col("day") <= cutoff)
        .agg(median(datediff(cutoff, "day")))
        .first()[0]
    )
    horizon_days = min(int(median_age_days or 0) or 1, _YEAR_DAYS)
    training_date = date_sub(cutoff, horizon_days)

    def build_snapshot(snapshot_date: Column, *end_dates: Column) -> DataFrame:
        histories_df = union_all(
            _build_customer_histories(daily_sales_df, snapshot_date, end_date)
            for end_date in end_dates
        )
        return materialize(histories_df).withColumn("features", _build_feature_vector())

    build_training_set = partial(
        build_snapshot, training_date, date_sub(cutoff, horizon_days // 3), cutoff
    )
    return run_concurrently(
        warehouse.spark,
        build_training_set,
        partial(build_snapshot, cutoff, date_literal(warehouse.as_of)),
    )


def _build_customer_histories(
    daily_sales_df: DataFrame, cutoff: Column, end_date: Column
) -> DataFrame:
    """Aggregate customer features as of the cutoff, with ``churned`` and ``actual_sales`` labels up to ``end_date``."""
    day, sales = col("day"), col("sales")
    in_history = day <= cutoff
    in_last_year = in_history & (day > add_months(cutoff, -12))
    in_label_window = ~in_history & (day <= end_date)
    age_days = when(in_history, datediff(cutoff, day))
    return (
        daily_sales_df.groupBy("customer_id")
        .agg(
            F.min(age_days).alias("days_since_order"),
            F.max(age_days).alias("days_known"),
            count(age_days).alias("visits"),
            count_if(in_last_year).alias("visits_last_year"),
            count_if(age_days < 91).alias("visits_last_quarter"),
            avg(when(in_history, log1p(sales))).alias("typical_log_sales"),
            sum_or_zero(when(in_last_year, sales)).alias("previous_sales"),
            (count_if(in_label_window) == 0).alias("churned"),
            sum_or_zero(when(in_label_window, sales)).alias("actual_sales"),
        )
        .filter("visits > 0")
        .withColumn("horizon_days", datediff(end_date, cutoff))
    )


def _build_feature_vector() -> Column:
    recency_days = col("days_since_order")
    # Expected number of visits since the last order, given the customer's historical purchase frequency.
    expected_visits = (
        recency_days * col("visits") / (col("days_known") - recency_days + 180)
    )
    raw_features = [
        "days_known",
        "visits",
        "visits_last_year",
        "visits_last_quarter",
        "previous_sales",
        expected_visits,
    ]
    log_features = [
        col("typical_log_sales"),
        log("horizon_days"),
        *map(log1p, raw_features),
    ]
    return array_to_vector(array(sqrt(recency_days), *log_features))


def _with_churn_probability(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    row_count, churned_count = training_df.agg(count("*"), count_if("churned")).first()
    if churned_count in (0, row_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed churn rate.
        return scoring_df.withColumn(
            "churn_probability", lit((churned_count + 1) / (row_count + 2))
        )
    labelled_df = training_df.selectExpr("features", "double(churned) AS label")
    log_odds = _linear_score(
        LogisticRegression(regParam=_REGULARIZATION, tol=1e-5).fit(labelled_df)
    )
    return scoring_df.withColumn("churn_probability", 1 / (1 + exp(-log_odds)))


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the dot product of ``features`` and the model coefficients, plus the intercept.

    ``model.transform`` would send the training summary to the tasks, and with it the session. A session
    cannot be serialized once any of its queries has observed metrics, as every silver load does.
    """
    weights = lit(model.coefficients.toArray().tolist())
    terms = zip_with(
        vector_to_array("features"), weights, lambda feature, weight: feature * weight
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term) + model.intercept
