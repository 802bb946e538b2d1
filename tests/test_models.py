"""Test that models beat naive baselines on holdout data, avoid data leakage and handle edge cases."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from starhouse.cli import bind_as_of
from starhouse.models.categories import predict_product_category
from starhouse.models.clusters import cluster_customers
from starhouse.models.customer_value import (
    predict_customer_churn,
    predict_customer_spend,
)
from starhouse.models.demand import forecast_category_demand
from starhouse.session import run_concurrently
from starhouse.sources.schemas import FEEDS, SALES
from starhouse.sources.store import TableStore
from starhouse.statements import inline_dependencies, statement
from tests.support import (
    TODAY,
    assert_matches_sql,
    collect_sorted,
    get_data_folder,
    connect_duckdb,
    write_extract,
)

# Maps each model to the SQL statement that provides all its output columns except the last (the prediction).
FACTS = {
    cluster_customers: "clustered_measures",
    predict_customer_churn: "customer_outcomes",
    predict_customer_spend: "customer_outcomes",
    forecast_category_demand: "category_demand",
    predict_product_category: "products_to_categorize",
}


@pytest.fixture(scope="module")
def usual() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def one_year_of_history(tmp_path_factory) -> str:
    """Write an extract of orders from one year before the cutoff onward, plus those with a placeholder date."""
    folder = write_extract(tmp_path_factory.mktemp("recent"))
    order_date = pc.field("sls_order_dt")
    order_lines = pq.read_table(
        f"{get_data_folder('sf0.1')}/{SALES}.parquet",
        filters=(order_date >= 20000701) | (order_date == 19000101),
    )
    pq.write_table(order_lines, f"{folder}/{SALES}.parquet")
    return folder


def run_and_validate_model(spark, model, extract_path: str) -> pd.DataFrame:
    result_df = bind_as_of(model, TODAY)(spark, extract_path)
    reference_columns = result_df.columns[:-1]
    assert_matches_sql(
        result_df.select(reference_columns),
        inline_dependencies(
            f"SELECT {', '.join(reference_columns)} FROM {FACTS[model]}"
        ),
        extract_path,
    )
    return result_df.toArrow().to_pandas()


@pytest.mark.parametrize(
    "history, error_share", [("usual", 0.8), ("one_year_of_history", 0.95)]
)
def test_churn_model_matches_recency_baseline_auc_and_is_calibrated(
    spark, request, history, error_share
):
    predictions = run_and_validate_model(
        spark, predict_customer_churn, request.getfixturevalue(history)
    )
    churned = predictions.churned

    def roc_auc(score: pd.Series) -> float:
        return (score.rank()[churned].mean() - (churned.sum() + 1) / 2) / (
            ~churned
        ).sum()

    assert predictions.churn_probability.between(0, 1).all()
    assert (
        roc_auc(predictions.churn_probability)
        >= roc_auc(predictions.days_since_order) - 0.01
    )
    assert (
        (predictions.churn_probability - churned) ** 2
    ).mean() < error_share * churned.var(ddof=0)


@pytest.mark.parametrize("history", ["usual", "one_year_of_history"])
def test_spend_model_beats_previous_year_baseline(spark, request, history):
    log_values = np.log1p(
        run_and_validate_model(
            spark, predict_customer_spend, request.getfixturevalue(history)
        )
    )
    rmsle = log_values.sub(log_values.actual_sales, axis=0).pow(2).mean() ** 0.5
    assert rmsle.predicted_sales <= 0.9 * rmsle.previous_sales


@pytest.mark.parametrize("model", [predict_customer_churn, predict_customer_spend])
def test_customer_scoring_succeeds_after_write_with_observed_metrics(
    spark, tmp_path, model
):
    TableStore(spark, str(tmp_path)).stage("t", spark.range(1), count=count("*"))
    predictions = run_and_validate_model(spark, model, get_data_folder("sf0.001")).iloc[
        :, -1
    ]
    assert np.isfinite(predictions).all() and predictions.nunique() > 1


def test_predicted_category_is_null_without_training_data(spark, tmp_path):
    assert collect_sorted(
        predict_product_category(spark, write_extract(tmp_path, crm_prd_info=[{}]))
    ) == [(1, None, None)]


def split_purchases_at_cutoff(
    extract_path: str,
) -> tuple[dict[int, set], dict[int, set]]:
    """Return each customer's purchased products, split into training (up to the cutoff) and holdout sets."""
    train, holdout = {}, {}
    for customer, product, is_holdout in (
        connect_duckdb(extract_path).sql(statement("customer_purchases")).fetchall()
    ):
        (holdout if is_holdout else train).setdefault(customer, set()).add(product)
    return train, holdout


@pytest.mark.parametrize(
    "model, last_day, columns",
    [
        (predict_customer_spend, 20010630, ["customer_id", "predicted_sales"]),
        (predict_customer_churn, 20010630, ["customer_id", "churn_probability"]),
        (
            forecast_category_demand,
            20011231,
            ["category", "forecast_month", "forecast_quantity"],
        ),
    ],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, tmp_path, model, last_day, columns
):
    full_extract = get_data_folder("sf0.001")
    tables = {
        table: pq.read_table(f"{full_extract}/{table}.parquet").to_pylist()
        for table in FEEDS
    }
    tables[SALES] = [
        line for line in tables[SALES] if (line["sls_order_dt"] or 0) <= last_day
    ]
    truncated_extract = write_extract(tmp_path, **tables)
    result_dfs = run_concurrently(
        spark,
        partial(model, spark, full_extract, TODAY),
        partial(model, spark, truncated_extract, TODAY),
    )
    full_rows, truncated_rows = (
        collect_sorted(result_df, *columns) for result_df in result_dfs
    )
    assert [row[:-1] for row in full_rows] == [row[:-1] for row in truncated_rows]
    assert [row[-1] for row in full_rows] == pytest.approx(
        [row[-1] for row in truncated_rows], rel=1e-6
    )
