"""Category prediction for products with no match in the ERP lookup."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    isnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
)

from starhouse.functions.text import normalize_text
from starhouse.plans.warehouse import DIM_PRODUCTS, Warehouse

_HASH_BUCKETS = 2**16
_SMOOTHING = 0.02


def predict_product_category(
    spark: SparkSession, location: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict missing product categories using naive Bayes on product name, line and cost.

    One in ``hold_out_every`` labelled products is held out from training and also scored, so
    prediction accuracy can be evaluated from the output.
    """
    products_df = Warehouse.open(spark, location).dimension(DIM_PRODUCTS)
    features_df = products_df.select(
        "product_key",
        normalize_text("category").alias("known_category"),
        _build_feature_terms().alias("traits"),
    )
    should_predict = isnull("known_category") | (
        col("product_key") % hold_out_every == 0
    )
    scoring_df = features_df.filter(should_predict)
    training_df = features_df.filter(~should_predict)
    predicted_category = lit(None).cast("string")
    if not training_df.isEmpty():
        label_indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
            training_df
        )
        hashing_tf = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=_HASH_BUCKETS
        )
        model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=_SMOOTHING)]).fit(
            label_indexer.transform(training_df)
        )
        scoring_df = model.transform(scoring_df)
        predicted_category = get(
            lit(label_indexer.labels), col("prediction").cast("int")
        )
    return scoring_df.select(
        "product_key", "known_category", predicted_category.alias("predicted_category")
    )


def _build_feature_terms() -> Column:
    """Build feature terms: name tokens, product line, log-scale cost bucket and a line-cost feature cross."""
    name_tokens = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(r"\p{L}+"), 0
    )
    line_term = concat_ws(":", lit("line"), "product_line")
    cost_term = concat_ws(
        ":", lit("cost"), floor(log2(F.abs(col("cost").cast("double")) + 1))
    )
    return concat(
        name_tokens, array(line_term, cost_term, concat(line_term, cost_term))
    )
