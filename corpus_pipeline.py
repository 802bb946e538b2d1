"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the input columns. Null text is treated as an empty string, unused
columns pass through unchanged, and empty input produces empty output. See the operator
docstrings for how null ids, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from starhouse.llm.exact_dedup import drop_exact_duplicates
from starhouse.llm.jaccard_join import drop_near_duplicates
from starhouse.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    build_toxicity_model,
    build_training_pieces,
)
from starhouse.llm.secret_examples import train_default_forest
from starhouse.llm.secret_scan import redact_secrets
from starhouse.llm.tasks import store
from starhouse.llm.toxicity import drop_toxic


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = build_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, including fully duplicated rows, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_document_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact credentials and adjust ``n_chars`` by the change in text length. No documents are dropped."""

    def adjust_char_count(df: DataFrame, sign: int) -> DataFrame:
        return df.withColumn(
            "n_chars", col("n_chars") + sign * length(coalesce("text", lit("")))
        )

    return adjust_char_count(
        redact_secrets(
            adjust_char_count(docs, -1),
            train_default_forest(spark),
            path_column="source",
        ),
        1,
    )


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 2048-token sequences."""
    return build_training_pieces(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("secret_scan", redact_document_secrets),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
