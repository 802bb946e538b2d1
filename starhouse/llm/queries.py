"""Queries that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding). Tokenizer files are loaded from ``tokenizer_dir``,
which defaults to the ``TOKENIZER_DIR`` environment variable. The SQL constants are reference
implementations for validating the results with DuckDB.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from starhouse.llm.exact_dedup import find_exact_duplicates
from starhouse.llm.html_text import extract_main_text
from starhouse.llm.jaccard_join import find_near_duplicates
from starhouse.llm.packing import pack_documents
from starhouse.llm.secret_examples import train_default_forest
from starhouse.llm.secret_scan import scan_secrets
from starhouse.llm.sentence_pieces import PieceTokenizer
from starhouse.llm.suffix_dedup import remove_duplicate_substrings
from starhouse.llm.toxicity import ToxicityModel, train_toxicity
from starhouse.llm.vector_search import search_top_k

TOXICITY_THRESHOLD = 0.7
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT source, target
    FROM overlapping JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def near_duplicate_groups(spark: SparkSession, base_path: str) -> DataFrame:
    """Return each document's 3-word shingle count and near-duplicate group (Jaccard similarity >= 0.9)."""
    return find_near_duplicates(
        read_table(spark, base_path, "documents"), width=3, threshold=0.9
    )


def sentence_piece_ids(
    spark: SparkSession, base_path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    tokenizer = PieceTokenizer(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = read_table(spark, base_path, "documents").select(
        "doc_id", "text", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (tokenizer.decode("ids") == coalesce("text", lit(""))).alias("decodes_to_text"),
    )


def page_texts(spark: SparkSession, base_path: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, base_path, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def exact_duplicates(spark: SparkSession, base_path: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    return find_exact_duplicates(
        read_table(spark, base_path, "documents"), keep="largest"
    )


def nearest_embeddings(spark: SparkSession, base_path: str) -> DataFrame:
    """Return the top five neighbours of every 50th vector by inner product, after quantizing to steps of 1/256."""

    def quantize(value: Column) -> Column:
        return when(F.abs(value) < float("inf"), floor(256 * value.cast("double")))

    vectors = read_table(spark, base_path, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    return search_top_k(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, skip_own_id=True
    )


def toxicity_scores(spark: SparkSession, base_path: str) -> DataFrame:
    """Return each document's toxicity probability. Labels of the ``held_out`` third are excluded from training."""
    docs = read_table(spark, base_path, "documents")
    model = build_toxicity_model(docs, read_table(spark, base_path, "labels"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def secret_findings(spark: SparkSession, base_path: str) -> DataFrame:
    """Return each document's classified secret candidates and its text with the detected secrets redacted."""
    scanned = scan_secrets(
        read_table(spark, base_path, "documents"),
        train_default_forest(spark),
        path_column="source",
    )
    return scanned.select(
        "row.doc_id",
        size("findings").alias("n_candidates"),
        size(F.filter("findings", lambda finding: finding.is_secret)).alias(
            "n_secrets"
        ),
        "findings",
        "redacted",
    )


def packed_sequences(
    spark: SparkSession, base_path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences and a checksum of its token ids."""
    return build_training_pieces(
        read_table(spark, base_path, "documents"), tokenizer_dir
    ).drop("tokens")


def repeated_passages(spark: SparkSession, base_path: str) -> DataFrame:
    """Deduplicate substrings of 50 or more bytes and return per-document removal counts and a hash of what remains."""
    return remove_duplicate_substrings(
        read_table(spark, base_path, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the labels of the held-out third."""
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return each piece with its tokens and their checksum."""
    pieces = pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        by_word=True,
    )
    checksum = crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("pass tokenizer_dir or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
