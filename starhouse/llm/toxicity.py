"""Compression-based toxicity classifier: a text is toxic if a window compresses better with the toxic dictionary.

One zstandard dictionary is trained on toxic examples and one on non-toxic (``ordinary``) examples.
Each window of a text is compressed with both, and its *gain* is the number of bytes that the toxic
dictionary saves over the other. The maximum gain is converted to a probability, calibrated on
held-out examples.

Three techniques make a few words detectable in a long text. First, words and their stems are hashed
to fixed-width codes before compression, so a match is always a whole word or stem. Second, the first
few repeats of a word in a window get distinct codes, since they would otherwise match the window
itself and add no gain. Third, the dictionaries are trained contrastively: both contain the words that
are frequent overall, and each adds a greedy set cover of its own examples by discriminative words
(*markers*).
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import fsum
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from starhouse.llm.arrays import (
    sizes_to_offsets,
    unflatten_strings,
    get_element_indices,
    flatten_strings,
    build_list_array,
    find_run_starts,
    slice_by_bytes,
    split_batches,
    split_words,
)
from starhouse.llm.hashing import HashedText, mix64
from starhouse.llm.tasks import (
    Batches,
    select_id_and_text,
    configure_worker_pythonpath,
    map_batches,
    store,
)
from starhouse.operators.frames import union_all
from starhouse.session import run_concurrently

_BATCH_BYTES = 2**20
_WINDOW_CODES = 512
_STEM_BYTES = (5, 7)
_MAX_TERM_FREQUENCY = 3
# zstandard does not search the last bytes of its input for matches, and drops all matches if they save too little.
_PADDING = bytes(128)
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(punctuation.encode(), b" " * len(punctuation)), np.uint8
)

_SHARED_WORDS = 2048
_MAX_MARKERS = 8192
# Minimum frequency ratio between the classes, and minimum example count, for a word to qualify as a marker.
_MIN_CONTRAST = 16
_MIN_EXAMPLES = 2
_COVER_DECAY = 0.75
_CALIBRATION_FOLDS = 4
_RIDGE = 0.05
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def evidence(self, text: Column | str) -> Column:
        """Return the features ``[log1p(max gain), -log1p(length)]`` of a text, or zeros if it has no gain.

        Length is a penalty because a longer text is more likely to show a gain by chance.
        """

        @arrow_udf("array<double>")
        def compression_evidence(texts: pa.Array) -> pa.Array:
            toxic_compressor = _build_compressor(self.toxic)
            ordinary_compressor = _build_compressor(self.ordinary)
            gains = np.zeros(len(texts))
            lengths = np.zeros(len(texts))
            for rows in slice_by_bytes(texts, _BATCH_BYTES):
                codes, text_offsets = _encode_words(texts[rows])
                codes, window_offsets, text_idx = _split_into_windows(
                    codes, text_offsets
                )
                windows = (
                    codes[start:stop].tobytes() + _PADDING
                    for start, stop in pairwise(window_offsets)
                )
                bytes_saved = [
                    len(ordinary_compressor.compress(window))
                    - len(toxic_compressor.compress(window))
                    for window in windows
                ]
                np.maximum.at(gains[rows], text_idx, bytes_saved)
                lengths[rows] = np.diff(text_offsets)
            features = np.column_stack(
                [np.log1p(gains), -np.log1p(lengths) * (gains > 0)]
            )
            return build_list_array(features.ravel(), 2 * np.arange(len(texts) + 1))

        configure_worker_pythonpath(SparkSession.active())
        return compression_evidence(coalesce(text, lit("")))


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries and a logistic regression over their features."""

    dictionaries: Dictionaries
    intercept: float
    gain_weight: float
    length_weight: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based only on its words. Null and empty texts have no gain."""
        features = self.dictionaries.evidence(text)
        return 1 / (
            1
            + exp(
                -self.intercept
                - self.gain_weight * features[0]
                - self.length_weight * features[1]
            )
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the documents labelled 1 or 0 in ``labels``, sampling at most ``max_examples`` per class by hash.

    Null labels, and labels with a null or unknown id, are ignored. An id with both labels is treated as
    toxic. Duplicates and near-duplicates count once. If either class has no examples, all texts get the
    same score: roughly the fraction of toxic examples, or 0.5 if there are no examples at all.
    """
    binary_labels = labels.select(
        col(id_column).cast("long"), col(label_column).cast("int") > 0
    ).toDF("id", "toxic")
    doc_labels = binary_labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    texts = select_id_and_text(docs, id_column, text_column)
    doc_labels = store(doc_labels.join(texts, "id", "left_semi"))
    toxic_sample, ordinary_sample = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("id"))
        .limit(max_examples)
        for label in (True, False)
    )
    examples = _deduplicate_examples(
        texts.join(broadcast(toxic_sample.union(ordinary_sample)), "id")
    )
    examples = store(
        examples.withColumn("fold", pmod(xxhash64("family"), lit(_CALIBRATION_FOLDS)))
    )

    folds = range(_CALIBRATION_FOLDS)
    train = partial(_train_dictionaries, examples, _count_words(examples))
    train_splits = [
        list(folds),
        *([fold for fold in folds if fold != held_out] for held_out in folds),
    ]
    dictionaries, *cv_dictionaries = run_concurrently(
        docs.sparkSession,
        *(partial(train, train_folds) for train_folds in train_splits),
    )
    out_of_fold_rows = union_all(
        examples.filter(col("fold") == held_out).select(
            fold_dictionaries.evidence("text").alias("evidence"), "toxic"
        )
        for held_out, fold_dictionaries in enumerate(cv_dictionaries)
    ).collect()
    # Class weights correct for the effect of sampling on the class balance.
    class_weights = {
        label: max(count / max_examples, 1)
        for label, count in doc_labels.groupBy("toxic").count().collect()
    }
    coefficients = _calibrate(
        [
            (1, *features, label, class_weights[label])
            for features, label in out_of_fold_rows
        ]
    )
    return ToxicityModel(dictionaries, *coefficients)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. Each row is scored independently."""
    return docs.filter(model.score(text_column) < threshold)


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its stems to 8-byte codes, ignoring case and punctuation. Return codes and per-text offsets."""
    data, text_offsets = flatten_strings(texts)
    words = split_words(
        unflatten_strings(_PUNCTUATION_TO_SPACE[data], text_offsets).view(pa.string())
    )
    word_bytes, word_offsets = flatten_strings(pc.utf8_lower(words.distinct))
    lengths = np.diff(word_offsets)
    code_counts = np.searchsorted(_STEM_BYTES, lengths) + 1
    word_idx, position = get_element_indices(code_counts)
    prefix_lengths = np.minimum(
        np.array([*_STEM_BYTES, len(word_bytes)])[position], lengths[word_idx]
    )
    prefix_lengths[position == code_counts[word_idx] - 1] = lengths
    codes = mix64(HashedText(word_bytes).hashes(word_offsets[word_idx], prefix_lengths))
    encoded_words = build_list_array(codes, sizes_to_offsets(code_counts)).take(
        words.index
    )
    return (
        encoded_words.flatten().to_numpy(),
        sizes_to_offsets(code_counts[words.index])[words.bounds],
    )


def _split_into_windows(
    codes: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split codes into windows, rehashing each code with its capped count of earlier occurrences in the window.

    Returns the rehashed codes, the window offsets and the text index of each window.
    """
    text_idx, window_idx = get_element_indices(
        -(-np.diff(text_offsets) // _WINDOW_CODES)
    )
    window_offsets = np.append(
        text_offsets[text_idx] + window_idx * _WINDOW_CODES, len(codes)
    )
    keys = codes + get_element_indices(np.diff(window_offsets))[0].astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    occurrence_idx = np.empty_like(codes)
    occurrence_idx[order] = get_element_indices(
        np.diff(find_run_starts(keys[order]), append=len(keys))
    )[1]
    return (
        mix64(codes + np.minimum(occurrence_idx, _MAX_TERM_FREQUENCY)),
        window_offsets,
        text_idx,
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=18,
        hash_log=18,
        chain_log=18,
        search_log=4,
        min_match=6,
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Add each text's distinct ``words``, and deduplicate by label and ``family`` (a MinHash of its n-grams)."""

    def add_features(batches: Batches) -> Batches:
        for batch in split_batches(batches, _BATCH_BYTES):
            codes, text_offsets = _encode_words(batch["text"])
            texts = [
                codes[start:stop].view(np.int64)
                for start, stop in pairwise(text_offsets)
            ]
            min_hashes = [
                mix64(np.convolve(text, np.arange(1, 16, 2))).min() if len(text) else 0
                for text in texts
            ]
            rehashed_codes = _split_into_windows(codes, text_offsets)[0].view(np.int64)
            words = pa.array(
                [
                    np.unique(rehashed_codes[start:stop])
                    for start, stop in pairwise(text_offsets)
                ],
                pa.list_(pa.int64()),
            )
            min_hash_array = pa.array(np.array(min_hashes, np.uint64).view(np.int64))
            yield batch.append_column("family", min_hash_array).append_column(
                "words", words
            )

    with_features = map_batches(
        examples,
        add_features,
        "id long, text string, toxic boolean, family long, words array<long>",
    )
    row_number = F.row_number().over(
        Window.partitionBy("family", "toxic").orderBy("id")
    )
    return (
        with_features.withColumn("place", row_number).filter("place = 1").drop("place")
    )


def _count_words(examples: DataFrame) -> DataFrame:
    """Compute each word's per-fold document frequency in ``toxic`` and ``ordinary`` examples, dropping rare words."""

    def count_per_fold(label: bool) -> Column:
        has_label = col("toxic") == label
        return array(
            *(
                count_if(has_label & (col("fold") == fold))
                for fold in range(_CALIBRATION_FOLDS)
            )
        )

    occurrences = examples.select("toxic", "fold", explode("words").alias("word"))
    meets_min_count = (F.count("*") >= _MIN_EXAMPLES).alias("recurs")
    counts = occurrences.groupBy("word").agg(
        count_per_fold(True).alias("toxic"),
        count_per_fold(False).alias("ordinary"),
        meets_min_count,
    )
    return store(counts.filter("recurs").drop("recurs"))


def _train_dictionaries(
    examples: DataFrame, word_counts: DataFrame, folds: list[int]
) -> Dictionaries:
    """Train both dictionaries using only the examples in the given folds."""
    examples = examples.filter(col("fold").isin(folds))
    class_sizes = dict(examples.groupBy("toxic").count().collect())
    occurrences = examples.select("id", "toxic", explode("words").alias("word"))
    toxic_count, ordinary_count = (
        sum(col(column)[fold] for fold in folds) for column in ("toxic", "ordinary")
    )
    counts = word_counts.select(
        "word",
        toxic_count.alias("in_toxic"),
        (toxic_count + ordinary_count).alias("in_all"),
    )
    counts = counts.filter(col("in_all") >= _MIN_EXAMPLES)
    doc_freq = {True: col("in_toxic"), False: col("in_all") - col("in_toxic")}

    def is_marker(label: bool) -> Column:
        class_freq = doc_freq[label] * class_sizes.get(not label, 0)
        other_freq = (doc_freq[not label] + 1) * class_sizes.get(label, 1)
        return (doc_freq[label] >= _MIN_EXAMPLES) & (
            class_freq >= _MIN_CONTRAST * other_freq
        )

    def get_top_words(condition: Column, limit: int) -> DataFrame:
        return counts.filter(condition).orderBy(desc("in_all"), "word").limit(limit)

    shared_words = [
        row.word
        for row in get_top_words(
            ~is_marker(True) & ~is_marker(False), _SHARED_WORDS
        ).collect()
    ]
    markers = get_top_words(is_marker(True) | is_marker(False), _MAX_MARKERS).select(
        "word", is_marker(True).alias("marks_toxic")
    )
    is_same_class = col("toxic") == col("marks_toxic")
    marker_stats = (
        occurrences.join(broadcast(markers), "word")
        .groupBy("word", "marks_toxic")
        .agg(
            collect_list(when(is_same_class, col("id"))).alias("examples"),
            count_if(~is_same_class).alias("misses"),
        )
        .collect()
    )

    def build_dictionary(label: bool) -> bytes:
        class_markers = _select_covering_markers(
            {
                row.word: (set(row.examples), row.misses)
                for row in marker_stats
                if row.marks_toxic == label
            }
        )
        # Put the shared words last so that their match offsets are the same in both dictionaries.
        return np.array([0, *class_markers, *reversed(shared_words)], "<i8").tobytes()

    return Dictionaries(build_dictionary(True), build_dictionary(False))


def _select_covering_markers(markers: dict[int, tuple[set[int], int]]) -> list[int]:
    """Greedily select markers, best first, whose weighted example coverage outweighs their false positives.

    An example's weight decays with each selected marker that covers it. This excludes words that only
    co-occur with true markers, such as those in a quoted passage.
    """
    selected, cover_counts = [], Counter()
    for word, (example_ids, false_positives) in sorted(
        markers.items(), key=lambda item: (-len(item[1][0]) / (item[1][1] + 1), item[0])
    ):
        if (
            fsum(_COVER_DECAY ** cover_counts[example_id] for example_id in example_ids)
            > false_positives + 1
        ):
            selected.append(word)
            cover_counts.update(example_ids)
    return selected


def _calibrate(samples: list[tuple]) -> list[float]:
    """Fit a ridge logistic regression on (1, gain feature, length feature, label, weight) samples.

    Both feature coefficients are constrained to be non-negative.
    """
    data = np.array(sorted(samples), float).reshape(-1, 5)
    features = data[:, :3]
    labels = data[:, 3]
    weights = data[:, 4]
    while True:
        coefficients = np.zeros(3)
        for _ in range(_NEWTON_STEPS):
            predicted = 1 / (1 + np.exp(-features @ coefficients))
            hessian = (
                features.T * weights * predicted * (1 - predicted)
            ) @ features + _RIDGE * np.eye(3)
            step = np.linalg.solve(
                hessian,
                features.T @ (weights * (labels - predicted)) - _RIDGE * coefficients,
            )
            coefficients += step / max(np.abs(step).max(), 1)
        if min(coefficients[1:]) >= 0:
            return coefficients.tolist()
        features[:, np.flatnonzero(coefficients < 0)[-1]] = 0
