"""Exact substring deduplication across documents, using a bucketed, distributed suffix sort.

A *window* is a suffix truncated to the minimum match length. Its *anchor* (or minimizer) is the
minimum hash of its n-grams, so equal windows have equal anchors and go to the same bucket. Adjacent
windows usually share an anchor and are shuffled as one *fragment*, which costs under four bytes of
shuffle per byte of text before compression. Each bucket sorts its suffixes (see ``suffix_sort``),
and a window is removed if it also occurs in a document with a smaller id.

To keep buckets small under skew, fragments are deduplicated before the shuffle, and windows with a
very common anchor (a hot key) are partitioned by their own hash instead.

Fragments overlap, and compress less well as the number of buckets grows. To limit disk usage, anchors
are processed in several passes, each of which deletes its shuffle files before the next begins.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, struct

from starhouse.llm.arrays import (
    sizes_to_offsets,
    unflatten_strings,
    get_element_indices,
    flatten_strings,
    build_list_array,
    find_run_starts,
    split_batches,
)
from starhouse.llm.hashing import HashedText, mix64
from starhouse.llm.suffix_sort import MAX_DEPTH, find_min_owners
from starhouse.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    estimate_num_shards,
    store,
)
from starhouse.operators.frames import union_all

_CHUNK_BYTES = 2**21
# Anchors are computed in segments small enough to fit in the CPU cache.
_SEGMENT_BYTES = 2**16
# The sample fraction and anchor limit only affect partitioning; they cannot change the result.
_SAMPLED_SHARE = 0.005
_MAX_COMMON_ANCHORS = 100_000
_HEADER_DTYPE = np.dtype(
    [("owner", "<i8"), ("offset", "<u4"), ("anchor", "<u4"), ("length", "<u2")]
)
_PAYLOAD_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "headers": pa.binary(), "text": pa.binary()}
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    bucket_bytes: int = 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
    passes: int = 3,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also occur in a document with a smaller id.

    Returns each row's id, ``n_bytes``, the maximal ``removed`` spans (``start`` and ``stop`` as UTF-8
    byte offsets) and the ``kept`` bytes, which may contain partial characters. Matches never cross
    document boundaries and are computed on the original input. Each task sorts the suffixes of about
    ``bucket_bytes`` of text. Each of the ``passes`` scans all texts and shuffles a subset of the
    suffixes: more passes use less disk and give the same result.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Each id must
    identify one text: duplicate rows get the same result and do not match each other. Rows with a null
    id are unchanged and excluded from matching. Empty input returns no rows.
    """
    if not 1 <= min_length <= MAX_DEPTH // 2:
        raise ValueError(f"min_length must be between 1 and {MAX_DEPTH // 2}")
    if passes < 1:
        raise ValueError("passes must be at least 1")
    texts = select_id_and_text(docs, id_column, text_column)
    texts_with_id = texts.filter(col("id").isNotNull())
    common_anchors = _find_common_anchors(texts_with_id, min_length, bucket_bytes)
    num_buckets = estimate_num_shards(texts_with_id, bucket_bytes * passes)

    def find_duplicate_spans(pass_idx: int) -> DataFrame:
        partition_fn = partial(
            _partition_fragments,
            window=min_length,
            buckets=num_buckets,
            common=common_anchors,
            passes=passes,
            turn=pass_idx,
        )
        return store(
            map_batches(
                texts_with_id,
                partition_fn,
                "bucket long, headers binary, text binary, id long, start int, stop int",
            )
            .groupBy("bucket")
            .applyInArrow(
                lambda rows: _find_duplicates_in_bucket(rows, min_length),
                "id long, start int, stop int",
            )
        )

    spans = union_all(find_duplicate_spans(pass_idx) for pass_idx in range(passes))
    spans_by_doc = spans.groupBy("id").agg(
        collect_list(struct("start", "stop")).alias("spans")
    )
    schema = "id long, n_bytes long, removed array<struct<start: int, stop: int>>, kept binary"
    return map_batches(
        texts.join(spans_by_doc, "id", "left"), _remove_spans, schema
    ).withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class _Fragments:
    """Byte ranges of ``text``, each with its anchor, document id (``owner``) and offset in that document."""

    text: HashedText
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    owner: np.ndarray
    offset: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "_Fragments":
        columns = (self.start, self.length, self.anchor, self.owner, self.offset)
        return _Fragments(self.text, *(column[index] for column in columns))

    def divided(self, window: int, max_windows: np.ndarray | int) -> "_Fragments":
        """Split into fragments of at most ``max_windows`` windows each, preserving every window."""
        step = np.broadcast_to(max_windows, self.length.shape)
        parent_idx, part_idx = get_element_indices((self.length - window) // step + 1)
        parts = self[parent_idx]
        shift = part_idx * step[parent_idx]
        length = np.minimum(parts.length - shift, step[parent_idx] + window - 1)
        return replace(
            parts, start=parts.start + shift, offset=parts.offset + shift, length=length
        )

    def settled(self) -> tuple["_Fragments", pa.Table]:
        """Drop fragments that duplicate one with a smaller id. Return the remaining fragments and the dropped spans."""
        is_duplicate = (
            find_min_owners(self.text, self.start, self.length, self.anchor, self.owner)
            < self.owner
        )
        duplicates = self[is_duplicate]
        doc_ids, start, stop = _merge_spans(
            duplicates.owner, duplicates.offset, duplicates.offset + duplicates.length
        )
        return self[~is_duplicate], pa.table(
            {"id": doc_ids, "start": start, "stop": stop}
        )


def _find_common_anchors(
    texts: DataFrame, window: int, bucket_bytes: int
) -> np.ndarray:
    """Find skewed anchors: those estimated from a sample to each fill more than a quarter of a bucket."""

    def count_windows(batches: Batches) -> Batches:
        for fragments in _iter_fragments(batches, window):
            distinct, _ = fragments.settled()
            yield pa.record_batch(
                {
                    "anchor": distinct.anchor.view(np.int64),
                    "windows": distinct.length - window + 1,
                }
            )

    counts = map_batches(
        texts.sample(_SAMPLED_SHARE, seed=0), count_windows, "anchor long, windows long"
    )
    totals = counts.groupBy("anchor").agg(
        (F.sum("windows") / _SAMPLED_SHARE).alias("windows")
    )
    common_anchors = (
        totals.filter(col("windows") > bucket_bytes / 4)
        .orderBy(desc("windows"))
        .limit(_MAX_COMMON_ANCHORS)
    )
    return np.array([row.anchor for row in common_anchors.collect()], np.int64).view(
        np.uint64
    )


def _iter_fragments(batches: Batches, window: int) -> Iterator[_Fragments]:
    """Yield fragments covering every window, one chunk at a time. Long texts span multiple overlapping chunks."""
    for batch in batches:
        data, offsets = flatten_strings(batch["text"])
        ids = batch["id"].to_numpy()
        num_windows = len(data) - window + 1
        if num_windows < 1:
            continue
        step = num_windows // max(round(num_windows / _CHUNK_BYTES), 1) + 1
        for chunk_start in range(0, num_windows, step):
            chunk = data[chunk_start : chunk_start + step + window - 1]
            doc_offsets = offsets - chunk_start
            anchors = _compute_anchors(chunk, window)
            boundaries = np.sort(
                np.concatenate(
                    [find_run_starts(anchors), doc_offsets, doc_offsets - window + 1]
                ).clip(0, len(anchors))
            )
            boundaries = boundaries[find_run_starts(boundaries)]
            start = boundaries[:-1]
            length = np.diff(boundaries) + window - 1
            doc_idx = np.searchsorted(doc_offsets, start, side="right") - 1
            fragments = _Fragments(
                HashedText(chunk),
                start,
                length,
                mix64(anchors[start]),
                ids[doc_idx],
                start - doc_offsets[doc_idx],
            )
            yield fragments[start + length <= doc_offsets[doc_idx + 1]].divided(
                window, window
            )


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum n-gram hash of each window, where n is a third of the window length."""
    ngram_size = max(window // 3, 1)
    anchors = np.empty(len(data) - window + 1, np.uint64)
    for start in range(0, len(anchors), _SEGMENT_BYTES):
        min_hashes = HashedText(
            data[start : start + _SEGMENT_BYTES + window - 1]
        ).sliding_hashes(ngram_size)
        covered = 1
        while step := min(covered, window - ngram_size + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        anchors[start : start + _SEGMENT_BYTES] = min_hashes
    return anchors


def _partition_fragments(
    batches: Batches,
    window: int,
    buckets: int,
    common: np.ndarray,
    passes: int,
    turn: int,
) -> Batches:
    """Yield the rows of pass ``turn``, keyed by bucket: serialized fragments and already known duplicate spans."""
    for fragments in _iter_fragments(batches, window):
        fragments, spans = fragments[mix64(fragments.anchor) % passes == turn].settled()
        if (is_common := np.isin(fragments.anchor, common)).any():
            split_fragments = fragments.divided(window, np.where(is_common, 1, window))
            window_hashes = mix64(
                split_fragments.text.hashes(split_fragments.start, window)
            )
            anchor = np.where(
                np.isin(split_fragments.anchor, common),
                window_hashes,
                split_fragments.anchor,
            )
            fragments, extra_spans = replace(split_fragments, anchor=anchor).settled()
            spans = pa.concat_tables([spans, extra_spans])
        spans = spans.append_column(
            "bucket", [(mix64(spans["id"].to_numpy()) % buckets).astype(np.int64)]
        )
        rows = pa.concat_tables(
            [_serialize_fragments(fragments, buckets), spans], promote_options="default"
        )
        yield from rows.combine_chunks().to_batches()


def _serialize_fragments(fragments: _Fragments, buckets: int) -> pa.Table:
    """Serialize fragments to one row per bucket, compressing headers (split into byte planes) and text separately."""
    bucket = (fragments.anchor % buckets).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    fragments, bucket = fragments[order], bucket[order]
    # 24 bits distinguish nearly all anchors within a bucket; the sort resolves any collisions.
    columns = [
        fragments.owner,
        fragments.offset,
        fragments.anchor >> 40,
        fragments.length,
    ]
    headers = (
        np.rec.fromarrays(columns, _HEADER_DTYPE)
        .view(np.uint8, np.ndarray)
        .reshape(-1, _HEADER_DTYPE.itemsize)
    )
    width = int(fragments.length.max(initial=1))
    suffixes = sliding_window_view(np.pad(fragments.text.data, (0, width)), width)
    data = suffixes[fragments.start][
        np.tri(width + 1, width, -1, bool)[fragments.length]
    ]

    bucket_offsets = np.append(find_run_starts(bucket), len(bucket))
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_headers = [
        compress(headers[start:stop].T.tobytes())
        for start, stop in pairwise(bucket_offsets)
    ]
    compressed_text = [
        compress(data[start:stop])
        for start, stop in pairwise(sizes_to_offsets(fragments.length)[bucket_offsets])
    ]
    return pa.table(
        [bucket[bucket_offsets[:-1]], compressed_headers, compressed_text],
        schema=_PAYLOAD_SCHEMA,
    )


def _deserialize_fragments(payloads: pa.Table) -> _Fragments:
    decompress = zstandard.ZstdDecompressor().decompress

    def decompress_column(column: str, num_planes: int) -> np.ndarray:
        parts = [b"", *map(decompress, payloads[column].drop_null().to_pylist())]
        return np.hstack(
            [np.frombuffer(part, np.uint8).reshape(num_planes, -1) for part in parts]
        ).T.ravel()

    headers = decompress_column("headers", _HEADER_DTYPE.itemsize).view(_HEADER_DTYPE)
    owner, offset, length = (
        headers[name].astype(np.int64) for name in ("owner", "offset", "length")
    )
    text = HashedText(decompress_column("text", 1))
    return _Fragments(
        text,
        sizes_to_offsets(length)[:-1],
        length,
        headers["anchor"].astype(np.uint64),
        owner,
        offset,
    )


def _find_duplicates_in_bucket(rows: pa.Table, window: int) -> pa.Table:
    """Find duplicate spans by matching whole fragments, then the windows of remaining fragments that share an anchor."""
    fragments, full_matches = _deserialize_fragments(rows).settled()
    _, anchor_idx, anchor_counts = np.unique(
        fragments.anchor, return_inverse=True, return_counts=True
    )
    _, partial_matches = (
        fragments[anchor_counts[anchor_idx] > 1].divided(window, 1).settled()
    )
    return pa.concat_tables(
        [
            rows.select(["id", "start", "stop"]).drop_null(),
            full_matches,
            partial_matches,
        ]
    )


def _merge_spans(
    doc_ids: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document and return them sorted."""
    unique_ids, rank = np.unique(doc_ids, return_inverse=True)
    start = np.sort((rank << 32) + start)
    stop = np.sort((rank << 32) + stop)
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = start[1:] > stop[:-1]
    start = start[is_new_span]
    stop = stop[np.roll(is_new_span, -1)]
    return unique_ids[start >> 32], start.astype(np.int32), stop.astype(np.int32)


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches, _CHUNK_BYTES):
        data, offsets = flatten_strings(batch["text"])
        sizes, spans = np.diff(offsets), batch["spans"].flatten()
        row_idx, _ = get_element_indices(
            batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        start, stop = (
            np.minimum(spans.field(name).to_numpy(), sizes[row_idx])
            for name in ("start", "stop")
        )
        row_idx, start, stop = _merge_spans(row_idx, start, stop)

        boundaries = np.concatenate(
            [
                [0],
                np.column_stack(
                    [offsets[row_idx] + start, offsets[row_idx] + stop]
                ).ravel(),
                [len(data)],
            ]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_bytes": sizes,
                "removed": build_list_array(
                    pa.StructArray.from_arrays([start, stop], ["start", "stop"]),
                    span_offsets,
                ),
                "kept": unflatten_strings(
                    data[keep_mask],
                    offsets - sizes_to_offsets(stop - start)[span_offsets],
                ),
            }
        )
