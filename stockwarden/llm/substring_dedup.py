"""Exact substring deduplication across documents using a distributed suffix array.

Two suffixes match only if their first `min_bytes` bytes (their window) are equal. Equal windows
have the same anchor, or minimizer: the minimum hash of their short substrings (Roberts et al.,
2004). The suffix array is therefore partitioned by anchor. Adjacent windows usually share an anchor
and are shuffled as one segment, which cuts the shuffle from fifty times the input size to a few.
The shuffle runs in waves, each covering a subset of the anchors, so only one wave is on disk at a
time. Hashes are used only for partitioning; duplicates are identified by comparing bytes.

Anchors are assigned to buckets of a few megabytes, each sorted in memory by one task. Oversized
buckets fall back to a Spark sort and are streamed.
"""

import math
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    split_batches,
    sliding_uint64_keys,
    sizes_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    splitmix64,
)
from stockwarden.llm.segment_blocks import (
    BLOCK_SCHEMA,
    SEGMENT_SCHEMA,
    pack_segments,
    segments_in,
)
from stockwarden.llm.suffix_sort import sort_suffixes, tied_positions
from stockwarden.scale.joins import lookup_join
from stockwarden.session import materialize

_DUPLICATE_RANGE_SCHEMA = "doc_id long, text_hash long, start int, size int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_ANCHOR_BYTES = 16
_SEGMENT_WINDOWS = 40
# Hash this many bytes at a time so the intermediate arrays fit in the CPU cache.
_CACHE_BLOCK_BYTES = 1 << 15
_SLICE_BYTES = 1 << 20
_SORT_CHUNK_BYTES = 1 << 17
_BUCKET_SEGMENTS = 1 << 16
_MAX_HOT_ANCHORS = 1_000_000
_SAMPLES_PER_HOT_ANCHOR = 200
_MIN_SIGNIFICANT_SAMPLES = 20


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    waves: int = 3,
    hot_anchor_rows: int = 50_000,
    max_bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` bytes from `text` if a lower `doc_id` has them too.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` byte ranges (end
    exclusive), and the `kept` bytes, which may contain partial characters. Matches are computed on
    the original input and never span documents. Duplicates within a text, or between rows with the
    same `doc_id`, are retained. Null text is treated as empty, and rows with a null `doc_id` are
    excluded from matching. Other columns are ignored, and empty input produces empty output.

    Increasing `waves` reduces disk usage at the cost of more scans. An anchor with more than
    `hot_anchor_rows` segments, or more than the average per task, is repartitioned by window hash.
    Buckets larger than `max_bucket_bytes` are streamed. These three settings do not affect results.
    """
    if min_bytes < _ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {_ANCHOR_BYTES}.")
    texts = _keyed_bytes(docs)
    slices = _overlapping_slices(texts, min_bytes)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot, n_segments = _sample_anchors(
        texts, min_bytes, hot_anchor_rows, waves * n_partitions
    )
    n_buckets = n_partitions * max(
        1, math.ceil(n_segments / (waves * n_partitions * _BUCKET_SEGMENTS))
    )

    def process_blocks(blocks: Batches) -> Batches:
        return _process_bucket(map(segments_in, blocks), min_bytes, max_bucket_bytes)

    def run_wave(wave: int) -> DataFrame:
        def build_blocks(batches: Batches) -> Batches:
            return pack_segments(
                _split_into_segments(batches, min_bytes, hot, wave, waves), n_buckets
            )

        blocks = slices.mapInArrow(build_blocks, BLOCK_SCHEMA).repartitionById(
            n_partitions, "bucket"
        )
        return materialize(
            blocks.groupBy("bucket").applyInArrow(process_blocks, SEGMENT_SCHEMA)
        )

    wave_results = reduce(DataFrame.union, map(run_wave, range(waves)))
    overflow_segments = wave_results.dropna(subset="bytes").repartition("anchor")
    overflow_ranges = overflow_segments.sortWithinPartitions(
        "anchor", "doc_id"
    ).mapInArrow(partial(_find_repeats, window=min_bytes), _DUPLICATE_RANGE_SCHEMA)
    duplicate_ranges = (
        wave_results.filter(F.col("bytes").isNull())
        .select(overflow_ranges.columns)
        .union(overflow_ranges)
    )
    packed_range = F.shiftleft(F.col("start").cast("long"), 32) + F.col("size")
    ranges_by_text = duplicate_ranges.groupBy("doc_id", "text_hash").agg(
        F.collect_set(packed_range).alias("findings")
    )
    return lookup_join(texts, ranges_by_text, ["doc_id", "text_hash"]).mapInArrow(
        _remove_ranges, _RESULT_SCHEMA
    )


def _keyed_bytes(docs: DataFrame) -> DataFrame:
    """Key text bytes by `doc_id` and `text_hash`. Unique IDs use hash 0 to reduce shuffle size."""
    doc_id = F.col("doc_id").cast("long")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    ids_are_unique = docs.groupBy(doc_id).count().filter(F.col("count") > 1).isEmpty()
    text_hash = F.lit(0).cast("long") if ids_are_unique else F.xxhash64(content)
    return docs.select(doc_id, text_hash.alias("text_hash"), content.alias("bytes"))


def _overlapping_slices(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded, overlapping slices so each window falls in exactly one slice."""
    last_start = F.length("bytes") - window
    starts = F.sequence(F.lit(0), last_start, F.lit(_SLICE_BYTES))
    has_windows = F.col("doc_id").isNotNull() & (last_start >= 0)
    slice_bytes = F.substr(
        "bytes", F.col("start") + 1, F.lit(_SLICE_BYTES + window - 1)
    )
    slices = texts.withColumn("start", F.explode_outer(F.when(has_windows, starts)))
    return slices.dropna(subset="start").withColumn("bytes", slice_bytes)


def _sample_anchors(
    texts: DataFrame, window: int, hot_anchor_rows: int, n_tasks: int
) -> tuple[np.ndarray, float]:
    """Sample the texts to find hot anchors (at most 4 MB) and estimate the total segment count."""
    fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / hot_anchor_rows)
    split_segments = partial(
        _split_into_segments, window=window, hot=np.empty(0, np.int32), wave=0, waves=1
    )
    segments = _overlapping_slices(texts.sample(fraction, seed=0), window).mapInArrow(
        split_segments, SEGMENT_SCHEMA
    )
    counts = materialize(segments.dropna(subset="bytes").groupBy("anchor").count())
    n_sampled = counts.agg(F.sum("count")).first()[0] or 0
    threshold = min(
        fraction * hot_anchor_rows, max(n_sampled / n_tasks, _MIN_SIGNIFICANT_SAMPLES)
    )
    hot_anchors = (
        counts.filter(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return (
        hot_anchors.select("anchor").toArrow()["anchor"].to_numpy(),
        n_sampled / fraction,
    )


def _split_into_segments(
    batches: Batches, window: int, hot: np.ndarray, wave: int, waves: int
) -> Batches:
    """Split slices into segments for one wave, deduplicating identical segments map-side."""
    for chunk in split_batches(batches, "bytes", _SLICE_BYTES):
        data, offsets = get_bytes_and_offsets(chunk["bytes"])
        starts, counts, anchors = _anchored_runs(data, offsets, window)
        in_wave = anchors % waves == wave
        starts = starts[in_wave]
        counts = counts[in_wave]
        anchors = anchors[in_wave]

        is_hot = np.isin(anchors, hot)
        steps = np.where(is_hot, 1, _SEGMENT_WINDOWS)
        segments_per_run = -(-counts // steps)
        run_ids = np.repeat(np.arange(len(segments_per_run)), segments_per_run)
        offsets_in_run = (
            concat_ranges(np.zeros_like(segments_per_run), segments_per_run)
            * steps[run_ids]
        )
        sizes = (
            np.minimum(counts[run_ids] - offsets_in_run, steps[run_ids]) + window - 1
        )
        starts = starts[run_ids] + offsets_in_run
        anchors = anchors[run_ids]
        is_hot = is_hot[run_ids]
        contents = _gather_windows(data, starts, _SEGMENT_WINDOWS + window - 1)
        anchors[is_hot] = _window_hashes(contents[is_hot, :window])

        rows = np.searchsorted(offsets, starts, side="right") - 1
        in_segment = np.tri(_SEGMENT_WINDOWS, contents.shape[1], window - 1, bool)[
            sizes - window
        ]
        columns = {
            "anchor": anchors,
            "doc_id": chunk["doc_id"].take(rows),
            "text_hash": chunk["text_hash"].take(rows),
            "start": (chunk["start"].to_numpy()[rows] + starts - offsets[rows]).astype(
                np.int32
            ),
            "size": sizes.astype(np.int32),
            "bytes": to_binary_array(contents[in_segment], sizes_to_offsets(sizes)),
        }
        segments, duplicate_ranges = _deduplicate_segments(pa.record_batch(columns))
        yield segments
        yield _as_segment_rows(duplicate_ranges)


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor of each window in `data` using a sliding minimum of doubling width."""
    words = sliding_uint64_keys(data)[:-7]
    hashes = words[:-8] * 0x9E3779B97F4A7C15
    hashes ^= hashes >> 32
    hashes += words[8:]
    hashes *= 0xBF58476D1CE4E5B9
    anchors = (hashes >> 32).astype(np.int32)
    width = 1
    target_width = window - _ANCHOR_BYTES + 1
    while width < target_width:
        shift = min(width, target_width - width)
        anchors = np.minimum(anchors[:-shift], anchors[shift:])
        width = width + shift
    return anchors


def _anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each run of windows that share an anchor."""
    block_starts = range(0, len(data) - window + 1, _CACHE_BLOCK_BYTES)
    blocks = (
        data[start : start + _CACHE_BLOCK_BYTES + window - 1] for start in block_starts
    )
    anchors = np.concatenate([_compute_anchors(block, window) for block in blocks])
    ends = offsets[1:] - window + 1
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
    is_boundary[offsets] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    in_bounds = starts < ends[np.searchsorted(offsets, starts, side="right") - 1]
    return starts[in_bounds], counts[in_bounds], anchors[starts[in_bounds]]


def _gather_windows(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, size)), size)[
        starts
    ]


def _window_hashes(windows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(windows), np.uint64)
    for words in (
        np.pad(windows, [(0, 0), (0, -windows.shape[1] % 8)]).view(np.uint64).T
    ):
        hashes = splitmix64(hashes + words)
    return hashes.astype(np.int32)


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Keep identical segments for their lowest `doc_id` and return the rest as duplicate ranges.

    This limits skew: even a passage shared by a third of all documents is sent to its task only
    once per chunk.
    """
    content_ids = segments["bytes"].dictionary_encode().indices.to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(content_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[content_ids]
    rows = np.flatnonzero(is_duplicate)
    starts, sizes = (segments[name].to_numpy()[rows] for name in ("start", "size"))
    return segments.filter(~is_duplicate), _build_duplicate_ranges(
        segments, rows, starts, starts + sizes
    )


def _as_segment_rows(findings: pa.RecordBatch) -> pa.RecordBatch:
    """Convert duplicate ranges to segment rows, with synthetic anchors to balance the shuffle."""
    doc_id_hashes = splitmix64(findings["doc_id"].to_numpy().view(np.uint64)).astype(
        np.int32
    )
    anchors = pa.array(doc_id_hashes ^ findings["start"].to_numpy())
    null_bytes = pa.nulls(len(findings), pa.binary())
    return findings.add_column(0, "anchor", anchors).append_column("bytes", null_bytes)


def _build_duplicate_ranges(
    segments: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build text byte ranges for the segments at `rows`, merging any that extend the previous one."""
    doc_ids, hashes = (
        segments[name].to_numpy()[rows] for name in ("doc_id", "text_hash")
    )
    is_range_start = np.ones(len(rows), bool)
    is_range_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (hashes[1:] != hashes[:-1])
    is_range_start[1:] |= (
        (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1]) | (ends[1:] < ends[:-1])
    )
    columns = {
        "doc_id": doc_ids[is_range_start],
        "text_hash": hashes[is_range_start],
        "start": starts[is_range_start].astype(np.int32),
        "size": (ends[np.roll(is_range_start, -1)] - starts[is_range_start]).astype(
            np.int32
        ),
    }
    return pa.record_batch(columns)


def _process_bucket(batches: Batches, window: int, max_bytes: int) -> Batches:
    """Yield a bucket's duplicate ranges, or pass its rows through if they exceed `max_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > max_bytes:
            yield from chain(buffer, batches)
            return
    segments = pa.concat_batches(buffer)
    is_duplicate_range = segments["bytes"].is_null().to_numpy(zero_copy_only=False)
    yield segments.filter(is_duplicate_range)

    anchors, doc_ids = (segments[name].to_numpy() for name in ("anchor", "doc_id"))
    rows = np.flatnonzero(~is_duplicate_range)
    keys = np.sort(anchors[rows].astype(np.int64) << 32 | rows)
    rows = keys[tied_positions(np.diff(keys >> 32, prepend=1 << 32) != 0)] & 0xFFFFFFFF
    sorted_segments = segments.take(rows[np.lexsort((doc_ids[rows], anchors[rows]))])
    yield from map(_as_segment_rows, _find_repeats([sorted_segments], window))


def _find_repeats(batches: Batches, window: int) -> Batches:
    """Find duplicate ranges by sorting the suffixes of a few thousand segments at a time.

    Input must be sorted by anchor, then `doc_id`. An anchor that spans chunks then only needs to
    carry over the first occurrence of each distinct segment, regardless of the number of copies.
    """
    carryover = []
    for chunk in split_batches(batches, "bytes", _SORT_CHUNK_BYTES):
        segments = pa.concat_batches([*carryover, chunk])
        anchors, doc_ids = (segments[name].to_numpy() for name in ("anchor", "doc_id"))
        bounds = np.flatnonzero(np.diff(anchors, prepend=np.nan, append=np.nan))
        # Skip the suffix sort for anchors that occur in only one document.
        is_shared = doc_ids[bounds[:-1]] != doc_ids[bounds[1:] - 1]
        yield _find_duplicate_windows(
            segments.filter(np.repeat(is_shared, np.diff(bounds))), window
        )
        last_group = segments.slice(bounds[-2])
        content_ids = last_group["bytes"].dictionary_encode().indices
        carryover = [last_group.take(np.unique(content_ids, return_index=True)[1])]


def _find_duplicate_windows(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Use a suffix array to find the byte ranges of windows that also occur in a lower `doc_id`."""
    data, offsets = get_bytes_and_offsets(segments["bytes"])
    counts = np.diff(offsets) - window + 1
    suffixes = concat_ranges(offsets[:-1], counts)
    rows = np.repeat(np.arange(len(segments)), counts)
    order, is_boundary = sort_suffixes(data, suffixes, window)
    positions = tied_positions(is_boundary)
    tied_indices = order[positions]
    is_group_start = is_boundary[positions]
    doc_ids = segments["doc_id"].to_numpy()[rows[tied_indices]]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))
    duplicate_indices = np.sort(
        tied_indices[doc_ids > min_doc_ids[np.cumsum(is_group_start) - 1]]
    )
    rows = rows[duplicate_indices]
    starts = (
        segments["start"].to_numpy()[rows] + suffixes[duplicate_indices] - offsets[rows]
    )
    return _build_duplicate_ranges(segments, rows, starts, starts + window)


def _remove_ranges(batches: Batches) -> Batches:
    """Merge each text's overlapping or adjacent duplicate ranges and remove those bytes."""
    for chunk in split_batches(batches, "bytes"):
        data, offsets = get_bytes_and_offsets(chunk["bytes"])
        packed_ranges = chunk["findings"].flatten().to_numpy()
        range_counts = chunk["findings"].value_lengths().fill_null(0).to_numpy()
        # Store the row index in the upper 32 bits so ranges from adjacent texts never merge.
        starts = (np.repeat(np.arange(len(chunk)), range_counts) << 32) + (
            packed_ranges >> 32
        )
        starts, ends = np.sort(starts), np.sort(starts + (packed_ranges & 0xFFFFFFFF))
        is_range_start = starts > np.append(-1, ends)[:-1]
        rows, starts = np.divmod(starts[is_range_start], 1 << 32)
        ends = ends[np.roll(is_range_start, -1)] & 0xFFFFFFFF

        boundaries = np.column_stack(
            [offsets[rows] + starts, offsets[rows] + ends]
        ).ravel()
        span_lengths = np.diff(boundaries, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
        range_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        columns = {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(removed, range_offsets),
            "kept": to_binary_array(
                data[keep_mask],
                offsets - sizes_to_offsets(ends - starts)[range_offsets],
            ),
        }
        yield pa.record_batch(columns)
