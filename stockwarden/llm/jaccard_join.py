"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

The shingle hash range is split into fragments, and each set into one segment per fragment. The
overlap of two sets is computed per fragment and summed per pair (Rong et al., 2017).
Three steps prune the candidate pairs without introducing false negatives:

1. Identical sets are deduplicated, and sets with too few shared shingles are dropped.
2. Prefix and positional filtering: two sets can match only if they share one of their rarest
   shingles, with enough shingles remaining to reach the threshold (Xiao et al., 2008). Passages
   common to many documents therefore generate no candidates.
3. Sets in the same connected component are not compared. For each of its rare shingles, a set is
   first compared with the most typical set containing it, which connects a cluster of near
   duplicates in linear time. After that, only sets outside a shingle's largest component still
   need to be compared with the others.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.batches import (
    Batches,
    to_list_array,
    split_batches,
    sizes_to_offsets,
)
from stockwarden.llm.columns import document_key, sanitize_text
from stockwarden.llm.key_holders import count_exclusive_keys, find_shared_keys
from stockwarden.llm.shingles import shingle_sets
from stockwarden.scale.components import find_component_roots
from stockwarden.scale.joins import broadcast_if_small, lookup_join
from stockwarden.session import materialize, materialize_iteration

# The initial filter extends the minimum safe prefix by this percentage of the set size.
_MARGIN_PERCENT = 10
# Factor by which the number of probes per shingle grows on each iteration.
_GROWTH = 64


def near_duplicate_groups(
    docs: DataFrame, min_percent: int = 75, shingle_words: int = 5, fragments: int = 8
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `document_key` for each input row.

    Two rows match if their shingle sets have a Jaccard similarity of at least `min_percent`
    percent. `component_id` is the lowest `doc_id` in the connected component, and `kept` flags one
    document per component: the lowest `doc_id`, with ties broken by the lowest key. Rows with the
    same `doc_id` and text are the same document. Null texts and texts without words match nothing;
    long texts are not truncated. Rows with a null `doc_id` match normally but rank last. Other
    columns are ignored, and empty input gives empty output. Shingles are compared by 64-bit hash.
    """
    if not _MARGIN_PERCENT <= min_percent <= 100:
        raise ValueError(f"min_percent must lie between {_MARGIN_PERCENT} and 100.")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        document_key().alias("document_key"),
        sanitize_text().alias("text"),
    )
    profiles = materialize(_build_prefix_profiles(texts, min_percent, shingle_words))
    candidates = materialize(_find_candidate_nodes(profiles, min_percent))
    sets = _shared_shingles(
        _build_candidate_sets(texts, candidates, shingle_words),
        _collect_sum(candidates, F.col("size")),
    )
    sets = materialize(
        sets.filter(F.size("shingles") >= _ceil_percent(F.col("size"), min_percent))
    )
    roots = candidates.join(
        _connected_components(sets, min_percent, fragments), "node", "left"
    ).select("set_key", F.coalesce("root", "node").alias("root"))

    group_key = F.coalesce(
        F.col("root").cast("string"), F.hex("set_key"), F.hex("document_key")
    )
    members = lookup_join(profiles.drop("prefix"), roots, "set_key")
    members = materialize(members.withColumn("group", group_key))
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "document_key")
    representatives = members.groupBy("group").agg(F.min(sort_key).alias("first"))
    return lookup_join(members, representatives, "group").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("document_key") == F.col("first.document_key")).alias("kept"),
        "document_key",
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 75, shingle_words: int = 5, fragments: int = 8
) -> DataFrame:
    """Keep one row of `docs` per group from `near_duplicate_groups`, with columns unchanged.

    If the kept document has several rows, a hash of their other columns breaks the tie. Only those
    rows are aggregated; the rest are just anti-joined against the keys of the dropped documents.
    """
    groups = near_duplicate_groups(docs, min_percent, shingle_words, fragments)
    doc_counts = groups.groupBy("document_key", "kept").count()
    duplicates = broadcast_if_small(
        doc_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    keyed_rows = docs.select(
        F.struct("*").alias("row"), document_key().alias("document_key")
    )
    deduped = lookup_join(keyed_rows, duplicates, "document_key", "left_anti")
    if not duplicates.filter("kept").isEmpty():
        tied_rows = lookup_join(
            keyed_rows, duplicates.filter("kept"), "document_key", "left_semi"
        )
        min_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
        deduped = deduped.unionByName(
            tied_rows.groupBy("document_key").agg(min_row.alias("row"))
        )
    return deduped.select("row.*")


def _ceil_percent(size: Column, percent: int) -> Column:
    return F.ceil(size * percent / 100)


def _collect_sum(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(sets), sizes_to_offsets([len(shingles) for shingles in sets])
    )


def _build_prefix_profiles(
    texts: DataFrame, min_percent: int, shingle_words: int
) -> DataFrame:
    """Compute the `size`, digest and `prefix` (lowest hashes) of each row's shingle set."""

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        max_missing = len(shingles) * (100 - min_percent) // 100
        return shingles[
            : max_missing + math.ceil(len(shingles) * _MARGIN_PERCENT / 100)
        ]

    def profile_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text"):
            sets = shingle_sets(chunk["text"], shingle_words)
            digests = [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in sets
            ]
            columns = {
                "doc_id": chunk["doc_id"],
                "document_key": chunk["document_key"],
                "set_key": pa.array(digests, pa.binary()),
                "size": [len(hashes) for hashes in sets],
                "prefix": _sets_to_list_array([get_prefix(hashes) for hashes in sets]),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, document_key binary, set_key binary, size long, prefix array<long>"
    return texts.mapInArrow(profile_batches, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _find_candidate_nodes(profiles: DataFrame, min_percent: int) -> DataFrame:
    """Return one `node` per distinct set with enough shared prefix shingles to have a match.

    If prefixes are k shingles longer than the number a matching set may be missing, the first k
    common shingles fall in both prefixes (Wang et al., 2012). Shingles exclusive to a set are
    counted without generating pairs.
    """
    sets = profiles.dropna(subset="set_key").groupBy("set_key")
    prefixes = sets.agg(F.min("node").alias("node"), F.first("prefix").alias("keys"))
    exclusive_counts = count_exclusive_keys(
        prefixes, _collect_sum(profiles, F.size("prefix"))
    )
    nodes = sets.agg(
        F.min("node").alias("node"),
        F.min("document_key").alias("document_key"),
        F.min("size").alias("size"),
        F.min(F.size("prefix")).alias("looked_at"),
    )
    min_shared = _ceil_percent(
        _ceil_percent(F.col("size"), min_percent), _MARGIN_PERCENT
    )
    return (
        nodes.join(exclusive_counts, "node", "left")
        .filter(F.col("looked_at") - F.zeroifnull("alone") >= min_shared)
        .select("node", "set_key", "document_key", "size")
    )


def _build_candidate_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute the candidates' full shingle sets, which is cheaper than storing every set."""

    def shingle_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text"):
            sets = _sets_to_list_array(shingle_sets(chunk["text"], shingle_words))
            yield pa.record_batch({"node": chunk["node"], "keys": sets})

    nodes = broadcast_if_small(candidates.select("node", "document_key"))
    candidate_texts = lookup_join(texts, nodes, "document_key", "inner").select(
        "node", "text"
    )
    sets = candidate_texts.dropDuplicates(["node"]).mapInArrow(
        shingle_batches, "node long, keys array<long>"
    )
    return materialize(sets)


def _shared_shingles(sets: DataFrame, n_shingles: int) -> DataFrame:
    """Return each `node` with its `size`, `typicality` and the `shingles` shared with other sets.

    Shingles are sorted rarest first. `typicality` is the sum of their frequencies across sets,
    divided by the set size.
    """
    typicality = F.col("holders") / F.col("size")
    return find_shared_keys(sets, n_shingles).select(
        "node", "size", F.col("keys").alias("shingles"), typicality.alias("typicality")
    )


def _connected_components(
    sets: DataFrame, min_percent: int, fragments: int
) -> DataFrame:
    """Map each matched `node` to the `root` of its component. Roots themselves are omitted.

    Each iteration picks some of a shingle's postings as probes, compares them with its postings in
    other components, then drops them. A shingle is done once those remaining are in one component.
    """
    prefix_length = (
        F.size("shingles") - _ceil_percent(F.col("size"), min_percent).cast("int") + 1
    )
    postings = sets.select(
        "node",
        "size",
        "typicality",
        F.size("shingles").alias("shared"),
        F.posexplode(F.slice("shingles", 1, prefix_length)).alias("place", "shingle"),
    ).select(
        "shingle",
        "node",
        "size",
        "typicality",
        (F.col("shared") - F.col("place")).cast("long").alias("rest"),
        F.col("node").alias("root"),
    )
    roots = sets.select("node", F.col("node").alias("root")).limit(0)
    postings = materialize(_with_typical_probes(postings, min_percent))
    n_probes = 1
    while not postings.isEmpty():
        edges = materialize(
            _links(
                _candidate_pairs(postings, min_percent), sets, min_percent, fragments
            )
        )
        postings = postings.filter(~F.col("is_probe")).drop("is_probe")
        n_probes = n_probes * _GROWTH
        if not edges.isEmpty():
            roots = find_component_roots(edges.union(roots.select("root", "node")))
            relabeled = lookup_join(postings.drop("root"), roots, "node")
            postings = materialize(
                relabeled.withColumn("root", F.coalesce("root", "node"))
            )
        postings = materialize_iteration(
            _with_outside_probes(postings, min_percent, n_probes)
        )
    return roots


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    return 100 * overlap >= min_percent * (size + other_size - overlap)


def _with_probes(
    postings: DataFrame, shingle_stats: DataFrame, min_percent: int, is_probe: Column
) -> DataFrame:
    """Keep postings whose `rest` is enough to match the shingle's `smallest` set; flag probes."""
    return (
        lookup_join(postings, shingle_stats, "shingle", "inner")
        .filter(
            _meets_jaccard_threshold(
                F.col("rest"), F.col("size"), F.col("smallest"), min_percent
            )
        )
        .select("shingle", "node", "size", "rest", "root", is_probe.alias("is_probe"))
    )


def _with_typical_probes(postings: DataFrame, min_percent: int) -> DataFrame:
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("smallest"),
        F.max(F.struct("typicality", "node"))["node"].alias("typical"),
    )
    is_probe = F.col("node") == F.col("typical")
    return _with_probes(
        postings, shingle_stats.filter("holders > 1"), min_percent, is_probe
    )


def _with_outside_probes(
    postings: DataFrame, min_percent: int, n_probes: int
) -> DataFrame:
    """Sample about `n_probes` probes from outside each shingle's largest component.

    Sampling is by node hash, so all shingles favor the same nodes.
    """
    component_stats = postings.groupBy("shingle", "root").agg(
        F.count("*").alias("holders"), F.min("size").alias("smallest")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        (F.sum("holders") - F.max("holders")).alias("outsiders"),
        F.min("smallest").alias("smallest"),
        F.max(F.struct("holders", "root"))["root"].alias("largest"),
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("node"), 11) / float(2**53)
    is_probe = (F.col("root") != F.col("largest")) & (
        uniform_hash * F.col("outsiders") < n_probes
    )
    return _with_probes(
        postings, shingle_stats.filter("outsiders > 0"), min_percent, is_probe
    )


def _candidate_pairs(postings: DataFrame, min_percent: int) -> DataFrame:
    """Return (`node`, `probe`) pairs from different components that pass the positional filter."""
    probes = postings.filter("is_probe").select("shingle", F.struct("*").alias("probe"))
    max_overlap = F.least("rest", "probe.rest")
    return (
        lookup_join(postings, probes, "shingle", "inner")
        .filter(F.col("root") != F.col("probe.root"))
        .filter(~F.col("is_probe") | (F.col("node") < F.col("probe.node")))
        .filter(
            _meets_jaccard_threshold(
                max_overlap, F.col("size"), F.col("probe.size"), min_percent
            )
        )
        .select("node", F.col("probe.node").alias("probe"))
        .distinct()
    )


def _links(
    pairs: DataFrame, sets: DataFrame, min_percent: int, fragments: int
) -> DataFrame:
    """Return (`low`, `high`) edges for `pairs` whose overlap across fragments meets the threshold.

    The join is skewed: one probe may appear in a third of the pairs. Probe segments are joined
    last, when rows already carry the node's segments, so that Spark can detect and split skewed
    partitions by byte size.
    """

    def in_fragment(fragment: int) -> Callable[[Column], Column]:
        lower_bound = -(2**63) + 2**64 * fragment // fragments
        upper_bound = -(2**63) + 2**64 * (fragment + 1) // fragments - 1
        return lambda shingle: shingle.between(lower_bound, upper_bound)

    segment_array = F.array(
        *(F.filter("shingles", in_fragment(fragment)) for fragment in range(fragments))
    )
    segments = sets.select(
        "node", "size", F.posexplode_outer(segment_array).alias("fragment", "segment")
    )
    segments = segments.filter(F.size("segment") > 0)
    probe_segments = segments.toDF("probe", "probe_size", "fragment", "probe_segment")
    pair_segments = lookup_join(pairs, segments, "node", "inner")
    partial_overlap = F.size(F.array_intersect("segment", "probe_segment"))
    return (
        lookup_join(pair_segments, probe_segments, ["probe", "fragment"], "inner")
        .groupBy("node", "probe", "size", "probe_size")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(
            _meets_jaccard_threshold(
                F.col("overlap"), F.col("size"), F.col("probe_size"), min_percent
            )
        )
        .select(
            F.least("node", "probe").alias("low"),
            F.greatest("node", "probe").alias("high"),
        )
    )
