"""Score documents with a context-mixing language model and a unigram baseline.

Training aggregates the corpus into counts of distinct events and words, so frequent phrases and
duplicate texts add no extra entries. Spark sums these into the predictors' counters for each
context. The mixing weights are then learned online on each event shard and averaged. The model is
frozen during scoring, so scores do not depend on row order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.batches import (
    Batches,
    to_list_array,
    split_batches,
    sizes_to_offsets,
    split_words,
    sum_per_list,
)
from stockwarden.llm.columns import sanitize_text
from stockwarden.llm.context_counts import (
    LOT_EVENTS,
    build_event_shards,
    map_shards_with_counters,
)
from stockwarden.llm.context_mixing import (
    END_OF_TEXT,
    CodeLengthCache,
    ContextCounters,
    Mixer,
    extract_events,
    words_to_bytes,
)
from stockwarden.scale.joins import lookup_join
from stockwarden.session import materialize

# Distinct events scale with vocabulary size: roughly 250,000 for this many bytes of vocabulary.
_SHARD_WORD_BYTES = 1 << 20
_TEXT_SLICE_BYTES = 5 << 20
_MAX_COMMON_WORD_BYTES = 64
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_known long, log_counts double, rare_words array<string>, "
    "n_bytes long, bits double, rare_events array<long>"
)
_CODE_LENGTHS_SCHEMA = "event array<long>, count array<long>, length array<float>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    `vocabulary` has a `count` per `word`, including `END_OF_TEXT`. `counts` holds the event counts
    from `build_event_shards`.
    """

    vocabulary: DataFrame
    counts: DataFrame
    mixer: Mixer


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the full `text` of every row, lowercasing ASCII and treating null as empty.

    Each context gets its own counters, with no limit on their number, and they stay distributed.
    Duplicate rows are counted each time. A model trained on empty input assigns 8 bits per byte.
    """
    texts = docs.select(sanitize_text().alias("text"))
    word_counts = texts.mapInArrow(_word_counts, "word string, count long")
    vocabulary = materialize(
        word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    word_bytes = vocabulary.agg(F.sum(F.octet_length("word"))).first()[0] or 1
    counts = build_event_shards(
        texts, _text_events, math.ceil(word_bytes / _SHARD_WORD_BYTES)
    )
    return LanguageModel(vocabulary, counts, _train_mixer(counts))


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_common_words: int = 500_000,
    max_common_events: int = 3_000_000,
) -> DataFrame:
    """Return the log10 probability of each row's full text under both models.

    `n_tokens` counts the lowercased words plus one end-of-text token; a null or empty text has only
    that token. `score` and `bits_per_byte` come from the context-mixing model. `base_score` comes
    from a unigram model with add-one smoothing and a single out-of-vocabulary class; `n_known`
    counts the tokens seen among the `train_tokens`. Null and duplicate `doc_id`s pass through,
    other columns are ignored, and empty input gives empty output.

    The counts of up to `max_common_words` short words and the code lengths of up to
    `max_common_events` events are broadcast. The rest are joined, so neither limit affects scores.
    """
    train_tokens, vocab_size, end_count = (
        value or 0
        for value in model.vocabulary.agg(
            F.sum("count"),
            F.count("*"),
            F.sum(F.when(F.col("word") == END_OF_TEXT, F.col("count"))),
        ).first()
    )
    sc = docs.sparkSession.sparkContext
    common_words_bc = sc.broadcast(_common_words(model.vocabulary, max_common_words))
    code_lengths_bc = sc.broadcast(_build_code_length_cache(model, max_common_events))

    def score_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text"):
            words = _lowercase_words(chunk)
            text_bytes = words_to_bytes(words)
            bits, rare_events = code_lengths_bc.value.bits(text_bytes)
            columns = {
                "doc_id": chunk["doc_id"],
                **_unigram_sums(words, common_words_bc.value),
                "n_bytes": pc.binary_length(text_bytes).cast(pa.int64()),
                "bits": bits,
                "rare_events": rare_events,
            }
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    scored = texts.mapInArrow(score_batches, _SCORES_SCHEMA).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scored = materialize(scored)
    rare_words = scored.select("row", F.explode("rare_words").alias("word"))
    rare_sums = (
        lookup_join(rare_words, model.vocabulary, "word", "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    n_tokens = F.col("n_words") + 1
    log_counts = (
        F.col("log_counts") + F.zeroifnull("log_rare") + math.log10(end_count + 1)
    )
    bits = F.col("bits") + F.zeroifnull("rare_bits")
    joined = scored.join(rare_sums, "row", "left").join(
        _sum_rare_event_bits(scored, model), "row", "left"
    )
    return joined.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + F.zeroifnull("n_rare") + int(end_count > 0)).alias(
            "n_known"
        ),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        (-math.log10(2) * bits).alias("score"),
        (bits / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _lowercase_words(chunk: pa.RecordBatch) -> pa.ListArray:
    return split_words(pc.ascii_lower(chunk["text"]))


def _word_counts(batches: Batches) -> Batches:
    for chunk in split_batches(batches, "text"):
        yield pa.record_batch(
            _lowercase_words(chunk).flatten().value_counts().flatten(),
            ["word", "count"],
        )
        yield pa.record_batch({"word": [END_OF_TEXT], "count": [len(chunk)]})


def _text_events(batches: Batches) -> Iterator[np.ndarray]:
    for chunk in split_batches(batches, "text"):
        for events, _ in extract_events(
            words_to_bytes(_lowercase_words(chunk)), _TEXT_SLICE_BYTES
        ):
            yield events


def _iter_rare_events(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch["rare_events"].flatten().to_numpy()


def _train_mixer(counts: DataFrame) -> Mixer:
    """Train one mixer online per shard and return their confidence-weighted average."""

    def train_shard(
        counters: ContextCounters, events: np.ndarray, event_counts: np.ndarray
    ) -> pa.Table:
        shard_mixer = Mixer()
        shard_mixer.learn(counters, events, event_counts)
        evidence = shard_mixer.evidence()
        return pa.table({"place": np.arange(len(evidence)), "evidence": evidence})

    totals = (
        map_shards_with_counters(
            counts, counts, train_shard, "place long, evidence double"
        )
        .groupBy("place")
        .agg(F.sum("evidence").alias("evidence"))
        .toArrow()
    )
    mixer = Mixer()
    if len(totals):
        mixer.adopt(totals.sort_by("place")["evidence"].to_numpy())
    return mixer


def _code_lengths(shards: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each `event` in `shards` with its `count` and code `length`."""
    mixer = model.mixer

    def compute_lengths(
        counters: ContextCounters, events: np.ndarray, event_counts: np.ndarray
    ) -> pa.Table:
        columns = events, event_counts, mixer.bits(counters, events).astype(np.float32)
        list_arrays = [
            to_list_array(values, np.array([0, len(events)])) for values in columns
        ]
        return pa.table(list_arrays, ["event", "count", "length"])

    lengths = map_shards_with_counters(
        shards, model.counts, compute_lengths, _CODE_LENGTHS_SCHEMA
    )
    return lengths.select(F.inline(F.arrays_zip(*lengths.columns)))


def _build_code_length_cache(model: LanguageModel, limit: int) -> CodeLengthCache:
    """Build a code length cache for up to `limit` of the most frequent training events."""
    min_count = _frequency_cutoff(
        model.counts.select(F.explode("counts").alias("count")), limit
    )
    shards = model.counts.filter(F.array_max("counts") >= min_count).select(
        "bucket",
        F.filter("keys", lambda _, i: F.col("counts")[i] >= min_count).alias("keys"),
        F.filter("counts", lambda count: count >= min_count).alias("counts"),
    )
    common_events = (
        _code_lengths(materialize(shards), model)
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return CodeLengthCache(
        common_events["event"].to_numpy(), common_events["length"].to_numpy()
    )


def _sum_rare_event_bits(scored: DataFrame, model: LanguageModel) -> DataFrame:
    """Sum the code lengths of `rare_events` per `row`, omitting rows that have none."""
    n_events = scored.agg(F.sum(F.size("rare_events"))).first()[0] or 0
    shards = build_event_shards(
        scored.select("rare_events"),
        _iter_rare_events,
        math.ceil(n_events / LOT_EVENTS),
    )
    rare_events = scored.select("row", F.explode("rare_events").alias("event"))
    event_lengths = lookup_join(
        rare_events, _code_lengths(shards, model), "event", "inner"
    )
    return event_lengths.groupBy("row").agg(F.sum("length").alias("rare_bits"))


def _common_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent short words."""
    short_words = vocabulary.filter(F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    min_count = _frequency_cutoff(short_words, limit)
    return short_words.filter(F.col("count") >= min_count).toArrow().combine_chunks()


def _frequency_cutoff(df: DataFrame, limit: int) -> int:
    """Return the lowest power-of-two `count` threshold that at most `limit` rows meet."""
    min_exponent = 62
    histogram = df.groupBy(F.floor(F.log2("count"))).count()
    for exponent, n_rows in sorted(histogram.collect(), reverse=True):
        limit -= n_rows
        if limit < 0:
            break
        min_exponent = exponent
    return 1 << min_exponent


def _unigram_sums(
    words: pa.ListArray, common_words: pa.Table
) -> dict[str, pa.Array | np.ndarray]:
    """Compute unigram sums over each text's common words and return the rest as `rare_words`."""
    indices = pc.index_in(words.flatten(), value_set=common_words["word"])
    counts = common_words["count"].take(indices).fill_null(0).to_numpy()
    is_rare = counts == 0
    rare_offsets = sizes_to_offsets(is_rare)[words.offsets.to_numpy()]
    return {
        "n_words": words.value_lengths().cast(pa.int64()),
        "n_known": sum_per_list(~is_rare, words),
        "log_counts": sum_per_list(np.log10(counts + 1), words),
        "rare_words": to_list_array(words.flatten().filter(is_rare), rare_offsets),
    }
