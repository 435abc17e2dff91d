"""Numerical routines for a bitwise context-mixing model (Mahoney, 2005).

Bytes are predicted bit by bit. Each predictor maps one context (the previous one to four bytes,
or the current word prefix) to counts of the zeros and ones that followed it. Their logits are
mixed by a weight vector gated on the frequencies of the two longest contexts. An adaptive
probability map conditioned on the byte's preceding bits then refines the result.

All inputs to a prediction are packed into one 64-bit *event*: a 24-bit hash of the word prefix,
the previous four bytes, and the target byte. Identical events are therefore evaluated only once.
A *cell key* is the part of an event that one predictor uses: its context and the target byte.
Counters are looked up by the full cell key. A word prefix is identified by its hash together
with its last four bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockwarden.llm.batches import (
    to_list_array,
    sliding_uint64_keys,
    sizes_to_offsets,
    get_bytes_and_offsets,
)
from stockwarden.llm.tallies import added_up, run_starts

END_OF_TEXT = "\n"

# Bit masks that select each predictor's context from an event.
_CONTEXT_MASKS = np.array(
    [0xFF00, 0xFFFF00, 0xFFFFFF00, 0xFFFFFFFF00, 0xFFFFFF << 40], np.uint64
)
PREDICTORS = len(_CONTEXT_MASKS)

_WORD_BYTES = 16
_CONFIDENCE_LEVELS = 24
_MAX_LOGIT = 12
_REFINER_STEPS = 12
_PSEUDO_COUNT = np.float32(0.2)
_MAX_STEP = 0.25
_REMEMBERED_BITS = 22
_ODD_FACTORS = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9
# Sized so that the working arrays fit in the CPU cache.
_CACHE_BLOCK_BYTES = 1 << 15
_BATCH_EVENTS = 2048

# Per byte value and bit position: the bit, and its node ID (a leading 1, then the preceding bits).
_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1).astype(np.float32)
_NODES = (256 + np.arange(256)[:, None]) >> np.arange(8, 0, -1)
# Mask of the nodes two cell keys share, indexed by their XOR, or by 256 if their contexts differ.
_SHARED_NODES = np.arange(257)[:, None] >> np.arange(8, 0, -1) == 0
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def words_to_bytes(words: pa.ListArray) -> pa.Array:
    """Build the model input by joining each text's words with spaces and adding `END_OF_TEXT`."""
    return pc.binary_join_element_wise(pc.binary_join(words, " "), END_OF_TEXT, "")


def extract_events(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the events (one per byte) and the per-text event counts for each chunk of `texts`."""
    data, offsets = get_bytes_and_offsets(texts)
    padded = np.concatenate([np.full(_WORD_BYTES, ord(END_OF_TEXT), np.uint8), data])
    for start in range(0, len(data), chunk_bytes):
        size = min(chunk_bytes, len(data) - start)
        chunk = padded[start : start + size + _WORD_BYTES]
        events = np.empty(size, np.uint64)
        for pos in range(0, size, _CACHE_BLOCK_BYTES):
            events[pos : pos + _CACHE_BLOCK_BYTES] = _pack_events(
                chunk[pos : pos + _CACHE_BLOCK_BYTES + _WORD_BYTES]
            )
        # At the start of each text, zero out context bytes that belong to the previous text.
        for context_len in range(4):
            indices = offsets[:-1] + context_len - start
            indices = indices[(indices >= 0) & (indices < size)]
            events[indices] &= _CONTEXT_MASKS[-1] | _LOW_BYTE_MASKS[context_len + 1]
        yield events.view(np.int64), np.diff(np.clip(offsets - start, 0, size))


def _pack_events(data: np.ndarray) -> np.ndarray:
    """Pack one event per byte, using the first `_WORD_BYTES` bytes as context only."""
    size = len(data) - _WORD_BYTES
    windows = sliding_uint64_keys(data)
    positions = np.arange(len(data))
    last_delimiter = np.maximum.accumulate(
        positions * ((data == ord(" ")) | (data == ord(END_OF_TEXT)))
    )
    prefix_lengths = (positions - last_delimiter)[_WORD_BYTES - 1 : -1]
    word_hash = windows[:size] & _LOW_BYTE_MASKS[:8].take(
        prefix_lengths - 8, mode="clip"
    )
    # Hash the length too, to distinguish words that differ only by leading zero bytes.
    word_hash = (
        word_hash << 8 | np.minimum(prefix_lengths, _WORD_BYTES - 1).view(np.uint64)
    ) * _ODD_FACTORS[0]
    word_hash += windows[8 : size + 8] & _LOW_BYTE_MASKS.take(
        prefix_lengths, mode="clip"
    )
    return (
        word_hash * _ODD_FACTORS[1] & _CONTEXT_MASKS[-1]
        | windows[9 : size + 9] & _LOW_BYTE_MASKS[5]
    )


def compute_cell_keys(events: np.ndarray) -> np.ndarray:
    """Return the cell key for each predictor and event.

    The lowest values of the hash field are reserved to encode the context order.
    """
    events = events.view(np.uint64)
    order_tags = np.arange(PREDICTORS - 1, dtype=np.uint64)[:, None] << 40
    word_keys = np.where(
        events >> 40 < len(order_tags), events | len(order_tags) << 40, events
    )
    for lag in range(1, 5):
        word_keys[events >> 8 * lag & 0xFF == ord(" ")] &= (
            _CONTEXT_MASKS[-1] | _LOW_BYTE_MASKS[lag]
        )
    return np.vstack(
        [events & (_CONTEXT_MASKS[:-1, None] | 0xFF) | order_tags, word_keys]
    ).view(np.int64)


@dataclass(frozen=True)
class ContextCounters:
    """Lookup table of bit counts by cell key.

    `cells` holds the sorted keys. `nodes` holds the zero and one counts at the eight trie nodes on
    the path to each key's byte. A node packs both counts into four bytes as the upper halves of
    float32 values (bfloat16), which are exact up to 256.
    """

    cells: np.ndarray
    nodes: np.ndarray

    def along(self, cell_keys: np.ndarray) -> np.ndarray:
        """Look up the nodes for `cell_keys`. Unseen keys reuse a neighbour's common-prefix nodes."""
        if not len(self.cells):
            return np.zeros((len(cell_keys), 8), np.uint32)
        insert_idx = np.searchsorted(self.cells, cell_keys)
        neighbours = self.cells.take(
            np.stack([insert_idx - 1, insert_idx]), mode="clip"
        )
        left_xor, right_xor = (neighbours ^ cell_keys).view(np.uint64)
        nodes = self.nodes.take(
            insert_idx - (left_xor < right_xor), axis=0, mode="clip"
        )
        min_xor = np.minimum(left_xor, right_xor)
        unseen = np.flatnonzero(min_xor)
        nodes[unseen] *= _SHARED_NODES[np.minimum(min_xor[unseen], 256)]
        return nodes


def build_counters(cell_keys: np.ndarray, frequencies: np.ndarray) -> ContextCounters:
    """Build counters from cell key frequencies, which must cover all keys of each given context."""
    cell_keys, frequencies = added_up(cell_keys, frequencies)
    nodes = np.empty((len(cell_keys), 8), np.uint32)
    for depth in range(8):
        starts = run_starts(cell_keys >> 8 - depth)
        bits = cell_keys >> 7 - depth & 1
        zeros, ones = (
            np.add.reduceat(frequencies * (bits == bit), starts)
            .astype(np.float32)
            .view(np.uint32)
            for bit in (0, 1)
        )
        sizes = np.diff(starts, append=len(cell_keys))
        nodes[:, depth] = np.repeat(ones & 0xFFFF0000 | zeros >> 16, sizes)
    return ContextCounters(cell_keys, nodes)


class GatedLayer:
    """Logistic regression with one weight vector per gate, trained with online Newton steps.

    Unlike a fixed learning rate, Newton steps handle event frequencies from one to a billion.
    """

    def __init__(self, num_gates: int, initial_weights: list[float]) -> None:
        self.weights = np.repeat(
            np.array(initial_weights, np.float32)[:, None], num_gates, axis=1
        )
        self.curvature = np.repeat(
            10 * np.eye(len(initial_weights))[None], num_gates, axis=0
        )

    def output(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column of `inputs`."""
        return np.einsum("in,in->n", self.weights.take(gates, axis=1), inputs)

    def learn(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        errors: np.ndarray,
        variances: np.ndarray,
    ) -> None:
        """Accumulate the Hessian from `variances`, then take a clipped Newton step on `errors`."""
        num_gates = len(self.curvature)
        for row, values in enumerate(inputs * variances):
            for column in range(row + 1):
                self.curvature[:, row, column] += np.bincount(
                    gates, values * inputs[column], num_gates
                )
                self.curvature[:, column, row] = self.curvature[:, row, column]
        gradients = np.column_stack(
            [np.bincount(gates, values, num_gates) for values in inputs * errors]
        )
        steps = _solve_linear_systems(self.curvature, gradients)
        self.weights += steps / np.maximum(1, np.abs(steps).max(axis=0) / _MAX_STEP)

    def evidence(self) -> np.ndarray:
        """Return the Hessians and Hessian-weight products, which can be summed across models."""
        return np.dstack(
            [self.curvature, self.curvature @ self.weights.T[:, :, None]]
        ).ravel()

    def adopt(self, evidence: np.ndarray) -> None:
        """Load the precision-weighted average of several models from their summed `evidence`."""
        stats = evidence.reshape(len(self.curvature), len(self.weights), -1)
        self.curvature = stats[:, :, :-1]
        self.weights = _solve_linear_systems(self.curvature, stats[:, :, -1])


class Mixer:
    """Two-layer model that turns context counts into bit predictions."""

    def __init__(self) -> None:
        self.mixing = GatedLayer(_CONFIDENCE_LEVELS**2, [1 / PREDICTORS] * PREDICTORS)
        self.refining = GatedLayer(256 * _REFINER_STEPS, [0.0, 0.0])

    def bits(self, counts: ContextCounters, events: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each event's target byte."""
        lengths = np.empty(len(events))
        for start in range(0, len(events), _BATCH_EVENTS):
            batch = events[start : start + _BATCH_EVENTS]
            mixed = _clip_logits(
                self.mixing.output(*_predictor_logits(counts, batch, leave_out=False))
            )
            logits = _clip_logits(
                mixed + self.refining.output(*_interpolation(mixed, batch))
            )
            neg_margins = logits.reshape(-1, 8) * (1 - 2 * _BITS[batch & 0xFF])
            lengths[start : start + _BATCH_EVENTS] = np.log1p(np.exp(neg_margins)).sum(
                axis=1
            )
        return lengths / np.log(2)

    def learn(
        self, counts: ContextCounters, events: np.ndarray, frequencies: np.ndarray
    ) -> None:
        """Train on `events` in mini-batches, updating the weights after each batch.

        Predictions use leave-one-out counts to simulate unseen text. Otherwise a context that
        occurred only once would appear to be a perfect predictor.
        """
        for start in range(0, len(events), _BATCH_EVENTS):
            batch = events[start : start + _BATCH_EVENTS]
            bits = _BITS[batch & 0xFF].ravel()
            sample_weights = np.repeat(frequencies[start : start + _BATCH_EVENTS], 8)
            mixing_inputs = _predictor_logits(counts, batch, leave_out=True)
            mixed = _clip_logits(self.mixing.output(*mixing_inputs))
            refining_inputs = _interpolation(mixed, batch)
            refined = _clip_logits(mixed + self.refining.output(*refining_inputs))
            self.mixing.learn(
                *mixing_inputs, *_derivatives(mixed, bits, sample_weights)
            )
            self.refining.learn(
                *refining_inputs, *_derivatives(refined, bits, sample_weights)
            )

    def evidence(self) -> np.ndarray:
        """Return the concatenated `GatedLayer.evidence` of both layers."""
        return np.concatenate([self.mixing.evidence(), self.refining.evidence()])

    def adopt(self, evidence: np.ndarray) -> None:
        """Load the weights of both layers from the summed `evidence` of several mixers."""
        mixing_stats, refining_stats = np.split(evidence, [len(self.mixing.evidence())])
        self.mixing.adopt(mixing_stats)
        self.refining.adopt(refining_stats)


class CodeLengthCache:
    """Direct-mapped cache of event code lengths, used to score texts.

    On a hash collision, the earlier event keeps the slot.
    """

    def __init__(self, events: np.ndarray, lengths: np.ndarray) -> None:
        self._place_bits = min(len(events).bit_length() + 2, _REMEMBERED_BITS)
        self._events = np.zeros(1 << self._place_bits, np.int64)
        # Empty slots hold a sentinel that hashes elsewhere. Zero hashes to slot 0, so use 1 there.
        self._events[0] = 1
        self._lengths = np.zeros(len(self._events), np.float32)
        slots, first_idx = np.unique(self._places(events), return_index=True)
        self._events[slots], self._lengths[slots] = (
            events[first_idx],
            lengths[first_idx],
        )

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return, per text, the total code length of cached events and the uncached events."""
        totals = np.zeros(len(texts))
        missed_events = [np.empty(0, np.int64)]
        miss_offsets = np.zeros(len(texts) + 1, np.int64)
        for events, sizes in extract_events(texts, 4 * _CACHE_BLOCK_BYTES):
            slots = self._places(events)
            lengths = self._lengths.take(slots)
            miss_idx = np.flatnonzero(self._events.take(slots) != events)
            lengths[miss_idx] = 0
            rows = np.flatnonzero(sizes)
            offsets = sizes_to_offsets(sizes)
            totals[rows] += np.add.reduceat(lengths, offsets[rows], dtype=np.float64)
            missed_events.append(events[miss_idx])
            miss_offsets += np.searchsorted(miss_idx, offsets)
        return totals, to_list_array(np.concatenate(missed_events), miss_offsets)

    def _places(self, events: np.ndarray) -> np.ndarray:
        return (events.view(np.uint64) * _ODD_FACTORS[0] >> 64 - self._place_bits).view(
            np.int64
        )


def _predictor_logits(
    counts: ContextCounters, events: np.ndarray, leave_out: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-predictor logits and the gate index for each target bit of `events`."""
    target_bytes = events & 0xFF
    packed_counts = counts.along(compute_cell_keys(events).ravel()).reshape(
        PREDICTORS, -1
    )
    zeros = (packed_counts << 16).view(np.float32)
    ones = (packed_counts & 0xFFFF0000).view(np.float32)
    if leave_out:
        bits = _BITS[target_bytes].ravel()
        zeros, ones = zeros - (1 - bits), ones - bits
    levels = (np.frexp(zeros[-2:] + ones[-2:])[1] + 1) >> 1
    order4_level, word_level = np.minimum(levels, _CONFIDENCE_LEVELS - 1)
    odds = (ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT)
    return np.log(odds, out=odds), order4_level * _CONFIDENCE_LEVELS + word_level


def _interpolation(
    logits: np.ndarray, events: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each logit's interpolation weights within its bin, and its (node, bin) gate index."""
    position = (logits + _MAX_LOGIT) * (_REFINER_STEPS / (2 * _MAX_LOGIT))
    bin_idx = np.minimum(np.floor(position), _REFINER_STEPS - 1)
    gates = _NODES[events & 0xFF].ravel() * _REFINER_STEPS + bin_idx.astype(np.int64)
    return np.stack([bin_idx + 1 - position, position - bin_idx]), gates


def _derivatives(
    logits: np.ndarray, bits: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probs = 1 / (1 + np.exp(-logits))
    return sample_weights * (bits - probs), sample_weights * probs * (1 - probs)


def _clip_logits(logits: np.ndarray) -> np.ndarray:
    return np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT)


def _solve_linear_systems(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    solutions = np.linalg.solve(matrices, rhs[:, :, None])[:, :, 0]
    return np.ascontiguousarray(solutions.T, np.float32)
