"""Naive pure-Python reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations

from tests.llm.corpus import to_sorted_tuples, ascii_lower, split_words


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def reference_removals(rows: list[tuple], window_size: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            first_seen.setdefault(data[start : start + window_size], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and first_seen[data[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = b"\x01" * window_size
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        removed_spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        results.append((doc_id, len(data), removed_spans, retained_bytes))
    return to_sorted_tuples(results)


def reference_similarity_groups(
    rows: list[tuple], min_percent: int = 75, shingle_size: int = 5
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(1, len(words) - shingle_size + 1)) if words else []
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= min_percent * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            merged_group = groups[i] | groups[j]
            for index in merged_group:
                groups[index] = merged_group
    group_doc_ids = [{rows[index][0] for index in group} - {None} for group in groups]
    return to_sorted_tuples(
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, group_doc_ids)
    )


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    luhn_terms = [
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
