"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Mapping, Sequence
from fractions import Fraction

from xxhash import xxh64_intdigest

from tests.llm.corpora import reference_token_ids

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def compute_overlap(
    text: str | None, items: Sequence[tuple], window: int
) -> tuple[int, int, list]:
    """Return the word count, overlapping word count and IDs of the matching benchmark items."""

    def split_words(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    ngram_index = {}
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        for start in range(max(len(item_words) - window, 0) + 1 if item_words else 0):
            ngram_index.setdefault(
                tuple(item_words[start : start + window]), set()
            ).add(item_id)
    for width in set(map(len, ngram_index)):
        for start in range(len(words) - width + 1):
            if ids := ngram_index.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                matched_ids |= ids
    return len(words), len(hit_positions), sorted(matched_ids - {None})


def simhash(text: str | None) -> int:
    words = split_on_whitespace(text)
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_hamming_pairs(
    values: Sequence[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_duplicate_groups(rows: Sequence[tuple]) -> list[tuple]:
    fingerprints = [simhash(text) for _, text in rows]
    group_ids = components(fingerprints, find_hamming_pairs(list(set(fingerprints)), 4))
    min_doc_ids = {}
    for doc_id, value in sorted(
        (r[0], v) for r, v in zip(rows, fingerprints) if r[0] is not None
    ):
        min_doc_ids.setdefault(group_ids[value], doc_id)
    return [
        (row[0], f"{value:016x}", min_doc_ids.get(group_ids[value]))
        for row, value in zip(rows, fingerprints)
    ]


def allocate_budget(
    sizes: Mapping, weights: Mapping, share: float = 1, max_epochs: int = 3
) -> dict:
    """Allocate the budget by weight, cap sources at ``max_epochs`` and redistribute the excess."""
    allocations, budget = {}, Fraction(share) * sum(sizes.values())
    while remaining := [
        source for source in sizes if source not in allocations and weights[source]
    ]:
        scale = (budget - sum(allocations.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in remaining
            if scale * weights[s] > max_epochs * sizes[s]
        }
        allocations |= capped or {
            source: scale * weights[source] for source in remaining
        }
    return {source: float(allocations.get(source, 0)) for source in sizes}


def assign_cyclic_weights(sources: Sequence[str | None]) -> dict:
    sorted_sources = sorted(set(sources), key=lambda source: (source is None, source))
    return {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)}


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid_match(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def packed_listing(ordered_rows: Sequence[tuple]) -> list[tuple]:
    entries, offset = [], 0
    for doc_id, text in ordered_rows:
        ids = [*reference_token_ids(text), 0]
        entries.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    return entries
