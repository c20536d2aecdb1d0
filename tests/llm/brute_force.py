"""Brute-force reference implementations of the operators in pure Python."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

from tests.llm.corpora import Doc


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def deduplicate_passages(docs: Sequence[Doc], window_size: int = 50) -> list[tuple]:
    """Return (doc ID, word count, removed word count, space-joined remaining words) per document."""
    tokenized_docs = [(doc_id, words_of(text)) for doc_id, text in docs]
    min_rank_by_ngram: dict[tuple, float] = {}
    for doc_id, words in sorted(tokenized_docs, key=lambda doc: rank(doc[0])):
        for i in range(len(words) - window_size + 1):
            min_rank_by_ngram.setdefault(
                tuple(words[i : i + window_size]), rank(doc_id)
            )
    rows = []
    for doc_id, words in tokenized_docs:
        duplicate_mask = [False] * len(words)
        for i in range(len(words) - window_size + 1):
            if min_rank_by_ngram[tuple(words[i : i + window_size])] < rank(doc_id):
                duplicate_mask[i : i + window_size] = [True] * window_size
        deduped_text = b" ".join(
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        )
        rows.append((doc_id, len(words), sum(duplicate_mask), deduped_text))
    return rows


def deduplicate_byte_spans(docs: Sequence[Doc], window_size: int = 200) -> list[tuple]:
    """Return (doc ID, byte count, removed byte count, removed span count, remaining bytes) per document."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        data[i : i + window_size]
        for _, data in encoded_docs
        for i in range(len(data) - window_size + 1)
    )
    rows = []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(data),
                sum(duplicate_mask),
                sum(flag for flag, _ in groupby(duplicate_mask)),
                deduped_bytes,
            )
        )
    return rows


def find_similar_groups(sets: Sequence[set], threshold_pct: int = 80) -> list[set[int]]:
    """Return each set's connected component in the Jaccard similarity graph, as a set of indexes."""
    components = [{index} for index in range(len(sets))]
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and j not in components[i]
            and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
        ):
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    return components


def get_shingles(text: str | None, shingle_size: int = 5) -> set[tuple]:
    words = [word.lower() for word in words_of(text)]
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def similar_pairs(
    docs: Sequence[Doc], shingle_size: int = 5, threshold_pct: int = 80
) -> tuple[list[tuple], list[tuple]]:
    """Group exact duplicates into classes and return the similarity links and class members.

    Links are (left class ID, right class ID, overlap, Jaccard similarity).
    Members are (doc ID, class ID, shingle count, link count).
    """
    ids_by_text: dict[str, list] = {}
    for doc_id, text in sorted(docs, key=lambda doc: rank(doc[0])):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    shingle_sets = {text: get_shingles(text, shingle_size) for text in ids_by_text}
    links = []
    link_counts = Counter(
        {text: len(ids_by_text[text]) - 1 for text in ids_by_text if shingle_sets[text]}
    )
    for left, right in combinations(ids_by_text, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        union_size = len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        if overlap and 100 * overlap >= threshold_pct * union_size:
            links.append(
                (
                    ids_by_text[left][0],
                    ids_by_text[right][0],
                    overlap,
                    overlap / union_size,
                )
            )
            link_counts.update(
                {left: len(ids_by_text[right]), right: len(ids_by_text[left])}
            )
    members = [
        (doc_id, ids_by_text[text][0], len(shingle_sets[text]), link_counts[text])
        for text in ids_by_text
        for doc_id in ids_by_text[text]
    ]
    return links, members


def near_duplicates(
    docs: Sequence[Doc], shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    """Return (doc ID, shingle count, connected component ID) per document."""
    shingle_sets = [get_shingles(text, shingle_size) for _, text in docs]
    return [
        (doc_id, len(shingles), min((docs[index][0] for index in component), key=rank))
        for (doc_id, _), shingles, component in zip(
            docs, shingle_sets, find_similar_groups(shingle_sets, threshold_pct)
        )
    ]


def deduplicate_similar_lines(
    docs: Sequence[Doc], shingle_size: int = 8
) -> list[tuple]:
    """Return (doc ID, remaining text, non-blank line count, removed line count) per document.

    Ties between equal IDs are broken by input order.
    """
    first_occurrences: dict[str, tuple] = {}
    for doc in sorted(docs, key=lambda doc: rank(doc[0])):
        for line_no, line in enumerate((doc[1] or "").split("\n")):
            if words_of(line):
                first_occurrences.setdefault(line, (doc, line_no))
    components = find_similar_groups(
        [
            {line[i : i + shingle_size] for i in range(len(line) - shingle_size + 1)}
            for line in first_occurrences
        ]
    )
    retained_positions = {
        pos
        for index, pos in enumerate(first_occurrences.values())
        if index == min(components[index])
    }
    rows = []
    for doc in docs:
        lines = (doc[1] or "").split("\n")
        deduped_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc, line_no) in retained_positions or not words_of(line)
        ]
        rows.append(
            (
                doc[0],
                "\n".join(deduped_lines),
                sum(map(bool, map(words_of, lines))),
                len(lines) - len(deduped_lines),
            )
        )
    return rows
