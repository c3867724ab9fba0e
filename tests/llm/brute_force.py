"""Brute-force reference implementations that compute the operators' expected output from lists of rows."""

import hashlib
import re
import string
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import xxhash
from tokenizers import Tokenizer


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence: list | bytes, length: int) -> list:
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def without_repeated_bytes(rows: list[dict], length: int) -> list[tuple]:
    bodies = [(row["text"] or "").encode() for row in rows]
    counts = Counter(
        window for body in bodies for window in sliding_windows(body, length)
    )
    result = []
    for row, body in zip(rows, bodies, strict=True):
        removed_mask = np.zeros(len(body), bool)
        for start, window in enumerate(sliding_windows(body, length)):
            if counts[window] > 1:
                removed_mask[start : start + length] = True
        span_count = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        deduped_bytes = np.frombuffer(body, np.uint8)[~removed_mask].tobytes()
        result.append(
            (
                row["doc_id"],
                len(body),
                int(removed_mask.sum()),
                span_count,
                deduped_bytes,
            )
        )
    return sorted(result)


def without_earlier_passages(rows: list[dict], length: int) -> list[tuple]:
    first_seen, result = {}, []
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        doc_words, removed_indices = words(row["text"]), set()
        for start, window in enumerate(sliding_windows(doc_words, length)):
            if first_seen.setdefault(" ".join(window), row["doc_id"]) < row["doc_id"]:
                removed_indices.update(range(start, start + length))
        deduped_text = " ".join(
            word for i, word in enumerate(doc_words) if i not in removed_indices
        )
        result.append(
            (row["doc_id"], len(doc_words), len(removed_indices), deduped_text)
        )
    return sorted(result)


def compute_quality_signals(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(window) for window in sliding_windows(doc_words, 3)]
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(doc_words) < 50 or 100 * len(repeated) > 50 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def find_exact_duplicates(rows: list[dict]) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups["".join(words(row["text"]))].append(
            (-len(row["text"] or ""), row["doc_id"])
        )
    return sorted(
        (
            doc_id,
            min(members)[1],
            len(members),
            doc_id == min(members)[1],
            sha256(normalized_text),
        )
        for normalized_text, members in groups.items()
        for _, doc_id in members
    )


def compute_simhash(text: str | None) -> int:
    doc_words = words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = sliding_windows(doc_words, 3) or [doc_words] * bool(doc_words)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)
        & np.uint64(1)
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    components = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in components else [root_id]
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbours = [
                doc_id
                for doc_id in fingerprints
                if doc_id not in components
                and (current ^ fingerprints[doc_id]).bit_count() <= radius
            ]
            components |= dict.fromkeys(neighbours, root_id)
            frontier += neighbours
    return components


def compute_source_targets(rows: list[dict]) -> dict[str | None, float]:
    word_counts = Counter()
    for row in rows:
        word_counts[row.get("source")] += len(words(row["text"]))
    sorted_sources = sorted(
        word_counts, key=lambda source: (source is None, source or "")
    )
    remaining_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets, budget = {}, Fraction(3, 2) * word_counts.total()
    while remaining_weights:
        shares = {
            source: budget * weight / sum(remaining_weights.values())
            for source, weight in remaining_weights.items()
        }
        for source in [
            source for source in shares if shares[source] > 2 * word_counts[source]
        ] or list(shares):
            targets[source] = min(shares[source], 2 * word_counts[source])
            budget -= targets[source]
            del remaining_weights[source]
    return {source: float(target) for source, target in targets.items()}


def tokenize_into_pieces(
    rows: list[dict], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    result = []
    for row in rows:
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            0,
        ]
        start = 0
        stop = len(token_ids) % capacity or capacity
        piece_index = 0
        while start < len(token_ids):
            checksum = zlib.crc32(np.array(token_ids[start:stop], "<u4").tobytes())
            result.append((row["doc_id"], piece_index, start, stop - start, checksum))
            start = stop
            stop = stop + capacity
            piece_index = piece_index + 1
    return sorted(result)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)
