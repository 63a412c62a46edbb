"""Brute-force Python reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import os
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

Texts = dict[int, str | None]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def contamination(
    texts: Texts, items: Iterable[tuple[int | None, str | None]]
) -> list[tuple]:
    def split_words(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text):
            for start in range(max(len(words) - 12, 1)):
                ngram_index[words[start : start + 13]].add(item_id)
    rows, ngram_sizes = [], set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(
                        str(matched_id)
                        for matched_id in item_ids
                        if matched_id is not None
                    )
        is_contaminated = len(hit_positions) > 0 and 20 * len(hit_positions) >= len(
            words
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                sha256(",".join(sorted(matched_ids))),
                is_contaminated,
            )
        )
    return sorted(rows)


def shingles(text: str | None) -> frozenset[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return frozenset(
        " ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def near_duplicates(texts: Texts) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    first_id_by_set = {}
    edges = [
        (doc_id, first_id_by_set.setdefault(shingle_set, doc_id))
        for doc_id, shingle_set in shingle_sets.items()
        if shingle_set
    ]
    inverted_index = defaultdict(list)
    for shingle_set, doc_id in first_id_by_set.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for ids, count in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(ids, 2), count))
    edges += [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    roots = connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def vector_duplicates(
    vectors: dict[int, list | None], threshold: float = 0.9
) -> list[tuple]:
    vectors_by_dim = defaultdict(dict)
    for vec_id, vector in vectors.items():
        if (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        ):
            vectors_by_dim[len(vector)][vec_id] = vector
    edges = []
    for group in vectors_by_dim.values():
        ids, matrix = list(group), np.array(list(group.values()), np.float64)
        norms = np.linalg.norm(matrix, axis=1)
        is_similar = np.triu(matrix @ matrix.T / np.outer(norms, norms) >= threshold, 1)
        edges += [(ids[row], ids[column]) for row, column in np.argwhere(is_similar)]
    degrees = Counter(node for edge in edges for node in edge)
    roots = connected_components(vectors, edges)
    return sorted(
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    )


def url_verdict(url: str | None, rules: Iterable[tuple[str, str, str]]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.translate(_LOWER), slash + path
    matching_rules = [
        (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return host, path, rule, verdict


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(
                n if i % 2 == 0 else 2 * n - 9 * (n > 4)
                for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def token_ids(texts: Iterable[str | None]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer().encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def bpe_round_trip(texts: Texts) -> list[tuple]:
    return sorted(
        (
            doc_id,
            len(ids),
            sha256(packed(ids)),
            sha256(tokenizer().decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(texts, token_ids(texts.values()), strict=True)
    )


def stored_tokens(texts: Texts) -> list[tuple]:
    rows, offset = [], 0
    for doc_id, ids in sorted(zip(texts, token_ids(texts.values()), strict=True)):
        rows.append((doc_id, offset, len(ids) + 1, zlib.crc32(packed([*ids, 0]))))
        offset += len(ids) + 1
    return rows
