"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations

from tests.support import find_components_by_search

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def remove_repeated_spans(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return the ID, word count, removed word count and remaining text for each row."""
    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in windows(words(text), window_size):
            min_id_by_ngram.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            i
            for i, ngram in enumerate(windows(tokens, window_size))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed = {i for start in starts for i in range(start, start + window_size)}
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed),
                " ".join(token for i, token in enumerate(tokens) if i not in removed),
            )
        )
    return results


def shingles(text: str | None, length: int) -> set[tuple]:
    tokens = words((text or "").translate(_ASCII_LOWER))
    return set(windows(tokens, min(length, len(tokens)))) if tokens else set()


def find_duplicate_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    """Return the ID, shingle count, component ID and keep flag for each row, using an all-pairs comparison."""
    doc_hashes = [
        (doc_id, frozenset(map(hash, shingles(text, shingle_size))))
        for doc_id, text in rows
    ]
    valid_docs = [
        (doc_id, hashes)
        for doc_id, hashes in doc_hashes
        if doc_id is not None and hashes
    ]
    min_ids = {hashes: doc_id for doc_id, hashes in sorted(valid_docs, reverse=True)}
    edges = [
        (min_ids[a], min_ids[b])
        for a, b in combinations(min_ids, 2)
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    roots = {node: root for node, root, _ in find_components_by_search(edges)}
    groups = [
        (
            roots.get(min_ids[hashes], min_ids[hashes])
            if (doc_id, hashes) in valid_docs
            else doc_id
        )
        for doc_id, hashes in doc_hashes
    ]
    return [
        (doc_id, len(hashes), group, group == doc_id)
        for (doc_id, hashes), group in zip(doc_hashes, groups, strict=True)
    ]


def compute_quality_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = windows(tokens, 5)
    counts = Counter(ngrams)
    repeated = {
        i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(start, start + 5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def _find_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]


def generic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return secret spans as (kind, start, end), ordered by start offset and then by rule."""
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, lambda match: len(match[2]) >= 12),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
    }
    return sorted(_find_spans(text, rules), key=lambda span: span[1])


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def confirmed_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """Return validated PII spans as (kind, start, end), ordered by rule and then by start offset."""

    def extract_digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match[0])

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(float, match[0].split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return _find_spans(text, rules)
