"""Brute-force reference implementations of the corpus operators, on lists of (id, text)."""

import itertools
import hashlib
import re
import string
from collections import defaultdict
from fractions import Fraction

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def find_true_runs(flags) -> list[tuple[int, int]]:
    """Return the (start, end) span of each maximal run of true flags."""
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def remove_repeated_spans(docs, width: int) -> list[tuple]:
    """Return each document's ID, removed spans and remaining bytes."""
    docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_seen_rank = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - width + 1):
            first_seen_rank.setdefault(data[start : start + width], rank)
    result = []
    for doc_id, rank, data in docs:
        removed = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_seen_rank[data[start : start + width]] < rank:
                removed[start : start + width] = b"\x01" * width
        result.append(
            (
                doc_id,
                find_true_runs(removed),
                bytes(byte for byte, flag in zip(data, removed) if not flag),
            )
        )
    return result


def shingles(text: str | None, width: int = 5) -> set:
    words = split_on_whitespace(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_jaccard_pairs(
    docs, threshold: Fraction = Fraction(4, 5), width: int = 5
) -> dict:
    """Return the Jaccard similarity of each document pair at or above the threshold, keyed by ID pair."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    similarities = {}
    for left_id, right_id in itertools.combinations(sorted(shingle_sets), 2):
        min_size, max_size = sorted(
            (len(shingle_sets[left_id]), len(shingle_sets[right_id]))
        )
        if (
            min_size
            and min_size * threshold.denominator >= max_size * threshold.numerator
        ):
            overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
            if Fraction(overlap, min_size + max_size - overlap) >= threshold:
                similarities[left_id, right_id] = overlap / (
                    min_size + max_size - overlap
                )
    return similarities


def contamination(docs, items, window: int = 10) -> list[tuple]:
    """Return each document's ID, word count, matched word and code point spans, and sorted matching item IDs."""

    def tokenize(text):
        return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = [match[0] for match in tokenize(text)]
        for i in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[i : i + window])].add(item_id)
    lengths, result = set(map(len, ngram_index)), []
    for doc_id, text in docs:
        tokens = tokenize(text)
        words, hit_mask, matched_ids = (
            [match[0] for match in tokens],
            bytearray(len(tokens)),
            set(),
        )
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + length])):
                    hit_mask[i : i + length] = b"\x01" * length
                    matched_ids |= item_ids
        char_spans = [
            (tokens[start].start(), tokens[end - 1].end())
            for start, end in find_true_runs(hit_mask)
        ]
        result.append(
            (
                doc_id,
                len(words),
                find_true_runs(hit_mask),
                char_spans,
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


def shaped_secrets(
    text: str | None, whole_assignments: bool = False
) -> list[tuple[str, int, int]]:
    """Return the kind, start and end of each secret that matches a known pattern."""
    assignment_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_regex, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    secrets = [
        (kind, *match.span(0 if whole_assignments else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def ordered_turns(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (conv_id, turn, role, text) rows into an ordered list of (role, text) per conversation."""
    conversations = defaultdict(list)
    normalized = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(
        row for row in normalized if row[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build an in-memory trie of the conversations and return one report row per node."""
    members = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(dict)
    node_info = {0: (None, 0, 0)}
    for conv_id, turns in sorted(conversations.items()):
        members[node := 0].append(conv_id)
        for depth, turn in enumerate(turns, 1):
            child = children[node].setdefault(turn, len(node_info))
            node_info[child] = node, depth, len(turn[1])
            members[node := child].append(conv_id)
        terminal_ids[node].append(str(conv_id))
    rows, n_leaves, chars_saved = [], {}, {}
    for node in sorted(members, reverse=True):
        (parent, depth, size), child_nodes, n = (
            node_info[node],
            children[node].values(),
            len(members[node]),
        )
        n_leaves[node] = sum(n_leaves[child] for child in child_nodes) or 1
        chars_saved[node] = (
            sum(chars_saved[child] for child in child_nodes) + (n - 1) * size
        )
        digest = hashlib.sha256(",".join(terminal_ids[node]).encode()).hexdigest()
        id_fields = (
            members[node][0],
            depth,
            None if parent is None else members[parent][0],
        )
        rows.append(
            (
                *id_fields,
                n,
                len(child_nodes),
                n_leaves[node],
                chars_saved[node],
                digest,
                len(terminal_ids[node]),
            )
        )
    return sorted(rows, key=lambda row: row[:2])
