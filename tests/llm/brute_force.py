"""Naive reference implementations of the corpus operators."""

import re
import string
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby

from tests.llm.support import digest

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_substrings(rows: list[tuple], window: int) -> list[tuple]:
    """Remove word n-grams that also occur in a document with a lower ID.

    Return (doc_id, word count, removed word count, remaining words joined by spaces) for each row.
    """

    def get_ngrams(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    min_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else []:
            min_ids[ngram] = min(doc_id, min_ids.get(ngram, doc_id))
    result = []
    for doc_id, text in rows:
        dup_starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in dup_starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words(text)) if i not in removed_indices
        ]
        result.append(
            (doc_id, len(words(text)), len(removed_indices), " ".join(remaining_words))
        )
    return result


def get_shingles(text: str | None, length: int = 5) -> frozenset:
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(tokens) - length + 1, 1)) if tokens else []
    return frozenset(tuple(tokens[start : start + length]) for start in starts)


def find_similar_pairs(
    rows: list[tuple], shingle_length: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = [
        (doc_id, get_shingles(text, shingle_length))
        for doc_id, text in rows
        if doc_id is not None
    ]
    return [
        (min(id_a, id_b), max(id_a, id_b), overlap, len(a) + len(b) - overlap)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]


def roots(edges: list[tuple]) -> dict[int, int]:
    neighbours, root_by_node = defaultdict(set), {}
    for src, dst, *_ in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in root_by_node:
                root_by_node[node] = root
                stack += neighbours[node]
    return root_by_node


def components(
    rows: list[tuple], shingle_length: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    root_by_id = roots(find_similar_pairs(rows, shingle_length, threshold_pct))
    return [
        (
            doc_id,
            len(get_shingles(text, shingle_length)),
            root_by_id.get(doc_id, doc_id),
        )
        for doc_id, text in rows
    ]


def runs(tokens: list, repeats: int = 4, min_words: int = 6) -> list[tuple]:
    """Return (start, length, smallest period) for each periodic run, sorted by start and then period."""
    period_by_span = {}
    for period in range(1, len(tokens) // repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(tokens, tokens[period:])):
            group_size = len(list(group))
            if is_match and group_size + period >= max(min_words, repeats * period):
                period_by_span.setdefault((start, group_size + period), period)
            start += group_size
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def summarize_runs(tokens: list[str]) -> tuple:
    all_runs = runs(tokens)
    removed_indices = {
        i
        for start, length, period in all_runs
        for i in range(start + period, start + length)
    }
    top_run = max(all_runs, key=lambda run: Fraction(*run[1:]), default=None)
    return (
        len(all_runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        digest(
            "".join(
                f"{start},{length},{period}\n" for start, length, period in all_runs
            )
        ),
        digest(
            " ".join(word for i, word in enumerate(tokens) if i not in removed_indices)
        ),
    )


def build_trie_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Insert conversations into a trie in ascending ID order and return one row per node."""
    node_ids, nodes = {}, []
    for conv_id in sorted(conversations):
        node_id = None
        for depth, (role, text) in enumerate([("", ""), *conversations[conv_id]]):
            parent = node_id
            node_id = node_ids.setdefault((node_id, role, text), len(nodes))
            if node_id == len(nodes):
                nodes.append(
                    dict(
                        depth=depth,
                        parent=parent,
                        size=len(text),
                        members=[],
                        ends=[],
                        children=[],
                    )
                )
            nodes[node_id]["members"].append(conv_id)
        nodes[node_id]["ends"].append(str(conv_id))
    rows = []
    for node in reversed(nodes):
        members, children, parent = (
            node["members"],
            node["children"],
            node["depth"] and nodes[node["parent"]],
        )
        leaf_count = sum(child[0] for child in children) or 1
        saved_chars = (
            sum(child[1] for child in children) + (len(members) - 1) * node["size"]
        )
        if parent:
            parent["children"].append((leaf_count, saved_chars))
        key_fields = (
            members[0],
            node["depth"],
            parent["members"][0] if parent else None,
        )
        rows.append(
            (
                *key_fields,
                len(members),
                len(children),
                leaf_count,
                saved_chars,
                digest(",".join(node["ends"])),
            )
        )
    return rows
