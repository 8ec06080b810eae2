"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER))


def remove_repeated_spans(docs, min_length=50):
    """Return the removed (start, length) spans and the remaining bytes for each (id, text)."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_id_by_window = {}
    for doc_id, data in sorted(
        (doc for doc in encoded_docs if doc[0] is not None), reverse=True
    ):
        min_id_by_window.update(
            (data[i : i + min_length], doc_id)
            for i in range(len(data) - min_length + 1)
        )
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[i : i + min_length]] < doc_id
            ):
                removal_mask[i : i + min_length] = b"\1" * min_length
        spans = [
            (match.start(), len(match[0]))
            for match in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def shingles(text):
    tokens = lower_words(text)
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def near_duplicate_groups(docs):
    """For each (id, text), return its shingle count and the smallest id in its connected component."""
    shingle_sets = [shingles(text) for _, text in docs]
    inverted_index = defaultdict(list)
    for doc_index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_index)
    labels = list(range(len(docs)))
    for (i, j), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if labels[i] != labels[j] and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(docs, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (len(shingle_set), min(ids_by_label[label], default=None))
        for shingle_set, label in zip(shingle_sets, labels)
    ]


def rule_statistics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
