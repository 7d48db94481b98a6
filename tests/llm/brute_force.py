"""Brute-force reference implementations that compute each query's expected output from (id, text) rows."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

LICENSE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def sliding_windows(items, width):
    sequence = items if isinstance(items, bytes) else tuple(items)
    return [sequence[start : start + width] for start in range(len(items) - width + 1)]


def coverage_mask(items, width, is_match):
    mask, covered_end = [False] * len(items), 0
    for start, window in enumerate(sliding_windows(items, width)):
        if is_match(window):
            for position in range(
                max(start, covered_end), covered_end := start + width
            ):
                mask[position] = True
    return mask


def duplicate_coverage_masks(sequences, width):
    window_counts = Counter(
        hash(window) for items in sequences for window in sliding_windows(items, width)
    )
    return [
        coverage_mask(items, width, lambda window: window_counts[hash(window)] > 1)
        for items in sequences
    ]


def drop_covered(items, mask):
    return [item for item, is_covered in zip(items, mask) if not is_covered]


def expected_quality_counts(docs):
    for doc_id, text in docs:
        words = split_on_whitespace(text)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        n_repeated = sum(duplicate_coverage_masks([words], 8)[0])
        n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
        yield doc_id, len(words), len("".join(words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeated, failed


def expected_archived_pages(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    for page_id, payload in payloads:
        first_id = min(
            (
                other_id
                for other_id, body in payloads
                if body == payload and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 100 and first_id != page_id
        yield page_id, len(payload), sha256(payload), *(
            ("revisit", first_id) if is_revisit else ("response", None)
        )


def expected_contamination(docs, items, width=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_words(text):
            for ngram in sliding_windows(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions |= set(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), len(hit_positions), len(item_ids), sha256(
            ",".join(sorted(map(str, item_ids)))
        ), bool(hit_positions)


def expected_byte_dedup(docs):
    texts = [(text or "").encode() for _, text in docs]
    for (doc_id, _), text, mask in zip(
        docs, texts, duplicate_coverage_masks(texts, 400)
    ):
        n_spans = sum(is_covered for is_covered, _ in groupby(mask))
        yield doc_id, len(text), sum(mask), n_spans, sha256(
            bytes(drop_covered(text, mask))
        )


def shingles(text, width=5):
    words = split_on_whitespace(lowercase_ascii(text))
    return frozenset(sliding_windows(words, min(width, len(words))) if words else ())


def linked_pairs(shingle_sets, percent=80):
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right)
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= percent * (
                len(left) + len(right) - intersection_size
            ):
                yield a, b


def components(node_count, edges):
    """Return the connected component of each node, as a set of nodes."""
    component_by_node = [{node} for node in range(node_count)]
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        for node in merged:
            component_by_node[node] = merged
    return component_by_node


def expected_near_duplicates(docs, width=5, percent=80):
    shingle_sets = [shingles(text, width) for _, text in docs]
    for (doc_id, _), doc_shingles, members in zip(
        docs, shingle_sets, components(len(docs), linked_pairs(shingle_sets, percent))
    ):
        yield doc_id, len(doc_shingles), min(
            (docs[n][0] for n in members if docs[n][0] is not None), default=None
        )


def expected_window_dedup(docs):
    tokenized_docs = [split_on_whitespace(text) for _, text in docs]
    for (doc_id, _), words, mask in zip(
        docs, tokenized_docs, duplicate_coverage_masks(tokenized_docs, 35)
    ):
        yield doc_id, len(words), sum(mask), sha256(" ".join(drop_covered(words, mask)))


def expected_license_matches(docs):
    for doc_id, text in docs:
        words = tokenize_words(text)
        matches = [
            (start, label)
            for phrase, label in LICENSE_FAMILIES.items()
            for start, window in enumerate(sliding_windows(words, len(phrase.split())))
            if " ".join(window) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), ",".join(labels)
