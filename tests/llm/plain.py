"""Test data helpers and pure-Python reference implementations of the corpus operators."""

import re
import string
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

DOCUMENTS_SCHEMA = "doc_id long, text string"
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows, schema=DOCUMENTS_SCHEMA, clashing=()):
    """Create a test DataFrame with extra columns.

    One has a dot in its name, and those in `clashing` collide with an operator's internal columns.
    """
    extra_columns = [f"'extra' AS `{name}`" for name in ("odd.name", *clashing)]
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .selectExpr("*", *extra_columns)
    )


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def make_ngrams(sequence, width):
    """Return all n-grams of size `width`; a shorter non-empty sequence forms a single n-gram."""
    count = max(len(sequence) - width + 1, bool(sequence))
    return [tuple(sequence[start : start + width]) for start in range(count)]


def prose(rng, num_words, vocab_size=5000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def find_similarity_clusters(rows, width, threshold):
    shingles = {doc_id: set(make_ngrams(words(text), width)) for doc_id, text in rows}
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and denominator * overlap >= numerator * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            min_id, max_id = sorted([cluster_ids[left], cluster_ids[right]])
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), cluster_ids[doc_id]) for doc_id in shingles
    )


def measure_contamination(text, items, window_words):
    """Return the word count, contaminated word positions and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        for ngram in make_ngrams(alphanumeric_words(item_text), window_words or 10**9):
            item_ids_by_ngram[ngram].add(item_id)
    tokens = alphanumeric_words(text)
    matched_positions = set()
    matched_ids = set()
    for width in set(map(len, item_ids_by_ngram)):
        for start in range(len(tokens) - width + 1):
            if item_ids := item_ids_by_ngram.get(tuple(tokens[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_ids |= item_ids
    return len(tokens), matched_positions, sorted(matched_ids - {None})


def remove_duplicate_lines(rows, min_chars, min_documents):
    def normalise(line):
        return lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalise(line)) >= min_chars:
                doc_ids_by_line[normalise(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            raw_line
            for raw_line in lines
            if doc_id is None
            or canonical_doc_ids.get(normalise(raw_line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )
