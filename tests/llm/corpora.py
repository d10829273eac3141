"""Small synthetic corpora and text helpers for the tests."""

import random
import re
import string
from collections import defaultdict

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that may collide with those the operators use internally.
CLASHING_NAMES = [
    "doc",
    "row",
    "id",
    "kept",
    "size",
    "group",
    "spans",
    "n_words",
    "data",
    "a.b",
]
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c"),
    (9003, "one"),
    (9004, "ÉTÉ\u00a0Été \U0001f600 nul\x00byte\x1c İ"),
    (9005, "a row that the table holds twice"),
    (9005, "a row that the table holds twice"),
    (9006, "two rows share this id"),
    (9006, "but each has a text of its own"),
    (None, "this one has no id"),
    (None, None),
]


class TextGenerator:
    """Seeded generator of reproducible random words and texts."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        letters = string.ascii_lowercase + "éß"
        lengths = self.random.choices(range(2, 9), k=3000)
        self._vocabulary = ["".join(self.random.choices(letters, k=n)) for n in lengths]

    def text(self, n_words):
        return " ".join(self.random.choices(self._vocabulary, k=n_words))

    def edited(self, text, n_edits):
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.text(1)
        return " ".join(words)


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CLASHING_NAMES])


def split_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def sort_distinct_by_id(rows):
    """Deduplicate rows and sort them by ID, nulls first."""
    return sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0))


def find_similarity_components(sets, min_percent):
    """Return the lowest index in each set's connected component, by exact Jaccard similarity."""
    roots, inverted_index = list(range(len(sets))), defaultdict(set)
    for i, current_set in enumerate(sets):
        for j in set().union(*[inverted_index[element] for element in current_set]):
            candidate_set = sets[j]
            if 100 * len(current_set & candidate_set) >= min_percent * len(
                current_set | candidate_set
            ):
                min_root, max_root = sorted([roots[j], roots[i]])
                roots = [min_root if root == max_root else root for root in roots]
        for element in current_set:
            inverted_index[element].add(i)
    return roots
