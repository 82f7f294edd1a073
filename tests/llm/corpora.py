"""Small synthetic corpora for tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Two words",
    "two\n\nwords ",
    "nul\x00byte no\xa0break em space Ünï 漢字 😀 Kelvin",
    "x" * 5_000,
    "x" * 4_999 + "y",
    "la " * 400,
    "la " * 300,
]


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text):
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def generate_words(rng, n_words, vocabulary=500):
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(n_words)]


def generate_related_texts(seed, count, longest, vocabulary=500):
    """Generate texts with many duplicates, near-duplicates and splices, then append edge cases."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = generate_words(rng, rng.randint(1, longest), vocabulary)
        if texts and rng.random() < 0.7:
            copied_words = list(rng.choice(texts))
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                pos = rng.randrange(len(copied_words))
                copied_words[pos : pos + rng.randint(0, 2)] = generate_words(
                    rng, rng.randint(1, 2), vocabulary
                )
            words = (
                copied_words
                if rng.random() < 0.7
                else words[:9] + copied_words + words[9:14]
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts] + EDGE_CASE_TEXTS


def documents(spark, texts, *extra_columns):
    """Create documents with sequential IDs from 0, plus extra columns to test name collisions."""
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    return docs.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def collect_by_id(df, *columns):
    """Collect `columns` into a dict keyed by the first column of `df`, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
