import random
import re

import pytest

from ordermart.llm import queries
from ordermart.llm.license_templates import TEMPLATES, Template
from ordermart.llm.licenses import find_licenses
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    ascii_lower,
)
from tests.support import get_final_plan, collect_sorted_rows

PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    labels_by_position = {
        pos: label
        for label, phrase in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    }
    span = min(labels_by_position, default=None), max(labels_by_position, default=None)
    return (
        len(words),
        len(labels_by_position),
        *span,
        ",".join(sorted(set(labels_by_position.values()))),
    )


def test_license_scan_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    words = "MIT mit Apache General public License license licenses ünï 2".split()
    separators = [" ", "-", "_", "\n", "\x00", ", ", "\xa0"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(1, 60))
        )
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "filler " * 100_000 + "MIT License",
        "mit license " * 50_000,
    ]
    docs = documents(spark, texts, "words", "rare", "matches", "base")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.license_scan(spark, str(tmp_path))
    assert collect_by_id(result_df, *result_df.columns[1:6]) == dict(
        enumerate(map(brute_force, texts))
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", get_final_plan(result_df))


def test_each_template_matches_own_text_with_max_score(spark):
    matches_by_id = collect_by_id(
        find_licenses(documents(spark, [t.text.upper() for t in TEMPLATES])), "matches"
    )
    for doc_id, template in enumerate(TEMPLATES):
        assert (template.name, 1.0) in [
            (match.template, match.score) for match in matches_by_id[doc_id]
        ]


def test_key_phrases_are_required_and_tolerate_small_offsets(spark):
    template = Template("own", "own", "{granted gratis today} to anyone {as is}")
    texts = [
        "granted gratis today to anyone as is",
        "note: granted gratis today to Jo Doe and friends as is",
        "granted gratis today to anyone",
        "gratis granted today to anyone as is",
        "granted gratis today " + "far " * 30 + "as is",
    ]
    matches_by_id = collect_by_id(
        find_licenses(documents(spark, texts), [template]), "matches"
    )
    assert [
        [match.start for match in matches_by_id[doc_id]] for doc_id in range(5)
    ] == [[0], [1], [], [], []]
    assert 0 < matches_by_id[1][0].score < matches_by_id[0][0].score == 1


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(1, "MIT license"), (1, "MIT license"), (None, None)], DOCUMENT_SCHEMA
    )
    result_df = find_licenses(docs).selectExpr(
        "doc_id", "n_words", "size(matches) AS n"
    )
    assert collect_sorted_rows(result_df) == [(None, 0, 0), (1, 2, 1), (1, 2, 1)]
    assert find_licenses(documents(spark, [])).count() == 0


def test_rejects_template_without_key_phrases():
    with pytest.raises(ValueError, match="key phrases"):
        Template("own", "own", "nothing is mandatory")
