import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermart.llm import bpe, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"as'  \n\t1!é漢😀\x00\x1c\x85\xa0 　²́࢏\U00010d50",
    *(
        "'s",
        "'ll",
        "'re",
        "'S",
        "the",
        " ing",
        "aaaa",
        "....",
        "<|endoftext|>",
        "<|endof",
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.standard_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def test_encode_matches_reference_tokenizer_and_round_trips(spark, vocabulary, library):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(8_000)),
        *(library.decode(rng.choices(range(50_256), k=40)) for _ in range(500)),
        *(pattern * 20_001 for pattern in ("a", "ab", " ", "\n", "=-")),
    ]
    encoded_df = bpe.encode(documents(spark, texts, "ids"), vocabulary)
    actual = collect_by_id(bpe.decode(encoded_df, vocabulary), "ids", "text")
    for doc_id, text in enumerate(texts):
        token_ids, decoded_text = actual[doc_id]
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert (np.frombuffer(token_ids, "<u4").tolist(), decoded_text) == (
            expected,
            text or "",
        )


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, library
):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(94, 256), 50_256, 60_000], k=6) for _ in range(500)
    ]
    rows = [
        (doc_id, np.array(ids, "<u4").tobytes())
        for doc_id, ids in enumerate(id_sequences)
    ]
    encoded_df = spark.createDataFrame([*rows, (None, None)], "doc_id long, ids binary")
    expected = dict(
        enumerate(library.decode_batch(id_sequences, skip_special_tokens=False))
    )
    assert collect_by_id(bpe.decode(encoded_df, vocabulary), "text") == {
        **expected,
        None: "",
    }


def test_handles_duplicate_rows_invalid_utf8_and_empty_input(spark, vocabulary):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(2).selectExpr(
        "7L AS doc_id", "cast(X'61FF62' AS string) AS text"
    )
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [(7, "a�b")] * 2
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
