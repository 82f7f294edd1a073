"""Byte-level BPE encoding and decoding.

Each task encodes its partition in batches of a few megabytes. It concatenates a batch's distinct
pretokens and builds an inverted index from each mergeable pair to its positions. Merges are applied
in ascending rank order, at all positions of a rank at once, and newly adjacent pairs are added to
the index. The ids match the tokenizers library without truncation, padding or added special tokens.

Each input row produces one output row, including duplicates and rows with a null id. Null text is
treated as empty and produces no ids. Invalid UTF-8 is replaced with U+FFFD. Other columns are
ignored. No shuffle is required.
"""

import heapq
import json
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from ordermart.llm.arrays import lengths_to_offsets, run_offsets, segment_sums, to_lists
from ordermart.llm.pretokens import TEXT_END, split_pretokens
from ordermart.llm.tasks import (
    BATCH_BYTES,
    PIECE_BYTES,
    Columns,
    map_pieces,
    text_bytes,
)

ID_BYTES = 4

_ENCODED_SCHEMA = "doc_id long, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_TOMBSTONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, single-byte and special token ids, and merge rules.

    `pairs` is sorted and packs the two ids of each merge into one integer. `ranks` holds the
    corresponding merge ranks, and `merged` maps each rank to the resulting token id.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    special_ids: dict[bytes, int]
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if the pair has no merge rule."""
        keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, self.ranks[indices], _TOMBSTONE)


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a tokenizers JSON file, raising ValueError unless it is plain byte-level BPE."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported)
        or any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    ids = model["vocab"]
    byte_chars = _bytes_to_unicode()
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    rules = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64
    ).reshape(-1, 3)
    rank_by_id = np.full(max(ids.values()) + 1, -1)
    rank_by_id[rules[:, 2]] = np.arange(len(rules))
    if (rank_by_id[rules[:, :2]].max(axis=1) >= np.arange(len(rules))).any():
        raise ValueError(
            f"{path} has a merge that comes before the making of its parts"
        )

    special_ids = {token["content"].encode(): token["id"] for token in added}
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
    tokens = {
        token_id: token.translate(char_to_byte) for token, token_id in ids.items()
    }
    tokens |= {
        token_id: text.decode("latin-1") for text, token_id in special_ids.items()
    }
    # Append a maximum-value sentinel so `searchsorted` always returns an in-bounds index.
    pairs = np.append(rules[:, 0] << 32 | rules[:, 1], np.iinfo(np.int64).max)
    return Vocabulary(
        tokens=pa.array(
            [tokens.get(i, "").encode("latin-1") for i in range(max(tokens) + 1)]
        ),
        byte_ids=np.array([ids[char] for char in byte_chars], np.int32),
        special_ids=special_ids,
        pairs=np.sort(pairs),
        ranks=np.argsort(pairs).astype(np.int32),
        merged=rules[:, 2].astype(np.int32),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents and return `doc_id` and `ids`.

    The ids are packed as little-endian uint32, the format that data loaders memory-map.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], _encode_texts(batch["text"], vocabulary)

    return map_pieces(
        _sanitize_utf8(docs), encode_batch, _ENCODED_SCHEMA, size=BATCH_BYTES
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids, including special tokens, and return `doc_id`, `ids` and `text`.

    Null `ids` are treated as empty, unknown ids are skipped, and incomplete UTF-8 sequences are
    replaced with U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return *batch.columns, _decode_texts(batch["ids"], vocabulary)

    ids_df = encoded.select("doc_id", coalesce("ids", lit(b"")).alias("ids"))
    return map_pieces(ids_df, decode_batch, _DECODED_SCHEMA, by="ids")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode documents, using one Python worker per task instead of two."""

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        ids = _encode_texts(batch["text"], vocabulary)
        bounds = pairwise(
            run_offsets(np.cumsum(pc.binary_length(ids).to_numpy()) // PIECE_BYTES)
        )
        texts = [_decode_texts(ids[start:end], vocabulary) for start, end in bounds]
        return batch["doc_id"], ids, pa.concat_arrays(texts)

    return map_pieces(
        _sanitize_utf8(docs), round_trip_batch, _DECODED_SCHEMA, size=BATCH_BYTES
    )


def _sanitize_utf8(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_bytes(make_valid_utf8("text")))


def _encode_texts(texts: pa.BinaryArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    pretokens = split_pretokens(texts, vocabulary.special_ids).dictionary_encode()
    id_lists = _encode_pretokens(pretokens.dictionary, vocabulary).take(
        pretokens.indices
    )
    is_end = (
        pretokens.indices.to_numpy() == pretokens.dictionary.index(TEXT_END).as_py()
    )
    ids = id_lists.values.to_numpy().astype("<u4")
    ends = id_lists.offsets.to_numpy()[1:][is_end]
    return pa.array(
        [ids[start:end].tobytes() for start, end in pairwise([0, *ends])], pa.binary()
    )


def _decode_texts(encoded: pa.BinaryArray, vocabulary: Vocabulary) -> pa.StringArray:
    ids = np.frombuffer(b"".join(encoded.to_pylist()), "<u4")
    offsets = lengths_to_offsets(pc.binary_length(encoded).to_numpy() // ID_BYTES)
    tokens = vocabulary.tokens.take(pa.array(ids, mask=ids >= len(vocabulary.tokens)))
    joined = pc.binary_join(to_lists(offsets, tokens.fill_null(b"")), b"")
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in a vocabulary.

    Printable bytes other than space map to themselves; the rest use code points from 256 upward.
    """
    fallbacks = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    ]


def _encode_pretokens(
    pretokens: pa.LargeBinaryArray, vocabulary: Vocabulary
) -> pa.ListArray:
    offsets = lengths_to_offsets(pc.binary_length(pretokens).to_numpy())
    symbols = vocabulary.byte_ids[
        np.frombuffer(pretokens.buffers()[2], np.uint8, offsets[-1])
    ]
    for text, token_id in {TEXT_END: _TOMBSTONE, **vocabulary.special_ids}.items():
        if (index := pretokens.index(text).as_py()) >= 0:
            symbols[offsets[index] : offsets[index + 1]] = _TOMBSTONE
            symbols[offsets[index]] = token_id
    _PairIndex(symbols, offsets, vocabulary).merge_all()
    is_live = symbols != _TOMBSTONE
    return to_lists(
        lengths_to_offsets(segment_sums(is_live, offsets)), symbols[is_live]
    )


class _PairIndex:
    """An inverted index from merge rank to pair positions, over one linked list per pretoken.

    Entries invalidated by an adjacent merge are deleted lazily; `rank_at` identifies stale ones.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
    ):
        self.symbols = symbols
        self.vocabulary = vocabulary
        self.after = np.arange(1, len(symbols) + 1)
        self.before = self.after - 2
        self.after[offsets[1:] - 1] = self.before[offsets[:-1]] = _TOMBSTONE
        self.rank_at = np.full(len(symbols), _TOMBSTONE, np.int32)
        self.places: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self._list_pairs(np.flatnonzero(self.after != _TOMBSTONE))

    def merge_all(self) -> None:
        while self.active:
            rank = heapq.heappop(self.active)
            positions = np.concatenate(self.places.pop(rank))
            positions = positions[self.rank_at[positions] == rank]
            if len(positions):
                self._merge(
                    self._without_overlaps(positions), self.vocabulary.merged[rank]
                )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of equal symbols, keeping alternate ones from the left."""
        if self.symbols[positions[0]] != self.symbols[self.after[positions[0]]]:
            return positions
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        overlaps = self.before[positions] == np.roll(positions, 1)
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _merge(self, positions: np.ndarray, token_id: int) -> None:
        removed = self.after[positions]
        self.symbols[positions] = token_id
        self.symbols[removed] = self.rank_at[removed] = _TOMBSTONE
        self.after[positions] = self.after[removed]
        non_tail = positions[self.after[positions] != _TOMBSTONE]
        self.before[self.after[non_tail]] = non_tail
        previous = self.before[positions]
        previous = previous[
            (previous != _TOMBSTONE) & (self.symbols[previous] != token_id)
        ]
        self._list_pairs(np.concatenate([previous, non_tail]))

    def _list_pairs(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.rank_of(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        self.rank_at[positions] = ranks
        entries = np.sort(
            (ranks.astype(np.int64) << 32 | positions)[ranks != _TOMBSTONE]
        )
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        offsets = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self.places:
                self.places[rank] = []
                heapq.heappush(self.active, rank)
            self.places[rank].append(positions[start:end])
