"""Split texts into the pre-tokens within which byte-level BPE applies its merges.

Boundaries match the standard pre-tokenization regex, but are computed from character classes with
vectorised operations. A pre-token is a contraction, a run of letters, digits or other symbols with
at most one leading space, or whitespace.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

# This byte never occurs in valid UTF-8, so it is safe to use as a text terminator.
TEXT_END = b"\xff"

_LETTER, _DIGIT, _MARK, _SPACE, _RESERVED = range(5)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def split_pretokens(
    texts: pa.BinaryArray, special_tokens: Iterable[bytes]
) -> pa.LargeBinaryArray:
    """Return the pre-tokens of all texts in order, with `TEXT_END` after each text.

    Each of the `special_tokens` becomes a separate pre-token wherever it occurs.
    """
    joined = TEXT_END.join([*texts.to_pylist(), b""])
    data = np.frombuffer(joined, np.uint8)
    classes = _byte_classes(joined)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[0] = True
    longest_first = sorted([TEXT_END, *special_tokens], key=len, reverse=True)
    for match in re.finditer(b"|".join(map(re.escape, longest_first)), joined):
        classes[match.start() : match.end()] = _RESERVED
        is_boundary[match.start()] = is_boundary[match.end()] = True
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before other text. A plain space attaches to that text.
    is_last_space = (classes[:-1] == _SPACE) & (classes[1:] < _SPACE)
    is_boundary[1:-1] &= ~(is_last_space & (data[:-1] == ord(" ")))
    is_boundary[:-2] |= is_last_space & (data[:-1] < 0x80)
    multibyte_idx = np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
    is_boundary[
        np.where(data[multibyte_idx - 1] >= 0xC0, multibyte_idx - 1, multibyte_idx - 2)
    ] = True

    for match in _CONTRACTION.finditer(joined):
        if is_boundary[match.start()]:
            is_boundary[match.start() + 1], is_boundary[match.end()] = False, True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _byte_classes(joined: bytes) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    data = np.frombuffer(joined, np.uint8)
    ascii_classes = _classify(range(128)).ljust(256, bytes([_RESERVED]))
    classes = np.frombuffer(bytearray(joined).translate(ascii_classes), np.uint8)
    multibyte_idx = np.flatnonzero((data >= 0x80) & (data != TEXT_END[0]))
    code_points = np.frombuffer(
        data[multibyte_idx].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    char_classes = np.frombuffer(_classify(distinct), np.uint8)[inverse]
    classes[multibyte_idx] = char_classes[np.cumsum(data[multibyte_idx] >= 0xC0) - 1]
    return classes


def _classify(code_points: Iterable[int]) -> bytes:
    """Classify each code point by which probe character the tokenizers library groups it with.

    Python uses a different Unicode version, which would split recently added scripts differently.
    """
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {"a": _LETTER, "1": _DIGIT, "!": _MARK}
    return bytes(
        next(
            (
                char_class
                for s, char_class in probes.items()
                if len(split(s + chr(cp))) == 1
            ),
            _SPACE,
        )
        for cp in code_points
    )
