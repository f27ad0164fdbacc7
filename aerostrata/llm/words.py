"""Words of whole texts as numbers, an Arrow batch at a time.

A word is a run of letters and digits: ASCII ones and every character beyond
ASCII. Only A-Z are lower-cased, so a word's bytes never change in number.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# For every byte the one that stands for it: a lower-case letter, itself or a space.
_PLAIN = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)]
                  + list(range(128, 256)), dtype=np.uint8)


class Words(NamedTuple):
    """The words of a batch of texts: ``numbers`` index ``distinct``, and those of
    text k are ``numbers[ends[k]:ends[k + 1]]``."""

    numbers: np.ndarray
    ends: np.ndarray
    distinct: pa.Array


def words_of(texts: pa.Array) -> Words:
    """The words of every text; null has none."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string()), pa.array([""], pa.large_string())])
    _, offsets, data = texts.buffers()
    plain = _PLAIN[np.frombuffer(data, np.uint8)] if data is not None and data.size else np.zeros(0, np.uint8)
    split = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(plain)).slice(0, len(texts) - 1))
    coded = split.flatten().dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)])
    # Splitting leaves empty strings where a text starts or ends in a space.
    empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if empty >= 0:
        real = numbers != empty
        ends = np.concatenate([[0], np.cumsum(real)])[ends]
        numbers = numbers[real]
    return Words(numbers, ends, coded.dictionary)
