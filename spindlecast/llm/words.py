"""Encode batches of texts as integer ids, calling Python once per distinct word instead of once per occurrence."""

from collections.abc import Callable, Iterable, Sequence
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MOST_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class IdLists(NamedTuple):
    """A ragged array of 32-bit ids: list `i` is `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, id_lists: Iterable[Sequence[int]]) -> Self:
        ids, offsets = [], [0]
        for id_list in id_lists:
            ids += id_list
            offsets.append(len(ids))
        return cls(np.array(ids, np.int32), np.array(offsets, np.int64))

    @classmethod
    def from_packed(cls, packed: pa.LargeBinaryArray) -> Self:
        _, offsets_buffer, data_buffer = packed.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64, len(packed) + 1) // 4
        return cls(np.frombuffer(data_buffer, np.int32, offsets[-1]), offsets)

    def to_packed(self) -> pa.LargeBinaryArray:
        """Serialize each list as one binary value."""
        buffers = [None, pa.py_buffer(self.offsets * 4), pa.py_buffer(self.ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.ids)

    def split(self) -> list[np.ndarray]:
        return [
            self.ids[start:stop]
            for start, stop in zip(self.offsets[:-1], self.offsets[1:])
        ]


class WordEncoder:
    """Encodes texts with `encode_words`, keeping a bounded cache of the ids of short words."""

    def __init__(self, encode_words: Callable[[Sequence[str]], IdLists]):
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> IdLists:
        """Split each text on ASCII whitespace and return the ids of its words in order."""
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        packed = self._packed_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        ids_by_word = IdLists.from_packed(
            pa.array(packed, pa.large_binary()).take(dict_encoded.indices)
        )
        return IdLists(ids_by_word.ids, ids_by_word.offsets[words.offsets.to_numpy()])

    def _packed_ids(self, words: np.ndarray) -> np.ndarray:
        packed = np.fromiter(map(self._known.get, words), object, len(words))
        is_cache_miss = np.equal(packed, None)
        packed[is_cache_miss] = (
            self._encode_words(words[is_cache_miss])
            .to_packed()
            .to_numpy(zero_copy_only=False)
        )
        new_entries = zip(words[is_cache_miss], packed[is_cache_miss])
        self._known.update(
            (word, ids)
            for word, ids in new_entries
            if len(word) <= _MAX_CACHED_WORD_LENGTH
        )
        if len(self._known) > _MOST_CACHED_WORDS:
            # Frequent words tend to appear early, so evict the newest entries.
            self._known = dict(islice(self._known.items(), _MOST_CACHED_WORDS // 2))
        return packed
