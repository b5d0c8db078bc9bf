"""Encode text as token ids, stored as little-endian unsigned 32-bit integers."""

import struct
from array import array
from collections.abc import Callable, Sequence
from itertools import accumulate, batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4
CACHED_WORDS = 1 << 20

_WORDS_PER_CALL = 200
_SLOT_BYTES = 24
_SLOT_IDS = 10

# Sample text used to check whether a tokenizer treats whitespace only as a word separator.
_PROBE_TEXT = "One two  three's\n\n4 5,\t(six)\r\n! ? \x0b-\x0c- "


def serialize_token_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCache:
    """A fixed-size, array-backed cache from words to token ids.

    Each word hashes to two slots, and an insert evicts the less recently used one. Lookups compare
    the full word. Words with too many bytes or token ids to fit in a slot are not cached.
    """

    def __init__(self, capacity: int, largest_id: int):
        self._words = np.zeros((capacity, _SLOT_BYTES // 8), np.uint64)
        self._ids = np.zeros((capacity, _SLOT_IDS), np.min_scalar_type(largest_id))
        self._counts = np.full(capacity, -1, np.int8)
        self._last_used = np.zeros(capacity, np.uint32)
        self._now = 0
        multipliers = np.random.default_rng(0).integers(
            0, 2**64, (_SLOT_BYTES // 8, 2), np.uint64
        )
        self._factors = multipliers | 1

    def find(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a cache hit mask for ``words`` and the token ids of the hits."""
        keys, key_fits, slots = self._locate(words)
        matches = (self._words[slots] == keys[:, None]).all(axis=2) & (
            self._counts[slots] >= 0
        )
        is_hit = key_fits & matches.any(axis=1)
        hit_slots = np.where(matches[:, 0], *slots.T)[is_hit]
        self._now += 1
        self._last_used[hit_slots] = self._now
        counts = self._counts[hit_slots]
        return is_hit, _to_id_list_array(
            self._ids[hit_slots][_occupancy_mask(counts)],
            np.cumsum(np.append(0, counts)),
        )

    def add(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Cache the token ids of ``words``. On a slot collision, only the first word is stored."""
        keys, key_fits, slots = self._locate(words)
        counts = ids.value_lengths().to_numpy()
        cacheable_idx = np.flatnonzero(key_fits & (counts <= _SLOT_IDS))
        lru_slots = np.where(np.less_equal(*self._last_used[slots].T), *slots.T)
        slot, first_idx = np.unique(lru_slots[cacheable_idx], return_index=True)
        word_idx = cacheable_idx[first_idx]
        padded = np.zeros((len(word_idx), _SLOT_IDS), self._ids.dtype)
        padded[_occupancy_mask(counts[word_idx])] = (
            ids.take(word_idx).flatten().to_numpy()
        )
        self._words[slot], self._ids[slot], self._counts[slot] = (
            keys[word_idx],
            padded,
            counts[word_idx],
        )
        self._last_used[slot] = self._now

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's space-padded key, whether it fits untruncated, and its two slots."""
        padded = pc.ascii_rpad(words.view(pa.string()), _SLOT_BYTES).view(pa.binary())
        key_buffer = pc.binary_slice(padded, 0, _SLOT_BYTES).buffers()[2] or b""
        keys = np.ndarray((len(words), _SLOT_BYTES // 8), np.uint64, key_buffer)
        slots = ((keys ^ keys >> 32) @ self._factors >> 32) * len(self._words) >> 32
        return (
            keys,
            pc.binary_length(words).to_numpy() <= _SLOT_BYTES,
            slots.astype(np.intp),
        )


class Encoder:
    """A tokenizer loaded from the contents of a ``tokenizers`` JSON file.

    If the tokenizer discards whitespace, a text's token ids are the concatenation of its words'
    ids. Each distinct word is then encoded only once, which gives the same result several times
    faster. Up to ``CACHED_WORDS`` words are cached across calls.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(CACHED_WORDS, max(self._tokenizer.get_vocab().values()))
        self.by_word = self._whole(_PROBE_TEXT) == b"".join(
            map(self._whole, _PROBE_TEXT.split())
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as serialized token ids, without adding special tokens."""
        if not self.by_word:
            return [self._whole(text.decode(errors="replace")) for text in texts]
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids_per_word = self._different_words(words.dictionary).take(words.indices)
        ids = ids_per_word.values.to_numpy().astype("<u4", copy=False)
        text_offsets = ids_per_word.offsets.take(word_lists.offsets).to_pylist()
        return [ids[start:end].tobytes() for start, end in pairwise(text_offsets)]

    def _different_words(self, words: pa.Array) -> pa.ListArray:
        is_hit, cached_ids = self._cache.find(words)
        uncached_words = words.filter(~is_hit)
        new_ids = self._new_words(uncached_words.to_numpy(zero_copy_only=False))
        self._cache.add(uncached_words, new_ids)
        indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached_ids) + np.cumsum(~is_hit))
            - 1
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _new_words(self, words: Sequence[bytes]) -> pa.ListArray:
        """Encode words in batches, using token offsets to split the ids by word."""
        ids, offsets = array("I"), array("I", [0])
        for batch in batched(
            (word.decode(errors="replace") for word in words), _WORDS_PER_CALL
        ):
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            char_ends = list(accumulate(len(word) + 1 for word in batch))
            token_ends = np.searchsorted(
                [start for start, _ in encoding.offsets], char_ends
            )
            offsets.fromlist((len(ids) + token_ends).tolist())
            ids.fromlist(encoding.ids)
        return _to_id_list_array(np.array(ids), np.array(offsets))

    def _whole(self, text: str) -> bytes:
        return serialize_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )


def make_encoder_provider(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Return a function that lazily creates one encoder per Python worker, reused across tasks."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder


def _occupancy_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the positions in each slot that hold a token id."""
    return np.arange(_SLOT_IDS) < counts[:, None]


def _to_id_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.uint32))
