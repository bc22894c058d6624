"""Broadcast a tokenizer definition to the executors and encode or decode Arrow arrays in batches."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from contextlib import suppress
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from treeferry.llm.arrays import (
    to_list_array,
    get_string_buffers,
    get_list_offsets,
    lengths_to_offsets,
    release_memory,
    take_runs,
)

_MAX_CACHED_PIECES = 400_000
_MAX_CACHE_BYTES = 16 << 20
_TEXTS_PER_CALL = 1024

# Common pre-tokenizer regex that matches words, digits and symbol sequences, and drops whitespace.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if set(token) <= _CHAR_TO_BYTE.keys()
        else token.encode()
    )


def _encodes_words_independently(spec: dict) -> bool:
    """Check that a word with its leading space, or a period or comma after a letter, encodes the same in any context."""
    normalizer = spec["normalizer"] or {}
    pre_tokenizer = spec["pre_tokenizer"] or {}
    steps = [
        *normalizer.get("normalizers", [normalizer]),
        *pre_tokenizer.get("pretokenizers", [pre_tokenizer]),
    ]
    splits_words = False
    for step in filter(None, steps):
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]:
            splits_words |= step.get("use_regex", True)
        elif step == {
            "type": "Split",
            "pattern": {"Regex": _WORD_SPLIT_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }:
            splits_words = True
        elif step["type"] not in ("NFC", "Lowercase"):
            if step != {
                "type": "Replace",
                "pattern": {"Regex": r"\s+"},
                "content": " ",
            }:
                return False
    return splits_words and not any(
        token["lstrip"]
        or token["rstrip"]
        or token["normalized"]
        or set(token["content"]) & set(" \n.,")
        for token in spec["added_tokens"]
    )


class Codec:
    """Encoder and decoder that matches ``tokenizers`` exactly, without adding special tokens, truncating or padding.

    If the tokenizer encodes words independently, each distinct word is encoded once and then served from a cache.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(
            definition, object_hook=lambda obj: None if "merges" in obj else obj
        )
        self.special_tokens = [token["content"] for token in spec["added_tokens"]]
        self.size = max(self._tokenizer.get_vocab().values()) + 1
        self._by_words = _encodes_words_independently(spec)
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            _WHITESPACE_LEAD_BYTES
            + [token.encode()[0] for token in self.special_tokens]
        ] = False
        self._known = pa.array([], pa.string())
        self._known_ids = np.zeros(0, np.int32)
        self._known_offsets = np.zeros(1, np.int64)
        self._decoder = spec["decoder"] and spec["decoder"]["type"]
        tokens = [
            self._tokenizer.id_to_token(token_id) for token_id in range(self.size)
        ]
        self._spelling = None
        if self._decoder in (None, "ByteLevel") and None not in tokens:
            self._spelling = pa.array(
                map(token_bytes if self._decoder else str.encode, tokens), pa.binary()
            )

    def encode_directly(self, texts: Sequence[str]) -> list[list[int]]:
        encoded = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
            encoded += [encoding.ids for encoding in batch]
        return encoded

    def _encode_flat(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = self.encode_directly(texts.to_pylist())
        return np.fromiter(chain.from_iterable(encoded), np.int32), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and each text's offset into them."""
        if not self._by_words:
            return self._encode_flat(texts)
        pieces, text_offsets = self._cut_before_words(texts)
        dict_array = pieces.dictionary_encode()
        # Build the hash table on this batch's pieces and probe it with the cache; the reverse needs a far larger table.
        batch_indices = (
            pc.index_in(self._known, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        is_new = cache_indices < 0
        new_pieces = dict_array.dictionary.filter(is_new)
        new_ids, new_offsets = self._encode_flat(new_pieces)
        cache_indices[is_new] = len(self._known) + np.arange(len(new_pieces))
        ids = np.concatenate([self._known_ids, new_ids])
        offsets = np.concatenate(
            [self._known_offsets, self._known_offsets[-1] + new_offsets[1:]]
        )
        if (
            len(offsets) <= _MAX_CACHED_PIECES
            and self._known.nbytes + new_pieces.nbytes <= _MAX_CACHE_BYTES
        ):
            self._known = pa.concat_arrays([self._known, new_pieces])
            self._known_ids, self._known_offsets = ids, offsets
        encoded, piece_offsets = take_runs(
            ids, offsets, cache_indices[dict_array.indices.to_numpy()]
        )
        return encoded, piece_offsets[text_offsets]

    def _cut_before_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words and trailing punctuation. Return the pieces and the index of each text's first one."""
        buffer, offsets = get_string_buffers(texts)
        content = np.frombuffer(buffer, np.uint8)
        is_split = np.zeros(len(content) + 1, bool)
        current, following = content[:-1], content[1:]
        is_split[:-2] = (
            (current == ord(" ")) | (current == ord("\n"))
        ) & self._starts_word[following]
        is_split[offsets[offsets > 0] - 1] = False
        is_split[1:-1] |= (
            (current >= ord("a"))
            & (current <= ord("z"))
            & ((following == ord(".")) | (following == ord(",")))
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), buffer
        ), np.searchsorted(splits, offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list, keeping special tokens. Null lists become empty strings; null and unknown ids are skipped."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < self.size)
        ids, offsets = (
            ids[is_valid],
            lengths_to_offsets(is_valid)[get_list_offsets(id_lists)],
        )
        if self._spelling is not None:
            joined = pc.binary_join(
                to_list_array(self._spelling.take(ids), offsets),
                b"" if self._decoder else b" ",
            )
            with suppress(pa.ArrowInvalid):
                return joined.cast(pa.string())
        # Fall back to the library for other decoder types and for ids that end partway through a UTF-8 character.
        sequences = (
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        )
        return pa.array(
            [
                self._tokenizer.decode(seq, skip_special_tokens=False)
                for seq in sequences
            ],
            pa.string(),
        )


class Vocabulary:
    """A broadcast ``tokenizers`` JSON file. Only the process that submits the job needs access to the file."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def codec(self) -> Codec:
        """Return this process's codec, cached in the broadcast value so that workers reuse it across tasks."""
        cache = self._shared.value
        if "codec" not in cache:
            cache["codec"] = Codec(cache["definition"])
            release_memory()
        return cache["codec"]
