"""Broadcast a byte-level tokenizer (A) and a SentencePiece model (B) to the executors and encode text with both."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from treeferry.llm.arrays import to_list_array, get_list_offsets, release_memory
from treeferry.llm.vocabulary import token_bytes

_MAX_CACHE_BYTES = 48 << 20
_PIECES_PER_CALL = 4096
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODED_SCHEMA = pa.schema(
    {"piece": pa.string(), "a": _TOKEN_IDS_TYPE, "b": _TOKEN_IDS_TYPE}
)


def _piece_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = model.id_to_piece(token_id)
    return (
        bytes.fromhex(piece[3:5])
        if model.is_byte(token_id)
        else piece.replace("▁", " ").encode()
    )


class PairCodec:
    """Encodes text with both tokenizers. ``spellings`` and ``widths`` hold each side's token bytes and byte lengths.

    ``splits_at_spaces`` is true if neither tokenizer merges across the space before a word, so texts can be
    safely split there.
    """

    def __init__(self, definition: str, model_proto: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(definition)
        self._b = SentencePieceProcessor(model_proto=model_proto)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        ids_a = range(max(self._a.get_vocab().values()) + 1)
        tokens = {
            "a": [
                token_bytes(self._a.id_to_token(token_id) or "") for token_id in ids_a
            ],
            "b": [
                _piece_bytes(self._b, token_id)
                for token_id in range(self._b.get_piece_size())
            ],
        }
        self.spellings = {
            side: pa.array(vocab, pa.binary()) for side, vocab in tokens.items()
        }
        self.widths = {
            side: pc.binary_length(vocab).to_numpy()
            for side, vocab in self.spellings.items()
        }
        pre_tokenizer = json.loads(definition)["pre_tokenizer"] or {}
        self.splits_at_spaces = (
            self._a.normalizer is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not any(b" " in piece.lstrip(b" ") for piece in tokens["b"])
        )
        self._remembered = _ENCODED_SCHEMA.empty_table()

    def _encode_anew(self, pieces: pa.Array) -> pa.Table:
        texts = pieces.to_pylist()
        ids = {
            "a": pa.array(
                [
                    encoding.ids
                    for encoding in self._a.encode_batch_fast(
                        texts, add_special_tokens=False
                    )
                ],
                _TOKEN_IDS_TYPE,
            ),
            "b": pa.array(
                self._b.encode([text[1:] for text in texts], num_threads=1),
                _TOKEN_IDS_TYPE,
            ),
        }
        decoded = (
            to_list_array(
                self.spellings[side].take(side_ids.flatten()),
                get_list_offsets(side_ids),
            )
            for side, side_ids in ids.items()
        )
        is_lossless = pc.and_(
            *(
                pc.equal(pc.binary_join(tokens, b""), pieces.cast(pa.binary()))
                for tokens in decoded
            )
        )
        return pa.table(
            [
                pieces,
                *(
                    pc.if_else(is_lossless, side_ids, pa.scalar([], _TOKEN_IDS_TYPE))
                    for side_ids in ids.values()
                ),
            ],
            _ENCODED_SCHEMA,
        )

    def encode(self, pieces: pa.Array) -> pa.Table:
        """Return token ids ``a`` and ``b`` for distinct pieces that start with a space (B adds that space itself).

        A piece that does not round-trip byte for byte through both tokenizers gets empty id lists on both sides.
        """
        input_indices = (
            pc.index_in(self._remembered["piece"], pieces).fill_null(-1).to_numpy()
        )
        row_indices = np.full(len(pieces), -1)
        row_indices[input_indices[input_indices >= 0]] = np.arange(
            np.count_nonzero(input_indices >= 0)
        )
        cache_hits = self._remembered.filter(input_indices >= 0)
        cache_misses = pieces.filter(row_indices < 0)
        row_indices[row_indices < 0] = len(cache_hits) + np.arange(len(cache_misses))
        new_entries = [
            self._encode_anew(cache_misses.slice(start, _PIECES_PER_CALL))
            for start in range(0, len(cache_misses), _PIECES_PER_CALL)
        ]
        if (
            updated_cache := pa.concat_tables([self._remembered, *new_entries])
        ).nbytes <= _MAX_CACHE_BYTES:
            self._remembered = updated_cache
        return (
            pa.concat_tables([cache_hits, *new_entries])
            .select(["a", "b"])
            .take(row_indices)
        )


class TokenizerPair:
    """Broadcasts a ``tokenizers`` JSON file and a SentencePiece model. Only the driver reads the files."""

    def __init__(
        self, spark: SparkSession, byte_level_path: str, piece_model_path: str
    ):
        files = (
            Path(byte_level_path).read_text("utf-8"),
            Path(piece_model_path).read_bytes(),
        )
        self._shared = spark.sparkContext.broadcast({"files": files})

    def codec(self) -> PairCodec:
        """Return this process's codec, cached in the broadcast value so that workers reuse it across tasks."""
        cache = self._shared.value
        if "codec" not in cache:
            cache["codec"] = PairCodec(*cache["files"])
            release_memory()
        return cache["codec"]
