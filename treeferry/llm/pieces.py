"""Split texts into pieces and dictionary-encode them, so a tokenizer processes each distinct piece only once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from treeferry.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    get_string_buffers,
    slice_text_batches,
)

_SLICE_BYTES = 1 << 20

# Indexed by UTF-8 leading byte: true if the character is guaranteed not to be whitespace.
_IS_VISIBLE = np.ones(256, bool)
_IS_VISIBLE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False


class DictionaryEncodedTexts(NamedTuple):
    """A batch of ``rows`` without the text column. Row ``i``'s text is encoded as ``codes[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    codes: np.ndarray
    offsets: np.ndarray


class PieceBlock(NamedTuple):
    """A dictionary of distinct ``pieces`` and the texts encoded with it, in slices of about 1 MB."""

    pieces: pa.Array
    slices: list[DictionaryEncodedTexts]

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each piece."""
        return sum(
            np.bincount(texts.codes, minlength=len(self.pieces))
            for texts in self.slices
        )


def _split_into_pieces(texts: pa.Array, at_spaces: bool) -> tuple[pa.Array, np.ndarray]:
    buffer, offsets = get_string_buffers(texts)
    text_bytes = np.frombuffer(buffer, np.uint8)
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    if at_spaces:
        is_space = text_bytes == ord(" ")
        is_boundary[1:-2] = (
            is_space[1:-1] & ~is_space[:-2] & _IS_VISIBLE[text_bytes[2:]]
        )
        is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), buffer
    ), np.searchsorted(boundaries, offsets)


def _build_piece_block(
    buffered: list[tuple[pa.RecordBatch, pa.Array, np.ndarray]],
) -> PieceBlock:
    """Dictionary-encode the buffered slices into a block, clearing ``buffered`` to free their text buffers."""
    encoded = pa.concat_arrays(
        [pieces for _, pieces, _ in buffered]
    ).dictionary_encode()
    codes_by_slice = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(pieces) for _, pieces, _ in buffered]),
    )
    slices = [
        DictionaryEncodedTexts(batch, codes, offsets)
        for (batch, _, offsets), codes in zip(buffered, codes_by_slice)
    ]
    buffered.clear()
    return PieceBlock(encoded.dictionary, slices)


def iter_piece_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, at_spaces: bool
) -> Iterator[PieceBlock]:
    """Yield a task's rows in blocks of about ``block_bytes`` of ``text``. An empty text has no pieces.

    If ``at_spaces`` is true, split before each single space followed by a visible character. Otherwise each text is one piece.
    """
    buffered, buffered_bytes = [], 0
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        buffered.append(
            (batch.drop_columns("text"), *_split_into_pieces(batch["text"], at_spaces))
        )
        buffered_bytes += batch["text"].nbytes + ROW_OVERHEAD_BYTES * len(batch)
        if buffered_bytes >= block_bytes:
            buffered_bytes = 0
            yield _build_piece_block(buffered)
    if buffered:
        yield _build_piece_block(buffered)
