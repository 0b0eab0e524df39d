"""Encode text to SentencePiece ids and decode ids to text. Neither requires a shuffle."""

from array import array
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import (
    BoundedCache,
    array_udf,
    lengths_to_offsets,
    to_list_array,
)
from milepost.llm.columns import text_or_empty, with_struct_fields
from milepost.llm.tokens.transducer import Transducer
from milepost.llm.tokens.vocabularies import PieceModel, read_model

_ID_BYTES = 4


def encode(
    docs: DataFrame, model_path: str | Path | None = None, text: str = "text"
) -> DataFrame:
    """Tokenize each text, adding ``piece_ids``, ``n_pieces`` and ``lossless`` columns.

    The ids match SentencePiece output without BOS and EOS tokens. An encoding is lossless if it
    round-trips to the original text. That fails when normalisation changes the text, and for
    U+2581, which SentencePiece always treats as a space. Null and empty texts produce no ids and
    are lossless. Control piece names are treated as plain text; user-defined pieces are matched.
    """
    model = read_model(model_path)
    encoder = _Encoder(model)
    decoder = _Decoder(model)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        columns = [
            ids,
            ids.value_lengths().cast(pa.int64()),
            pc.equal(decoder.decode(ids), texts),
        ]
        return pa.StructArray.from_arrays(
            columns, ["piece_ids", "n_pieces", "lossless"]
        )

    encode_udf = array_udf(
        encode_and_decode, "piece_ids array<int>, n_pieces long, lossless boolean"
    )
    return with_struct_fields(docs, encode_udf(text_or_empty(text)))


def decode(
    encoded: DataFrame,
    model_path: str | Path | None = None,
    piece_ids: str = "piece_ids",
) -> DataFrame:
    """Add the ``decoded`` text of each array of ids.

    Null arrays, empty arrays and control pieces decode to an empty string. Null and out-of-range
    ids decode as the unknown piece, and byte pieces that are not valid UTF-8 as U+FFFD.
    """
    decode_udf = array_udf(_Decoder(read_model(model_path)).decode, "string")
    ids = F.coalesce(F.col(piece_ids).try_cast("array<int>"), F.array())
    return encoded.withColumn("decoded", decode_udf(ids))


class _Encoder:
    """Splits texts at boundaries that no piece can span and encodes each distinct segment once."""

    def __init__(self, model: PieceModel):
        self.transducer = transducer = Transducer(model)
        self.paths = BoundedCache(
            lambda segment: array("i", transducer.shortest_path(segment)).tobytes()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = [
            self.transducer.normalise(text).encode() for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.transducer.spanned[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(segment_offsets) - 1, pa.py_buffer(segment_offsets), pa.py_buffer(data)
        ).dictionary_encode()

        paths = [self.paths[segment] for segment in segments.dictionary.to_pylist()]
        ids, offsets = _take_and_concat(
            pa.array(paths, pa.large_binary()), segments.indices
        )
        offsets = offsets[np.searchsorted(segment_offsets, text_offsets)] // _ID_BYTES
        return self._without_repeated_unknowns(np.frombuffer(ids, np.int32), offsets)

    def _without_repeated_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Collapse consecutive unknown ids within each text into one."""
        is_unknown = ids == self.transducer.model.unknown_id
        repeats = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        return to_list_array(
            np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)
        )


class _Decoder:
    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(model.surfaces, pa.large_binary())
        self.unknown_id = model.unknown_id
        self.loses_space = np.zeros(len(model.surfaces), bool)
        self.loses_space[list(model.ids.values())] = (
            model.adds_space or model.squeezes_spaces
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, offsets = _take_and_concat(self.surfaces, ids)
        texts = []
        for start, end in pairwise(
            offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        ):
            text = str(data[start:end], "utf-8", "replace")
            if text and self.loses_space[ids[offsets.searchsorted(start, "right") - 1]]:
                text = text.removeprefix(" ")
            texts.append(text)
        return pa.array(texts, pa.string())


def _take_and_concat(
    values: pa.LargeBinaryArray, indices: pa.Array | np.ndarray
) -> tuple[memoryview, np.ndarray]:
    """Concatenate the values at ``indices`` and return the buffer with their byte offsets."""
    selected = values.take(indices)
    offsets = lengths_to_offsets(pc.binary_length(selected).to_numpy())
    return memoryview(selected.buffers()[2] or b"")[: offsets[-1]], offsets
