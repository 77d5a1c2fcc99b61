"""SentencePiece encoding that keeps the byte span of every piece in the original text, and decoding.

Texts are normalized here, which records where each normalized byte came from. The sentencepiece library then only
cuts normalized words into pieces, once per distinct word and task, and the pieces' lengths lead back to the source.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stockledger.llm.buffers import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    text_bytes,
    text_chunks,
)
from stockledger.llm.normalizer import (
    SPACE,
    SPACE_SYMBOL,
    AlignedTexts,
    CharacterMap,
    Normalizer,
)

_CHUNK_IDS = 1 << 18
_CACHE_BYTES = 40 << 20
_CACHE_ENTRY_BYTES = 150


@dataclass(frozen=True)
class PieceModel:
    """What tasks need of a model. The arrays have an entry per id, and ``surfaces`` holds each piece's bytes."""

    serialized: bytes
    without_normalizer: bytes
    normalizer: Normalizer
    surfaces: pa.Array
    starts_word: np.ndarray
    is_special: np.ndarray
    by_word: bool
    denormalizes: bool


def load_model(path: str) -> PieceModel:
    """Read a ``.model`` file where the application starts. It travels with the tasks, so executors need no copy."""
    serialized = Path(path).read_bytes()
    model = ModelProto.FromString(serialized)
    spec = model.normalizer_spec
    kinds = ModelProto.SentencePiece
    pieces = [
        (piece.piece.replace(SPACE_SYMBOL, " "), piece.type) for piece in model.pieces
    ]
    if (
        model.trainer_spec.treat_whitespace_as_suffix
        or not spec.escape_whitespaces
        or " " not in dict(pieces)
    ):
        raise ValueError("the model must mark spaces at the start of its pieces")
    character_map = (
        CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
    )
    symbols = pa.array(
        [name for name, kind in pieces if kind == kinds.USER_DEFINED], pa.string()
    )
    if not np.array_equal(
        Normalizer(character_map, False, False).normalize(symbols).data,
        text_bytes(symbols)[0],
    ):
        raise ValueError("the model's user-defined symbols must be in normal form")

    normalizer = Normalizer(
        character_map, spec.remove_extra_whitespaces, spec.add_dummy_prefix
    )
    spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = (
        b"",
        False,
        False,
    )
    bare = ModelProto(
        pieces=model.pieces, trainer_spec=model.trainer_spec, normalizer_spec=spec
    )
    # Merges stay within a word unless some piece has a space after another character.
    joins_words = any(" " in name.lstrip(" ") for name, _ in pieces)
    return PieceModel(
        serialized=serialized,
        without_normalizer=bare.SerializeToString(),
        normalizer=normalizer,
        surfaces=pa.array(
            bytes.fromhex(name[3:-1]) if kind == kinds.BYTE else name.encode()
            for name, kind in pieces
        ),
        starts_word=np.array([name.startswith(" ") for name, _ in pieces]),
        is_special=np.array(
            [kind in (kinds.CONTROL, kinds.UNKNOWN) for _, kind in pieces]
        ),
        by_word=model.trainer_spec.model_type == TrainerSpec.BPE and not joins_words,
        denormalizes=bool(model.denormalizer_spec.precompiled_charsmap),
    )


class Codec:
    """Encodes and decodes chunks of texts within one task, with a cache of bounded size for words."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.piece_bytes = pc.binary_length(model.surfaces).to_numpy()
        self.cutter = SentencePieceProcessor(model_proto=model.without_normalizer)
        self.library = SentencePieceProcessor(model_proto=model.serialized)
        self.cache: dict[bytes, bytes] = {}
        self.cached_bytes = 0

    def _learn(self, words: list[bytes]) -> None:
        """Cache the pieces of these words, as packed pairs of id and length in bytes."""
        cut = self.cutter.encode(words, num_threads=1)
        bounds = lengths_to_offsets(list(map(len, cut)))
        ids = np.fromiter(chain.from_iterable(cut), np.int32, bounds[-1])
        lengths = self.piece_bytes[ids]
        # The unknown piece is as long as the text that it stands for.
        for word in np.unique(
            np.searchsorted(
                bounds, np.flatnonzero(ids == self.cutter.unk_id()), "right"
            )
            - 1
        ):
            surfaces = self.cutter.encode(words[word].decode(), out_type=str)
            lengths[bounds[word] : bounds[word + 1]] = [
                len(s.replace(SPACE_SYMBOL, " ").encode()) for s in surfaces
            ]
        packed = np.column_stack([ids, lengths]).tobytes()
        self.cache.update(
            zip(
                words,
                [packed[start:stop] for start, stop in pairwise((8 * bounds).tolist())],
            )
        )
        self.cached_bytes += len(packed) + _CACHE_ENTRY_BYTES * len(words)

    def _cut(self, texts: AlignedTexts) -> tuple[np.ndarray, np.ndarray]:
        """The id and the length in bytes of every piece of the normalized texts."""
        starts_word = np.zeros(len(texts.data) + 1, bool)
        if self.model.by_word:
            starts_word[1:-1] = (texts.data[1:] == SPACE) & (texts.data[:-1] != SPACE)
        starts_word[texts.offsets] = True
        words = binary_array(
            texts.data, np.flatnonzero(starts_word)
        ).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        uses = words.indices.to_numpy()
        if self.cached_bytes > _CACHE_BYTES:
            self.cache, self.cached_bytes = {}, 0
        if unseen := [word for word in distinct if word not in self.cache]:
            self._learn(unseen)
        packed = list(map(self.cache.__getitem__, distinct))
        counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 8
        pairs = np.frombuffer(b"".join(packed), np.int64)[
            concat_ranges(lengths_to_offsets(counts)[uses], counts[uses])
        ].view(np.int32)
        return np.ascontiguousarray(pairs[0::2]), pairs[1::2]

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """For each text, the ids of its pieces and the byte offsets in it that bound them."""
        normalized = self.model.normalizer.normalize(texts)
        ids, lengths = self._cut(normalized)
        starts = lengths_to_offsets(lengths)[:-1]
        bounds = np.searchsorted(starts, normalized.offsets)
        offsets = np.insert(
            normalized.origins[starts].astype(np.int32), bounds[1:], normalized.ends
        )
        return list_array(ids, bounds), list_array(
            offsets, bounds + np.arange(len(bounds))
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """The text of each list of ids. Pieces are joined in bulk; the library decodes the rows that need more."""
        model = self.model
        settings = self.model.normalizer
        ids = pc.list_flatten(sequences).to_numpy()
        bounds = lengths_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            list_array(model.surfaces.take(ids), bounds), b""
        ).to_pylist()

        def finish(row: np.ndarray, surface: bytes) -> str:
            text = surface.decode(errors="replace")
            if (
                len(row)
                and model.starts_word[row[0]]
                and (settings.adds_prefix or settings.removes_extra_spaces)
            ):
                text = text[1:]
            odd_spaces = settings.removes_extra_spaces and text.startswith(" ")
            if (
                odd_spaces
                or model.denormalizes
                or "�" in text
                or model.is_special[row].any()
            ):
                return self.library.decode(row.tolist())
            return text

        return pa.array(map(finish, np.split(ids, bounds[1:-1]), joined), pa.string())


def _add_columns(
    rows: DataFrame, model_path: str, added: str, chunks: Callable, compute: Callable
) -> DataFrame:
    """The rows with the columns that ``compute(codec, chunk)`` returns, in place of any with the same names."""
    new_fields = StructType.fromDDL(added)
    kept = [
        place
        for place, name in enumerate(rows.columns)
        if name.lower() not in new_fields.names
    ]
    schema = StructType([*(rows.schema[place] for place in kept), *new_fields])
    model = load_model(model_path)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for chunk in chunks(batches):
            codec = codec or Codec(model)
            yield pa.record_batch(
                [*chunk.select(kept).columns, *compute(codec, chunk)], schema.names
            )

    return rows.mapInArrow(apply, schema)


def encode(docs: DataFrame, model_path: str, round_trip: bool = False) -> DataFrame:
    """Every row with the ``ids`` of its whole ``text``, as the sentencepiece library gives them, and ``offsets``.

    Piece i came from the UTF-8 bytes ``offsets[i]`` up to ``offsets[i + 1]`` of the original text. Where one source
    character yields several pieces, the last one has its bytes and the others are empty. A null or empty text has no
    ids. With ``round_trip``, the same pass also adds what ``decode`` would. Rows are independent and nothing is
    shuffled; the new columns replace any of the same names. An empty table gives no rows.
    """

    def compute(codec: Codec, chunk: pa.RecordBatch) -> list[pa.Array]:
        ids, offsets = codec.encode(chunk["text"])
        return [ids, offsets, codec.decode(ids)] if round_trip else [ids, offsets]

    added = "ids array<int>, offsets array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return _add_columns(docs, model_path, added, text_chunks, compute)


def decode(rows: DataFrame, model_path: str) -> DataFrame:
    """Every row with ``decoded``, the text of its ``ids`` as the library gives it. Null or no ids give ``""``."""

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            yield from (batch[part] for part in slice_by_weight(lengths, _CHUNK_IDS))

    return _add_columns(
        rows,
        model_path,
        "decoded string",
        chunks,
        lambda codec, chunk: [codec.decode(chunk["ids"])],
    )
