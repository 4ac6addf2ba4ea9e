"""SentencePiece encoding as the shortest path through a weighted transducer, and the corresponding decoding.

The transducer has an arc from the characters of each piece to its id, and a fallback arc from any other character
to the ids of its bytes. Composing it with a normalised text gives a lattice over the text's positions, whose
shortest path in the tropical (min-plus) semiring is the encoding.

In a unigram model an arc's weight is its negative log-probability. BPE scores are merge ranks, which cannot be
meaningfully summed. However, a sequence of pieces is a valid BPE tokenisation if and only if every adjacent pair
is (Berglund and van der Merwe, 2023). For BPE the state is therefore the previous piece, and an arc has weight zero
if it may follow that piece and infinity otherwise. For both model types the ids match the SentencePiece library.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quern.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    slice_by_size,
    map_texts,
    lengths_to_offsets,
    broadcast_lazy,
    utf8_bytes,
)
from quern.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE, UNKNOWN, PieceModel
from quern.llm.rows import sanitized_text, with_struct_fields
from quern.llm.segments import Encoded, SegmentEncoder, pair_cuts, splittable_byte_pairs
from quern.operators.arrays import pickle_module_by_value

# Log-probability penalty for an unknown character in a unigram model, relative to the rarest piece.
UNKNOWN_PENALTY = 10.0
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class Transducer:
    """A compiled SentencePiece model. Arcs between pieces are computed lazily during composition."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._ids = {
            text.replace(SPACE, " "): i
            for i, (text, _, kind) in enumerate(model.pieces)
            if kind == NORMAL
        }
        self._costs = {piece: -model.pieces[i][1] for piece, i in self._ids.items()}
        self._byte_ids = {
            int(text[1:-1], 16): i
            for i, (text, _, kind) in enumerate(model.pieces)
            if kind == BYTE
        }
        self._unknown = [kind for _, _, kind in model.pieces].index(UNKNOWN)
        self._history = lru_cache(2 * len(self._ids))(self._merge_history)
        self._may_follow = lru_cache(1 << 18)(self._stay_apart)
        if model.merges:
            arcs = {
                piece: 0.0
                for piece in self._ids
                if self._history(piece)[-1][1] == piece
            }
        else:
            arcs = self._costs
        self._fallback = max(arcs.values(), default=0.0) + UNKNOWN_PENALTY
        # Arcs are matched right to left, so every suffix of a piece is an intermediate state.
        self._weights = {
            piece[i:]: inf for piece in arcs for i in range(len(piece) - 1)
        } | arcs
        find_splits = partial(
            pair_cuts, splittable_byte_pairs(piece.encode() for piece in self._ids)
        )
        self._segments = SegmentEncoder(find_splits, self.shortest_paths)
        self._surfaces = pa.array(
            [self._surface(text, kind) for text, _, kind in model.pieces],
            pa.large_binary(),
        )

    def _surface(self, text: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(text[1:-1], 16)])
        return (
            {CONTROL: "", UNKNOWN: self._model.unknown_surface}.get(kind, text).encode()
        )

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first symbol, last symbol) for each BPE step on a piece in isolation."""
        symbols, steps = list(piece), []
        while True:
            ranks = [
                self._costs.get(left + right, inf) for left, right in pairwise(symbols)
            ]
            steps.append((rank := min(ranks, default=inf), symbols[0], symbols[-1]))
            if rank == inf:
                return steps
            pos = ranks.index(rank)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return True if BPE never merges across the boundary of two pieces. Rank ties go to the leftmost merge."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_rank, _, tail), (right_rank, head, _) = next(left_steps), next(
            right_steps
        )
        while not left_rank > self._costs.get(tail + head, inf) <= right_rank:
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, tail = next(left_steps)
            else:
                right_rank, head, _ = next(right_steps)
        return False

    def _output(self, piece: str) -> tuple[int, ...]:
        if piece in self._ids:
            return (self._ids[piece],)
        return (
            tuple(self._byte_ids[byte] for byte in piece.encode())
            if self._byte_ids
            else (self._unknown,)
        )

    def shortest_paths(self, segments: list[str]) -> Encoded:
        """Return the ids on each segment's shortest path, visiting segments in sorted order to reuse common prefixes."""
        weights = self._weights
        may_follow = self._may_follow
        is_bpe = self._model.merges
        paths: list[list[int]] = [[] for _ in segments]
        distances = [0.0]
        best_pieces = [""]
        prev_segment = ""
        for index in sorted(range(len(segments)), key=segments.__getitem__):
            segment, prefix_len = segments[index], 0
            for prev_char, char in zip(prev_segment, segment):
                if prev_char != char:
                    break
                prefix_len += 1
            del distances[prefix_len + 1 :], best_pieces[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(segment) + 1):
                start = end - 1
                piece = segment[end - 1]
                best_distance = inf
                best_piece = ""
                weight = weights.get(piece, self._fallback)
                while weight is not None:
                    distance = distances[start] + weight
                    if distance < best_distance and (
                        not (is_bpe and start) or may_follow(best_pieces[start], piece)
                    ):
                        best_distance, best_piece = distance, piece
                    start -= 1
                    weight = (
                        weights.get(piece := segment[start:end]) if start >= 0 else None
                    )
                distances.append(best_distance)
                best_pieces.append(best_piece)
            end, prev_segment = len(segment), segment
            while end:
                paths[index] += self._output(best_pieces[end])[::-1]
                end -= len(best_pieces[end])
        return np.fromiter(
            chain.from_iterable(map(reversed, paths)), np.int32
        ), lengths_to_offsets(list(map(len, paths)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Without byte fallback, consecutive unknown characters collapse to one id."""
        ids, offsets = self._segments(self._model.normaliser(texts))
        if not self._byte_ids:
            repeated_unknowns = np.setdiff1d(
                np.flatnonzero((ids[1:] == self._unknown) & (ids[:-1] == self._unknown))
                + 1,
                offsets,
            )
            ids = np.delete(ids, repeated_unknowns)
            offsets = offsets - np.searchsorted(repeated_unknowns, offsets)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _text(self, surface: bytes) -> str:
        space_marker = SPACE.encode()
        normaliser = self._model.normaliser
        while normaliser.squeezes_spaces and surface.startswith(space_marker):
            surface = surface.removeprefix(space_marker)
        surface = (
            surface.removeprefix(space_marker) if normaliser.adds_prefix else surface
        ).replace(space_marker, b" ")
        try:
            return surface.decode()
        except UnicodeDecodeError:
            return surface.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text using the inverted transducer, which has one path per list."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, offsets = utf8_bytes(self._surfaces.take(ids))
        surfaces = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        return pa.array(
            [self._text(surface) for surface in surfaces.to_pylist()], pa.string()
        )


def _broadcast_transducer(df: DataFrame, model_path: str) -> Callable[[], Transducer]:
    return broadcast_lazy(
        df.sparkSession,
        partial(Transducer, PieceModel.parse(Path(model_path).read_bytes())),
    )


def encode_pieces(
    docs: DataFrame, model_path: str, decode_again: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of the full text without BOS or EOS. Null or empty text gives an empty array.

    With ``decode_again``, also decode the ids into ``decoded`` in the same pass. No shuffle is required.
    """
    get_transducer = _broadcast_transducer(docs, model_path)

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_transducer().encode(texts)
        outputs = (
            {"ids": ids, "decoded": get_transducer().decode(ids)}
            if decode_again
            else {"ids": ids}
        )
        return pa.record_batch(outputs).to_struct_array()

    return_type = (
        "struct<ids:array<int>,decoded:string>"
        if decode_again
        else "struct<ids:array<int>>"
    )
    return with_struct_fields(
        docs, map_texts(sanitized_text(), return_type, lambda: encode)
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column.

    A null list decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids decode
    as the unknown piece, and each invalid UTF-8 byte as U+FFFD.
    """
    get_transducer = _broadcast_transducer(df, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in slice_by_size(
                pc.list_value_length(id_lists).fill_null(0).to_numpy() + 1, CHUNK_BYTES
            ):
                yield get_transducer().decode(id_lists[chunk])

    return df.withColumn("decoded", decode("ids"))


pickle_module_by_value(__name__)
