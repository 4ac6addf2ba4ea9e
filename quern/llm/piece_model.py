"""Parse the vocabulary and normaliser from a SentencePiece model file."""

import struct
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc

from quern.operators.arrays import pickle_module_by_value

SPACE = "▁"
# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields


def _parse_settings(*parts: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(b"".join(parts)).items()
    }


@dataclass(frozen=True)
class Normaliser:
    """SentencePiece normaliser: a cascade of deterministic, unweighted transducers, applied as string rewrites."""

    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    def _map_characters(self, text: bytes) -> bytes:
        """Apply the longest matching rule at each position. Rules are stored as a double-array trie and its outputs."""
        outputs_start = 4 + int.from_bytes(self.character_map[:4], "little")
        units = memoryview(self.character_map)[4:outputs_start].cast("I")
        mapped = bytearray()
        offset = 0

        def get_child_base(state: int) -> int:
            return state ^ units[state] >> 10 << (8 if units[state] & 0x200 else 0)

        while offset < len(text):
            state, output, next_offset = (
                get_child_base(0),
                text[offset : offset + 1],
                offset + 1,
            )
            for pos in range(offset, len(text)):
                arc = state ^ text[pos]
                if units[arc] & 0x800000FF != text[pos]:
                    break
                state = get_child_base(arc)
                if units[arc] & 0x100:
                    start = outputs_start + (units[state] & 0x7FFFFFFF)
                    output = self.character_map[
                        start : self.character_map.index(0, start)
                    ]
                    next_offset = pos + 1
            mapped += output
            offset = next_offset
        return bytes(mapped)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Normalise texts to match the vocabulary, using a plain space as the word boundary marker."""
        needs_prefix = pc.and_(pc.not_equal(texts, ""), self.adds_prefix)
        if self.character_map:
            texts = pa.array(
                [self._map_characters(text.encode()) for text in texts.to_pylist()],
                texts.type,
            )
        if self.squeezes_spaces:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(
            pc.if_else(needs_prefix, pc.utf8_replace_slice(texts, 0, 0, " "), texts),
            SPACE,
            " ",
        )
        return pc.utf8_rtrim(texts, " ") if self.squeezes_spaces else texts


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model and its normaliser.

    ``pieces`` holds (text, score, type) for each token id. Scores rank BPE merges if ``merges`` is true, and are
    log-probabilities otherwise.
    """

    pieces: list[tuple[str, float, int]]
    merges: bool
    normaliser: Normaliser
    unknown_surface: str

    @classmethod
    def parse(cls, model_bytes: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise ValueError if it uses a feature the transducer does not support."""
        model = _parse_protobuf_fields(model_bytes)
        trainer_spec = _parse_settings(*model[2])
        normaliser_spec = _parse_settings(*model[3])
        pieces = [
            (
                piece[1].decode(),
                *struct.unpack("<f", piece.get(2, bytes(4))),
                piece.get(3, NORMAL),
            )
            for piece in map(_parse_settings, model[1])
        ]
        model_type = trainer_spec.get(3, UNIGRAM)
        space_as_suffix = trainer_spec.get(24)
        escapes_spaces = normaliser_spec.get(5, True)
        if (
            model_type not in (UNIGRAM, BPE)
            or space_as_suffix
            or not escapes_spaces
            or _parse_settings(*model[5]).get(2)
        ):
            raise ValueError(
                "Only unigram and BPE models that mark word starts and have no denormaliser are read."
            )
        if {piece[2] for piece in pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("User-defined and unused pieces are not supported.")
        normaliser = Normaliser(
            normaliser_spec.get(2, b""),
            bool(normaliser_spec.get(3, True)),
            bool(normaliser_spec.get(4, True)),
        )
        return cls(
            pieces,
            model_type == BPE,
            normaliser,
            trainer_spec.get(44, " ⁇ ".encode()).decode(),
        )


pickle_module_by_value(__name__)
