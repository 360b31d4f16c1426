"""Reading a SentencePiece model file and rebuilding it from parts of the ``tokenizers`` library."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

from linklex.llm.character_map import CharacterNormalizer

# The metaspace marker, which represents a space inside pieces.
WORD_BOUNDARY_MARKER = "\u2581"

# Model type and piece type enum values from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6

# Normalised text contains no spaces, so input can never match a token with a leading space.
_UNKNOWN_NAME, _SILENT_NAME = " unknown", " silent"


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding/decoding settings of a SentencePiece model."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse the protobuf, raising ``ValueError`` for a corrupt file or unsupported model."""
        # The integer keys are field numbers from the protobuf schema.
        try:
            model_fields = list(_fields(content))
            entries = [
                dict(_fields(value))
                for field_number, value in model_fields
                if field_number == 1
            ]
            trainer_spec, normalizer_spec = (
                dict(_fields(dict(model_fields).get(n, b""))) for n in (2, 3)
            )
            pieces = tuple(
                Piece(
                    entry[1].decode(),
                    *struct.unpack("<f", entry.get(2, bytes(4))),
                    entry.get(3, 1),
                )
                for entry in entries
            )
        except (LookupError, TypeError, AttributeError, struct.error) as error:
            raise ValueError("not a SentencePiece model file") from error
        algorithm = trainer_spec.get(3, UNIGRAM)
        whitespace_as_suffix = trainer_spec.get(24, False)
        escape_whitespaces = normalizer_spec.get(5, True)
        if not any(piece.kind == UNKNOWN for piece in pieces):
            raise ValueError("not a SentencePiece model file")
        if (
            algorithm not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not escape_whitespaces
        ):
            raise ValueError(
                "only unigram and BPE models that mark word starts are supported"
            )
        return cls(
            pieces=pieces,
            algorithm=algorithm,
            byte_fallback=bool(trainer_spec.get(35)),
            unknown_surface=trainer_spec.get(44, " \u2047 ".encode()).decode(),
            character_map=normalizer_spec.get(2, b""),
            add_dummy_prefix=bool(normalizer_spec.get(3, True)),
            remove_extra_spaces=bool(normalizer_spec.get(4, True)),
        )

    def keeps_words_apart(self) -> bool:
        """Return whether a word with its leading space encodes the same alone as in context."""
        if self.remove_extra_spaces and not self.add_dummy_prefix:
            return False
        return not any(
            WORD_BOUNDARY_MARKER in piece.text.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.pieces
        )

    def opening_markers(self, ids: Iterable[int]) -> Iterator[int]:
        """Yield the positions of leading pieces whose boundary marker doesn't decode to a space."""
        for position, piece_id in enumerate(ids):
            text, _, kind = self.pieces[piece_id]
            if text.startswith(WORD_BOUNDARY_MARKER) and (
                self.add_dummy_prefix or self.remove_extra_spaces
            ):
                yield position
            if kind != CONTROL and not (
                self.remove_extra_spaces and text == WORD_BOUNDARY_MARKER
            ):
                return

    def build_character_map(self) -> CharacterNormalizer | None:
        """Build the normaliser applied before tokenization, or ``None`` if the model has none."""
        user_symbols = (
            piece.text for piece in self.pieces if piece.kind == USER_DEFINED
        )
        return (
            CharacterNormalizer(self.character_map, user_symbols)
            if self.character_map
            else None
        )

    def build_tokenizer(self) -> Tokenizer:
        """Build the tokenizer for text that already has the character map applied.

        The caller is responsible for adding and removing the dummy prefix (a space).
        """
        tokens = [
            _piece_name(piece, piece_id) for piece_id, piece in enumerate(self.pieces)
        ]
        if self.algorithm == BPE:
            tokenizer = Tokenizer(self._merge_model(tokens))
        else:
            vocab = [(token, piece.score) for token, piece in zip(tokens, self.pieces)]
            unknown_id = tokens.index(_UNKNOWN_NAME)
            tokenizer = Tokenizer(models.Unigram(vocab, unknown_id, self.byte_fallback))
            # Literal text such as "<0x41>" must not be encoded as the corresponding byte piece.
            byte_token_pattern = Regex("<(?=0x[0-9A-F]{2}>)")
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                byte_token_pattern, "merged_with_previous"
            )
        tokenizer.normalizer = self._normaliser()
        tokenizer.decoder = self._decoder()
        user_symbols = [
            piece.text for piece in self.pieces if piece.kind == USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(symbol, normalized=True) for symbol in user_symbols]
        )
        return tokenizer

    def _merge_model(self, tokens: list[str]) -> models.BPE:
        """Build the BPE model, deriving merges from the vocabulary since the file stores none.

        Any two pieces that concatenate to a third form a merge ranked by that piece's score.
        SentencePiece breaks ties by leftmost pair, approximated here by the longer left part.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        merges = sorted(
            (-score, -split_idx, text[:split_idx], text[split_idx:])
            for text, score in scores.items()
            for split_idx in range(1, len(text))
            if text[:split_idx] in scores and text[split_idx:] in scores
        )
        return models.BPE(
            {token: piece_id for piece_id, token in enumerate(tokens)},
            [merge[2:] for merge in merges],
            unk_token=_UNKNOWN_NAME,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _normaliser(self) -> normalizers.Normalizer:
        steps = []
        if self.remove_extra_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(
                normalizers.Replace(
                    Regex(
                        rf"(?<![ {WORD_BOUNDARY_MARKER}])[ {WORD_BOUNDARY_MARKER}]+\z"
                    ),
                    "",
                )
            )
        if self.remove_extra_spaces and not self.add_dummy_prefix:
            steps.append(normalizers.Replace(Regex(r"\A "), ""))
        return normalizers.Sequence(
            [*steps, normalizers.Replace(" ", WORD_BOUNDARY_MARKER)]
        )

    def _decoder(self) -> decoders.Decoder:
        steps = [
            decoders.Replace(Regex(f"{_SILENT_NAME}[0-9]+"), ""),
            decoders.Replace(_UNKNOWN_NAME, self.unknown_surface),
            decoders.Replace(WORD_BOUNDARY_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        return decoders.Sequence(steps)


def _piece_name(piece: Piece, piece_id: int) -> str:
    if piece.kind == UNKNOWN:
        return _UNKNOWN_NAME
    return (
        f"{_SILENT_NAME}{piece_id}" if piece.kind in (CONTROL, UNUSED) else piece.text
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf ``(field number, value)`` pairs: ints for varints, bytes otherwise."""
    offset = 0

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
            yield field_number, read_varint()
            continue
        size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
        offset += size
        if offset > len(message):
            raise IndexError("a field runs past the end of its message")
        yield field_number, message[offset - size : offset]
