"""Helpers for locating and parsing pretrained tokenizer files."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL_FILENAME = "piece_bpe_32k.model"
BYTE_BPE_FILENAME = "byte_bpe_50k.json"

# Field numbers and enum values from SentencePiece's protobuf model format.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNIGRAM = 3, 24, 1
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_VARINT, _BYTES, _FIXED_SIZES = 0, 2, {1: 8, 5: 4}


def read_vocabulary(path: str | None, default_filename: str) -> bytes:
    """Read a local file, defaulting to `default_filename` in `$TOKENIZER_DIR`. Executors receive it by broadcast."""
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_filename)
    ).read_bytes()


@dataclass(frozen=True)
class SentencePieceSettings:
    """Settings stored in a SentencePiece model file that the library does not expose."""

    is_unigram: bool
    character_map: bytes
    user_symbols: tuple[bytes, ...]
    add_space: bool
    space_as_suffix: bool
    squeeze_spaces: bool
    escape_spaces: bool

    @classmethod
    def of(cls, model_proto: bytes) -> SentencePieceSettings:
        specs = {_TRAINER_SPEC: {}, _NORMALIZER_SPEC: {}}
        user_symbols = []
        for field_number, value in _iter_protobuf_fields(model_proto):
            if field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
            elif (
                field_number == _PIECES
                and (piece := dict(_iter_protobuf_fields(value))).get(_PIECE_TYPE)
                == _USER_DEFINED
            ):
                user_symbols.append(piece[_PIECE_TEXT])
        trainer_spec, normalizer_spec = specs.values()
        return cls(
            is_unigram=trainer_spec.get(_MODEL_TYPE, _UNIGRAM) == _UNIGRAM,
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            user_symbols=tuple(user_symbols),
            add_space=bool(normalizer_spec.get(_ADD_SPACE, True)),
            space_as_suffix=bool(trainer_spec.get(_SPACE_AS_SUFFIX, False)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
            escape_spaces=bool(normalizer_spec.get(_ESCAPE_SPACES, True)),
        )


def disable_normalizer(model_proto: bytes) -> bytes:
    """Return the model with normalization disabled, for pre-normalized text. Appended fields override earlier ones."""
    spec = bytes(
        [
            _CHARACTER_MAP << 3 | _BYTES,
            0,
            _ADD_SPACE << 3,
            False,
            _SQUEEZE_SPACES << 3,
            False,
        ]
    )
    return model_proto + bytes([_NORMALIZER_SPEC << 3 | _BYTES, len(spec)]) + spec


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == _BYTES
                else (_FIXED_SIZES[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
