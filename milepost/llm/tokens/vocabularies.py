"""Vocabulary file readers. Vocabularies are loaded on the driver and serialized with the tasks."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from milepost.errors import ConfigurationError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_FILE_BYTES = 32 << 20

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_Type = ModelProto.SentencePiece.Type
# Unigram score bonus for each byte of a user-defined piece after the first.
_USER_DEFINED_BONUS = 0.1


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model as plain data, with spaces in place of ``SPACE_MARK``.

    ``surfaces`` holds the bytes that each id decodes to. ``ids`` and ``scores`` cover the pieces
    that can match input text, including the ``user_defined`` ones. ``byte_ids`` is empty unless
    the model uses byte fallback.
    """

    is_bpe: bool
    surfaces: list[bytes]
    ids: dict[str, int]
    scores: dict[str, float]
    user_defined: list[str]
    byte_ids: dict[int, int]
    unknown_id: int
    rules: dict[str, str]
    adds_space: bool
    squeezes_spaces: bool


def default_model_path() -> Path:
    """Return the path of the default SentencePiece model under ``$TOKENIZER_DIR``."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ConfigurationError(
            f"give the path of a vocabulary, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)


def read_model(path: str | Path | None = None) -> PieceModel:
    """Read a SentencePiece model, rejecting features that the transducer does not support."""
    proto = ModelProto.FromString(_read_bytes(Path(path or default_model_path())))
    trainer = proto.trainer_spec
    normaliser = proto.normalizer_spec
    if trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ValueError("only BPE and unigram models are supported")
    if trainer.treat_whitespace_as_suffix or not normaliser.escape_whitespaces:
        raise ValueError("only models that mark spaces before words are supported")

    surfaces = []
    ids = {}
    scores = {}
    user_defined = []
    byte_ids = {}
    for piece_id, piece in enumerate(proto.pieces):
        text = piece.piece.replace(SPACE_MARK, " ")
        match piece.type:
            case _Type.NORMAL:
                ids[text], scores[text] = piece_id, piece.score
                surfaces.append(text.encode())
            case _Type.USER_DEFINED:
                ids[text] = piece_id
                scores[text] = _USER_DEFINED_BONUS * (len(piece.piece.encode()) - 1)
                user_defined.append(text)
                surfaces.append(text.encode())
            case _Type.BYTE:
                byte_ids[byte := int(text.strip("<>"), 16)] = piece_id
                surfaces.append(bytes([byte]))
            case _Type.UNKNOWN:
                surfaces.append(trainer.unk_surface.encode())
            case _Type.CONTROL:
                surfaces.append(b"")
            case _:
                raise ValueError("unused pieces are not supported")

    rules = {}
    if normaliser.precompiled_charsmap:
        rules = dict(
            SentencePieceNormalizer(model_proto=proto.SerializeToString()).decompile()
        )
    return PieceModel(
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        surfaces=surfaces,
        ids=ids,
        scores=scores,
        user_defined=user_defined,
        byte_ids=byte_ids,
        unknown_id=trainer.unk_id,
        rules=rules,
        adds_space=normaliser.add_dummy_prefix,
        squeezes_spaces=normaliser.remove_extra_whitespaces,
    )


def read_word_pieces(path: str | Path | None = None) -> list[bytes]:
    """Read a vocabulary as a list of pieces, with a leading space on word-initial pieces.

    The file is a SentencePiece ``.model``, a ``.tiktoken`` list of ranks, or a WordPiece ``.txt``
    with one piece per line and a ``##`` prefix on continuation pieces.
    """
    path = Path(path or default_model_path())
    if path.suffix == ".model":
        model = read_model(path)
        return [
            model.surfaces[i] for i in (*model.ids.values(), *model.byte_ids.values())
        ]
    lines = [line for line in _read_bytes(path).splitlines() if line]
    if path.suffix == ".tiktoken":
        return [base64.b64decode(line.split()[0]) for line in lines]
    if path.suffix == ".txt":
        return [line[2:] if line.startswith(b"##") else b" " + line for line in lines]
    raise ValueError(f"{path.name} is not a .model, .tiktoken or .txt vocabulary")


def _read_bytes(path: Path) -> bytes:
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path.name} is too large to be sent to every task")
    return path.read_bytes()
