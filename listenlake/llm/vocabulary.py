"""A fixed public SentencePiece vocabulary, read as a unigram model.

A text is encoded as its best-scoring segmentation: the pieces whose scores have
the greatest sum, the longer last piece on ties.  That is what the first entry of
the SentencePiece library's n-best search over a unigram model is.  A model file
of the BPE type is used for its pieces and scores; ``unigram_model`` returns the
matching unigram file for the library.

Spaces become ``▁`` and each text starts with one.  No piece reaches from a
word into the next word's blank, so words (with the blanks before them) can be
encoded apart.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from sentencepiece import sentencepiece_model_pb2 as format_

BLANK = "▁"
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with score and id, ids of the 256 byte pieces, and the score of a character that no piece covers."""

    pieces: dict[str, tuple[float, int]]
    byte_ids: list[int]
    unknown_score: float
    texts: list[bytes]

    @property
    def parts(self) -> tuple:
        """The fields, to be broadcast to tasks, which build the vocabulary from them again."""
        return self.pieces, self.byte_ids, self.unknown_score, self.texts

    @property
    def longest(self) -> int:
        return max(map(len, self.pieces))


def default_model() -> str:
    """Path of the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _model(path: str) -> format_.ModelProto:
    model = format_.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``.model`` file with byte pieces (on the driver; tasks get the result)."""
    entries = _model(path or default_model()).pieces
    pieces = {entry.piece: (entry.score, i) for i, entry in enumerate(entries) if entry.type in (_NORMAL, _USER_DEFINED)}
    byte_ids = [i for i, entry in enumerate(entries) if entry.type == _BYTE]
    if len(byte_ids) != 256 or any(BLANK in piece.lstrip(BLANK) for piece in pieces):
        raise ValueError("the vocabulary needs 256 byte pieces and no piece with a blank after other characters")
    texts = [entry.piece.replace(BLANK, " ").encode() if entry.type in (_NORMAL, _USER_DEFINED) else b"" for entry in entries]
    for value, i in enumerate(byte_ids):
        texts[i] = bytes([value])
    return Vocabulary(pieces, byte_ids, min(score for score, _ in pieces.values()) - _UNKNOWN_PENALTY, texts)


def unigram_model(path: str | None = None) -> bytes:
    """The model file marked as a unigram model, so that the SentencePiece library encodes as this package does."""
    model = _model(path or default_model())
    model.trainer_spec.model_type = 1
    return model.SerializeToString()


def split_words(text: str | None) -> list[str]:
    """The words of a text, each with the blanks before it; none for NULL or empty text."""
    return _WORD.findall(BLANK + text.replace(" ", BLANK)) if text else []
