"""Public tokenizer vocabularies, loaded from a folder of vocabulary files.

The folder defaults to the environment variable ``TOKENIZER_DIR``; every worker reads the files itself, so the folder
must exist on each machine.
"""

from __future__ import annotations

import base64
import os
from array import array

import sentencepiece
import tiktoken

# How byte-level vocabularies cut text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_dir(folder: str | None = None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a byte-level vocabulary: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={}
    )


def piece_processor(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


# Units longer than this, or beyond this many, are encoded without being remembered.
UNIT_CHARS = 64
REMEMBERED_UNITS = 500_000


def blank_led_units(text: str) -> list[str]:
    """Cut a text before each blank that leads a visible character.

    The split pattern of byte-level vocabularies always starts a new match there, so units can be encoded one by one,
    and a frequent unit only once: the joined ids are those of the whole text.
    """
    parts = text.split(" ")
    units = [parts[0]] if parts[0] else []
    for part in parts[1:]:
        if units and (not part or part[0].isspace()):
            units[-1] += " " + part
        else:
            units.append(" " + part)
    return units


class UnitEncoder(dict):
    """Encodes whole texts to little-endian 32-bit ids, remembering the ids of short units."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encode_unit = encoding.encode_ordinary

    def __missing__(self, unit: str) -> bytes:
        ids = array("I", self.encode_unit(unit)).tobytes()
        if len(unit) <= UNIT_CHARS:
            if len(self) >= REMEMBERED_UNITS:
                self.clear()
            self[unit] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, blank_led_units(text)))
