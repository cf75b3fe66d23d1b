"""Words of a text, shared by the operators that compare word sequences.

A word is a run of digits, ASCII letters and non-ASCII characters, with A-Z
lower-cased.  Everything works on UTF-8 bytes: one ``translate`` lower-cases and
blanks the separators, one ``split`` yields the words.
"""

from __future__ import annotations

import pyarrow as pa


def _fold(byte: int) -> int:
    char = chr(byte)
    if "A" <= char <= "Z":
        return ord(char.lower())
    return byte if byte >= 0x80 or "0" <= char <= "9" or "a" <= char <= "z" else ord(" ")


_FOLDED = bytes(_fold(byte) for byte in range(256))


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; none for NULL."""
    return text.translate(_FOLDED).split() if text else []


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()
