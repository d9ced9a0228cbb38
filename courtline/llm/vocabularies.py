"""Reading byte-level vocabulary files."""

from __future__ import annotations


def byte_pieces(vocabulary: dict[str, int], word_end: str = "") -> dict[bytes, int]:
    """The bytes and id of each piece, without the mark of a word's end.

    Such files write each byte as a printable character: printable Latin-1 characters stand
    for themselves, the other bytes for the characters from 256 on.  Pieces with any other
    character, such as special tokens in other alphabets, are left out.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    byte_of = {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}
    found = {}
    for piece, number in vocabulary.items():
        piece = piece.removesuffix(word_end)
        if piece and all(char in byte_of for char in piece):
            found[bytes(byte_of[char] for char in piece)] = number
    return found
