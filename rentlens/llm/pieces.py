"""Cutting a text where every byte-level BPE pre-tokeniser cuts it anyway.

A space followed by a visible character always starts a pre-token, so a text
can be cut there first. The resulting pieces repeat so often that a tokeniser
only has to work on the distinct ones.
"""

from __future__ import annotations

import re

import regex

_SPACE_RUN = re.compile(r" \s")
_CUT = regex.compile(r" (?=\S)")


def cut(text: str) -> list[str]:
    """The pieces of ``text``, to be read by ``piece_text``.

    The space before each piece is left out. The first piece has none, and is
    marked by a space instead; no other starts with one.
    """
    pieces = _CUT.split(text) if _SPACE_RUN.search(text) or text.endswith(" ") else text.split(" ")
    pieces[0] = " " + pieces[0]
    return pieces


def piece_text(piece: str) -> str:
    return piece[1:] if piece.startswith(" ") else " " + piece
