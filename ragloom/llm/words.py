"""Words as UTF-8 bytes: ASCII letters lower-cased, ASCII signs and white space separating."""

from __future__ import annotations

_KEPT = set(range(0x30, 0x3A)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
_TO_WORDS = bytes(b if b in _KEPT else 0x20 for b in bytes(range(256)).lower())


def spaced(text: bytes) -> bytes:
    """``text`` with ASCII letters lower-cased and every separator turned into a space."""
    return text.translate(_TO_WORDS)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text, each a run of digits, letters and characters beyond ASCII."""
    return spaced(text or b"").split()
