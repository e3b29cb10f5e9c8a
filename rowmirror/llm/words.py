"""Hash the words of many texts at once with numpy.

Texts are arrays of UTF-16 code units. A word is a run of letters, marks and
digits. Scripts that put no spaces between words, and characters beyond U+FFFF,
have each character as a word of its own. Lower-case the texts first where case
should not matter.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np

#: Characters worked on at a time, which bounds memory for texts of any length.
SLAB = 1 << 19

#: What a code unit is to a word.
OUTSIDE, LETTER, ALONE, SECOND_HALF = range(4)
#: Blocks of scripts without spaces: Thai to Tibetan, Myanmar, Khmer, Tai, Balinese, Chinese, Japanese, Yi and Javanese.
SPACELESS = [
    (0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x2E80, 0x312F), (0x31A0, 0x31FF),
    (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F),
]


def _kinds() -> np.ndarray:
    kinds = np.array([LETTER if unicodedata.category(chr(unit))[0] in "LMN" else OUTSIDE for unit in range(1 << 16)], np.uint8)
    for first, last in SPACELESS:
        block = kinds[first : last + 1]
        block[block == LETTER] = ALONE
    kinds[0xD800:0xDC00] = ALONE
    kinds[0xDC00:0xE000] = SECOND_HALF
    return kinds


KINDS = _kinds()
_VALUE = np.where(KINDS == OUTSIDE, 0, np.arange(1 << 16)).astype(np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


#: An odd multiplier of a polynomial hash modulo 2**64, its inverse, and the powers of both.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_UP, _DOWN = _powers(BASE, SLAB * 4), _powers(INVERSE, SLAB * 4)


def slabs(texts: Iterable[bytes], gap: str = "\n") -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Join texts in UTF-8 into buffers of about SLAB characters, with ``gap`` after each.

    Yields (rows, starts, data): the number of the text that each piece comes
    from, where the piece starts, and the code units. Longer texts are cut at
    spaces and continue in the next buffer, in order."""
    end_of_text = gap.encode("utf-16-le")
    rows, starts, parts, held = [], [], [], 0
    for row, binary in enumerate(texts):
        text, at = binary.decode("utf-8", "replace"), 0
        while at == 0 or at < len(text):
            end = len(text) if len(text) - at <= SLAB else text.rfind(" ", at, at + SLAB) + 1 or at + SLAB
            rows.append(row)
            starts.append(held)
            parts.append(text[at:end].encode("utf-16-le"))
            held += len(parts[-1]) // 2 + len(gap)
            at = max(end, 1)
            if held >= SLAB:
                yield np.array(rows), np.array(starts), np.frombuffer(end_of_text.join([*parts, b""]), "<u2")
                rows, starts, parts, held = [], [], [], 0
    if parts:
        yield np.array(rows), np.array(starts), np.frombuffer(end_of_text.join([*parts, b""]), "<u2")


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a buffer start, and a 64-bit hash of each (never 0)."""
    kinds = KINDS[data]
    before = np.concatenate([[np.uint8(OUTSIDE)], kinds[:-1]])
    starts = np.flatnonzero((kinds == ALONE) | (kinds == LETTER) & (before != LETTER))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    letters = _VALUE[data]
    letters *= _UP[: len(data)]
    hashes = np.add.reduceat(letters, starts) * _DOWN[starts]
    hashes ^= hashes >> np.uint64(32)
    return starts, hashes * np.uint64(BASE) | np.uint64(1)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, rolled over the sequence as Karp and Rabin do."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    base, total = np.uint64(BASE), np.zeros(len(words) - length + 1, np.uint64)
    if length <= 8:
        for k in range(length):
            total = total * base + words[k : k + len(total)]
        return total
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(BASE, len(words)), out=sums[1:])
    return (sums[length:] - sums[:-length]) * _powers(INVERSE, len(total))
