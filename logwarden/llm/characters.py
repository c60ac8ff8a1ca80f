"""Normalisation and hashing of text as code point arrays, for character-level operators."""

import unicodedata

import numpy as np

SMALL, CAPITAL, DIGIT = 1, 2, 4
LETTER = SMALL | CAPITAL

# Stop words for English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have he in is it not of on or that the this to was
    we were which with you
    auch auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu
    au avec ce dans de du en est et il la le les ne par pas pour que qui sur un une
    al como con del el es las lo los no para por se su una y
    """.split())

# Code points above the first two Unicode planes have no case and are all treated as letters.
_TABLE_SIZE = 0x20001
_SPACE = ord(" ")
# Any odd multiplier works; this one mixes the bits of small inputs well.
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if category in ("Lu", "Lt"):
        return CAPITAL
    return {"L": SMALL, "M": SMALL, "N": DIGIT}.get(category[0], 0)


_CHAR_CLASSES = np.array(
    [_classify_char(chr(cp)) for cp in range(_TABLE_SIZE)], np.uint8
)
_LOWERCASE_OFFSETS = np.array(
    [ord(chr(cp).lower()[0]) - cp for cp in range(_TABLE_SIZE)], np.int32
)


def read(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points and original character classes (0 if not alphanumeric)."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    lowercased = code_points + _LOWERCASE_OFFSETS.take(code_points, mode="clip")
    return lowercased.view(np.uint64), _CHAR_CLASSES.take(code_points, mode="clip")


def normalize_text(text: str, class_mask: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ``text`` and join the runs of characters in ``class_mask`` with single spaces.

    Return the resulting code points and their offsets in the original text.
    """
    code_points, char_classes = read(text)
    in_class = (char_classes & class_mask) > 0
    keep_mask = in_class.copy()
    keep_mask[1:] |= in_class[:-1]
    offsets = keep_mask.nonzero()[0]
    if len(offsets) and not in_class[offsets[-1]]:
        offsets = offsets[:-1]
    return ((code_points - _SPACE) * in_class + _SPACE).take(offsets), offsets


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each pair of values into one hash. The high bits are the best mixed."""
    return ((first ^ (first >> 32)) * _MULTIPLIER + second) * _MULTIPLIER


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in a table of ``2 ** bits`` entries."""
    return ((hashes * _MULTIPLIER) >> (64 - bits)).view(np.int64)


class RollingHash:
    """Hashes any slice of ``code_points`` in constant time, using polynomial prefix sums."""

    def __init__(self, code_points: np.ndarray):
        powers = np.full(len(code_points), _MULTIPLIER, np.uint64).cumprod()
        self._inverses = np.full(len(code_points) + 1, _INVERSE, np.uint64).cumprod()
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * powers, out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open range ``[start, end)``."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of every n-gram of ``length`` code points, in order."""
        return (self._sums[length:] - self._sums[:-length]) * self._inverses[:-length]
