"""Keyed permutations over integer ranges of arbitrary size.

Implements the generalized Feistel network with cycle walking from Black and Rogaway, "Ciphers with
Arbitrary Finite Domains" (2002), using keyed SHAKE-256 as the round function.
"""

import hashlib
import math
from collections.abc import Sequence

_NUM_ROUNDS = 10


class Feistel:
    """Permutation of `range(size)` determined by a secret key. Each `tweak` gives an independent permutation."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size = size
        self._side = math.isqrt(size - 1) + 1
        self._width = self._side.bit_length() // 8 + 1
        self._keyed = hashlib.shake_256(
            hashlib.sha256(key).digest() + f"{tweak}:{size:x}:".encode()
        )

    def _mix(self, round_index: int, half: int) -> int:
        state = self._keyed.copy()
        state.update(round_index.to_bytes() + half.to_bytes(self._width))
        return int.from_bytes(state.digest(self._width + 8))

    def encrypt(self, value: int) -> int:
        left, right = divmod(value, self._side)
        while True:
            for round_index in range(_NUM_ROUNDS):
                left, right = right, (left + self._mix(round_index, right)) % self._side
            if left * self._side + right < self.size:
                return left * self._side + right

    def decrypt(self, value: int) -> int:
        left, right = divmod(value, self._side)
        while True:
            for round_index in reversed(range(_NUM_ROUNDS)):
                left, right = (right - self._mix(round_index, left)) % self._side, left
            if left * self._side + right < self.size:
                return left * self._side + right

    def successor(self, value: int) -> int:
        """Return the next value in the keyed order. This is also a permutation, with no fixed points if size > 1."""
        return self.decrypt((self.encrypt(value) + 1) % self.size)


def permute(
    key: bytes, tweak: str, symbols: Sequence, alphabets: Sequence[Sequence]
) -> list:
    """Apply a format-preserving bijection to a sequence of symbols, each drawn from its own alphabet.

    The sequence is permuted as one mixed-radix number, so every output symbol depends on all input symbols.
    """
    number = 0
    for symbol, alphabet in zip(symbols, alphabets, strict=True):
        number = number * len(alphabet) + alphabet.index(symbol)
    number = Feistel(key, tweak, math.prod(map(len, alphabets))).successor(number)
    result = []
    for alphabet in reversed(alphabets):
        number, digit = divmod(number, len(alphabet))
        result.append(alphabet[digit])
    return result[::-1]
