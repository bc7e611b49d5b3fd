"""A keyed permutation over an integer range of arbitrary size (based on Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import TypeVar

_ROUNDS = 10

Symbol = TypeVar("Symbol")


@dataclass(frozen=True)
class FeistelCipher:
    """Encrypts values with ``key``, or decrypts them if ``backwards``. Each tweak selects a different permutation."""

    key: bytes = field(repr=False)
    backwards: bool = False

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within the range ``[0, size)``.

        The Feistel network's domain is ``size`` rounded up to a perfect square. Out-of-range results are fed
        back through the network (cycle walking).
        """
        if not 0 <= value < size:
            raise ValueError(f"the value must be at least 0 and below {size}")
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{size}:{len(tweak)}:{tweak}".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(f"{round_index}:{half}".encode())
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 16))

        while True:
            left, right = divmod(value, modulus)
            if self.backwards:
                for round_index in reversed(range(_ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value

    def symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
    ) -> list[Symbol]:
        """Permute a sequence as one mixed-radix integer, preserving the alphabet of each position."""
        rank = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        rank = self.number(rank, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            rank, symbol_index = divmod(rank, len(alphabet))
            permuted.append(alphabet[symbol_index])
        return permuted[::-1]
