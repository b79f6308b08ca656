"""Keyed permutations over arbitrary integer ranges, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

NUM_ROUNDS = 10
# Extra digest bytes beyond the size of the modulus, which make modulo bias negligible.
EXTRA_BYTES = 16


class KeyedPermutation:
    """Maps each value to its successor in a key-dependent cyclic order, so that no value maps to itself."""

    def __init__(self, key: bytes, reverse: bool = False) -> None:
        if not key:
            raise ValueError("The key must not be empty")
        self._secret = hashlib.sha256(key).digest()
        self._step = -1 if reverse else 1

    def number(self, value: int, size: int, tweak: str) -> int:
        """Return the pseudonym of a value in ``range(size)``. Each tweak and size selects a separate permutation."""
        position = self._walk(value, size, tweak, forward=True)
        return self._walk((position + self._step) % size, size, tweak, forward=False)

    def fields(self, values: Sequence, domains: Sequence[Sequence], tweak: str) -> list:
        """Pseudonymize several values as one mixed-radix number, keeping each value within its domain."""
        encoded = 0
        for value, domain in zip(values, domains):
            encoded = encoded * len(domain) + domain.index(value)
        encoded = self.number(encoded, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            encoded, index = divmod(encoded, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def _walk(self, value: int, size: int, tweak: str, forward: bool) -> int:
        """Encrypt or decrypt over ``size`` rounded up to a perfect square, cycle walking until the result is in range."""
        modulus = math.isqrt(size - 1) + 1
        prefix = self._secret + f"{tweak}|{size:x}|".encode()

        def round_function(round_index: int, half: int) -> int:
            keyed_hash = hashlib.shake_256(prefix + b"%d|%x" % (round_index, half))
            return int.from_bytes(
                keyed_hash.digest(modulus.bit_length() // 8 + EXTRA_BYTES)
            )

        left, right = divmod(value, modulus)
        while True:
            for round_index in range(NUM_ROUNDS):
                if forward:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
                else:
                    left, right = (
                        right - round_function(NUM_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
            if left * modulus + right < size:
                return left * modulus + right
