"""A keyed permutation of any range of integers (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002)."""

import hashlib
import math
from collections.abc import Sequence

ROUNDS = 10


class Feistel:
    """Permutes values under a secret ``key``, with a different permutation per ``tweak``. Set ``inverse`` to decrypt."""

    def __init__(self, key: bytes, inverse: bool = False) -> None:
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.blake2b(key).digest()
        self._inverse = inverse

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Map ``value`` to a different integer below ``domain_size``, or to itself if ``domain_size`` is 1.

        The Feistel network orders the domain as a single cycle and each value maps to its neighbour. The
        permutation therefore has no fixed points, so no value can be its own pseudonym.
        """
        position = self._walk(value, domain_size, tweak, forward=True)
        return self._walk(
            (position + (-1 if self._inverse else 1)) % domain_size,
            domain_size,
            tweak,
            forward=False,
        )

    def permute_choices[T](
        self, values: Sequence[T], alphabets: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Permute a sequence as one mixed-radix integer, keeping element ``i`` within ``alphabets[i]``."""
        encoded = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            encoded = encoded * len(alphabet) + alphabet.index(value)
        encoded = self.permute(encoded, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            encoded, index = divmod(encoded, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]

    def _walk(self, value: int, domain_size: int, tweak: str, forward: bool) -> int:
        """Cycle-walk: apply the network over the smallest square covering the domain until the result is in range."""
        modulus = math.isqrt(domain_size - 1) + 1
        keyed_hasher = hashlib.blake2b(f"{tweak}:{domain_size}".encode(), key=self._key)

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hasher.copy()
            hasher.update(f":{round_index}:{half}".encode())
            return int.from_bytes(hasher.digest())

        while True:
            left, right = divmod(value, modulus)
            if forward:
                for round_index in range(ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            else:
                for round_index in reversed(range(ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            if (value := left * modulus + right) < domain_size:
                return value
