"""A keyed permutation of ``range(size)``: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from dataclasses import dataclass, field

ROUNDS = 10
MIN_KEY_BYTES = 16


@dataclass(frozen=True)
class FeistelCipher:
    """A cipher that defines one permutation per domain size and tweak. Set ``inverse`` to decrypt with the same key."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if len(self.key) < MIN_KEY_BYTES:
            raise ValueError(f"the key needs at least {MIN_KEY_BYTES} bytes")

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(size)``, cycle walking over a perfect-square domain until it is in range."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.shake_256(
            b"%d:%b:%x:%b:" % (len(self.key), self.key, size, tweak.encode())
        )
        digest_size = modulus.bit_length() // 8 + 16

        def round_function(round_idx: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(b"%d:%x" % (round_idx, half))
            return int.from_bytes(state.digest(digest_size))

        while True:
            left, right = divmod(value, modulus)
            if self.inverse:
                for round_idx in reversed(range(ROUNDS)):
                    left, right = (
                        right - round_function(round_idx, left)
                    ) % modulus, left
            else:
                for round_idx in range(ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value
