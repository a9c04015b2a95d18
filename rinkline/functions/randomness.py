"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike `rand`, they are reproducible across runs, file layouts and task retries.
Different salts give independent values.
"""

from collections.abc import Sequence

from rinkline.functions.sql import literal


def seeded_hash(key_cols: Sequence[str], salt: str, seed: int = 0) -> str:
    return f"xxhash64({literal(f'{salt}/{seed}')}, {', '.join(key_cols)})"


def uniform(key_cols: Sequence[str], salt: str, seed: int = 0) -> str:
    """Sample from the uniform distribution on [0, 1)."""
    return f"(shiftrightunsigned({seeded_hash(key_cols, salt, seed)}, 11) / {2**53}D)"


def standard_normal(key_cols: Sequence[str], salt: str, seed: int = 0) -> str:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    u1 = uniform(key_cols, f"{salt} radius", seed)
    u2 = uniform(key_cols, f"{salt} turn", seed)
    return f"(sqrt(-2 * ln(1 - {u1})) * cos(2 * pi() * {u2}))"
