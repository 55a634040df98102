"""Portable 32-bit string hash and the seeded MinHash family built on it.

``h32(s)`` is the first 8 hex digits of ``md5(utf8(s))`` read as an unsigned
integer. It is computed JVM-side with built-in functions, so it stays inside
whole-stage code generation, and it is easy to state in other engines (DuckDB:
``('0x' || substr(md5(s), 1, 8))::bigint``), which keeps signatures checkable.

Hash function ``i`` maps ``x`` to ``(a_i * x + b_i) mod P`` with ``P = 2^31 - 1``.
Since ``a_i, b_i < P`` and ``x < 2^32`` the product fits a signed 64-bit integer,
so nothing overflows under ANSI mode.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus of the MinHash family: the Mersenne prime 2^31 - 1.
PRIME = 2_147_483_647


def h32(col: Column) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 string, as a bigint."""
    return F.conv(F.substring(F.md5(col.cast("binary")), 1, 8), 16, 10).cast("long")


def h32_py(text: str) -> int:
    """Driver-side twin of :func:`h32`, used to draw the hash coefficients."""
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def hash_family(num_hashes: int, seed: int = 42) -> tuple[list[int], list[int]]:
    """Coefficients ``(a, b)`` of ``num_hashes`` functions, fixed by ``seed``.

    ``a_i = 1 + h32("{seed}:a:{i}") mod (P - 1)`` and ``b_i`` likewise from
    ``"{seed}:b:{i}"``, so every run and every engine draws the same family.
    """
    if num_hashes < 1:
        raise ValueError("num_hashes must be positive")
    a = [1 + h32_py(f"{seed}:a:{i}") % (PRIME - 1) for i in range(num_hashes)]
    b = [1 + h32_py(f"{seed}:b:{i}") % (PRIME - 1) for i in range(num_hashes)]
    return a, b
