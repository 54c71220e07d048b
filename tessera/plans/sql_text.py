"""SQL text helpers for stating query results in plain SQL (DuckDB dialect).

The reference SQL of each query lives beside its code as a constant; these
helpers spell out the few functions DuckDB lacks, such as Spark's xxHash64.
"""

from __future__ import annotations

# Public XXH64 primes.
_P1 = 11400714785074694791
_P2 = 14029467366897019727
_P3 = 1609587929392839161
_P4 = 9650029242287828579
_P5 = 2870177450012600261
_M = "18446744073709551616::UHUGEINT"  # 2^64


def _u(n: int) -> str:
    return f"{n}::UHUGEINT"


def _mod(expr: str) -> str:
    return f"(({expr}) % {_M})"


def _rotl(h: str, r: int) -> str:
    return f"((({h}) * {_u(2 ** r)}) % {_M} + ({h}) // {_u(2 ** (64 - r))})"


def xxhash64_bigint_sql(expr: str, seed: int = 42) -> str:
    """SQL for Spark's ``xxhash64`` (seed 42) of a BIGINT expression; null gives 42.

    Arithmetic is modulo 2^64 on UHUGEINT; the input is read as unsigned and
    the result as signed, matching Spark's 8-byte hashing of a long.
    """
    v = f"(CASE WHEN ({expr}) < 0 THEN ({expr})::HUGEINT + 18446744073709551616 ELSE ({expr})::HUGEINT END)::UHUGEINT"
    k = _mod(f"{v} * {_u(_P2)}")
    k = _mod(f"{_rotl(k, 31)} * {_u(_P1)}")
    h = f"xor({_u((_P5 + seed + 8) % 2 ** 64)}, {k})"
    h = _mod(f"{_rotl(h, 27)} * {_u(_P1)} + {_u(_P4)}")
    h = _mod(f"xor({h}, ({h}) >> 33) * {_u(_P2)}")
    h = _mod(f"xor({h}, ({h}) >> 29) * {_u(_P3)}")
    h = f"xor({h}, ({h}) >> 32)"
    signed = f"(CASE WHEN {h} >= {_u(2 ** 63)} THEN ({h})::HUGEINT - 18446744073709551616 ELSE ({h})::HUGEINT END)::BIGINT"
    return f"(CASE WHEN ({expr}) IS NULL THEN 42::BIGINT ELSE {signed} END)"


def xxhash64_int_sql(expr: str, seed: int = 42) -> str:
    """SQL for Spark's ``xxhash64`` (seed 42) of an INTEGER expression; null gives 42."""
    v = f"(CASE WHEN ({expr}) < 0 THEN ({expr})::HUGEINT + 4294967296 ELSE ({expr})::HUGEINT END)::UHUGEINT"
    h = f"xor({_u((_P5 + seed + 4) % 2 ** 64)}, {_mod(f'{v} * {_u(_P1)}')})"
    h = _mod(f"{_rotl(h, 23)} * {_u(_P2)} + {_u(_P3)}")
    h = _mod(f"xor({h}, ({h}) >> 33) * {_u(_P2)}")
    h = _mod(f"xor({h}, ({h}) >> 29) * {_u(_P3)}")
    h = f"xor({h}, ({h}) >> 32)"
    signed = f"(CASE WHEN {h} >= {_u(2 ** 63)} THEN ({h})::HUGEINT - 18446744073709551616 ELSE ({h})::HUGEINT END)::BIGINT"
    return f"(CASE WHEN ({expr}) IS NULL THEN 42::BIGINT ELSE {signed} END)"
