"""Pure-Python implementation of Spark's 32-bit Murmur3 hash, for verifying pseudorandom values without Spark."""

from datetime import date

_MASK = 0xFFFFFFFF


class Bigint(int):
    """An integer that is hashed as eight bytes instead of four."""


def absolute_hash(*values: int | str | date) -> int:
    state = 42
    for value in values:
        state = _hash(_encode(value), state)
    return abs(state - 2**32 if state >= 2**31 else state)


def _encode(value: int | str | date) -> bytes:
    if isinstance(value, str):
        return value.encode()
    if isinstance(value, date):
        value = (value - date(1970, 1, 1)).days
    return value.to_bytes(8 if isinstance(value, Bigint) else 4, "little", signed=True)


def _hash(data: bytes, state: int) -> int:
    aligned_length = len(data) - len(data) % 4
    blocks = [data[offset : offset + 4] for offset in range(0, aligned_length, 4)]
    blocks += [data[offset : offset + 1] for offset in range(aligned_length, len(data))]
    for block in blocks:
        word = int.from_bytes(block, "little", signed=True)
        state ^= _rotate_left(word * 0xCC9E2D51 & _MASK, 15) * 0x1B873593 & _MASK
        state = (_rotate_left(state, 13) * 5 + 0xE6546B64) & _MASK
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & _MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & _MASK
    return state ^ state >> 16


def _rotate_left(word: int, bits: int) -> int:
    return (word << bits | word >> (32 - bits)) & _MASK
