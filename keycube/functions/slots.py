"""Cluster hash slots as a native column expression.

A key's slot is CRC16 (XMODEM: polynomial 0x1021, initial value 0, no
reflection, no final xor) of its UTF-8 bytes, modulo 16384. When the key has
a ``{`` followed later by a ``}`` with at least one character between the
first ``{`` and the first ``}`` after it, only those characters are hashed,
so related keys can share a slot.

The checksum is table-driven: the 256-entry table is computed here from the
polynomial and folded over the key's bytes with Spark's ``aggregate``
higher-order function, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_COUNT = 16384
CRC16_POLY = 0x1021


def _crc16_table(poly: int = CRC16_POLY) -> list[int]:
    table = []
    for byte in range(256):
        crc = byte << 8
        for _ in range(8):
            crc = ((crc << 1) ^ poly) if crc & 0x8000 else (crc << 1)
            crc &= 0xFFFF
        table.append(crc)
    return table


CRC16_TABLE = _crc16_table()


def hash_tag(key: str | Column) -> Column:
    """The part of the key that is hashed."""
    k = F.col(key) if isinstance(key, str) else key
    tag = F.regexp_extract(k, r"(?s)\A[^{]*\{([^}]*)\}", 1)
    return F.when(F.length(tag) > 0, tag).otherwise(k)


def utf8_bytes(s: Column) -> Column:
    """The UTF-8 bytes of a string as ``array<int>``."""
    hexed = F.hex(F.encode(s, "UTF-8"))
    n = F.length(hexed) / 2
    idx = F.sequence(F.lit(0), (n - 1).cast("int"))
    as_ints = F.transform(idx, lambda i: F.conv(F.substr(hexed, i * 2 + 1, F.lit(2)), 16, 10)
                          .cast("int"))
    return F.when(n > 0, as_ints).otherwise(F.array().cast("array<int>"))


def crc16(s: Column) -> Column:
    """CRC16/XMODEM of the UTF-8 bytes of ``s``."""
    table = F.array(*[F.lit(v) for v in CRC16_TABLE])
    return F.aggregate(
        utf8_bytes(s), F.lit(0),
        lambda crc, b: (F.shiftleft(crc, 8).bitwiseAND(0xFFFF)).bitwiseXOR(
            F.element_at(table, (F.shiftright(crc, 8).bitwiseXOR(b)).bitwiseAND(0xFF) + 1)))


def key_slot(key: str | Column) -> Column:
    """Cluster hash slot of a key."""
    return (crc16(hash_tag(key)) % SLOT_COUNT).cast("int")
