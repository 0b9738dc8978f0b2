"""Decompression of SAS rows: run-length encoding (RLE) and Ross Data Compression (RDC).

Decoding is sequential because each command determines where the next one starts.
"""

from __future__ import annotations

import pyarrow as pa

RUN_LENGTH, ROSS = "SASYZCRL", "SASYZCR2"

# RLE commands keyed by high nibble: (minimum length, whether an extra length byte follows, action).
# The action is to copy literal bytes, repeat the next byte, or repeat a fixed fill byte.
COPY, REPEAT = "copy", "repeat"
RLE_COMMANDS = {
    0x0: (64, True, COPY),
    0x1: (4160, True, COPY),
    0x2: (96, False, COPY),
    0x4: (18, True, REPEAT),
    0x5: (17, True, b"@"),
    0x6: (17, True, b" "),
    0x7: (17, True, b"\0"),
    0x8: (1, False, COPY),
    0x9: (17, False, COPY),
    0xA: (33, False, COPY),
    0xB: (49, False, COPY),
    0xC: (3, False, REPEAT),
    0xD: (2, False, b"@"),
    0xE: (2, False, b" "),
    0xF: (2, False, b"\0"),
}


def _decompress_rle(packed: bytes) -> bytearray:
    row, offset = bytearray(), 0
    while offset < len(packed):
        command, length = divmod(packed[offset], 16)
        min_length, has_length_byte, action = RLE_COMMANDS[command]
        length = min_length + (
            length * 256 + packed[offset + 1] if has_length_byte else length
        )
        offset += 1 + has_length_byte
        if action is COPY:
            row += packed[offset : offset + length]
            offset += length
        elif action is REPEAT:
            row += packed[offset : offset + 1] * length
            offset += 1
        else:
            row += action * length
    return row


def _decompress_rdc(packed: bytes) -> bytearray:
    """Decode Ross Data Compression (1992).

    Each 16-bit control word distinguishes literal bytes from runs and back-references.
    """
    row, stream = bytearray(), iter(packed)
    for control_high_byte in stream:
        control_bits = control_high_byte * 256 + next(stream)
        for bit_index, byte in zip(range(15, -1, -1), stream):
            if not control_bits >> bit_index & 1:
                row.append(byte)
                continue
            command, low_nibble = divmod(byte, 16)
            if command < 2:
                length = (
                    low_nibble + 16 * next(stream) + 19 if command else low_nibble + 3
                )
                row += bytes([next(stream)]) * length
            else:
                distance = low_nibble + 16 * next(stream) + 3
                for _ in range(next(stream) + 16 if command == 2 else command):
                    row.append(row[-distance])
    return row


def decompress_row(packed: bytes, method: str) -> bytes | None:
    """Decompress a row using ``method``, or return None if its commands are malformed."""
    decompress = _decompress_rle if method == RUN_LENGTH else _decompress_rdc
    try:
        return bytes(decompress(packed))
    except (LookupError, StopIteration):
        return None


def expand_rows(rows: pa.Array, methods: pa.Array) -> pa.Array:
    pairs = zip(rows.to_pylist(), methods.to_pylist())
    return pa.array(
        [row and decompress_row(row, method) for row, method in pairs], pa.binary()
    )
