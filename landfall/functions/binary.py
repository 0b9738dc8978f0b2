"""SQL expressions that decode little-endian numbers from binary columns. Offsets are zero-based."""

from __future__ import annotations


def _to_reversed_hex(data: str) -> str:
    """Hex-encode the bytes in reverse order, via Latin-1 as it has one character per byte."""
    return f"hex(encode(reverse(decode({data}, 'ISO-8859-1')), 'ISO-8859-1'))"


def decode_unsigned_int(data: str, offset: int | str, width: int) -> str:
    """Decode ``width`` bytes at ``offset``; null past the end of the data or on int overflow."""
    hex_digits = _to_reversed_hex(f"substring({data}, {offset} + 1, {width})")
    return f"try_cast(conv({hex_digits}, 16, 10) AS int)"


def pad_to_int64(data: str) -> str:
    """Decode ``data`` as the most significant bytes of a 64-bit integer, zero-padding the rest."""
    return f"bigint(conv(rpad({_to_reversed_hex(data)}, 16, '0'), 16, -10))"


def double_from_bits(bits: str) -> str:
    """Reinterpret a 64-bit integer exactly as an IEEE 754 double; any NaN becomes null."""
    exponent = f"(shiftright({bits}, 52) & 2047)"
    fraction = f"({bits} & {2**52 - 1})"
    return f"""if({bits} < 0, -1, 1) * CASE {exponent}
        WHEN 0 THEN {fraction} * pow(2, -1074)
        WHEN 2047 THEN if({fraction} = 0, double('Infinity'), NULL)
        ELSE ({fraction} + {2**52}) * pow(2, {exponent} - 1075)
    END"""
