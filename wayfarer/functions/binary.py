"""Storage byte formats of cell values, as column expressions.

Cells that mix value types store bytes: big-endian two's complement integers,
big-endian IEEE 754 floats, one byte for a boolean (``FF`` true, ``00`` false;
any non-zero byte reads as true), UTF-8 text, and JSON as compact UTF-8 text.
Encoding and decoding run as built-in expressions: integers go through their
hexadecimal form, and floating-point numbers are split into sign, exponent and
mantissa with exact power-of-two arithmetic, so no per-row Python runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = {"short": 2, "int": 4, "long": 8}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_integer(col, width: int) -> Column:
    """``width``-byte big-endian two's complement of an integer column."""
    c = _col(col).cast("long")
    return F.unhex(F.right(F.lpad(F.hex(c), 16, "0"), F.lit(2 * width)))


def decode_integer(col, width: int) -> Column:
    """The signed integer of ``width`` big-endian bytes (null when the length differs)."""
    b = _col(col)
    digits = F.hex(b)
    # Repeat the sign up to 8 bytes, then read the digits as a signed long.
    sign = F.when(F.left(digits, F.lit(1)) >= "8", F.lit("F")).otherwise(F.lit("0"))
    signed = F.conv(F.lpad(digits, F.lit(16), sign), 16, -10)
    return F.when(F.length(b) == width, signed.cast("long"))


_LOWEST = -(1 << 63)


def encode_sortable(col) -> Column:
    """8 bytes of an integer that sort, as unsigned bytes, like the numbers do, negative ones included."""
    return encode_integer(_col(col).cast("long").bitwiseXOR(F.lit(_LOWEST)), 8)


def decode_sortable(col) -> Column:
    return decode_integer(col, 8).bitwiseXOR(F.lit(_LOWEST))


def sortable_bytes(number: int) -> bytes:
    """What ``encode_sortable`` makes of one number, to state a bound of a key range."""
    return (number - _LOWEST).to_bytes(8, "big")


def _scale(a: Column, k: Column) -> Column:
    """``a * 2^k`` exactly, in two steps so that 2^k itself never overflows."""
    return a * F.pow(F.lit(2.0), F.least(k, F.lit(1000))) * F.pow(F.lit(2.0), F.greatest(k - 1000, F.lit(0)))


def _ieee_bits(x: Column, mant_bits: int, exp_bits: int) -> Column:
    """The IEEE 754 bit pattern (as a long) of a double value in the given format."""
    bias = (1 << (exp_bits - 1)) - 1
    max_exp = (1 << exp_bits) - 1
    a = F.abs(x)
    finite_nonzero = ~F.isnan(x) & (a != F.lit(float("inf"))) & (a != F.lit(0.0))
    e0 = F.floor(F.log2(F.when(finite_nonzero, a).otherwise(F.lit(1.0)))).cast("int")
    e = F.when(a < F.pow(F.lit(2.0), e0), e0 - 1).when(a >= F.pow(F.lit(2.0), e0 + 1), e0 + 1).otherwise(e0)
    normal_mant = (_scale(a, F.lit(mant_bits) - e) - F.lit(float(1 << mant_bits))).try_cast("long")
    sub_mant = _scale(a, F.lit(bias - 1 + mant_bits)).try_cast("long")
    negative_zero = (x == 0) & x.cast("string").startswith("-")
    sign = F.when((x < 0) | negative_zero, F.lit(1)).otherwise(F.lit(0)).cast("long")
    exp_field = F.when(a == 0, F.lit(0)).when(e + bias <= 0, F.lit(0)).otherwise(e + bias).cast("long")
    mant_field = F.when(a == 0, F.lit(0)).when(e + bias <= 0, sub_mant).otherwise(normal_mant).cast("long")
    inf = F.lit((max_exp << mant_bits)).cast("long")
    bits = (F.shiftleft(sign, exp_bits + mant_bits) + F.shiftleft(exp_field, mant_bits) + mant_field)
    special = (F.when(F.isnan(x), F.lit((max_exp << mant_bits) | (1 << (mant_bits - 1))).cast("long"))
               .when(a == F.lit(float("inf")), F.shiftleft(sign, exp_bits + mant_bits) + inf))
    return F.coalesce(special, bits)


def _from_bits(bits: Column, mant_bits: int, exp_bits: int) -> Column:
    bias = (1 << (exp_bits - 1)) - 1
    max_exp = (1 << exp_bits) - 1
    sign = F.shiftright(bits, exp_bits + mant_bits).bitwiseAND(F.lit(1))
    exp_field = F.shiftright(bits, mant_bits).bitwiseAND(F.lit(max_exp))
    mant = bits.bitwiseAND(F.lit((1 << mant_bits) - 1))
    normal = (mant + F.lit(1 << mant_bits)).cast("double") * F.pow(F.lit(2.0), exp_field - bias - mant_bits)
    sub = mant.cast("double") * F.pow(F.lit(2.0), F.lit(1 - bias - mant_bits))
    magnitude = (F.when(exp_field == max_exp, F.when(mant == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
                 .when(exp_field == 0, sub).otherwise(normal))
    return F.when(sign == 1, -magnitude).otherwise(magnitude)


def encode_double(col) -> Column:
    """8-byte big-endian IEEE 754 (1.5 is 3FF8000000000000)."""
    x = _col(col).cast("double")
    return F.unhex(F.lpad(F.hex(_ieee_bits(x, 52, 11)), 16, "0"))


def decode_double(col) -> Column:
    b = _col(col)
    bits = F.conv(F.hex(b), 16, -10).cast("long")
    return F.when(F.length(b) == 8, _from_bits(bits, 52, 11))


def encode_float(col) -> Column:
    """4-byte big-endian IEEE 754 single precision (1.5 is 3FC00000)."""
    x = _col(col).cast("float").cast("double")
    return F.unhex(F.right(F.lpad(F.hex(_ieee_bits(x, 23, 8)), 16, "0"), F.lit(8)))


def decode_float(col) -> Column:
    b = _col(col)
    bits = F.conv(F.hex(b), 16, 10).cast("long")
    return F.when(F.length(b) == 4, _from_bits(bits, 23, 8).cast("float"))


def encode_boolean(col) -> Column:
    return F.when(_col(col), F.unhex(F.lit("FF"))).when(~_col(col), F.unhex(F.lit("00")))


def decode_boolean(col) -> Column:
    b = _col(col)
    return F.when(F.length(b) == 1, F.hex(b) != F.lit("00"))


def encode_string(col) -> Column:
    return F.encode(_col(col), "UTF-8")


def decode_string(col) -> Column:
    return F.decode(_col(col), "UTF-8")


def encode_json(col) -> Column:
    """A struct, array or map as compact JSON text in UTF-8."""
    return F.encode(F.to_json(_col(col)), "UTF-8")


def decode_json(col, schema: str) -> Column:
    return F.from_json(F.decode(_col(col), "UTF-8"), schema)


ENCODERS = {
    "boolean": encode_boolean, "binary": lambda c: _col(c), "double": encode_double, "float": encode_float,
    "int": lambda c: encode_integer(c, 4), "long": lambda c: encode_integer(c, 8),
    "short": lambda c: encode_integer(c, 2), "string": encode_string,
    "date": lambda c: encode_string(F.date_format(_col(c), "yyyy-MM-dd")),
}
DECODERS = {
    "boolean": decode_boolean, "binary": lambda c: _col(c), "double": decode_double, "float": decode_float,
    "int": lambda c: decode_integer(c, 4).cast("int"), "long": lambda c: decode_integer(c, 8),
    "short": lambda c: decode_integer(c, 2).cast("short"), "string": decode_string,
    "date": lambda c: F.to_date(decode_string(c), "yyyy-MM-dd"),
}


def encoder(kind: str) -> Callable[[Column], Column]:
    """The encoder of a named type; any other type is that of an array, struct or map, stored as JSON."""
    return ENCODERS.get(kind, encode_json)


def decoder(kind: str) -> Callable[[Column], Column]:
    """The inverse of :func:`encoder`; array, struct and map types are written as in a schema (``array<int>``)."""
    return DECODERS.get(kind, lambda c: decode_json(c, kind))
