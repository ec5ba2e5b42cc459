"""Declared schemas written as DDL text, parsed without a running session."""

from __future__ import annotations

from pyspark.sql import types as T

_PRIMITIVES = {
    "string": T.StringType(), "bigint": T.LongType(), "long": T.LongType(), "int": T.IntegerType(),
    "integer": T.IntegerType(), "double": T.DoubleType(), "float": T.FloatType(),
    "boolean": T.BooleanType(), "timestamp": T.TimestampType(), "date": T.DateType(),
    "smallint": T.ShortType(), "tinyint": T.ByteType(), "binary": T.BinaryType(),
}


def _split(text: str, sep: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in text:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == sep and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    return parts


def data_type(text: str) -> T.DataType:
    t = text.strip()
    low = t.lower()
    if low.startswith("struct<"):
        fields = []
        for part in _split(t[7:-1], ","):
            name, _, typ = part.partition(":")
            fields.append(T.StructField(name.strip(), data_type(typ)))
        return T.StructType(fields)
    if low.startswith("array<"):
        return T.ArrayType(data_type(t[6:-1]))
    if low.startswith("map<"):
        key, value = _split(t[4:-1], ",")
        return T.MapType(data_type(key), data_type(value))
    return _PRIMITIVES[low]


def ddl(text: str) -> T.StructType:
    """'a string, b struct<x:int>' -> StructType (all fields nullable)."""
    fields = []
    for part in _split(text, ","):
        name, _, typ = part.strip().partition(" ")
        fields.append(T.StructField(name, data_type(typ)))
    return T.StructType(fields)
