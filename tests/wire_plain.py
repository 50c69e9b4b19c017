"""Plain-Python reading of raw wire records, used as the brute-force check."""

from __future__ import annotations

import json
import struct


def varint(buf: bytes, pos: int, max_bytes: int = 5):
    raw, shift = 0, 0
    for _ in range(max_bytes):
        if pos >= len(buf):
            return None, pos
        b = buf[pos]
        pos += 1
        raw |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            if raw >= 1 << 32:
                return None, pos
            return (raw >> 1) ^ -(raw & 1), pos
    return None, pos


def decode_record(body: bytes, fields):
    pos, out = 0, []
    for name, t in fields:
        if t == "int":
            v, pos = varint(body, pos)
            if v is None:
                return None
        elif t == "float":
            if pos + 4 > len(body):
                return None
            v = struct.unpack("<f", body[pos:pos + 4])[0]
            pos += 4
        elif t == "string":
            n, pos = varint(body, pos)
            if n is None or n < 0 or pos + n > len(body):
                return None
            try:
                v = body[pos:pos + n].decode("utf-8")
            except UnicodeDecodeError:
                return None
            pos += n
        else:
            raise ValueError(t)
        out.append(v)
    return tuple(out) if pos == len(body) else None


def registry(rows):
    by_id = {}
    for r in rows:
        fields = [(f["name"], f["type"]) for f in json.loads(r["schema"])["fields"]]
        by_id[r["schema_id"]] = (r["subject"], fields)
    return by_id


def classify(row, reg):
    """(outcome, reason, key, record) of one raw row."""
    key, value, topic = row["key"], row["value"], row["topic"]
    if key is None:
        return "skipped", None, None, None
    key = bytes(key)
    if len(key) != 4:
        return "quarantined", "bad_key", None, None
    k = struct.unpack(">i", key)[0]
    if value is None:
        return "tombstone", None, k, None
    value = bytes(value)
    if len(value) == 0:
        return "quarantined", "empty_value", k, None
    if len(value) < 5 or value[0] != 0:
        return "quarantined", "bad_magic", k, None
    sid = struct.unpack(">i", value[1:5])[0]
    entry = reg.get(sid)
    if entry is None or entry[0] != f"{topic}-value":
        return "quarantined", "unknown_schema", k, None
    rec = decode_record(value[5:], entry[1])
    if rec is None:
        return "quarantined", "bad_body", k, None
    return "valid", None, k, rec
