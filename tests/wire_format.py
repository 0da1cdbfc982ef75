"""A simple, unoptimized reference implementation of the protobuf wire format, used to test the production codec."""

from __future__ import annotations

import math
import struct

from deskwatch.messages import Message

DEFAULTS = {"int64": 0, "float": 0.0, "double": 0.0, "string": ""}


def varint(number: int) -> bytes:
    number %= 2**64
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + varint(number // 128)
    )


def field(number: int, wire_type: int, content: bytes = b"") -> bytes:
    return (
        varint(number * 8 + wire_type)
        + (varint(len(content)) if wire_type == 2 else b"")
        + content
    )


def double(value: float | None) -> bytes:
    return struct.pack(
        "<d", 0.0 if value is None else math.nan if math.isnan(value) else value
    )


def encode_fields(record: dict | None, message: Message) -> list[bytes]:
    """Return the canonical encoding of a record as a list of encoded fields."""
    encoded_fields = []
    for field_def in sorted(message.fields, key=lambda field_def: field_def.number):
        value = (record or {}).get(field_def.name)
        if not value:
            continue
        if field_def.kind == "int64":
            encoded_fields.append(field(field_def.number, 0, varint(value)))
        elif field_def.packed:
            encoded_fields.append(
                field(field_def.number, 2, b"".join(map(double, value)))
            )
        elif field_def.kind == "float":
            encoded_fields.append(field(field_def.number, 5, struct.pack("<f", value)))
        elif field_def.kind == "double":
            encoded_fields.append(field(field_def.number, 1, double(value)))
        else:
            for element in value if field_def.repeated else [value]:
                content = (
                    write(element, field_def.kind)
                    if field_def.nested
                    else (element or "").encode()
                )
                encoded_fields.append(field(field_def.number, 2, content))
    return encoded_fields


def write(record: dict | None, message: Message) -> bytes:
    return b"".join(encode_fields(record, message))


def _read_varint(data: bytes, max_bytes: int) -> tuple[int, bytes]:
    for size, byte in enumerate(data[:max_bytes], 1):
        if byte < 128:
            return (
                sum(
                    (varint_byte % 128) << (7 * index)
                    for index, varint_byte in enumerate(data[:size])
                ),
                data[size:],
            )
    raise ValueError("bad varint")


def split(data: bytes) -> list[tuple[int, int, int | bytes]]:
    """Parse the top-level (field number, wire type, content) tuples. Raise ValueError on malformed input."""
    fields, open_groups = [], []
    while data:
        tag, data = _read_varint(data, 5)
        number, wire_type = divmod(tag, 8)
        if (
            not 0 < number < 2**29
            or wire_type > 5
            or (wire_type == 4 and open_groups[-1:] != [number])
        ):
            raise ValueError("bad tag")
        if wire_type == 0:
            content, data = _read_varint(data, 10)
        else:
            size, data = (
                _read_varint(data, 5)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type, 0), data)
            )
            if size > len(data):
                raise ValueError("cut off")
            content, data = data[:size], data[size:]
        if not open_groups:
            fields.append((number, wire_type, content))
        open_groups = (
            open_groups + [number]
            if wire_type == 3
            else open_groups[:-1] if wire_type == 4 else open_groups
        )
    if open_groups:
        raise ValueError("open group")
    return fields


def _read(data: bytes, message: Message) -> dict:
    record = {
        field_def.name: [] if field_def.repeated else DEFAULTS[field_def.kind]
        for field_def in message.fields
    }
    for number, wire_type, content in split(data):
        for field_def in (
            field_def for field_def in message.fields if field_def.number == number
        ):
            if field_def.kind == "int64" and wire_type == 0:
                values = [(content + 2**63) % 2**64 - 2**63]
            elif field_def.kind == "float" and wire_type == 5:
                values = list(struct.unpack("<f", content))
            elif field_def.kind == "double" and (
                wire_type == 1 or (wire_type == 2 and field_def.repeated)
            ):
                values = [value for (value,) in struct.iter_unpack("<d", content)]
            elif wire_type == 2 and (field_def.nested or field_def.kind == "string"):
                values = [
                    (
                        _read(content, field_def.kind)
                        if field_def.nested
                        else content.decode()
                    )
                ]
            else:
                continue
            record[field_def.name] = (
                record[field_def.name] + values if field_def.repeated else values[0]
            )
    return record


def read(data: bytes | None, message: Message) -> dict | None:
    try:
        return None if data is None else _read(data, message)
    except (ValueError, struct.error):
        return None
