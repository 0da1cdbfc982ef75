"""Message schema evolution: JSON serialization and backward compatibility checks."""

from __future__ import annotations

import json
import re
from dataclasses import asdict

from deskwatch.messages import SOURCE_POSITION, Field, Message

_FIELD_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
# Metadata columns that a decoded table has in addition to its message fields.
_RESERVED_COLUMNS = (*SOURCE_POSITION, "src_time", "decoded", "event_date")
# Types allowed for new scalar and repeated fields.
_SCALAR_KINDS = ("int64", "float", "double", "string")
_REPEATED_KINDS = ("double", "string")
# Valid protobuf field numbers, and the range reserved for the protobuf implementation.
_VALID_FIELD_NUMBERS = range(1, 2**29)
_RESERVED_FIELD_NUMBERS = range(19_000, 20_000)


class IncompatibleSchemaError(ValueError):
    """Raised when a schema would misread or fail to read existing records."""


def to_json(message: Message) -> str:
    """Serialize a message schema to JSON with ``name``, ``stream`` and ``fields``.

    Each field has ``number``, ``name``, ``kind`` and ``repeated``.
    """
    return json.dumps(asdict(message), indent=2)


def from_json(json_str: str) -> Message:
    """Parse a message schema in the :func:`to_json` format. ``repeated`` is optional."""

    def parse_object(obj: dict) -> Field | Message:
        return (
            Message(**obj | {"fields": tuple(obj["fields"])})
            if "fields" in obj
            else Field(**obj)
        )

    return json.loads(json_str, object_hook=parse_object)


def validate_schema_evolution(old_schema: Message, new_schema: Message) -> None:
    """Raise :class:`IncompatibleSchemaError` unless ``new_schema`` only adds fields, at any nesting level."""
    if (old_schema.name, old_schema.stream) != (new_schema.name, new_schema.stream):
        raise IncompatibleSchemaError(
            f"{new_schema.name} of stream {new_schema.stream} is no version of {old_schema.name}"
        )
    field_numbers = [field.number for field in new_schema.fields]
    column_names = [
        name.lower()
        for name in (
            *new_schema.names,
            *(_RESERVED_COLUMNS if new_schema.stream else ()),
        )
    ]
    if len(set(field_numbers)) < len(field_numbers) or len(set(column_names)) < len(
        column_names
    ):
        raise IncompatibleSchemaError(
            f"every field of {new_schema.name} needs a number and a column name of its own"
        )
    new_fields = {field.name: field for field in new_schema.fields}
    for old_field in old_schema.fields:
        _validate_existing_field(old_field, new_fields.pop(old_field.name, None))
    for field in new_fields.values():
        _validate_new_field(field)


def _validate_existing_field(old: Field, new: Field | None) -> None:
    if new is None:
        raise IncompatibleSchemaError(f"the field {old.name} is missing")
    if new.number != old.number:
        raise IncompatibleSchemaError(
            f"the field {old.name} changes its number from {old.number} to {new.number}"
        )
    if old.nested and new.nested and old.repeated == new.repeated:
        validate_schema_evolution(old.kind, new.kind)
    elif new != old:
        raise IncompatibleSchemaError(f"the field {old.name} changes its type")


def _validate_new_field(field: Field) -> None:
    if (
        field.number not in _VALID_FIELD_NUMBERS
        or field.number in _RESERVED_FIELD_NUMBERS
        or not _FIELD_NAME_PATTERN.fullmatch(field.name)
    ):
        raise IncompatibleSchemaError(
            f"protobuf allows no field {field.name} with the number {field.number}"
        )
    if field.kind not in (
        allowed_kinds := _REPEATED_KINDS if field.repeated else _SCALAR_KINDS
    ):
        raise IncompatibleSchemaError(
            f"the type of the new field {field.name} must be one of {', '.join(allowed_kinds)}"
        )
