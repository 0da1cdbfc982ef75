"""Schemas of the messages published by trading programs.

Each message is declared once. Its Spark type and its protobuf descriptor are both derived from the
declaration, which keeps them in sync.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_SPARK_TYPES = {
    "int64": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
}

# Protobuf wire types.
VARINT = 0
FIXED_64 = 1
LENGTH_DELIMITED = 2
GROUP = 3
FIXED_32 = 5
_WIRE_TYPES = {
    "int64": VARINT,
    "float": FIXED_32,
    "double": FIXED_64,
    "string": LENGTH_DELIMITED,
}


@dataclass(frozen=True)
class Field:
    """A proto3 field; ``kind`` is the name of a scalar type or a nested message."""

    number: int
    name: str
    kind: str | Message
    repeated: bool = False

    @property
    def nested(self) -> bool:
        return not isinstance(self.kind, str)

    @property
    def wire_type(self) -> int:
        return (
            LENGTH_DELIMITED if self.repeated or self.nested else _WIRE_TYPES[self.kind]
        )

    @property
    def packed(self) -> bool:
        return self.repeated and self.kind == "double"

    @property
    def tag(self) -> tuple[int, ...]:
        """The varint-encoded tag bytes (field number and wire type)."""
        value = self.number * 8 + self.wire_type
        groups = [(value >> shift) & 0x7F for shift in range(0, value.bit_length(), 7)]
        return (*(group | 0x80 for group in groups[:-1]), groups[-1])

    @property
    def spark_type(self) -> DataType:
        element_type = self.kind.schema if self.nested else _SPARK_TYPES[self.kind]
        return ArrayType(element_type) if self.repeated else element_type


@dataclass(frozen=True)
class Message:
    """A proto3 message; ``stream`` is the tag that identifies its type in an envelope's key."""

    name: str
    fields: tuple[Field, ...]
    stream: str | None = None

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def wire_order(self) -> list[Field]:
        return sorted(self.fields, key=lambda field: field.number)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.spark_type) for field in self.fields]
        )


# Field names, numbers and stream tags must match the producers' wire format.
KEY = Message("Key", (Field(1, "stream", "string"), Field(2, "pan", "string")))

SNAPSHOT = Message(
    "Snapshot",
    (
        Field(1, "ds", "int64"),
        Field(2, "instance", "string"),
        Field(3, "market_type", "string"),
        Field(4, "event_time", "int64"),
        Field(5, "log_time", "int64"),
        Field(11, "total_value", "double"),
        Field(12, "cash", "double"),
        Field(19, "frozen_cash", "double"),
        Field(18, "daily_pnl", "double"),
        Field(13, "market_value", "double"),
        Field(14, "margin", "double"),
        Field(15, "commission", "double"),
        Field(16, "server_margin", "double"),
        Field(17, "server_commission", "double"),
    ),
    stream="account_snapshot",
)

TRADE = Message(
    "Trade",
    (
        Field(1, "ds", "int64"),
        Field(2, "instance", "string"),
        Field(3, "market_type", "string"),
        Field(4, "trade_id", "string"),
        Field(5, "event_time", "int64"),
        Field(6, "log_time", "int64"),
        Field(11, "order_ref", "string"),
        Field(12, "code", "string"),
        Field(13, "direction", "string"),
        Field(14, "offset", "string"),
        Field(15, "value", "double"),
        Field(16, "price", "double"),
        Field(17, "volume", "double"),
    ),
    stream="trade",
)

MATRIX_ROW = Message(
    "Row", (Field(1, "code", "string"), Field(2, "data", "double", repeated=True))
)

INSTRUMENT = Message(
    "Instrument",
    (
        Field(1, "ds", "int64"),
        Field(2, "instance", "string"),
        Field(3, "market_type", "string"),
        Field(4, "event_time", "int64"),
        Field(5, "log_time", "int64"),
        Field(11, "columns", "string", repeated=True),
        Field(12, "rows", MATRIX_ROW, repeated=True),
    ),
    stream="elixir_instrument",
)

PAYLOADS = (SNAPSHOT, TRADE, INSTRUMENT)

# Column groups shared by all tables.
SOURCE_POSITION = ("src_partition", "src_offset")
ACCOUNT_KEY = ("instance", "market_type")
HEADER_COLUMNS = ("ds", *ACCOUNT_KEY, "event_time", "log_time")

# The matrix columns usually present in position reports.
POSITION_METRICS = (
    "target_position",
    "real_position",
    "market_value",
    "target_market_value",
    "server_position",
)
