"""Column functions for decoding and encoding Protobuf and listing its wire-format tags."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from deskwatch import messages
from deskwatch.functions import arrow_codec
from deskwatch.functions.arrow_codec import decode_batch, encode_batch, tags_batch
from deskwatch.messages import KEY, Field, Message

# Pickle the codec by value with the UDFs, so executors don't need this library installed.
cloudpickle.register_pickle_by_value(messages)
cloudpickle.register_pickle_by_value(arrow_codec)

_PROTO_DEFAULTS = {"int64": 0, "float": 0.0, "double": 0.0, "string": ""}


def make_decoder_udf(
    message: Message, names: Sequence[str] | None = None
) -> Callable[..., Column]:
    """Create a UDF that decodes bytes into a struct of the message's fields, or only those in ``names``.

    Null and malformed payloads yield a null struct, regardless of the fields requested. Missing fields
    default to 0, '' or []; unknown fields are skipped. Requesting fewer fields is faster, since Catalyst
    cannot prune columns inside a UDF.
    """
    unknown_names = set(names or ()) - set(message.names)
    if unknown_names:
        raise ValueError(f"{message.name} has no fields {sorted(unknown_names)}")
    fields = tuple(
        field for field in message.fields if names is None or field.name in names
    )

    def decode_values(payloads: pa.Array) -> pa.Array:
        return decode_batch(payloads, message, fields)

    def decode_keys(payloads: pa.Array) -> pa.Array:
        dict_encoded = payloads.dictionary_encode()
        return decode_batch(dict_encoded.dictionary, message, fields).take(
            dict_encoded.indices
        )

    return F.arrow_udf(
        decode_keys if message == KEY else decode_values,
        Message(message.name, fields).schema,
    )


def decode(
    payload: Column | str, message: Message, names: Sequence[str] | None = None
) -> Column:
    """Decode a column with :func:`make_decoder_udf`, once per row even if the result is reused."""
    # Marked nondeterministic only to stop Catalyst from inlining the call into every filter on its result.
    return make_decoder_udf(message, names).asNondeterministic()(payload)


def _with_defaults(record: Column, message: Message) -> Column:
    """Replace nulls in the record with Protobuf defaults and canonicalize NaNs."""

    def normalize_value(value: Column, field: Field) -> Column:
        if field.nested:
            return _with_defaults(value, field.kind)
        value = F.coalesce(value, F.lit(_PROTO_DEFAULTS[field.kind]))
        return (
            F.nanvl(value, F.lit(float("nan")))
            if field.kind in ("float", "double")
            else value
        )

    def normalize_field(field: Field) -> Column:
        if not field.repeated:
            return normalize_value(record[field.name], field)
        return F.transform(
            record[field.name], lambda value: normalize_value(value, field)
        )

    return F.struct(
        *(normalize_field(field).alias(field.name) for field in message.fields)
    )


def encode(record: Column, message: Message) -> Column:
    """Encode a struct of the message's fields in canonical wire format, treating nulls as defaults."""

    def encode_values(records: pa.Array) -> pa.Array:
        return encode_batch(records, message).cast(pa.binary())

    return F.arrow_udf(encode_values, BinaryType())(_with_defaults(record, message))


def wire_tags(payload: Column, message: Message) -> Column:
    """Return the tag (8 x field number + wire type) of each top-level field, including unknown fields.

    The result is null if the payload cannot be decoded as ``message``.
    """

    def list_tags(payloads: pa.Array) -> pa.Array:
        return tags_batch(payloads, message)

    return F.arrow_udf(list_tags, ArrayType(LongType())).asNondeterministic()(payload)


def hex_columns(*names: str) -> list[Column]:
    """Convert binary columns to lowercase hex strings, each aliased as ``<name>_hex``."""
    return [F.lower(F.hex(name)).alias(f"{name}_hex") for name in names]
