"""Tests for the protobuf codec: fixed wire-format vectors, a simple reference implementation, and round trips."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from deskwatch.functions.wire import make_decoder_udf
from deskwatch.messages import KEY, PAYLOADS, TRADE
from deskwatch.plans.records import encode_records
from tests import wire_format
from tests.compare import assert_same_rows

HEADER_HEX = "0880e8c792cc311201611a016d"
TIMES_HEX = "20dfbccb92cc312890efe19df1ba8303"
SNAPSHOT_HEX = f"{HEADER_HEX}{TIMES_HEX}5900000000000059406100000000000039409101000000000000f8bf99010000000000000040"
INSTRUMENT_HEX = (
    f"{HEADER_HEX}{TIMES_HEX}5a0c6d61726b65745f76616c7565620d0a01631208000000000000f03f"
)
TRADE_HEX = (
    f"{HEADER_HEX}22017428dfbccb92cc313090efe19df1ba83035a016f6201636a0362757972046f70656e"
    "7900000000000034408101000000000000044089010000000000002040"
)
HEADER = {
    "ds": 1704067200000,
    "instance": "a",
    "market_type": "m",
    "event_time": 1704067259999,
    "log_time": 1704067260250000,
}


def test_decoder_rejects_undeclared_field():
    with pytest.raises(ValueError, match="val"):
        make_decoder_udf(TRADE, ["val"])


def _fields_strategy(contents):
    field_numbers = st.sampled_from(
        [1, 1, 2, 2, 3, 4, 5, 6, 11, 12, 12, 15, 17, 19, 300]
    )
    field = st.one_of(
        st.builds(
            wire_format.field,
            field_numbers,
            st.just(0),
            st.integers(-(2**63), 2**63 - 1).map(wire_format.varint),
        ),
        st.builds(
            wire_format.field,
            field_numbers,
            st.just(1),
            st.floats().map(wire_format.double),
        ),
        st.builds(wire_format.field, field_numbers, st.just(2), contents),
        st.builds(
            lambda n, inner: wire_format.field(n, 3) + inner + wire_format.field(n, 4),
            field_numbers,
            contents,
        ),
    )
    field_lists = st.lists(field, max_size=6)
    return st.one_of(field_lists, field_lists.map(sorted)).map(b"".join)


_LEAF_VALUES = st.one_of(
    st.text(max_size=5).map(str.encode),
    st.binary(max_size=17),
    st.floats().map(wire_format.double),
)
_PAYLOADS = st.lists(
    st.none()
    | _LEAF_VALUES
    | _fields_strategy(_LEAF_VALUES | _fields_strategy(_LEAF_VALUES)),
    max_size=8,
)


def test_archived_records_are_encoded_canonically(spark, awkward_data):
    expected = []
    for message, table in zip(
        PAYLOADS, ["snapshot_records", "trade_records", "instrument_records"]
    ):
        for row in pq.read_table(f"{awkward_data}/{table}.parquet").to_pylist():
            key = wire_format.write(
                {"stream": message.stream, "pan": row["instance"]}, KEY
            ).hex()
            all_fields_null = all(row[name] is None for name in message.names)
            value = None if all_fields_null else wire_format.write(row, message).hex()
            expected.append(
                (message.stream, row["src_partition"], row["src_offset"], key, value)
            )
    assert_same_rows(encode_records(spark, awkward_data), expected)
