"""Small synthetic tables with a high rate of edge cases.

Low-cardinality keys and timestamps produce ties and key skew. The data includes nulls, non-finite amounts,
out-of-range and pre-1970 epochs, duplicate rows, and deliberately corrupted binary and JSON payloads.
"""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from deskwatch.messages import (
    INSTRUMENT,
    KEY,
    PAYLOADS,
    POSITION_METRICS,
    SNAPSHOT,
    TRADE,
    Message,
)
from deskwatch.sources.archive import JSON_REPORT_SCHEMA, record_schema
from deskwatch.sources.topic import ENVELOPE_SCHEMA
from tests import wire_format

MIDNIGHT = 1_709_596_800
DAY_MS = 86_400_000

_EDGE_CASE_EPOCHS = (
    0,
    -1,
    -999,
    -1000,
    -61_500,
    2**63 - 1,
    -(2**63),
    253_402_300_800_000,
    -62_135_596_801_000,
)
_EDGE_CASE_AMOUNTS = (math.nan, math.inf, -math.inf, 0.0, -0.0, -7.5)
_INSTANCES = ("hot",) * 8 + ("a", "A", "a ", "", "é", "é", "\U0001f600", "～")
_CODES = ("X",) * 5 + ("Y", "Y", "Z", "", 'q"\\<試>')
_SIDES = ("buy", "sell") * 4 + ("BUY", " sell ", "buy\t", "exercise", "")


class _RecordGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.offsets = dict.fromkeys(range(3), 2**32 - 50)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def position(self) -> dict:
        partition = self.random.choice([0, 0, 1, 2])
        self.offsets[partition] += self.random.choice([1] * 12 + [2, 5, 10**10])
        return {"src_partition": partition, "src_offset": self.offsets[partition]}

    def second(self) -> int:
        base_time = self.random.choice(
            [MIDNIGHT] * 3 + [MIDNIGHT + 3600, MIDNIGHT + 3 * 86400 + 900]
        )
        max_jitter = self.random.choice([1, 1, 40, 400, 4000])
        return base_time + self.random.randint(-max_jitter, max_jitter)

    def amount(self, *typical_values: float) -> float:
        return float(
            self.random.choice(
                _EDGE_CASE_AMOUNTS if self.chance(0.03) else typical_values
            )
        )

    def matrix(self, null_rate: float) -> dict:
        names = [name for name in POSITION_METRICS if self.chance(0.9)]
        names += self.random.choices(
            [*POSITION_METRICS, "Real_Position", ""], k=self.random.choice([0, 0, 2])
        )
        self.random.shuffle(names)
        rows = []
        for _ in range(self.random.randrange(7)):
            width = max(0, len(names) + self.random.choice([0] * 8 + [-9, -1, 1]))
            data = [
                self.unless(null_rate, self.amount(2, 2, 2, 2, 3, -4, 0))
                for _ in range(width)
            ]
            row = {
                "code": self.unless(null_rate, self.random.choice(_CODES)),
                "data": self.unless(null_rate, data),
            }
            rows.append(self.unless(null_rate, row))
        return {
            "columns": [self.unless(null_rate, name) for name in names],
            "rows": rows,
        }

    def unless(self, null_rate: float, value):
        return None if self.chance(null_rate) else value

    def record(self, message: Message, null_rate: float = 0.0) -> dict:
        choice, second = self.random.choice, self.second()
        values = {
            "ds": (
                (MIDNIGHT * 1000 + choice([0, 0, 1, 2]) * DAY_MS)
                if self.chance(0.97)
                else choice(_EDGE_CASE_EPOCHS)
            ),
            "instance": choice(_INSTANCES),
            "market_type": choice(["stock"] * 5 + ["future", ""]),
            "event_time": (
                second * 1000 + choice([0, 1, 999])
                if self.chance(0.95)
                else choice(_EDGE_CASE_EPOCHS)
            ),
            "log_time": (
                (second + choice([-1, 0, 2])) * 10**6
                if self.chance(0.95)
                else choice(_EDGE_CASE_EPOCHS)
            ),
            "trade_id": choice(["", "t1", "t2", "t3", "t4"]),
            "order_ref": choice(["", "o1", "o2", "o3"]),
            "code": choice(_CODES),
            "direction": choice(_SIDES),
            "offset": choice(["open", "close", ""]),
            "price": self.amount(10, 10, 10, 10.5, 12),
            "volume": self.amount(1, 1, 1, 2.5, 40),
            "total_value": self.amount(100, 100, 100, 128),
            "margin": self.amount(10, 69, 70, 75, 80, 90),
            "server_margin": self.amount(10, 70, 80),
        } | (self.matrix(null_rate) if message is INSTRUMENT else {})
        return {
            name: self.unless(
                null_rate,
                values[name] if name in values else self.amount(*range(-3, 12)),
            )
            for name in message.names
        }

    def history(self, message: Message, count: int) -> list[dict]:
        return [
            self.position() | ({} if self.chance(0.02) else self.record(message, 0.03))
            for _ in range(count)
        ]

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + self.random.sample(rows, 2) * 20
        )
        self.random.shuffle(rows)
        return rows

    def payload(self, record: dict, message: Message) -> bytes | None:
        parts = wire_format.encode_fields(record, message)
        if self.chance(0.1):
            group = (
                wire_format.field(40, 3)
                + wire_format.field(2, 2, b"\xff")
                + wire_format.field(40, 4)
            )
            parts += self.random.sample(
                [
                    group,
                    wire_format.field(2, 5, b"four"),
                    wire_format.field(99, 0, b"\x01"),
                ],
                2,
            )
            self.random.shuffle(parts)
        data = b"".join(parts)
        corrupt = [
            None,
            b"",
            data[:-1],
            data + b"\x00",
            data + b"\x0c",
            data + wire_format.field(2, 2, b"\xc0\xaf"),
        ]
        return self.random.choice(corrupt) if self.chance(0.06) else data

    def envelope(self) -> dict:
        message = self.random.choice([SNAPSHOT, *PAYLOADS, TRADE])
        stream = (
            message.stream
            if self.chance(0.95)
            else self.random.choice(["Trade", "trades", "heartbeat", ""])
        )
        key = {
            "stream": stream,
            "pan": self.random.choice(["p", "p", "trade", "account_snapshot"]),
        }
        value_type = message if self.chance(0.97) else self.random.choice(PAYLOADS)
        return {
            "key": self.payload(key, KEY),
            "value": self.payload(self.record(value_type), value_type),
        } | self.arrival()

    def arrival(self) -> dict:
        return {
            "src_time": (self.second() + self.random.choice([0, 0, 60, 600])) * 10**6
            + self.random.randrange(2)
        }

    def json_text(self, row: dict | None) -> str | None:
        fields = {
            name: value for name, value in (row or {}).items() if value is not None
        }
        if "data" in fields:
            fields["data"] = [
                x if x is None or math.isfinite(x) else json.dumps(x)
                for x in row["data"]
            ]
        text = json.dumps(
            fields | self.random.choice([{}, {"Code": [{}]}]),
            indent=self.random.choice([None, 1]),
        )
        return (
            self.random.choice([None, "", "null", "17", "prose", text[:-1]])
            if self.chance(0.1)
            else text
        )


def generate_edge_case_tables(seed: int) -> dict[str, pa.Table]:
    gen = _RecordGenerator(seed)
    envelopes = [gen.envelope() | gen.position() for _ in range(900)]
    envelopes += [
        row | gen.position() | gen.arrival()
        for row in gen.random.choices(envelopes[:40], k=80)
    ]
    replays = {}
    for row in gen.random.sample(envelopes, 200):
        replay = row if gen.chance(0.5) else row | gen.envelope()
        replay = replay | {
            "src_offset": row["src_offset"] + gen.random.choice([0, 0, 1, -1])
        }
        replays[replay["src_partition"], replay["src_offset"]] = replay
    json_reports = [
        report
        | {"rows": report.get("rows") and list(map(gen.json_text, report["rows"]))}
        for report in gen.history(INSTRUMENT, 80)
    ]
    tables = {
        "envelopes": (envelopes, ENVELOPE_SCHEMA),
        "envelope_replays": (gen.repeated(list(replays.values())), ENVELOPE_SCHEMA),
        "snapshot_records": (
            gen.repeated(gen.history(SNAPSHOT, 700)),
            record_schema(SNAPSHOT),
        ),
        "trade_records": (gen.repeated(gen.history(TRADE, 1200)), record_schema(TRADE)),
        "instrument_records": (
            gen.repeated(gen.history(INSTRUMENT, 400)),
            record_schema(INSTRUMENT),
        ),
        "instrument_json": (gen.repeated(json_reports), JSON_REPORT_SCHEMA),
    }
    return {
        name: pa.Table.from_pylist(rows, to_arrow_schema(schema))
        for name, (rows, schema) in tables.items()
    }


def write_edge_case_tables(folder: Path, seed: int) -> None:
    for name, table in generate_edge_case_tables(seed).items():
        pq.write_table(table, folder / f"{name}.parquet")
