"""Test plans on small inputs against hand-computed expected results."""

import pytest

from deskwatch.messages import INSTRUMENT, SNAPSHOT, TRADE
from deskwatch.plans.catalog import PLANS
from tests.build import timestamp_at, envelopes, records
from tests.compare import assert_same_rows

TABLES = {
    "snapshots": ("snapshot_records", records, SNAPSHOT),
    "trades": ("trade_records", records, TRADE),
    "reports": ("instrument_records", records, INSTRUMENT),
    "topic": ("envelopes", envelopes, TRADE),
    "replays": ("envelope_replays", envelopes, TRADE),
}


def rows(field_names, *values, **defaults):
    return [defaults | dict(zip(field_names.split(), row)) for row in values]


def make_report(second, columns, instance="a", **values_by_code):
    report_rows = [
        {"code": code, "data": data} for code, data in values_by_code.items()
    ]
    return {
        "at": second,
        "instance": instance,
        "columns": columns.split(),
        "rows": report_rows,
    }


# Plan name -> (input tables, output columns to compare, expected rows).
EXAMPLES = {
    "pnl_drawdown_daily": (
        {
            "snapshots": rows(
                "at daily_pnl",
                (0, 1),
                (1, 10),
                (2, 10),
                (3, 4),
                (4, 12),
                (5, 6),
                (6, 11),
            )
        },
        "max_drawdown peak_pnl peak_time trough_time",
        [(6.0, 10.0, timestamp_at(1), timestamp_at(3))],
    ),
    "cash_change_1m": (
        {"snapshots": rows("at cash", (0, 10), (59, 20), (600, 12))},
        "time cash previous_time cash_change",
        [
            (timestamp_at(0), 15.0, None, None),
            (timestamp_at(600), 12.0, timestamp_at(0), -3.0),
        ],
    ),
    "firm_return_1m": (
        {
            "snapshots": rows(
                "instance daily_pnl total_value",
                ("a", 2, 100),
                ("a", 6, 300),
                ("b", -1, 100),
            )
        },
        "accounts daily_pnl total_value return_ratio worst_instance",
        [(2, 3.0, 300.0, 0.01, "b")],
    ),
    "order_slippage": (
        {
            "trades": rows(
                "order_ref direction price volume",
                ("o", "buy", 100, 1),
                ("o", " BUY", 104, 1),
                ("p", "sell", 98, 2),
            )
        },
        "order_ref fills avg_price window_price slippage_bps",
        [("o", 2, 102.0, 100.0, 200.0), ("p", 1, 98.0, 100.0, 200.0)],
    ),
    "net_flow_15m": (
        {
            "trades": rows(
                "at direction value",
                (0, "buy", 10),
                (1, "Sell ", 4),
                (2, None, 1),
                (900, "sell", 9),
            )
        },
        "time bought sold other net running_net",
        [
            (timestamp_at(0), 10.0, 4.0, 1.0, 6.0, 6.0),
            (timestamp_at(900), 0.0, 9.0, 0.0, -9.0, -3.0),
        ],
    ),
    "price_bars_15m": (
        {
            "trades": rows(
                "at price volume",
                (5, 9, 1),
                (1, 4, 1),
                (5, 6, 1),
                (3, 2, 2),
                (4, 99, 0),
                code="X",
            )
        },
        "open_price high_price low_price close_price fills volume vwap",
        [(4.0, 9.0, 2.0, 6.0, 4, 5.0, 4.6)],
    ),
    "top_codes_30m": (
        {
            "trades": rows(
                "code value",
                ("F", 1),
                ("E", 1),
                ("D", 2),
                ("C", 3),
                ("B", 3),
                ("A", 4),
                ("A", 6),
            )
        },
        "place code share",
        [(1, "A", 0.5), (2, "B", 0.15), (3, "C", 0.15), (4, "D", 0.1), (5, "E", 0.05)],
    ),
    "turnover_30m": (
        {
            "trades": rows("at value", (0, 70), (1, -10), (1800, 5)),
            "snapshots": rows(
                "market_type total_value", ("stock", 10), ("stock", 30), ("bond", 100)
            ),
        },
        "time traded_value capital turnover",
        [(timestamp_at(0), 60.0, 120.0, 0.5), (timestamp_at(1800), 5.0, None, None)],
    ),
    "trades_with_account_state": (
        {
            "trades": rows("at instance", (4, "a"), (5, "a"), (99, "a"), (6, "b")),
            "snapshots": rows("at cash", (5, 1), (5, 2), (50, 3), (100, 4)),
        },
        "time snapshot_time cash",
        [
            (timestamp_at(4), None, None),
            (timestamp_at(5), timestamp_at(5), 2.0),
            (timestamp_at(99), timestamp_at(50), 3.0),
            (timestamp_at(6), None, None),
        ],
    ),
    "position_history": (
        {
            "reports": [
                make_report(second, "real_position", **positions)
                for second, positions in enumerate(
                    [
                        {"X": [5]},
                        {"X": [5], "Y": [0]},
                        {"X": [7]},
                        {"Y": [-1]},
                        {"X": [7]},
                    ]
                )
            ]
        },
        "code valid_from valid_to real_position",
        [
            ("X", timestamp_at(0), timestamp_at(2), 5.0),
            ("X", timestamp_at(2), timestamp_at(3), 7.0),
            ("Y", timestamp_at(3), timestamp_at(4), -1.0),
            ("X", timestamp_at(4), None, 7.0),
        ],
    ),
    "position_trade_reconciliation": (
        {
            "reports": [
                make_report(0, "real_position", X=[5], Y=[2]),
                make_report(10, "real_position", X=[8]),
            ],
            "trades": rows(
                "at code volume",
                (0, "X", 9),
                (10, "X", 3),
                (6, "Z", 4),
                direction="buy",
            )
            + rows("at code volume", (5, "Y", 1), direction="sell"),
        },
        "code from_time to_time position_change net_volume",
        [
            ("Y", timestamp_at(0), timestamp_at(10), -2.0, -1.0),
            ("Z", timestamp_at(0), timestamp_at(10), 0.0, 4.0),
        ],
    ),
    "position_break_episodes": (
        {
            "reports": [
                make_report(second, "real_position server_position", X=positions)
                for second, positions in enumerate(
                    [[1, 1], [1, 3], [4], [6, 1], [2, 2], [0, 1]]
                )
            ]
        },
        "episode started resolved reports max_gap",
        [
            (1, timestamp_at(1), timestamp_at(4), 2, 5.0),
            (2, timestamp_at(5), None, 1, 1.0),
        ],
    ),
    "position_gap_1m": (
        {
            "reports": [
                make_report(
                    0,
                    "target_position real_position",
                    Z=[1, 4],
                    Y=[5, 2],
                    X=[2, 2],
                    W=[1],
                )
            ]
        },
        "positions off_target mean_gap max_gap worst_code",
        [(3, 2, 2.0, 3.0, "Y")],
    ),
    "closing_exposure_by_code": (
        {
            "reports": [
                make_report(0, "market_value", X=[99], Y=[1]),
                make_report(1, "market_value", X=[30]),
                make_report(0, "market_value", "b", X=[-10]),
            ]
        },
        "code holders long_value short_value top_share",
        [("X", 2, 30.0, -10.0, 0.75)],
    ),
    "offset_gap_audit": (
        {
            "topic": rows("src_offset at", (3, 0), (4, 1), (9, 2), (11, 3)),
            "replays": rows("src_offset", (4,), (5,), (5,), (8,), (12,)),
        },
        "first_missing last_missing missing recoverable time_before time_after",
        [
            (5, 8, 4, 2, timestamp_at(1), timestamp_at(2)),
            (10, 10, 1, 0, timestamp_at(2), timestamp_at(3)),
        ],
    ),
    "lateness_loss_profile": (
        {"topic": rows("at", (1000,), (990,), (989,), (300,), (1001,))},
        "allowance_s records late_records windows_hit",
        [
            (0, 5, 3, 2),
            (10, 5, 2, 2),
            (60, 5, 1, 1),
            (600, 5, 1, 1),
            (3600, 5, 0, 0),
            (86400, 5, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory, all_at_once):
    root = tmp_path_factory.mktemp("examples")

    def check_plan(name):
        inputs, columns, expected = EXAMPLES[name]
        for input_name, input_rows in inputs.items():
            table_name, build_df, message_type = TABLES[input_name]
            build_df(spark, message_type, input_rows).coalesce(1).write.parquet(
                f"{root}/{name}/{table_name}.parquet"
            )
        assert_same_rows(
            PLANS[name](spark, f"{root}/{name}").select(columns.split()), expected
        )

    return all_at_once(test_plan_on_a_worked_example, check_plan)


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_on_a_worked_example(outcomes, name):
    outcomes[name].result()
