"""Test the operators that avoid all-pairs joins against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations, product

import pytest

from deskwatch.messages import INSTRUMENT, TRADE
from deskwatch.operators.components import connected_components
from deskwatch.operators.crossing import crossing_groups
from deskwatch.operators.overlap import closest_peers
from tests.build import create_df, records, work_done
from tests.compare import assert_same_rows


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 500)),
        (600, 601),
        (601, 602),
        (602, 600),
    ]
    components = [path, [999, *range(400, 500)], [600, 601, 602]]
    result = connected_components(create_df(spark, "a int, b int", edges * 2))
    assert_same_rows(
        result,
        [(node, min(component)) for component in components for node in component],
    )


def test_crossing_groups_match_brute_force_with_skewed_deals_and_identical_accounts(
    spark,
):
    rng = random.Random(1)
    instances = [f"i{n:03}" for n in range(700)]
    deals = [rng.sample(instances, 650) for _ in range(3)] + [
        rng.choices(instances, k=5) for _ in range(300)
    ]
    deal_parties = [
        [(instance, rng.choice(["buy", "sell"])) for instance in group]
        for group in deals
    ]
    for group in (["alone"], ["twin1", "twin2", "twin3"]):
        deal_parties += [list(product(group, ["buy", "sell"]))] * 3
    deal_parties += [[("a", "buy"), ("b1", "sell"), ("b2", "sell")]] * 3 + [
        list(product("xy", ["buy", "sell"]))
    ] * 2
    crossing_counts = Counter(
        pair
        for parties in deal_parties
        for pair in {
            (a, b)
            for (a, side_a), (b, side_b) in permutations(parties, 2)
            if a != b and side_a != side_b
        }
    )
    partners = defaultdict(set)
    for (instance, partner), count in crossing_counts.items():
        if count >= 3:
            partners[instance].add(partner)
    expected, unvisited = [], set(partners)
    while unvisited:
        group = frontier = {unvisited.pop()}
        while frontier := set().union(*map(partners.get, frontier)) - group:
            group = group | frontier
        expected += [
            (instance, len(partners[instance]), min(group), len(group))
            for instance in group
        ]
        unvisited -= group
    rows = [
        {
            "at": second,
            "instance": instance,
            "direction": side,
            "code": "X",
            "price": 5,
            "volume": 1,
        }
        for second, parties in enumerate(deal_parties)
        for instance, side in parties
    ]
    assert_same_rows(crossing_groups(records(spark, TRADE, rows)), expected)


@pytest.mark.parametrize(
    "stakes", [[1.0], [1.0, 2.0, -2.0], [int(1.4**power) / 8 for power in range(40)]]
)
def test_closest_peers_match_brute_force_with_skewed_codes_and_ties(
    spark, small_slices, stakes
):
    rng = random.Random(2)
    portfolios = {
        f"i{n}": {
            f"c{int(rng.paretovariate(0.8))}": rng.choice(stakes)
            for _ in range(1 + n % 6)
        }
        for n in range(250)
    }
    expected = []
    for name, holdings in portfolios.items():
        overlaps = {
            peer: [
                min(abs(value), abs(other[code]))
                for code, value in holdings.items()
                if value * other.get(code, 0) > 0
            ]
            for peer, other in portfolios.items()
        }
        ranked = sorted(
            (-sum(shared), peer, len(shared))
            for peer, shared in overlaps.items()
            if shared and peer != name
        )
        expected += [
            (name, "stock", rank, peer, n, -total)
            for rank, (total, peer, n) in enumerate(ranked[:3], 1)
        ]
    reports = [
        {
            "instance": name,
            "columns": ["market_value"],
            "rows": [{"code": c, "data": [v]} for c, v in holdings.items()],
        }
        for name, holdings in portfolios.items()
    ]
    assert_same_rows(
        closest_peers(records(spark, INSTRUMENT, reports), block_size=8), expected
    )


def test_crossing_groups_do_not_shuffle_all_pairs_for_large_deals(spark):
    rng = random.Random(3)
    deal_terms = {"code": "X", "price": 5, "volume": 1}
    rows = [
        {"at": deal, "instance": f"i{n}", "direction": rng.choice(["buy", "sell"])}
        | deal_terms
        for deal in range(12)
        for n in rng.sample(range(2000), 1000)
    ]
    with work_done(spark) as metrics:
        total_partners = sum(
            row.partners
            for row in crossing_groups(records(spark, TRADE, rows)).collect()
        )
    assert total_partners > 500_000 and 0 < metrics["rows_shuffled"] < 15 * len(rows)


def test_closest_peers_shuffle_bytes_scale_linearly_with_codes_per_account(spark):
    def measure_shuffle_bytes(num_codes):
        rng = random.Random(4)
        portfolios = (
            [{"code": f"c{code}", "data": [rng.random()]} for code in range(num_codes)]
            for _ in range(300)
        )
        reports = [
            {"instance": f"i{n}", "columns": ["market_value"], "rows": rows}
            for n, rows in enumerate(portfolios)
        ]
        with work_done(spark) as metrics:
            assert (
                closest_peers(
                    records(spark, INSTRUMENT, reports), block_size=128
                ).count()
                == 900
            )
        return metrics["bytes_shuffled"]

    assert measure_shuffle_bytes(100) < 2.3 * measure_shuffle_bytes(50)
