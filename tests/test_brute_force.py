"""Test graph, name matching and basket operators against brute-force Python implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starmart.operators import baskets as baskets_module
from starmart.operators import matching
from starmart.operators.baskets import Baskets
from starmart.operators.graphs import connected_components, roll_up_hierarchy
from starmart.operators.matching import find_identity_clusters, find_similar_names
from starmart.runtime.workspace import materialize
from tests.support import assert_same_rows, make_dataframe


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, costs[0] = costs[0], i
        for j, y in enumerate(b, 1):
            diagonal, costs[j] = costs[j], min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (x != y)
            )
    return costs[-1]


def test_similar_names(spread_out):
    # A tiny alphabet produces many near matches. Also include long names edited at each end.
    rng = random.Random(3)
    long_name = "xyz" * 40
    names = [
        "".join(rng.choices("abЖж😀é\n .", k=rng.randrange(5))) for _ in range(150)
    ]
    names += [
        long_name,
        long_name[1:],
        long_name[:-1],
        long_name + "😀",
        "q" + long_name[1:],
        "NULL",
        "Unknown Value",
        "nul",
    ]
    normalized_names = {
        n: normalized
        for n, name in enumerate(names)
        if (normalized := re.sub("[ .,]", "", name.lower()))
        not in ("", "null", "unknownvalue")
    }
    pairs = [
        (a, b, edit_distance(normalized_names[a], normalized_names[b]))
        for a, b in combinations(normalized_names, 2)
    ]
    customers = make_dataframe(
        spread_out, "Id bigint, CompanyName string", [*enumerate(names), (-1, None)]
    )
    assert_same_rows(
        find_similar_names(customers, block_size=2), [p for p in pairs if p[2] <= 1]
    )


@pytest.fixture
def stored_by(monkeypatch):
    """Return a function that patches a module to record the tables it materializes, by label."""

    def capture_tables(module):
        tables = {}

        def materialize_spy(df, label):
            tables[label] = materialize(df, label)
            return tables[label]

        monkeypatch.setattr(module, "materialize", materialize_spy)
        return tables

    return capture_tables


def test_repeated_characters_do_not_create_hot_key(spread_out, stored_by):
    tables = stored_by(matching)
    repeated_chars = "a" * 100_000
    names = list(
        enumerate([repeated_chars, repeated_chars + "a", repeated_chars + "b"])
    )
    customers = make_dataframe(spread_out, "Id bigint, CompanyName string", names)
    assert_same_rows(find_similar_names(customers), [(0, 1, 1), (0, 2, 1), (1, 2, 1)])
    variants = tables["name-variants"]
    assert variants.groupBy("Blanked", "Place").count().filter("count > 2").isEmpty()
    assert variants.filter("NOT Repeats").count() == 4


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, n) for n in range(1001, 1100)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    members = defaultdict(set)
    edges = make_dataframe(
        spark, "A bigint, B bigint", [*chain, *star, *cycle, (5000, 5000)]
    )
    for node, component in connected_components(edges).collect():
        members[component].add(node)
    expected = [{-1, -2, -3}, set(range(201)), set(range(1000, 1100)), {5000}]
    assert sorted(members.values(), key=min) == expected


def test_identity_clusters_do_not_match_name_to_phone(spark):
    # Synthetic customers.
    rows = [
        (3, "A. B", "1-2"),
        (2, "ab", "34"),
        (1, "c", "(3) 4"),
        (4, "12", "n/a"),
        (5, None, ""),
    ]
    customers = make_dataframe(
        spark, "Id bigint, CompanyName string, Phone string", rows
    )
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    assert_same_rows(find_identity_clusters(customers), expected)


def test_hierarchy_rollup_handles_deep_chains_and_cycles(spark):
    rng = random.Random(5)
    parents = {0: None, 200: 999, 201: 201}
    parents |= {n: n - 1 for n in range(1, 70)}
    for first, size in ((100, 2), (110, 4), (120, 37)):
        parents |= {first + n: first + (n + 1) % size for n in range(size)}
    parents |= {-n: -n + 1 if n > 1 else 111 for n in range(1, 20)}
    for node in range(300, 400):
        parents[node] = rng.choice(list(parents))

    depth_and_root, subtrees = {}, defaultdict(list)
    for node in parents:
        path = [node]
        while (next_parent := parents[path[-1]]) in parents and next_parent not in path:
            path.append(next_parent)
        depth_and_root[node] = (
            (None, None) if next_parent in path else (len(path) - 1, path[-1])
        )
        for ancestor in path:
            subtrees[ancestor].append(node)

    rows = [(node, parent, 1, node) for node, parent in parents.items()]
    nodes = make_dataframe(
        spark, "Node bigint, Parent bigint, Size bigint, Worth bigint", rows
    )
    expected = [
        (node, *depth_and_root[node], len(subtree), sum(subtree))
        for node, subtree in subtrees.items()
    ]
    assert_same_rows(roll_up_hierarchy(nodes, ["Size", "Worth"]), expected)


@pytest.fixture(scope="module")
def orders():
    rng = random.Random(8)
    products = range(-3, 13)
    popularity = [1 / rank for rank in range(1, 17)]
    baskets = [
        rng.choices(products, popularity, k=rng.randrange(1, 12)) for _ in range(40)
    ]
    return [*baskets, list(products), [99]]


@pytest.mark.parametrize(
    "max_size", [1, 5, 100], ids=["all oversized", "mixed", "none oversized"]
)
def test_itemset_support_is_exact_for_any_basket_size(spark, orders, max_size):
    support = Counter(
        itemset
        for basket in map(set, orders)
        for size in range(1, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    frequent_itemsets = {
        itemset: count for itemset, count in support.items() if count >= 4
    }
    lines = [
        (order, product) for order, basket in enumerate(orders) for product in basket
    ]
    lines = make_dataframe(
        spark, "OrderId bigint, ProductId bigint", [*lines, (None, 1), (777, None)]
    )
    baskets = Baskets(lines, min_orders=4, max_size=max_size, max_stems=12)

    pairs = [
        (*s, n, support[s[:1]], support[s[1:]])
        for s, n in frequent_itemsets.items()
        if len(s) == 2
    ]
    lifts = [(a, b, n, x, y, n * len(orders) / (x * y)) for a, b, n, x, y in pairs]
    assert_same_rows(baskets.pairs_with_lift(), lifts)
    bundles = [
        (",".join(map(str, s)), len(s), n)
        for s, n in frequent_itemsets.items()
        if len(s) > 2
    ]
    assert max(size for _, size, _ in bundles) >= 4
    assert_same_rows(baskets.bundles(), bundles)


def test_full_catalog_basket_is_not_exploded_into_pairs(spark):
    """Generating its 200 million pairs would take minutes, but it must still count toward support."""
    products = spark.range(20_000).selectExpr("id AS ProductId")
    lines = products.selectExpr(
        "explode(array(-1, ProductId div 2)) AS OrderId", "ProductId"
    )
    pairs = (
        Baskets(lines, min_orders=2)
        .pairs_with_lift()
        .select("ProductA", "ProductB", "Orders")
    )
    assert_same_rows(pairs, [(n, n + 1, 2) for n in range(0, 20_000, 2)])


def test_oversized_baskets_do_not_lower_support_threshold_for_other_products(
    spark, stored_by
):
    tables = stored_by(baskets_module)
    rng = random.Random(1)
    regular_baskets = [
        [*rng.sample(range(2, 400), 8), *([0, 1] if n < 9 else [])] for n in range(900)
    ]
    baskets = [*regular_baskets, *[range(100, 112)] * 4]
    lines = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    frequent_pairs = [(*pair, count) for pair, count in counts.items() if count >= 5]

    actual = Baskets(
        make_dataframe(spark, "OrderId bigint, ProductId bigint", lines), 5, max_size=10
    )
    assert_same_rows(
        actual.pairs_with_lift().select("ProductA", "ProductB", "Orders"),
        frequent_pairs,
    )
    assert tables["candidate-pairs"].count() == len(frequent_pairs) < len(counts) / 100
