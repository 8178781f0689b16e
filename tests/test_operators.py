"""Edge case tests for individual operators."""

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.functions.labels import sales_label, share_label
from starmart.jobs.specs import load_spec_sql
from starmart.operators.allocation import allocate_freight
from starmart.operators.changes import (
    find_changed_rows,
    compute_upserts_and_deletes,
    find_singleton_rows,
)
from starmart.operators.cleaning import fill_missing_values
from starmart.operators.countries import with_country_code
from starmart.operators.duplicates import without_duplicates
from starmart.operators.joins import null_safe_natural_join
from starmart.operators.ordering import (
    with_row_number,
    with_running_total,
    with_surrogate_key,
)
from starmart.sources.catalog import read_tables
from starmart.sources.countries import load_iso_countries
from tests.datasets import SMALL_SHOP
from tests.support import assert_matches_sql, assert_same_rows, make_dataframe


def test_parse_date_accepts_only_strict_iso_dates_in_range(spark):
    valid = ["1900-01-01", "2000-02-29", "2100-12-31"]
    # Synthetic invalid values.
    invalid = [
        *(
            None,
            "",
            "1899-12-31",
            "2101-01-01",
            "1900-02-29",
            "2023-4-5",
            "2023-04",
            "05/04/2023",
        ),
        *(
            "2023-04-05 ",
            "2023-04-05\n",
            "2023-04-05 10:00",
            "2023-04-5 ",
            "２０２３-04-05",
        ),
    ]
    df = make_dataframe(spark, "Text string", [(text,) for text in valid + invalid])
    assert_same_rows(
        df.filter(parse_date("Text").isNotNull()), [(text,) for text in valid]
    )


def test_labels_round_half_to_even(spark):
    amounts = {
        "0.125": "0.12",
        "0.135": "0.14",
        "0.1251": "0.13",
        "-0.125": "-0.12",
        "0": "0.00",
        "123456789012.5": "123456789012.50",
    }
    df = make_dataframe(spark, "Text string", [(text,) for text in amounts])
    labels = df.selectExpr("CAST(Text AS decimal(38,4)) AS Amount").select(
        sales_label("Amount")
    )
    assert_same_rows(labels, [(f"Total Sales: {text}",) for text in amounts.values()])

    counts = [(1, 32), (3, 32), (1, 3), (5, 5), (0, 5), (0, 0)]
    shares = make_dataframe(spark, "Part bigint, Whole bigint", counts)
    expected = ["1 (3.12%)", "3 (9.38%)", "1 (33.33%)", "5 (100.0%)", "0 (0.0%)", None]
    labels = shares.select(share_label(F.col("Part"), F.col("Whole")))
    assert_same_rows(labels, [(text,) for text in expected])


def test_fills_missing_values_by_type_and_preserves_dtypes(spark):
    schema = "a string, b string, c string, d int, e decimal(4,2), f double, g boolean, h date"
    df = make_dataframe(spark, schema, [(None, "", " ", None, None, None, None, None)])
    assert fill_missing_values(df).dtypes == df.dtypes
    expected = [("Unknown Value", "Missing Value", " ", -1, -1, -1, None, None)]
    assert_same_rows(fill_missing_values(df), expected)


def test_key_only_table_has_no_duplicates(spark):
    assert (
        without_duplicates(make_dataframe(spark, "Id int", [(1,), (2,)])).count() == 2
    )


def test_diff_drops_duplicate_rows_unless_old_table_is_missing(spark):
    new_df = make_dataframe(spark, "x int", [(1,), (2,), (2,), (3,), (None,)])
    old_df = make_dataframe(spark, "x int", [(1,), (4,), (None,)])
    assert_same_rows(find_singleton_rows(new_df, old_df), [(3, "new"), (4, "old")])
    assert find_singleton_rows(new_df, None).count() == 5
    assert find_singleton_rows(new_df, old_df.limit(0)).count() == 3


def test_change_detection_is_null_safe(spark):
    schema = "Key int, a string, b string"
    new_df = make_dataframe(
        spark, schema, [(1, None, "x"), (2, None, "x"), (3, "", None)]
    )
    old_df = make_dataframe(
        spark, schema, [(1, None, "x"), (2, "x", None), (4, None, None)]
    )
    changes = find_changed_rows(new_df, old_df, "Key").select("Key", "Change")
    expected = [(2, "added"), (2, "removed"), (3, "added"), (4, "removed")]
    assert_same_rows(changes, expected)
    upserts = [(2, None, "x", False), (3, "", None, False), (4, None, None, True)]
    assert_same_rows(compute_upserts_and_deletes(new_df, old_df, ["Key"]), upserts)


def test_natural_join_matches_nulls_and_requires_shared_column(spark):
    left = make_dataframe(spark, "k string, l int", [(None, 1), ("", 2), ("a", 3)])
    right = make_dataframe(spark, "r int, K string", [(4, None), (5, "A")])
    assert_same_rows(null_safe_natural_join(left, right), [(None, 1, 4)])
    with pytest.raises(ValueError, match="No shared column"):
        null_safe_natural_join(left, right.drop("K"))


def test_country_lookup_prefers_first_match_over_exact_match(spark):
    expected = [
        ("USA", "USA", 1),
        ("United States", "UMI", 2),
        ("n", "GBR", 3),
        ("usa", None, 0),
        ("", None, 0),
        (None, None, 0),
    ]
    df = make_dataframe(spark, "Country string", expected)
    countries = make_dataframe(spark, "CountryCodes", SMALL_SHOP["CountryCodes"])
    assert_same_rows(with_country_code(df, countries), expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_follow_sort_order_regardless_of_partitioning(
    spread_out, partitions
):
    rng = random.Random(partitions)
    ids = [
        *range(200),
        -(2**63),
        2**63 - 1,
        *(rng.randrange(2**40, 2**62) for _ in range(50)),
    ]
    df = make_dataframe(spread_out, "Id bigint", [(n,) for n in ids]).repartition(
        partitions
    )
    assert_same_rows(
        with_surrogate_key(df, ["Id"], "Key", 10), enumerate(sorted(ids), 10)
    )


def test_surrogate_keys_order_strings_by_code_point(spread_out):
    ids = ["", " ", "B", "a", "é", "￮", "😀"]
    df = make_dataframe(spread_out, "Id string", [(text,) for text in reversed(ids)])
    assert_same_rows(with_surrogate_key(df, ["Id"], "Key"), enumerate(ids))


def test_row_numbers_and_running_totals_continue_across_partitions(spread_out):
    sorted_rows = sorted(
        ((n, n % 3 * 10 - 4) for n in range(300)), key=lambda row: (-row[1], row[0])
    )
    df = make_dataframe(spread_out, "Id int, Weight int", sorted_rows[::-1])
    order_by = [F.desc("Weight"), "Id"]
    totals = list(accumulate(weight for _, weight in sorted_rows))
    expected = [
        (*row, n + 1, totals[n], totals[-1]) for n, row in enumerate(sorted_rows)
    ]
    assert_same_rows(with_running_total(df, order_by, "Weight"), expected)
    assert_same_rows(
        with_row_number(df, order_by, "Position"), [row[:3] for row in expected]
    )


@pytest.mark.parametrize("max_lines", [1, 1000])
def test_allocations_sum_exactly_to_order_freight(spark, max_lines):
    orders = make_dataframe(
        spark, "Id bigint, Freight decimal(12,2)", [(1, 0.1), (2, -0.1), (3, None)]
    )
    lines = [
        *((1, 1, 1, "0.04"), (2, 1, 1, "0.03"), (3, 1, 1, "0.03"), (4, 1, -5, "0")),
        *((5, 2, 0, "-0.03"), (6, 2, None, "-0.03"), (7, 2, -1, "-0.04")),
        *((8, 3, 1, None), (9, 3, 2, None)),
    ]
    lines_df = make_dataframe(
        spark, "Id bigint, OrderId bigint, Quantity int", [*lines, (10, 4, 1)]
    )
    expected = [
        (line_id, order_id, amount and Decimal(amount))
        for line_id, order_id, _, amount in lines
    ]
    assert_same_rows(allocate_freight(orders, lines_df, max_lines), expected)


def test_freight_allocation_matches_spec_for_large_and_regular_orders(
    spread_out, awkward_dir
):
    tables = map(
        without_duplicates, read_tables(spread_out, awkward_dir, "Order", "OrderDetail")
    )
    allocated_df = allocate_freight(*tables, max_lines=6)
    assert_matches_sql(allocated_df, awkward_dir, load_spec_sql("freight_allocation"))


def test_country_lookup_with_default_iso_list(spark):
    expected = [
        ("Germany", "DEU"),
        ("USA", "USA"),
        ("United Kingdom", "GBR"),
        ("Atlantis", None),
    ]
    actual_df = with_country_code(
        make_dataframe(spark, "Country string", expected), load_iso_countries(spark)
    )
    assert_same_rows(actual_df.drop("Matches"), expected)
