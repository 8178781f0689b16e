"""Source tables for tests. All names, addresses, phone numbers and malformed text are synthetic."""

import random
from datetime import date, datetime, timedelta

# A dataset small enough to verify by hand. Order 10 ships on its due date, 11 is late and repeats a
# product, 12 is unshipped, 13 has an unknown customer, and 14 has an empty region.
SMALL_SHOP = {
    "Customer": [
        (1, "Alpha Ltd", None, None),
        (2, "Beta SA", None, None),
        (3, None, None, None),
    ],
    "Employee": [(1, "Ng", None, None, None), (2, "Roy", None, 1, None)],
    "Shipper": [(1, "Swift", None), (2, "Steady", None), (3, "Idle", None)],
    "Supplier": [(1, "North Farm", None), (2, "South Mill", None)],
    "Product": [
        (1, "Tea", 1, 11, 5, 20, 10),
        (2, "Rice", 1, 22, 10, 10, 10),
        (3, "Salt", 2, 6, None, 0, 5),
    ],
    "Order": [
        (10, 1, 1, "1999-09-30", "1999-10-10", "1999-10-10", 1, 10, "Isles", "UK"),
        (11, 2, 2, "1999-10-01", "1999-10-11", "1999-10-12", 2, 7, "Americas", "USA"),
        (12, 1, 1, "1999-10-15", "1999-10-25", None, 1, 3, "Isles", "UK"),
        (13, 99, 2, "1999-10-20", "1999-10-30", "1999-10-21", 2, 4, "Americas", "USA"),
        (14, 3, 2, "2000-01-02", "2000-01-12", "2000-01-05", 2, 5, "", "Atlantis"),
    ],
    "OrderDetail": [
        (1, 10, 1, 10, 2, 0),
        (2, 10, 2, 20, 1, 0.1),
        (3, 11, 3, 5, 4, 0.25),
        (4, 11, 3, 5, 6, 0),
        (5, 11, 1, 10, 1, 0),
        (6, 12, 2, 20, 3, 0),
        (7, 13, 1, 10, 5, 0),
        (8, 14, 3, 5, 2, 0.5),
    ],
    "CustomerDemographic": [("CAFE", "Cafés")],
    "CustomerSegment": [(1, 1, "CAFE")],
    "CountryCodes": [
        (0, "GBR", "United Kingdom"),
        (1, "UMI", "United States Minor Outlying Islands"),
        (2, "USA", "United States"),
    ],
}

_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    "Unknown Value",
    "Missing Value",
    "é",
    "é",
    "😀",
    "￮",
]
_EDGE_CASE_DATES = [
    *_EDGE_CASE_STRINGS,
    *(
        "2023-02-29",
        "2024-02-29",
        "2024-1-5",
        "05/04/2023",
        "20240105",
        "２０２４-01-05",
    ),
    *(
        "2024-01-05 ",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 10:00:00",
        "2024-01-05T",
    ),
    *(
        "1899-12-31",
        "2101-01-01",
        "9999-12-31",
        "0000-00-00",
        "2024-13-01",
        "2024",
        "+2024-01-05",
    ),
]


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with frequent data quality issues of every kind.

    Values have low cardinality, so duplicates and ties are common. Ids include -1, which collides
    with the null fill value, and both ends of the 64-bit range. Load numbers have gaps and are not
    in chronological order.
    """
    rng = random.Random(seed)

    def sample_value(typical_values, edge_cases, edge_case_rate=0.1):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )

    def make_ids(count):
        return [-1, 0, -(2**63), 2**63 - 3, *range(5, count + 1)]

    def sample_foreign_key(parent_ids):
        return sample_value(parent_ids, [None, 777], 0.06)

    def sample_text(*typical_values):
        return sample_value(typical_values, _EDGE_CASE_STRINGS, 0.2)

    def sample_date(offset, edge_case_rate, *extra_edge_cases):
        iso_date = (date(2023, 11, 1) + timedelta(days=offset)).isoformat()
        return sample_value(
            [iso_date], [*_EDGE_CASE_DATES, *extra_edge_cases * 4], edge_case_rate
        )

    def sample_units():
        return sample_value(range(6), [None, -1, -3, 2**31 - 5, 5 - 2**31], 0.2)

    def sample_price():
        return sample_value([0.05, 0.25, 1.5, 9.99], [None, 0, -1, -2.5, 99_999.99])

    def make_table(keys, make_values):
        rows = [(key, *make_values()) for key in keys]
        for index in rng.sample(range(len(rows)), len(rows) // 15 + 1):
            rows[index] = (rows[index][0], *rng.choice(rows)[1:])
        rng.shuffle(rows)
        return rows

    def make_snapshots(current_rows, make_values, loads):
        rows = []
        for row in [*current_rows, (555, *make_values()), (-555, *make_values())]:
            index = rng.randrange(1, len(row))
            new_row = (row[0], *make_values())
            versions = [
                row,
                row,
                new_row,
                (*row[:index], new_row[index], *row[index + 1 :]),
            ]
            with_nulls = (
                None if value in (-1, "Unknown Value") else value for value in row[1:]
            )
            versions.append((row[0], *with_nulls))
            for load in loads:
                rows += [(*rng.choice(versions), *load)] * rng.choice(
                    [0, 1, 1, 1, 1, 1, 1, 2]
                )
        rng.shuffle(rows)
        return rows

    order_ids = make_ids(160)
    product_ids = make_ids(14)
    customer_ids = make_ids(40)
    employee_ids = make_ids(30)
    supplier_ids = make_ids(9)
    shipper_ids = make_ids(8)
    customer_types = ["CAFE", "cafe", "CAFE ", "", "Unknown Value", "😀", "￮", "HOTEL"]

    def make_order():
        order_day = rng.choice(
            [rng.randrange(430), rng.randrange(5), 400 + rng.randrange(5)]
        )
        return (
            sample_foreign_key(customer_ids),
            sample_foreign_key(employee_ids),
            sample_date(order_day, 0.15),
            sample_date(
                order_day + rng.randrange(-2, 6), 0.15, "1900-01-01", "2100-12-31"
            ),
            sample_date(
                order_day + rng.randrange(-1, 8),
                0.35,
                None,
                None,
                None,
                "1900-01-01",
                "2100-12-31",
            ),
            sample_foreign_key(shipper_ids),
            sample_value(
                [0.01, 0.1, 7, 33.33], [None, 0, -1, -0.07, 9_999_999_999.99], 0.2
            ),
            sample_text("North", "north", "North "),
            sample_text(
                "UK", "United Kingdom", "uk", "GBR", "Niger", "an", "%", "N.ger", "Ré"
            ),
        )

    def make_product():
        return (
            sample_text("Tea", "Rice"),
            sample_foreign_key(supplier_ids),
            sample_price(),
            sample_units(),
            sample_units(),
            sample_units(),
        )

    def make_order_line():
        quantity = sample_value([1, 2, 3], [None, 0, 0, -1, -2, 70_000], 0.25)
        discount = sample_value([0, 0.05, 0.1, 0.5], [None, -1, 1, 25])
        return (
            sample_foreign_key(order_ids[:140]),
            sample_foreign_key([*product_ids, *product_ids[:4] * 5]),
            sample_price(),
            quantity,
            discount,
        )

    def make_customer():
        name = "".join(rng.choices("aAbЖж😀 .,", k=rng.randrange(1, 6)))
        return (
            sample_text(name),
            sample_text("1 Quay"),
            sample_text("n/a", f"555-{rng.randrange(25)}", "(555) 1"),
        )

    tables = {
        "Order": make_table(order_ids, make_order),
        "Product": make_table(product_ids, make_product),
        "OrderDetail": make_table(make_ids(1100), make_order_line),
        "Customer": make_table(customer_ids, make_customer),
        "Supplier": make_table(
            supplier_ids,
            lambda: (sample_text("Farm", "Mill", "Dairy"), sample_text("Oslo", "Lima")),
        ),
        "Employee": make_table(
            employee_ids,
            lambda: (
                sample_text("Ng", "Roy"),
                sample_text("Al", "Bo"),
                sample_foreign_key(employee_ids),
                sample_text("x" * 999),
            ),
        ),
        "Shipper": make_table(
            shipper_ids,
            lambda: (sample_text("Swift", "Steady"), sample_text(*"ABCDEFGH")),
        ),
        "CustomerDemographic": make_table(
            customer_types, lambda: (sample_text(str(rng.random())),)
        ),
        "CustomerSegment": make_table(
            make_ids(70),
            lambda: (
                sample_foreign_key(customer_ids),
                sample_text(*customer_types, "NONE"),
            ),
        ),
        "CountryCodes": [
            (7, "NGA", "Nigeria"),
            (9, "NER", "Niger"),
            (-3, "BAN", "Banana Isles"),
            (2, "GBR", "United Kingdom"),
            (4, "an", "Réunion 😀"),
            (5, "", ""),
        ],
    }
    loads = [
        (-2, datetime(2023, 11, 2, 23, 59)),
        (3, datetime(2024, 9, 1)),
        (10, datetime(2024, 5, 1, 12)),
        (11, datetime(2024, 12, 7)),
    ]
    tables["OrderSnapshots"] = make_snapshots(tables["Order"], make_order, loads[:3])
    tables["ProductSnapshots"] = make_snapshots(tables["Product"], make_product, loads)
    return tables
