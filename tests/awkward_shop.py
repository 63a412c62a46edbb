"""Generate a small random retail dataset of edge cases: nulls, blanks, ties, duplicates and skewed keys.

All names, addresses, emails and phone numbers, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import random
from pathlib import Path

from tests.support import update, write_extracts

VALID_DATES = [
    f"{day}/{year}"
    for year in (2019, 2021, 2022, 2023, 2024)
    for day in ("31/1", "1/6", "9/12")
]
EDGE_CASE_DATES = [
    None,
    "",
    "31/2/2022",
    "2022-03-05",
    "5/3/22",
    " 5/3/2022",
    "5/3/2022\n",
    "005/3/2022",
    "29/02/2024",
]
CUSTOMER_IDS = [
    *(f"C-{number}" for number in range(25)),
    None,
    "",
    "c-1",
    " C-2 ",
    "\tC-3",
    "c-30",
]
PRODUCT_IDS = [
    *(f"P-{number}" for number in range(20)),
    None,
    "",
    "p-1",
    " P-2 ",
    "p-30",
]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    0.004,
    0.005,
    -0.005,
    1.005,
    -1.005,
    0.125,
    2.675,
    19.99,
    -250.4449,
    1e-9,
    123456789012.5,
]

ORDER_VALUES = {
    "row_id": [None, *range(1, 150)],
    "order_id": [
        None,
        "",
        "o-1",
        *["O-0"] * 30,
        *(f"O-{number}" for number in range(60)),
    ],
    "order_date": VALID_DATES * 3 + EDGE_CASE_DATES,
    "ship_date": VALID_DATES * 3 + EDGE_CASE_DATES,
    "ship_mode": [None, "Ground", "GROUND", "Express"],
    "customer_id": [*CUSTOMER_IDS[3:], *["C-0"] * 15, "C-40", "C-41", "C-42"],
    "product_id": [*PRODUCT_IDS[3:], *["P-0"] * 12, "P-30", "P-40"],
    "quantity": [None, -2, 0, 1, 1, 3, 7],
    "price": [*AMOUNTS, 10.0, 20.0, 35.5],
    "discount": [None, 0.0, -0.0, 0.1, 0.2, 0.5, 1.0, 20.0, -0.1],
    "profit": AMOUNTS,
}
CUSTOMER_VALUES = {
    "customer_id": CUSTOMER_IDS,
    "customer_name": [
        *(
            None,
            "",
            "   ",
            "\t",
            "12345",
            "7 -Ann",
            "--Zoë  O'Neil-Ray--",
            "Ann_Lee Jr.",
            "Ann\x0b\nLee",
            "Ann-\n",
        ),
        *(
            "Ann Lee",
            "ann lee",
            "Anne Lea",
            "Zoë Ray",
            "Яна Ли",
            "アン リー",
            "\U0001d400nn Lee",
        ),
    ],
    "email": [
        None,
        "",
        "a@example.com",
        "A@EXAMPLE.COM",
        *(f"u{number}@example.org" for number in range(25)),
    ],
    "phone": [
        None,
        "",
        "#ERROR!",
        " #ERROR! ",
        "#N/A",
        "-4021",
        "-4021\n",
        "-12.5",
        "-",
        "555-0101",
        "555-010",
    ],
    "address": [None, "1 Elm\nAyr", "1 Elm\r\nAyr\n", " 2 Oak "],
    "segment": [None, "Household", " Business "],
    "country": [None, "", "Norland", "Norland", "Norland"],
    "city": [None, "Ayr"],
    "state": [None, "North", "South "],
    "postal_code": [None, "01234", "01234", "1234"],
    "region": [None, "Lakes"],
}
PRODUCT_VALUES = {
    "product_id": PRODUCT_IDS,
    "category": [None, " ", "Yard", " Yard ", "YARD", "Décor", "Devices"],
    "sub_category": [None, "", "Shade", "Audio ", "Mowers", "Filing"],
    "product_name": [None, "", 'Hose 9", green', "Awning", "LAMP"],
    "state": [None, "", "North", " North", "South"],
    "price_per_product": [
        None,
        "",
        " 9.5",
        "9.50",
        "100.2",
        "$9.5",
        "9,5",
        "1e1",
        "9.",
        ".5",
        "0",
        "-0",
        "-3",
        "7\n",
    ],
}


def write(output_dir: Path, seed: int) -> str:
    """Write the raw tables and the three change feeds to ``output_dir``."""
    rng = random.Random(seed)

    def generate_rows(column_values: dict[str, list], count: int) -> list[dict]:
        return [
            {name: rng.choice(options) for name, options in column_values.items()}
            for _ in range(count)
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 5
        return rng.sample(rows, len(rows))

    def build_change_feed(rows: list[dict]) -> list[dict]:
        change_times = [rng.choice([0, 0.5, 30, 200, 400]) for _ in rows]
        delays = [0, 1, 1.0001, 24, 168, 168.0001, 500]
        return with_duplicates(
            [
                update(index, changed_at, row, changed_at + rng.choice(delays))
                for index, (row, changed_at) in enumerate(
                    zip(rows, change_times, strict=True)
                )
            ]
        )

    orders = generate_rows(ORDER_VALUES, 300)
    customers = generate_rows(CUSTOMER_VALUES, 50)
    products = generate_rows(PRODUCT_VALUES, 50)
    order_overrides = {
        "order_id": [None, "", *(f"O-{number}" for number in range(45, 70))]
    }
    customer_overrides = {"customer_id": [*CUSTOMER_IDS[15:], "C-40", " c-41"]}
    modified_orders = [row | {"profit": 3.0} for row in orders[4:8]]
    return write_extracts(
        output_dir,
        raw_orders=with_duplicates(orders),
        raw_customers=with_duplicates(customers),
        raw_products=with_duplicates(products),
        order_updates=build_change_feed(
            generate_rows(ORDER_VALUES | order_overrides, 100)
            + orders[:4]
            + modified_orders
        ),
        customer_updates=build_change_feed(
            generate_rows(CUSTOMER_VALUES | customer_overrides, 40) + customers[:10]
        ),
        product_updates=build_change_feed(
            generate_rows(
                PRODUCT_VALUES | {"product_id": [*PRODUCT_IDS[10:], "P-40"]}, 40
            )
        ),
    )
