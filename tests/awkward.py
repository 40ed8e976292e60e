"""A small test warehouse with frequent edge-case values and hot keys holding a third of the rows.

All people, contact details and corrupted values are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tests.building import make_csv_text, make_customer, make_fact, make_sale
from tillhouse import tables as t

_FIRST_DAY = date(2021, 11, 20)
_LAST_RUN = datetime(2026, 1, 1, 2, 30)
_STATUSES = [
    "Delivered",
    "Delivered",
    "delivered",
    "Shipped",
    "Pending ",
    "unknown",
    "",
    None,
]

# Edge-case values that can replace the default value of each bronze column.
_EDGE_CASE_VALUES = {
    "name": [None, "", "Zoë O'Hara", "a,b;c", "\U0001f600", "～"],
    "email": [
        None,
        "",
        "no-at",
        "a@b",
        " C1@Shop.Example",
        "c2@shop.example ",
        "é@shop.example",
    ],
    "phone": [
        None,
        "",
        "none",
        "(555) 000-0003",
        "0000000000",
        "123456789012",
        "５５５",
        "42",
    ],
    "address": [None, "", "2 Mill Road", "2 mill road"],
    "city": [None, "Southby", "Ébène"],
    "state": [None, "South"],
    "zipcode": [None, "", "AB1 2CD", "12345678"],
    "country": [None, "Erewhon", "unknown"],
    "age": [None, -1, 9, 10, 100, 101],
    "gender": [None, "U", "u", "Male", "male ", "Unknown", "X"],
    "income": [None, "Med", "MED", "Low", "Medium", " high", "Huge"],
    "customer_segment": [None, "", "Premium"],
    "date": [
        *(
            None,
            "",
            "  ",
            "soon",
            "20240105",
            "2024-02-30",
            "31/04/2024",
            "2024-01-055",
        ),
        *(
            "2024-03-10 02:30:00",
            "2024-01-05 24:00:00",
            "2024-1-5 1:2:3",
            "2024-01-05T10:11:12",
        ),
        *(
            "05/01/2024",
            "1/13/2024",
            "3/3/2024",
            " 2023/12/1 ",
            "FEBRUARY-29-2024",
            "5-jan-2024x",
        ),
    ],
    "month": [None, 5],
    "total_purchases": [None, 0, -3, 2_000_000_000],
    "amount": [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "$5",
        "1d",
        "-4",
        " 1,250.5 ",
        "1e2",
        ".5",
    ],
    "total_amount": [
        None,
        "",
        "NaN",
        "n/a",
        "1,000",
        "-7.125",
        "1.005",
        " 2.675 ",
        "1e3",
    ],
    "product_category": [None, "", " ", "books", "Toys"],
    "product_brand": [None, "", "Ünique", "Quill "],
    "product_type": [None, "unknown", "Poetry"],
    "feedback": [None, "", 'said "fine", twice', "long " * 2_000],
    "shipping_method": [None, "", "Express", "express "],
    "payment_method": [None, "GPay", "gpay", "PayPal", "cash", "Other", "Crypto"],
    "order_status": _STATUSES,
    "ratings": [None, 0, 1, 5, 6],
    "products": [None, "", "   ", "Atlas ", "Globe", "\U0001f600", "～"],
}

_EDGE_CASE_INTEGERS = [
    "12.0",
    " 12 ",
    "-1.7",
    "+3",
    "4.",
    ".5",
    "1e3",
    "five",
    "9" * 20,
    "3000000000",
]


def tables() -> dict[t.Table, list[dict]]:
    rng = Random(5)
    bronze = [_random_sale(rng) for _ in range(700)]
    return {
        t.BRONZE: bronze + bronze[:40] + bronze[:1] * 30,
        t.FILE_ARCHIVE: _random_archive_rows(rng),
        t.INGESTION_STATE: [
            {
                "last_ingestion_time": _LAST_RUN - timedelta(days=days),
                "file_name": "earlier.csv",
            }
            for days in (9, 0)
        ],
        t.INGESTION_LOG: _random_log_rows(rng),
        t.FACTS: [
            _random_fact(rng, transaction_id) for transaction_id in range(350, 900)
        ],
        t.CUSTOMERS: [_random_customer(rng, key) for key in range(1, 40)],
        t.PRODUCTS: [
            make_sale(
                product_key=key,
                products=("Atlas", "Globe", "atlas")[key % 3],
                product_category=("Books", "Toys")[key % 2],
                product_brand=("Quill", "Nib", "Ink", "Quill ", "Nib")[key % 5],
                product_type="Novel" if key < 20 else "unknown",
            )
            for key in range(35)
        ],
        t.PAYMENTS: [
            make_sale(payment_id=key, payment_method=method)
            for key, method in enumerate(("Cash", "PayPal", "Other"), 1)
        ],
        t.SHIPPING: [
            make_sale(shipping_id=1),
            make_sale(shipping_id=5, shipping_method="Express"),
        ],
        t.DATES: [_make_date_row(key, key) for key in range(30, 780)]
        + [_make_date_row(900, 776), _make_date_row(901, 50)],
    }


def _pick_skewed_value(rng: Random, hot_value, other_value):
    return hot_value if rng.random() < 1 / 3 else other_value


def _random_sale(rng: Random) -> dict:
    customer_id = _pick_skewed_value(rng, 7, rng.randrange(1, 120))
    base_row = make_sale(
        _pick_skewed_value(
            rng, 1 << 40, rng.choice([None, *range(1, 20)]) and rng.randrange(400)
        ),
        customer_id=customer_id if rng.random() < 0.9 else None,
        email=f"c{customer_id}@shop.example",
        phone=f"555{customer_id // 2:07d}",
        amount=str(rng.choice([10_000, *range(5, 60)])),
        source_file=f"retail_20240101_00000{_pick_skewed_value(rng, 0, rng.randrange(6))}.csv",
        ingestion_time=datetime(2024, 3, 10, 2, 30, 0, 7)
        + timedelta(rng.randrange(0, 160, 14)),
    )
    edge_case_columns = rng.sample(list(_EDGE_CASE_VALUES), 4) + [
        "date"
    ] * rng.randrange(2)
    return base_row | {
        name: rng.choice(_EDGE_CASE_VALUES[name]) for name in edge_case_columns
    }


def _random_archive_rows(rng: Random) -> list[dict]:
    def make_records(count: int) -> list[dict]:
        typed_columns = [
            name for name, dtype in t.SOURCE_COLUMNS.items() if dtype != "string"
        ]
        return [
            _random_sale(rng)
            | {
                rng.choice(typed_columns): rng.choice(_EDGE_CASE_INTEGERS),
                "coupon": "X,1",
            }
            for _ in range(count)
        ]

    columns = list(t.SOURCE_COLUMNS)
    valid_csv = make_csv_text(make_records(60))
    contents = [
        valid_csv,
        valid_csv,
        "",
        "\N{BOM}",
        " \n\r\n",
        make_csv_text([]),
        make_csv_text([], columns[1:]),
        "\N{BOM}"
        + make_csv_text(
            make_records(5), [f" {name.upper()}" for name in reversed(columns)]
        ),
        "\N{BOM}\n  \n" + make_csv_text(make_records(5)).replace("\n", "\r\n\r\n"),
        make_csv_text(make_records(5), ["coupon", *columns[:-4], "Note, free"]),
        make_csv_text(make_records(3))
        + '77,8\n78,9,"",  '
        + ",x" * 40
        + "\n,,,\n#79,10",
    ]
    files = {f"retail_20260102_{i:06d}.csv": text for i, text in enumerate(contents)}
    for name in (
        "sales 100%+[1].csv",
        "_draft.csv",
        "Retail_20260102_000000.csv",
        "a.CSV",
        "a",
    ):
        files[name] = make_csv_text(make_records(2), ["coupon", *columns])
    entries = [
        (name, _LAST_RUN + timedelta(seconds=1), text) for name, text in files.items()
    ]
    entries += [
        ("retail_20251231_000000.csv", _LAST_RUN, valid_csv),
        ("old.csv", _LAST_RUN, valid_csv),
    ]
    return [dict(zip(t.FILE_ARCHIVE.columns, entry)) for entry in entries]


def _random_log_rows(rng: Random) -> list[dict]:
    entries = [(f"retail_20240101_00000{i}.csv", "OK") for i in (0, 1, 1, 2, 8)]
    entries += [("old.csv", "Invalid filename"), ("retail_20260102_000001.csv", "OK")]
    entries += [("retail_20260102_000000.csv", "Invalid filename")]
    return [
        dict(zip(t.INGESTION_LOG.columns, (name, 1, rng.randrange(80), 0, message)))
        for name, message in entries
    ]


def _random_fact(rng: Random, transaction_id: int) -> dict:
    offset = _pick_skewed_value(rng, 50, rng.choice([*range(200), *range(420, 780)]))
    day = _FIRST_DAY + timedelta(offset)
    return make_fact(
        transaction_id,
        transaction_date=day if rng.random() < 0.9 else None,
        date_id=rng.choice([offset, offset, offset, 901, None]),
        customer_key=_pick_skewed_value(rng, 1, rng.randrange(2, 45)),
        product_key=_pick_skewed_value(rng, 3, rng.choice([None, 99, *range(32)])),
        payment_id=rng.choice([None, 1, 1, 2, 9]),
        shipping_id=rng.choice([None, 1, 1, 5, 9]),
        amount=rng.choice([None, -2.5, 0.0, 0.125, 10.0, 10.0, 999.5, 4000.0]),
        total_amount=rng.choice([None, -20.0, 0.0, 20.0, 20.0, 1999.25]),
        total_purchases=rng.choice([None, 2, 2, 3]),
        order_status=rng.choice(_STATUSES),
        ratings=rng.randint(1, 5),
        processing_timestamp=datetime(2021, 11, 20, 2, 30)
        + timedelta(offset + transaction_id % 4),
    )


def _random_customer(rng: Random, key: int) -> dict:
    return make_customer(
        key,
        customer_id="Unknown_Customer" if key == 2 else str(key),
        country=rng.choice(["Utopia", "utopia", "unknown"]),
        age=rng.choice([0, 9, 10, 20, 21, 35, 36, 50, 51]),
        gender=rng.choice(["Male", "Female", "Unknown"]),
        income=rng.choice(["Low", "High", "unknown"]),
        customer_segment=rng.choice(["New", "Unknown"]),
    )


def _make_date_row(key: int, offset: int) -> dict:
    day = _FIRST_DAY + timedelta(offset)
    parts = (key, day, day.year, day.month, day.day, day.isoweekday() % 7 + 1)
    return dict(zip(t.DATES.columns, parts))
