"""Small input tables covering the edge cases that the schemas allow.

All data here, including the malformed CSV text, is synthetic.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from larder.sources import schemas

# Consecutive ids this large collide when cast to double.
LARGE_BIGINT = 2**62
MAX_INT = 2**31 - 1
NAMES = (
    "Banana",
    " Banana Bread ",
    "banana",
    "Organic Strawberries",
    "Organic Baby Spinach\t",
    'Tray 5", Steel',
    '"Quoted"',
    "Salt\\Pepper\\",
    "100%_Juice ",
    "Crème 抹茶 🍵",
    "",
    None,
    "Long, " * 400,
)
EDGE_CASE_NUMBERS = ("+3", "-0", "1.0", "1e2", "3000000000", ".5")
MALFORMED_FIELDS = (*EDGE_CASE_NUMBERS, "n/a", " 1", "1 ", "1d", "NaN", "1e999")
START = datetime(2023, 12, 30, tzinfo=UTC)
HALF_HOUR = timedelta(minutes=30)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    user_ids = [LARGE_BIGINT + 1, LARGE_BIGINT + 2, -5, 0, *range(1, 25)]
    product_ids = [
        LARGE_BIGINT + 1,
        LARGE_BIGINT + 2,
        -3,
        0,
        9,
        10,
        100,
        *range(11, 30),
    ]
    orders = _generate_orders(rng, user_ids)
    lines = _generate_lines(rng, [order[0] for order in orders], product_ids)
    aisle_ids = [1, 2, 3, 4, 99]
    department_ids = [1, 2, 3, 99]
    products = [
        (
            product_id,
            NAMES[index % len(NAMES)],
            rng.choice(aisle_ids),
            rng.choice(department_ids),
        )
        for index, product_id in enumerate([*product_ids, 777, *product_ids[5:9]])
    ]
    tables = {
        "grocery_orders": _inject_nulls_and_duplicates(rng, orders),
        "order_products_prior": lines[len(lines) // 8 :],
        "order_products_train": lines[: len(lines) // 8],
        "products": _inject_nulls_and_duplicates(rng, products)
        + [(None, "No id", 1, 1), (None, None, None, None)],
        "aisles": [(1, "fruit"), (2, "fruit"), (3, None), (4, "Fruit "), (5, "unused")],
        "departments": [(1, "produce"), (2, "épicerie"), (3, "Zest")],
        "segment_playbook": [
            ("LOYAL", "high", ["b", "a", None], []),
            ("PROMISING", None, None, ["x"]),
            ("hibernating", "low", ["c"], ["d"]),
        ],
        "order_feed": _generate_feed(rng, orders, user_ids),
        "scoring_log": _scores(rng),
    }
    return {
        **tables,
        "raw_csv_lines": _generate_csv_lines(rng, tables),
        "order_feed_lines": _generate_feed_lines(
            rng, tables["order_feed"], product_ids
        ),
        "campaign_sends": _generate_campaign_sends(rng, user_ids),
    }


def _inject_nulls_and_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows in random order, with some values set to null and some rows duplicated."""
    rows = [
        tuple(None if rng.random() < 0.02 else value for value in row) for row in rows
    ]
    rows += rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_order_values(rng: random.Random) -> tuple:
    weekday = rng.choice([*range(7)] * 5 + [-1, 7])
    days_since_prior = rng.choice(
        [0.0, 0.5, 3.0, 7.0, 7.25, 14.0, 21.0, 22.0, 30.0, -1.0, 1e9, None]
    )
    return weekday, rng.choice([*range(24), 24]), days_since_prior


def _generate_orders(rng: random.Random, user_ids: list[int]) -> list[tuple]:
    """Generate skewed orders: the first customer places about a third of them.

    Order numbers include ties, gaps and integer boundary values.
    """
    rows = []
    for user_id in user_ids:
        order_count = (
            110 if user_id == user_ids[0] else rng.choice([1, 2, 3, 5, 8, 16, 31])
        )
        for n in range(1, order_count + 1):
            order_number = rng.choice(
                [n] * 40 + [n - 1, n + 1, -2, MAX_INT, -MAX_INT - 1]
            )
            order_id = rng.choice([0, LARGE_BIGINT]) + len(rows) - 3
            rows.append(
                (
                    order_id,
                    user_id,
                    order_number,
                    *_generate_order_values(rng),
                    rng.choice(["prior", ""]),
                )
            )
    conflicts = [
        (row[0], rng.choice(user_ids), 2, *_generate_order_values(rng), "test")
        for row in rows[::25]
    ]
    return rows + conflicts


def _generate_lines(
    rng: random.Random, order_ids: list[int], product_ids: list[int]
) -> list[tuple]:
    """Generate order lines where adjacent products co-occur and one order has a third of all lines."""
    keys = []
    for order_id in [*order_ids, 123456]:
        start = rng.randrange(len(product_ids))
        basket = product_ids[start : start + rng.randrange(5)] + rng.choice(
            [[], [9], [9], [555]]
        )
        keys += [(order_id, product_id) for product_id in basket]
    keys += [(order_ids[3], rng.choice(product_ids)) for _ in range(len(keys) // 2)]
    return _inject_nulls_and_duplicates(
        rng, [(*key, rng.randint(1, 9), rng.randint(0, 1)) for key in keys]
    )


def _generate_feed(
    rng: random.Random, orders: list[tuple], user_ids: list[int]
) -> list[tuple]:
    """Generate an order change feed with tied timestamps and batches unrelated to event time."""
    order_ids = [order[0] for order in orders[::6]] + [*range(9000, 9020)]
    versions = [
        (
            rng.choice(order_ids),
            rng.choice([*user_ids, 70 + n]),
            n % 40,
            *_generate_order_values(rng),
        )
        for n in range(200)
    ]
    rows = [
        (
            LARGE_BIGINT + n,
            rng.choice([-1, 4, 5, 30]),
            START + n % 7 * HALF_HOUR,
            *version,
        )
        for n, version in enumerate(_inject_nulls_and_duplicates(rng, versions))
    ]
    return rows + rng.sample(rows, 30)


def _generate_feed_lines(
    rng: random.Random, feed: list[tuple], product_ids: list[int]
) -> list[tuple]:
    """Generate lines that arrive before, with or after their orders, some in a lines-only batch."""
    order_ids = sorted({change[3] for change in feed} - {None})
    return [
        (*line, rng.choice([-1, 4, 7, 30]))
        for line in _generate_lines(rng, order_ids, product_ids)
    ]


def _generate_campaign_sends(rng: random.Random, user_ids: list[int]) -> list[tuple]:
    """Generate sends whose timestamps tie with the feed's, including resends in other groups."""
    groups = {
        "a": ["control", "offer", "Control"],
        "A ": ["control", "offer"],
        "b": ["offer"],
    }
    messages = [
        (
            rng.choice([*user_ids, 999]),
            campaign,
            rng.choice(groups[campaign]),
            START + n % 4 * HALF_HOUR,
        )
        for n, campaign in enumerate(rng.choices(list(groups), k=150))
    ]
    rows = [
        (LARGE_BIGINT - n, *message)
        for n, message in enumerate(_inject_nulls_and_duplicates(rng, messages))
    ]
    return rows + rng.sample(rows, 20)


def _scores(rng: random.Random) -> list[tuple]:
    """Generate scores at and near the thresholds, with one single-class and one unlabelled model."""
    labels = {
        "v1": [0.0, 1.0, None],
        "v2": [0.0, 1.0, 1.0],
        "V1": [1.0],
        "draft": [None],
    }
    probabilities = [
        0.0,
        0.07,
        0.1,
        0.29,
        0.3,
        0.1 + 0.2,
        0.5,
        0.57,
        0.58,
        0.7,
        0.995,
        1.0,
    ]
    rows = []
    for _ in range(300):
        version = rng.choice(list(labels))
        scored_at = START + timedelta(
            days=rng.randrange(20), microseconds=rng.choice([-1, 0, 1])
        )
        outcome = (
            rng.choice(labels[version]),
            rng.choice([0.0, 1.0]),
            rng.choice(probabilities),
        )
        rows.append((version, scored_at, 1, 1, *outcome))
    return rows


def _generate_csv_lines(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    """Generate CSV lines with malformed values, wrong field counts and special characters in paths."""
    sources = ["aisles", "departments", "products", "grocery_orders"]
    sources += ["order_products_prior", "order_products_train"]
    rows = [("raw/notes.txt", 1, "note,"), ("raw/notes.txt", 2, "1,,3")]
    for folder in ("raw/export 1+2", "_hidden/.50%25 é:[x]"):
        for (name, columns), source in zip(
            schemas.CSV_FILES.items(), sources, strict=True
        ):
            header = ",".join(columns)
            records = [_generate_csv_record(rng, row) for row in tables[source][:300]]
            lines = [
                header,
                "",
                " \t",
                *records,
                header,
                "," * (len(columns) - 1),
                '""',
            ]
            rows += [
                (f"{folder}/{name}", line_number, line)
                for line_number, line in enumerate(lines, 1)
            ]
    return rng.sample(rows, len(rows))


def _generate_csv_record(rng: random.Random, row: tuple) -> str:
    fields = [
        rng.choice(MALFORMED_FIELDS) if rng.random() < 0.04 else value for value in row
    ]
    fields = rng.choice([fields] * 20 + [fields[:-1], [*fields, "more"], [*fields, ""]])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()
