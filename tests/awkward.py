"""Small synthetic versions of the shop datasets for testing edge cases.

All names, addresses and malformed lines are fictional. Each kind of key has one hot value to simulate skew.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sluice.sources.datasets import SCHEMAS
from sluice.sources.rows import as_schema
from tests.support import utc

TEXTS = [
    None,
    "",
    " ",
    "Oslo",
    "oslo",
    " Oslo\t",
    'a,"b"\\',
    "line\nfeed",
    "007",
    "Ünï 𠮷",
    "￮",
]
COUNTRIES = [None, "", "North", "North", "North", "north", "A/B", "d'Or", "007"]
DEPARTMENTS = [
    None,
    "",
    "Sales",
    "Sales",
    "Sales",
    "sales",
    "Sales ",
    "Engineering",
    "R&D/Lab",
]
SALARIES = [None, -1, 0, 4999, 5000, 5000, 5000, 5005, 6001, 7000, 2**31 - 1, -(2**31)]
DATES = [
    None,
    "",
    "2024-02-29",
    "2023-02-29",
    "2020-1-5",
    " 2020-01-05",
    "2023-03-01",
    "2030-12-31",
]
START_TIME = utc(2025, 3, 11, 20)


def write_awkward_datasets(folder: Path) -> None:
    rng = random.Random(11)
    people = [(n, rng.choice(TEXTS)) for n in range(400)]
    one_hour = timedelta(hours=1)
    _write(
        folder,
        order_json_lines=_build_archive_rows(_generate_order_files(rng)),
        member_csv_lines=_build_archive_rows(_generate_member_files(rng)),
        shop_orders=[_random_landed_order(rng, n) for n in rng.sample(range(300), 300)],
        order_facts=[
            line
            for _ in range(300)
            for line in [_random_order_line(rng)] * rng.choice([1, 1, 2])
        ],
        employees=[
            (*p, *map(rng.choice, (DEPARTMENTS, SALARIES, DATES))) for p in people
        ]
        + [(900, None, "Unpaid", None, None), (901, None, "Unpaid", None, None)]
        + [(902, "Solo", "Alone", 1, None), (903, None, None, None, None)],
        departments=[
            ("Sales", "A"),
            ("Sales", "A"),
            ("Sales", "B"),
            ("", None),
            (None, "C"),
        ]
        + [("Engineering", None), ("Vacant", "D"), ("Vacant", "D")],
        team_roster=[
            (
                *rng.choice(
                    [people[7], (None, None), (999, "Gone"), rng.choice(people)]
                ),
                team,
            )
            for team in rng.choices([None, "", "T1", "T1", "t1", "T2"], k=200)
        ],
        stored_files=[
            (f"f{n}", n, utc(2025, 3, 10) + (n - 5) * one_hour / 2) for n in range(9)
        ],
        live_files=[
            ("f0", START_TIME),
            ("f0", START_TIME),
            ("F1", START_TIME),
            ("missing", START_TIME),
        ],
        events=[_random_event(rng, START_TIME + n * one_hour / 4) for n in range(200)],
    )


def write_empty_datasets(folder: Path) -> None:
    _write(folder, **{name: [] for name in SCHEMAS})


def _write(folder: Path, **datasets: list[tuple]) -> None:
    for name, rows in datasets.items():
        schema = to_arrow_schema(as_schema(SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.08 else value


def _random_order_id(rng: random.Random) -> str | None:
    return _maybe_null(
        rng, rng.choice(["hot", f"o{rng.randrange(90)}", f"O{rng.randrange(30)}", ""])
    )


def _random_customer_id(rng: random.Random) -> int | None:
    return _maybe_null(
        rng, rng.choice([2**40, rng.randrange(-5, 200), rng.randrange(200)])
    )


def _random_item(rng: random.Random) -> dict:
    return {
        "item_id": rng.choice([None, "", "x", "x", "X", "y", "z"]),
        "product_name": rng.choice(TEXTS),
        "quantity": rng.choice([None, -3, 0, 1, 1, 2, 2**31 - 1]),
        "price": rng.choice([None, 0.0, 0.25, 19.5]),
    }


def _random_order(rng: random.Random, landed_at) -> dict:
    placed_at = landed_at - timedelta(
        minutes=rng.choice([0, 5, 120, 121, 3000]), microseconds=1
    )
    naive_ts = placed_at.replace(tzinfo=None).isoformat(timespec="microseconds")
    city, postal_code, name, email, method = rng.choices(TEXTS, k=5)
    address = {
        "city": city,
        "postal_code": postal_code,
        "country": rng.choice(COUNTRIES),
    }
    customer = {"customer_id": _random_customer_id(rng), "name": name, "email": email}
    keys = rng.choices(
        [None, "", "campaign", "campaign", "channel", "Channel"], k=rng.randrange(5)
    )
    return {
        "order_id": _random_order_id(rng),
        "timestamp": _maybe_null(
            rng,
            rng.choice([naive_ts, f"{naive_ts}Z", f"{naive_ts[:19]}+05:30", "soon"]),
        ),
        "customer": _maybe_null(
            rng, {**customer, "address": _maybe_null(rng, address)}
        ),
        "items": _maybe_null(
            rng, [_maybe_null(rng, _random_item(rng)) for _ in range(rng.randrange(4))]
        ),
        "payment": _maybe_null(
            rng, {"method": method, "transaction_id": rng.choice(TEXTS)}
        ),
        "metadata": _maybe_null(
            rng,
            [_maybe_null(rng, {"key": k, "value": rng.choice(TEXTS)}) for k in keys],
        ),
    }


def _random_landed_order(rng: random.Random, record_id: int) -> tuple:
    landed_at = START_TIME + timedelta(hours=rng.choice([0, rng.randrange(90)]))
    return (
        record_id,
        f"feed{record_id % 3}",
        landed_at,
        *_random_order(rng, landed_at).values(),
    )


def _random_order_line(rng: random.Random) -> tuple:
    processed_at = utc(2025, 3, 4) + timedelta(hours=rng.choice([0, 11, 12, 30, 47]))
    placed_at = _maybe_null(
        rng, processed_at - timedelta(milliseconds=rng.choice([0, 999, 86_400_500]))
    )
    item = _random_item(rng)
    total = (
        None
        if None in (item["quantity"], item["price"])
        else item["quantity"] * item["price"]
    )
    return (
        *(
            _random_order_id(rng),
            placed_at,
            placed_at and placed_at.date(),
            _random_customer_id(rng),
        ),
        *(*rng.choices(TEXTS, k=4), rng.choice(COUNTRIES), *item.values(), total),
        *(*rng.choices(TEXTS, k=3), rng.choice([*TEXTS, "item_id", "a.`b"])),
        *(processed_at, processed_at.date(), "earlier.json"),
    )


def _random_event(rng: random.Random, event_time) -> tuple:
    field_choices = (
        [1, 2],
        [None, event_time, START_TIME],
        [None, 7],
        [None, "view", "View"],
        [None, 0.5, -2.0],
    )
    return tuple(map(rng.choice, field_choices))


def _generate_order_files(rng: random.Random) -> dict[str, list[str]]:
    def random_line() -> str:
        text = json.dumps(
            {**_random_order(rng, START_TIME), "coupon": rng.choice([None, "A-1", 5])}
        )
        type_mismatch = text.replace('"quantity": 1,', '"quantity": "1",').replace(
            str(2**40), "1.5"
        )
        return rng.choice(
            [
                *[text] * 8,
                type_mismatch,
                text[:40],
                f"{text} and more",
                f"[{text}]",
                " \t",
            ]
        )

    files = {
        f"d {n % 3}/{99 - n}+%.json": [random_line() for _ in range(14)]
        for n in range(13)
    }
    hidden_names = (
        "_b.json",
        ".c.json",
        "_e/f.json",
        "d/10:30:00.json",
        "~%3A._COPYING_",
    )
    return {
        **files,
        "blank.json": ["", " "],
        **{name: [random_line(), random_line()] for name in hidden_names},
    }


def _generate_member_files(rng: random.Random) -> dict[str, list[str]]:
    field_choices = {
        "id": ["", "1", "1", "2", "03", "-4", "x", str(2**40)],
        "age": ["", "30", "41", "2147483648", " 5"],
        "created_date": [date or "" for date in DATES],
        "balance": ["", "1", "-2.50", "1e3"],
        "opted_in": ["", "true", "false"],
    }
    text_choices = [
        "",
        '""',
        " Ann ",
        '"Bo, ""B"""',
        'in"side',
        "back\\slash",
        "carriage\rreturn",
        "Ünï 𠮷",
    ]

    def generate_csv_lines(header: str, separator: str = ",") -> list[str]:
        columns = header.split(",")
        rows = [
            [rng.choice(field_choices.get(name, text_choices)) for name in columns]
            for _ in range(25)
        ]
        lines = [
            separator.join(row)
            for row in [columns, *rows, columns, rows[0][1:], [*rows[0], ""]]
        ]
        return ["", *lines, " ", '"open']

    return {
        "z/first.csv": ["name,id", "Ann,1", "Ann,1"],
        "blank.csv": [" "],
        "m/lacks age.csv": generate_csv_lines("balance,id,name,created_date"),
        "a/full.csv": generate_csv_lines("id,name,age,created_date,balance,name"),
        "header only.csv": ["phone,id,Zone,phone"],
        "tabs.tsv": generate_csv_lines("region,id,name,age,created_date,balance", "\t"),
        "draft.csv.tmp": generate_csv_lines("id,secret"),
        "_late/.csv": ["id,name", "9,Hidden"],
        "wide.csv": generate_csv_lines("id,Email,email,opted_in,age,NAME,file_name"),
    }


def _build_archive_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Build one archive row per line. Files arrive in pairs, and each file's first line arrives earliest."""
    return [
        (
            name,
            10 * line_index,
            START_TIME + timedelta(hours=13 * (n // 2), microseconds=line_index > 0),
            line,
        )
        for n, (name, lines) in enumerate(files.items(), start=1)
        for line_index, line in reversed(list(enumerate(lines)))
    ]
