"""Generators for small test tables that cover edge cases. All values are synthetic.

Each table is skewed so that one row or key accounts for about a third of the rows, and every nullable column has nulls.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
SYSTEMS = ["Alpha", "alpha", "Ālpha", "Beta ", "", None]
# Boundaries of the reporting windows, plus a timestamp in New York's daylight saving time gap.
EDGE_CASE_TIMES = [
    datetime(2025, 3, 12, 11),
    datetime(2025, 3, 12, 11, 0, 0, 1),
    datetime(2025, 3, 12),
    datetime(2025, 3, 11, 23, 59, 59, 999_999),
    datetime(2025, 3, 11),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 5),
    datetime(2025, 3, 4, 23, 59, 59),
    datetime(2025, 2, 10),
    datetime(2025, 1, 11),
    datetime(2025, 1, 10, 23, 59, 59),
    datetime(2025, 3, 18),
]


def _generate_event_times(draw: random.Random) -> tuple[datetime, datetime]:
    recent_time = datetime(2025, 3, 14) - timedelta(
        minutes=draw.randrange(draw.choice([12, 80]) * 24 * 60)
    )
    event_time = draw.choice(EDGE_CASE_TIMES) if draw.random() < 0.15 else recent_time
    return event_time, event_time + timedelta(
        hours=draw.choice([-1, 0, 0, 0, 11, 35, 200])
    )


def feed_actions(draw: random.Random) -> list[tuple]:
    user_ids = [*range(-2, 120), *[7] * 60, *[None] * 8, 2**62]
    actions = [*["view"] * 8, *["like"] * 3, "View", "like ", "share", None]
    rows = []
    for _ in range(700):
        event_time, load_time = _generate_event_times(draw)
        event = (
            draw.choice(user_ids),
            draw.choice([1, 2, 3, None]),
            draw.choice(actions),
            event_time,
        )
        for _ in range(draw.choice([1, 1, 1, 3])):
            rows.append(
                (
                    *event,
                    draw.choice(SYSTEMS),
                    load_time + timedelta(minutes=draw.choice([0, 0, 5])),
                )
            )
    no_views_row = (
        None,
        None,
        None,
        datetime(2024, 11, 1),
        None,
        datetime(2024, 11, 1),
    )
    return [
        *rows,
        no_views_row,
        *[(7, 1, "view", datetime(2025, 3, 11, 9), "Alpha", datetime(2025, 3, 11, 9))]
        * 1100,
    ]


def message_actions(draw: random.Random) -> list[tuple]:
    user_ids = [*range(80, 160), *[90] * 40, None, None, 2**62 + 1]
    rows = []
    for _ in range(400):
        event_time, load_time = _generate_event_times(draw)
        rows.append(
            (
                draw.choice(user_ids),
                draw.choice([1, 2, None]),
                event_time,
                draw.choice(SYSTEMS),
                load_time,
            )
        )
    return [
        *rows,
        *rows[:30],
        (None, None, datetime(2024, 10, 1), None, datetime(2024, 10, 1)),
    ]


def retail_lines(draw: random.Random) -> list[tuple]:
    invoices = [
        *["500001", "500002", "5"] * 5,
        "C500003",
        "c500004",
        "A1",
        " 5",
        "",
        None,
    ]
    invalid_dates = [
        None,
        "",
        "2/30/2022 1:00",
        "1/2/22 1:00",
        "1/2/2022",
        "1/2/2022 24:00",
        "1/2/2022 1:00 ",
    ]
    boundary_dates = [
        "1/2/2022 0:00",
        "12/31/2021 23:59",
        "12/30/2022 9:00",
        "03/13/2022 02:30",
        "4/1/2022 8:00",
    ]
    prices = [
        "-3.00",
        "0.00",
        "0.10",
        "0.10",
        "2.55",
        "18.00",
        "18.01",
        "24.99",
        "25.00",
        "1000.00",
        "5000.01",
    ]
    countries = [
        *["Homeland"] * 20,
        "homeland",
        "Éire",
        "Unspecified",
        "",
        None,
        *[f"Land {n}" for n in range(24)],
    ]
    rows = []
    for _ in range(900):
        timestamp = datetime(2021, 12, 1) + timedelta(
            minutes=draw.randrange(420 * 24 * 60)
        )
        invoice_date = f"{timestamp.month}/{timestamp.day}/{timestamp.year} {timestamp.hour}:{timestamp.minute:02}"
        price = draw.choice(
            [Decimal(draw.choice(prices)), Decimal(draw.randrange(3000)) / 100, None]
        )
        rows.append(
            (
                draw.choice(invoices),
                draw.choice([f"P{draw.randrange(300)}", "p1", "😀", "￮", "", None]),
                draw.choice(["MUG", "mug", " ", None]),
                draw.choice([-900, -1, 0, 1, 1, 2, 12, 28, 29, 77, 4003, None]),
                (
                    draw.choice(invalid_dates + boundary_dates)
                    if timestamp.weekday() == 5
                    else invoice_date
                ),
                price,
                draw.choice([0, 1, 2, 3, None]),
                draw.choice(countries),
            )
        )
    high_price_rows = [
        ("5", "DEAR", None, 1, None, Decimal(price), None, "Quietland")
        for price in ("19", "19", "9000", "9000")
    ]
    bulk_cancellation_row = (
        "C9",
        "BULK",
        None,
        -(10**9),
        "3/31/2022 9:00",
        Decimal("99999.99"),
        None,
        None,
    )
    return [
        *rows,
        *high_price_rows,
        bulk_cancellation_row,
        *[("500009", "P1", "MUG", 1, "6/1/2022 9:05", Decimal("0.10"), 1, "Homeland")]
        * 450,
    ]


def measurements(draw: random.Random) -> list[tuple]:
    tags = [
        "abc",
        "ABC",
        "a1c",
        " 7 ",
        "",
        "  ",
        "\t",
        "é",
        "é",
        "İΟΔΟΣ",
        "😀\n2",
        '"\\',
        "٣",
        "x9" * 900,
        None,
    ]
    boundary_times = [
        datetime(2023, 3, 12, *time_parts)
        for time_parts in [(0, 59, 59), (1, 0, 0), (2, 30, 0), (3, 59, 59), (4, 0, 0)]
    ]
    rows = []
    for _ in range(900):
        start, hours = draw.choice(
            [(datetime(2022, 12, 20), 400), (datetime(2023, 3, 10), 96)]
        )
        hour_start = start + timedelta(hours=draw.randrange(hours))
        random_time = draw.choice(
            [
                hour_start,
                hour_start + timedelta(microseconds=draw.randrange(3_600_000_000)),
            ]
        )
        value = (
            draw.choice([*NON_FINITE_VALUES, 0.0, -0.0, -12.5, 70.0])
            if draw.random() < 0.15
            else draw.gauss(70, 15)
        )
        timestamp = (
            draw.choice([*boundary_times, None]) if draw.random() < 0.1 else random_time
        )
        rows.append(
            (value, timestamp, draw.choice(tags), draw.choice([*range(1, 30), None]))
        )
    missing_value_rows = [
        (None, None, None, None),
        (math.nan, datetime(2023, 4, 2, 12), None, None),
    ] * 2
    signed_zero_rows = [
        (zero, datetime(2023, 1, 1, 12), "z0", 3) for zero in (0.0, -0.0)
    ]
    return [
        *rows,
        *rows[:80],
        *missing_value_rows,
        *signed_zero_rows,
        *[(71.25, datetime(2023, 3, 11, 12), "hot1", 1)] * 480,
    ]


def deliveries(draw: random.Random) -> list[tuple]:
    districts = [*["North"] * 6, "South", "South", "Süd", "north", "", None]
    groups = [*["control", "test"] * 8, "Test", "control ", None]
    rows = []
    for order_id in range(-5, 500):
        edge_case_value = draw.choice([*NON_FINITE_VALUES, 0.0, -1.0, 45.0, 900.0])
        minutes = (
            edge_case_value
            if draw.random() < 0.08
            else float(round(draw.gammavariate(9, 4)))
        )
        rows.append((order_id, minutes, draw.choice(districts), draw.choice(groups)))
    zero_variance_rows = [
        (1000 + n, 30.1, "Steady", ("control", "test")[n % 2]) for n in range(14)
    ]
    single_order_districts = [
        (2000, 20.0, "Lone", "control"),
        (2001, None, "Untimed", "test"),
    ]
    return [
        *rows,
        *rows[:20],
        *zero_variance_rows,
        *single_order_districts,
        *[(3000, 33.0, "North", "test")] * 250,
    ]


def cars(draw: random.Random) -> list[tuple]:
    def maybe_corrupt(value, invalid_values):
        return draw.choice(invalid_values) if draw.random() < 0.012 else value

    body_distributions = [(98, 5), (175, 10), (66, 2), (54, 2), (2500, 400)]
    engine_distributions = [
        (3, 0.2),
        (3, 0.3),
        (10, 1),
        (100, 30),
        (5000, 400),
        (25, -5),
        (30, -6),
    ]
    rows = []
    for row_index in range(420):
        size_factor = draw.gauss(0, 1)

        def sample_feature(mean: float, scale: float) -> float | None:
            return maybe_corrupt(
                round(mean + scale * (size_factor + draw.gauss(0, 0.7)), 2),
                NON_FINITE_VALUES,
            )

        name = draw.choice(
            [
                "Arvo one",
                "ARVO two",
                "Brix",
                "Émile x y",
                " leading",
                "zed z",
                "Zed",
                None,
            ]
        )
        outlier_premium = 20_000 * (row_index % 70 == 0)
        rows.append(
            (
                2**60 + row_index * 3 if row_index % 2 else row_index - 100,
                float(draw.randrange(-2, 3)),
                name,
                draw.choice(["petrol", "diesel"]),
                "natural",
                maybe_corrupt(
                    draw.choice(["two", "four"]), ["Two", "three", "4", None]
                ),
                draw.choice(["saloon", "coupé", "Saloon", "a.b c", None]),
                draw.choice(["fore", "aft", ""]),
                None,
                *[sample_feature(*params) for params in body_distributions],
                draw.choice(["inline", "vee"]),
                maybe_corrupt(
                    draw.choice([*["four"] * 16, "two", "six", "twelve"]),
                    ["seven", "four ", None],
                ),
                maybe_corrupt(float(120 + 30 * round(size_factor)), NON_FINITE_VALUES),
                draw.choice(["carb", "injection"]),
                *[sample_feature(*params) for params in engine_distributions],
                maybe_corrupt(
                    float(
                        round(
                            15_000
                            + 4000 * size_factor
                            + draw.gauss(0, 800)
                            + outlier_premium
                        )
                    ),
                    NON_FINITE_VALUES,
                ),
            )
        )
    return rows


def retail_files() -> list[tuple]:
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    valid_line = "5001,P1,CAFÉ ½ MUG,2,2/1/2023 7:05,1.5,17,Côte"
    # Deliberately malformed lines, plus valid lines that only look malformed.
    edge_case_lines = [
        '5002,"P,2"," 6"" POT ",-3,03/12/2023 02:30,2.345,,"A, B"',
        '"5003","","""",+4,"12/31/2023 23:59",-.005,"007",',
        ",,,,,,,",
        "5004,P," + "LONG " * 4000 + ",1,,7.,1,\x85\xa0",
        '5005,P,"' + '""' * 5000 + '",1,,1,1,back\\',
        "5006,P,a\rb,1,,1,1,X",
        "#5007,P,D,1,,1,1,X",
        "   ",
        header,
        "5008,P,D,1,,1,1",
        "5009,P,D,1,,1,1,X,",
        '5010,P,"open,1,,1,1,X',
        '5011,P,"shut"early,1,,1,1,X',
        *[
            f"5012,P,D,{quantity},,1,1,X"
            for quantity in ("two", "1.0", " 1", "9223372036854775808")
        ],
        *[
            f"5013,P,D,1,{timestamp},1,1,X"
            for timestamp in (
                "2/30/2023 1:00",
                "2/1/23 1:00",
                "2/1/2023 1:0",
                "2/1/2023",
            )
        ],
        *[
            f"5014,P,D,1,,{price},1,X"
            for price in ("NaN", '"1,000"', ".", "99999999999999999")
        ],
    ]
    file_contents = [
        f"{header}\n{valid_line}\n\n{valid_line}",
        f"{header}\r\n{valid_line}\r\n\r\n" + "\r\n".join(edge_case_lines) + "\r\n",
        f"{header}\n" + f"{valid_line}\n" * 300,
        f"\n{header}\n{valid_line}\n",
        f"{valid_line}\n{valid_line}\n",
        header,
        "",
    ]
    file_ids = [-1, 0, 2, 3, 5, 8, 13, 2**40]
    return [
        (file_id, "till.csv", content.encode("latin-1"))
        for file_id, content in zip(file_ids, [*file_contents, file_contents[0]])
    ]


def measurement_files() -> list[tuple]:
    valid_record = {
        "numeric": 70.12345678901234,
        "date": "2024-03-10 02:30:00",
        "string": 'a1\n😀 "é"',
    }
    # Deliberately invalid fields and corrupt files, plus valid ones that only look malformed.
    edge_case_values = {
        "numeric": [
            None,
            "12",
            "n/a",
            True,
            [1],
            {"a": 1},
            7,
            -0.1,
            1e-320,
            1.5e300,
            10**25,
            10**45,
        ],
        "date": [
            None,
            "",
            "2024-02-30 00:00:00",
            "2024-1-1 00:00:00",
            "2024-01-01T00:00:00",
            "2024-01-01 00:00:60",
            5,
        ],
        "string": [None, "", " ", 5, False, ["x"], {"x": None}],
    }
    records = [
        valid_record | {key: value}
        for key, values in edge_case_values.items()
        for value in values
    ]
    records += [{}, {"Numeric": 1, "extra": {"numeric": 2}, "string": "b"}]
    file_contents = [
        json.dumps([valid_record, valid_record]),
        json.dumps(records, indent=2),
        " \r\n" + json.dumps(records, ensure_ascii=False) + "\t\n",
        json.dumps([valid_record] * 200),
        '[{"numeric": 1, "numeric": 2e0}, {"numeric": 1e999}]',
        "[]",
        "",
        " ",
        "null",
        json.dumps([valid_record, valid_record])[:-20],
        json.dumps(valid_record),
        json.dumps([valid_record]) + " trailing",
        json.dumps([valid_record]) + "]",
        json.dumps([valid_record]) + "," + json.dumps([valid_record]),
        *[
            json.dumps([valid_record, non_object])
            for non_object in (None, 1, "", [valid_record])
        ],
        "[{'numeric': 1}]",
        '[{"numeric": NaN}]',
        '[{"numeric": 01}]',
        '[{"numeric": 1},]',
        '[{"string": "bad \\x escape"}]',
        '[{"extra": "raw\nbreak"}]',
    ]
    return [
        (file_id, "upload.json", content)
        for file_id, content in enumerate([*file_contents, file_contents[0]])
    ]


def generate_all_tables() -> dict[str, list[tuple]]:
    tables = {"retail_files": retail_files(), "measurement_files": measurement_files()}
    for seed, generate_rows in enumerate(
        [feed_actions, message_actions, retail_lines, measurements, deliveries, cars]
    ):
        rng = random.Random(seed)
        rows = generate_rows(rng)
        tables[generate_rows.__name__] = rng.sample(rows, len(rows))
    return tables
