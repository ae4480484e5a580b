"""Small edge-case tables with nulls, ties, boundary values, hot keys and malformed text.

All names, addresses, phone numbers and malformed documents here are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    "Ann ",
    'Q"uo,te',
    "Zoë",
    "Zoë",
    "Ｚoe",
    "😀",
    "\\N",
    "a\\tb\t\r\n\\",
]
TEXTS = [
    None,
    "",
    "FATE, of India's",
    "ill-fated Indiana",
    "fate_india 2nd",
    "india",
    "fate",
    "Été \\n \\\\ \t ЗОРЯ ½",
    "filler " * 5000 + "india fate",
]
CATEGORY_LISTS = [
    None,
    [],
    [None],
    ["Children"],
    ["Children", "Children", None],
    ["children", "Children "],
    [None, "Noir", "Children"],
    ["Noir"],
    ["", "NULL", 'a,"b}\\', "line\nbreak"],
]
AMOUNTS = [
    None,
    *map(Decimal, ("0.00", "-2.50", "2.50", "2.50", "2.50", "4.99", "9999999999.99")),
]
MICROSECOND = timedelta(microseconds=1)
# Boundaries used by the reports, and a local time in New York's daylight saving gap.
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2022-01-01",
        "2022-03-13T02:30",
        "2022-03-15T12:00",
        "2022-05-01",
        "2022-05-10",
        "2022-06-01",
        "2022-07-01",
        "2022-07-12",
        "2022-07-15",
        "2022-07-18",
        "2022-08-01",
    )
]
TIMESTAMP_OFFSETS = [
    timedelta(0),
    timedelta(0),
    MICROSECOND,
    -MICROSECOND,
    timedelta(seconds=60),
    timedelta(days=7),
]

SALE_JSON_TEMPLATE = (
    '{"client": "%s", "purchase_date": "%s", "product": "%s", "price": %s}'
)
VALID_ELEMENTS = [
    SALE_JSON_TEMPLATE % ("Ann", "2022-08-01", "fan", 5),
    SALE_JSON_TEMPLATE % ("\\u0041nn", "2022-08-01", "fan", 5),
    SALE_JSON_TEMPLATE % ("Zoë 😀", "2022-02-30", "Fan ", -5),
    SALE_JSON_TEMPLATE % ("", "2022-08-01\\n", "", 2147483647),
    SALE_JSON_TEMPLATE % ("Bo", "1899-12-31", "lamp", -2147483648),
    SALE_JSON_TEMPLATE % ("Bo", "2022-09-01", "lamp", 0),
    '{"price": "x", "product": "fan", "client": "Ann", "purchase_date": "2022-07-30", "price": 7, "channel": null}',
    '{"client": "Cy", "purchase_date": "2022-8-1", "product": "fan", "price": 7, "Price": 1.5, "channel": "web"}',
]
INVALID_ELEMENTS = [
    *(
        SALE_JSON_TEMPLATE % ("Ann", "2022-08-01", "fan", price)
        for price in ("5.0", "1e2", '"5"', "null", "true", 2**31, 2**63)
    ),
    '{"client": 5, "purchase_date": null, "product": "fan", "price": 1}',
    '{"client": "Ann", "purchase_date": "2022-08-01", "product": ["fan"], "price": 1}',
    '{"Client": "Ann", "purchase_date": "2022-08-01", "product": "fan", "price": 1, "channel": 3}',
    "{}",
    "null",
    "[]",
    '"{}"',
    "7",
]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "[]",
    " [ ]\n",
    "{}",
    '""',
    "null",
    "false",
    "0",
    "0.0",
    "true",
    '"[1]"',
    '{"a": 1}',
    "[{",
    "[] []",
]
DOCUMENTS = [
    *EDGE_CASE_BODIES,
    '{"name": "a", "name": 5}',
    '{"Name": "a", "a/b": {"~": {"": {"deep": [{"x": 1}], "none": null}}, "e": {}}}',
    '{"name": "big", "version": 2.5, "size": {"download": 9223372036854775808}}',
    '{"name": "whole", "version": "1", "size": {"download": 5.0}, "depends": "a"}',
    '{"name": "digits", "size": {"download": 1}, "size": {"download": "7"}, "arch": "amd64", "tags": "database"}',
    '{"arch": "amd\\u00364", "tags": ["library", 1, null, "database"]}',
    '{"arch": "amd64", "tags": [["database"], "library"]}',
    '{"name": "a"} trailing',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        **_generate_rental_tables(rng),
        **_generate_ride_tables(rng),
        "sale_feed": _generate_sale_feed(rng),
        "package_docs": _generate_package_docs(rng),
    }


def _key(rng: random.Random, max_id: int) -> int | None:
    """Generate a skewed foreign key: a third are the hot key 1, and some are null or orphaned."""
    return rng.choices([1, None, 10**12, rng.randint(1, max_id)], [6, 1, 1, 10])[0]


def _generate_timestamp(rng: random.Random) -> datetime:
    return rng.choice(TIMESTAMPS) + rng.choice(TIMESTAMP_OFFSETS)


def _generate_rental_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    rentals = []
    for rental_id in [*range(1, 400), -(2**63), 2**63 - 1]:
        start = _generate_timestamp(rng)
        end = choice(
            [
                None,
                None,
                start,
                start - timedelta(hours=5),
                start + timedelta(days=3),
                _generate_timestamp(rng),
            ]
        )
        rentals.append((rental_id, start, _key(rng, 60), _key(rng, 12), end))
    random_credits = [(_key(rng, 25) or 2, _key(rng, 25) or 2) for _ in range(220)]
    shared_cast_credits = [
        (actor, film) for film in range(26, 31) for actor in range(26, 29 + film % 3)
    ]
    chained_credits = [
        (actor + step, 100 + actor) for actor in range(31, 38) for step in (0, 1)
    ]
    emails = [
        None,
        "",
        " ",
        "12",
        *(
            f"{name}@mail.example{pad}"
            for name in "aAbcdefgh"
            for pad in ("", " ", "\t")
        ),
    ]
    phones = [
        None,
        "",
        "n/a",
        "12",
        *(
            f"{separator}999{separator}{digit}"
            for digit in range(12)
            for separator in "+- "
        ),
    ]
    return {
        "film": [
            (
                i,
                choice(TEXTS[:-1]),
                choice(TEXTS),
                choice(CATEGORY_LISTS),
                choice([None, 0, 3, 3, 7]) if i > 1 else 3,
                choice(AMOUNTS),
            )
            for i in range(1, 41)
        ],
        "actor": [(i, choice(NAMES), choice(NAMES[:4])) for i in range(1, 41)],
        "film_actor": random_credits + shared_cast_credits + chained_credits,
        "inventory": [
            (i, _key(rng, 30) if i > 1 else 1, choice([None, 1, 1, 2, 3]))
            for i in range(1, 61)
        ],
        "renter": [
            (
                i,
                choice(NAMES),
                choice(NAMES),
                choice(emails),
                choice([None, 1, 2, 3]),
                choice(phones),
            )
            for i in range(1, 31)
        ],
        "rental": rentals,
        "payment": [
            (
                i,
                _key(rng, 12),
                _key(rng, 150),
                choice(AMOUNTS),
                _generate_timestamp(rng),
            )
            for i in range(1, 600)
        ],
    }


def _generate_ride_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    start_times = [
        "2023-03-11T02:30:00",
        "2024-03-01T00:00:00",
        "2023-03-02T00:00:00.5",
        "2023-03-02T00:00:00.000000",
    ]
    invalid_times = [
        None,
        "",
        "2024-02-30T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:00Z",
        "2024-01-01T00:00:00\n",
    ]
    end_times = [
        "2024-03-10T02:30:00",
        "2024-03-01T00:00:00.500000",
        "2999-12-31T23:59:59",
        "1899-12-31T00:00:00",
    ]
    numbers = [
        None,
        0.0,
        -1.01,
        1.0,
        1.01,
        2.675,
        3.0,
        3.005,
        7.77,
        12.5,
        20.0,
        20.01,
        60.0,
        1e-9,
    ]
    base_times = [
        datetime(2024, 1, 31, 23, 30),
        datetime(2024, 3, 1),
        datetime(2024, 3, 10, 1, 30),
    ]
    rides = []
    for i in range(400):
        user, driver = (key and f"p{key}" for key in (_key(rng, 15), _key(rng, 14)))
        ride_ts = (
            choice(base_times)
            + timedelta(minutes=30 * rng.randrange(5))
            + choice(TIMESTAMP_OFFSETS)
        )
        rides.append((f"r{i}", user, driver, choice(numbers), choice(numbers), ride_ts))
    rides += [
        ("no distance", "p1", "P1", None, 5.0, base_times[0]),
        ("huge", "", "p1 ", 1e12, -1e300, base_times[1]),
    ]
    return {
        "rides": rides + rides[:40] + rides[:1] * 200,
        "drivers": [
            (
                f"p{i}",
                choice(NAMES),
                choice(NAMES),
                choice([None, "car"]),
                start,
                end_times[(i - 1) % len(end_times)],
            )
            for i, start in enumerate(start_times + invalid_times + end_times[2:], 1)
        ],
        "riders": [
            (f"p{i}", choice(NAMES), choice(NAMES), choice([None, False]))
            for i in range(1, 13)
        ],
    }


def _generate_sale_feed(rng: random.Random) -> list[tuple]:
    def generate_page(elements: list[str]) -> str:
        return "[" + ",\n ".join(rng.choices(elements, k=rng.randint(1, 6))) + "]"

    edge_cases = [(200, body) for body in EDGE_CASE_BODIES] + [
        (200, f"[{element}]") for element in INVALID_ELEMENTS
    ]
    edge_cases += [
        (None, None),
        (404, "{}"),
        (500, "<html>"),
        (204, generate_page(VALID_ELEMENTS)),
    ]
    responses = []
    for offset, edge_case in enumerate(edge_cases):
        day = date(2022, 8, 1) + timedelta(days=offset)
        responses += [
            (day, page_number, 200, generate_page(VALID_ELEMENTS))
            for page_number in (1, 2, 3, 5)[: rng.randint(1, 4)]
        ]
        responses.append((day, rng.randint(1, 3), *edge_case))
    outage_day = date(2022, 7, 1)
    skewed_day = date(2022, 7, 2)
    responses += [
        (skewed_day, page_number, 200, generate_page(VALID_ELEMENTS + INVALID_ELEMENTS))
        for page_number in [0, 2**31 - 1, 2] + [1] * 50
    ]
    rng.shuffle(responses)
    responses += [
        (outage_day, 1, 200, generate_page(VALID_ELEMENTS)),
        (outage_day, 1, 503, ""),
    ]
    return [(response_id, *response) for response_id, response in enumerate(responses)]


def _generate_package_docs(rng: random.Random) -> list[tuple]:
    def generate_package_json(package_id: int) -> str:
        dependencies = [f"p{package_id + 1}", f"p{rng.randint(1, 14)}", "libc", None, 7]
        size = {"download": rng.choice([1, -1, 2**62, None])}
        return json.dumps(
            {
                "name": f"p{package_id}",
                "version": rng.choice("112"),
                "size": size,
                "depends": dependencies,
            }
        )

    bodies = DOCUMENTS + [
        generate_package_json(rng.choice([1, 1, rng.randint(1, 12)]))
        for _ in range(250)
    ]
    return [
        (
            entry_id,
            rng.choice(["apt", "apt", "yum"]),
            rng.choice(
                [
                    None,
                    _generate_timestamp(rng),
                    _generate_timestamp(rng),
                    _generate_timestamp(rng),
                ]
            ),
            body,
        )
        for entry_id, body in zip(rng.sample(range(10**6), len(bodies)), bodies)
    ]
