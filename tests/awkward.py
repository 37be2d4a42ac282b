"""Generate a small dataset in which nearly every row is an edge case.

All names, lines and payloads are synthetic, including the corrupted ones. Values are sampled from
short lists, so ties, duplicates, nulls and boundary cases often occur together.
"""

import json
import random
from datetime import date

from medalake import domain
from tests.datasets import at, make_message

IDS = [1] * 8 + list(range(2, 30)) + [None, 0, -4, 1_000_000, 5_000_000_000]
UNREGISTERED_IDS = [70, 71, 72, 73]
CONTESTS = [None, -3, 0, 1, 5, 7, 10, 11, 12, 13, 14, 999_999, 1_000_000, 7_000_000_000]
SEXES = ["Male", "Male", " male ", "FEMALE", "Female", "Female\t", "", "  ", None]
SPORTS = [
    "Judo",
    "Judo",
    " JUDO ",
    "Épée",
    "ÉPÉE",
    "Riding, Open",
    "Judo\t",
    "\xa0Judo",
    "",
    None,
]
MEDALS = [
    None,
    None,
    None,
    "Gold",
    "Gold",
    " gold",
    "SILVER",
    "Bronze ",
    "Gold\t",
    "",
    "none",
]
COUNTRIES = ["XAA", "XAA", " xaa", "XBB", "XCC", "", None]
YEARS = [1988, 1992, 1994, 1996, 1998, 2000, 2012, None]
BIRTHS = ["1900-01-01"] * 4 + ["c. 1972", "", None]
NAMES = [
    *(
        "Ana Lo",
        "ANA LO ",
        "Anna Lo",
        "Anna Lu",
        "nna Lu",
        "Ána Lo",
        "Ana oL",
        "A",
        "B",
        "AB",
    ),
    *('Bo "Bob" Ek', "Bo Ek, Jr.", "Юра Ко", "Юра Ка", "Ed 🏅", "Ed 🥇", "", None),
]
HEIGHTS = [
    *(
        "180",
        "180",
        "180.0",
        "165",
        "171.5",
        "158",
        "190",
        "120",
        "230",
        " 180 ",
        "\t175\n",
    ),
    *(
        "+177",
        "1.8E2",
        "1.80",
        "1800",
        "0",
        "-1",
        "NaN",
        "-inf",
        "1e999",
        "180 cm",
        "180CM",
    ),
    *("1,80 m", "180  cm", "5'11\"", "n/a", "180d", "\xa0180", "", "  ", None),
]
WEIGHTS = [
    *(
        "70",
        "70",
        "55.5",
        "81",
        "64",
        "92",
        "25",
        "220",
        "70.",
        ".5",
        "77 ",
        "60",
        "73",
        "-0.5",
    ),
    *(
        "nan",
        "Infinity",
        "70-75",
        "70,5",
        "70, 74",
        "70,5-71,5",
        "70 kg",
        "70KG",
        "0 kg",
        "",
        None,
    ),
]
DESCRIPTIONS = [
    None,
    None,
    None,
    "",
    'said "hi"\nC:\\x',
    "Long " * 9000,
    "long " * 9000 + "end",
]
BROKEN_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "heartbeat",
        "null",
        "7",
        "{}",
        '"text"',
        '""',
        '[{"athlete_id":2}]',
    ),
    *('{"athlete_id":2,"sport":"Ju', '{"athlete_id":2', '"{\\"athlete_id\\":2,'),
    "{'athlete_id':2}",
    *(
        '{"athlete_id":2} trailing',
        '{"athlete_id":2}{"athlete_id":3}',
        '"{"athlete_id":2}',
    ),
    *('{"athlete_id":2.0}', '{"athlete_id":99999999999999999999}', '{"Athlete_ID":2}'),
    '{"athlete_id":"2","sport":"Judo","is_team":"true","edition_year":3000000000}',
    ' {"athlete_id" : 3, "sport": "\\u00c9p\\u00e9e", "medal": null, "a.b": [1], "o": {"pos": 1}} ',
    '{"athlete_id":{"athlete_id":2},"result_id":[5],"sport":"Judo","lane":1e3,"lane":2}',
]


def _random_timestamps(rng: random.Random):
    """Return a time on or near a half-hour boundary. Some choices are exactly 72 hours apart."""
    hours = rng.choice([0, 0.5, 1, 1.5, 2, 2.5, 5.5, 6, 23.5, 24, 72, 73, 96, 144, 145])
    return at(hours=hours, microseconds=rng.choice([0, 0, 0, 1, -1, 500, 60_000_000]))


def _random_timestamp_text(rng: random.Random) -> str | None:
    valid_text = (
        _random_timestamps(rng)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )
    invalid_texts = [
        None,
        "04.05.2026 08:54",
        "2026-02-30T08:54:12.957Z",
        "2026-05-04T08:54:12Z",
    ]
    return rng.choice([valid_text] * 12 + invalid_texts)


def _uppercase_and_pad(value: object) -> object:
    return f" {value.upper()}" if isinstance(value, str) else value


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    variants = [
        {name: _uppercase_and_pad(value) for name, value in row.items()}
        for row in rng.sample(rows, len(rows) // 10)
    ]
    return rows + rng.choices(rows, k=len(rows) // 10) + variants + [{}]


def _athlete(rng: random.Random) -> dict:
    pools = IDS, NAMES, SEXES, BIRTHS, HEIGHTS, WEIGHTS, COUNTRIES, DESCRIPTIONS
    return dict(zip(domain.BIO_FIELDS, map(rng.choice, pools)))


def _random_result(rng: random.Random) -> dict:
    events = ["Sprint, Men", None]
    places = ["1", "=3", "DNF", None]
    ids = IDS + UNREGISTERED_IDS
    team_flags = [True, False, None]
    pools = (
        CONTESTS,
        ids,
        SPORTS,
        MEDALS,
        COUNTRIES,
        YEARS,
        events,
        NAMES,
        places,
        team_flags,
    )
    return dict(zip(domain.RESULT_FIELDS, map(rng.choice, pools)))


def _changes(rng: random.Random) -> list[dict]:
    changes = [
        {
            "change_id": change_id,
            "athlete_id": rng.choice(
                [1, 1, 1, 2, 3, 4, 5, None, *UNREGISTERED_IDS[:3]]
            ),
            "change_type": rng.choice(
                ["insert", "insert", "update", "update", "delete", "Delete"]
            ),
            "changed_at": _random_timestamps(rng),
            "sex": rng.choice(["Male", "Male", "Male", " MALE", None]),
            "height": rng.choice(["180", "180", "180", "181", "NaN", None]),
            "weight": "70",
            "country_noc": "XAA",
        }
        for change_id in range(110)
    ]
    return changes + rng.choices(changes, k=10)


def _format_csv_field(value: object) -> str:
    text = "" if value is None else str(value).replace("\n", " ")
    if value == "" or any(char in text for char in ',"'):
        return '"' + text.replace('"', '\\"') + '"'
    return text


def _random_csv_lines(
    rng: random.Random, fields: dict, rows: list[dict], days: list[int]
) -> list[dict]:
    header = ",".join(fields)
    lines = [
        header,
        header,
        header,
        "",
        "  ",
        "#7,x",
        "x" * 12,
        "," * (len(fields) - 1),
    ]
    for row in rows:
        cells = [_format_csv_field(row.get(name)) for name in fields]
        if rng.random() < 0.15:
            cells[rng.randrange(len(cells))] = rng.choice(
                ["1996?", "TRUE", " 5", "5.0", '"12"']
            )
        lines.append(
            ",".join(rng.choice([cells] * 10 + [cells[:3], [*cells, "", "checked"]]))
        )
    rng.shuffle(lines)
    landing_dates = [date(2026, 5, rng.choice(days)) for _ in lines]
    return [
        {
            "line_id": line_id,
            "file_name": f"{day}.csv",
            "landed_on": day,
            "line_text": text,
        }
        for line_id, (day, text) in enumerate(zip(landing_dates, lines))
    ]


def _random_topic_rows(
    rng: random.Random, payloads: list[dict], keys: list
) -> list[dict]:
    texts = list(BROKEN_PAYLOADS)
    for payload in payloads:
        non_null_fields = {
            name: value for name, value in payload.items() if value is not None
        }
        text = json.dumps(non_null_fields, ensure_ascii=rng.random() < 0.1)
        texts.append(json.dumps(text) if rng.random() < 0.15 else text)
    rng.shuffle(texts)
    offsets, rows = [65_500, 0, 2**40], []
    for text in texts:
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1] * 20 + [2, 5, 200_000])
        rows.append(
            make_message(
                offsets[partition],
                text,
                _random_timestamps(rng),
                rng.choice(keys),
                partition,
            )
        )
    return rows


def _random_snapshot(rng: random.Random) -> dict:
    return {
        "sport": rng.choice(["Judo", "Judo", "Épée\t"]),
        "medal": rng.choice(["Gold", None]),
        "sex": "Male",
        rng.choice(["noc_country", "country_noc"]): rng.choice(["XAA", "XAA", None]),
        "avg_height": rng.choice([180.0] * 6 + [176.0641, 180, "tall", "NaN"]),
        "avg_weight": rng.choice([70.5] * 6 + [None]),
        "timestamp": _random_timestamp_text(rng),
    }


def _random_order_tables(rng: random.Random) -> dict[str, list[dict]]:
    amounts = [
        10.5,
        20.25,
        99.0,
        -3.0,
        7.0,
        8.0,
        None,
        None,
        float("nan"),
        float("inf"),
    ]
    orders = [
        {
            "o_orderkey": order_key,
            "o_custkey": rng.choice([None, *range(12)]),
            "o_orderstatus": rng.choice(["O", " o", None]),
            "o_totalprice": rng.choice(amounts),
            "o_orderpriority": rng.choice(["1-URGENT", "2-HIGH "]),
        }
        for order_key in range(80)
    ]
    customers = [
        {
            "c_custkey": customer_key,
            "c_nationkey": rng.choice([1, None]),
            "c_acctbal": rng.choice(amounts),
            "c_mktsegment": rng.choice(["BUILDING", "building ", None]),
        }
        for customer_key in range(10)
    ]
    return {"orders": orders, "customer": customers}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(row_factory, count):
        return _with_duplicates(rng, [row_factory(rng) for _ in range(count)])

    payloads = [
        row | {"timestamp": _random_timestamp_text(rng)}
        for row in generate_rows(_random_result, 400)
    ]
    keys = [*CONTESTS[:8], "", "07", 44]
    isolated_day_message = make_message(0, "heartbeat", at(days=2), partition=9)
    return {
        domain.BIO: generate_rows(_athlete, 70),
        domain.RESULTS: generate_rows(_random_result, 300),
        domain.BIO_CHANGES: _changes(rng),
        domain.BIO_LINES: _random_csv_lines(
            rng, domain.BIO_FIELDS, generate_rows(_athlete, 40), [5, 6, 8]
        ),
        domain.RESULT_LINES: _random_csv_lines(
            rng, domain.RESULT_FIELDS, generate_rows(_random_result, 150), [4, 5, 8]
        ),
        domain.RESULT_TOPIC: [
            *_random_topic_rows(rng, payloads, keys),
            isolated_day_message,
        ],
        domain.SUMMARY_TOPIC: _random_topic_rows(
            rng, [_random_snapshot(rng) for _ in range(250)], [None]
        ),
        **_random_order_tables(rng),
    }
