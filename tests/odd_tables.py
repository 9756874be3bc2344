"""Small tables of edge-case rows. All users, addresses and malformed lines are synthetic test data.

One hot key accounts for a third of each table, many rows are duplicates, and timestamps fall on window
boundaries, before 1970, after 9999 and outside the supported timestamp range.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clicktide.sources.tables import SCHEMAS, table_path

USERS = (
    ["u-kiosk"] * 7
    + ["u-crawler"] * 2
    + ["u-probe", "U-KIOSK", " u-kiosk", "", None, "\xe9", "e\u0301", "\uffee"]
)
USERS += ["\U0001f98a", "x" * 200, "it's"]
URLS = ["./start"] * 7 + [
    "./basket",
    "./item?id=1",
    "",
    None,
    "null",
    "?",
    "??a??",
    " a ",
    "\uffee",
    "\U0001f98a",
]
URLS += [
    '"quoted" \\ end\\',
    "tab\there",
    "a,b",
    "two\nlines",
    "return\r",
    "long" * 1000,
]
ORDERS = (
    ["o-test"] * 12
    + [f"o-{number}" for number in range(20)]
    + ["", " o-1", "O-1", None]
)
ACTIONS = ["login"] * 4 + [
    "pay",
    "pay",
    "order",
    "order",
    "browse",
    "add",
    "Login",
    "",
    None,
]
EXTREME_TIMESTAMPS = [
    253_402_300_800_000,
    1_741_975_200_000_000,
    90 * 10**14,
    91 * 10**14,
    17 * 10**17,
    -17 * 10**17,
]
MALFORMED_LINES = [
    "",
    " ",
    ",",
    ",,",
    " , , ",
    "user,url,time",
    "u-crawler,./cut",
    "u-crawler;./x;5",
    "u-crawler, ,",
    "u-crawler,./x,1.5",
    "u-crawler,./x,1e3",
    "u-crawler,./x,- 5",
    "u-crawler,./x,5\x7f",
    "u-crawler,./x,\u0661\u0662",
    "u-crawler,./x,5\xa0",
    "u-crawler,./x,5\u2028",
    "u-crawler,./x,9223372036854775808",
    "u-crawler,./x,+00000000000000000000000005",
    "u-crawler,./x,5,",
    "u-crawler,#./x,5,extra,fields",
    "\x00u-crawler\x1f,\t./x\x00y\t,\x0b-7\x0c",
    "\ufeffu-crawler,./x,5",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"a,\xe9t,5",
    b"a,b,5\xff",
    b"a,\xf0\x9f\xa6,5\r\n",
    b"\xed\xa0\x80,b,5",
    b"a,b,-1",
]
TEXTS = [
    "",
    " ",
    "   ",
    " a",
    "a ",
    "a  b  ",
    "a\tb",
    "a\xa0b",
    "\ufeffa",
    "A a \xe9 e\u0301 a.",
    "the " * 300,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write(folder: Path, **tables: list[tuple]) -> str:
    """Write the given rows to the shop's Parquet tables. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), table_path(folder, name))
    return str(folder)


def build_tables(seed: int = 0, size: int = 900) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def generate_arrivals(
        count: int, gaps_ms: list[int]
    ) -> list[tuple[int, int | None, int]]:
        """Generate a (sequence number, event time, arrival time) tuple for each row."""
        rows, seq, arrival_ms = [], -50, -300_000
        for i in range(count):
            seq += choice([1, 1, 2, 2**33])
            arrival_ms += (
                choice(gaps_ms)
                if rng.random() < 0.97
                else choice([119_999, 120_000, 120_001, 900_000, 3_600_000])
            )
            arrival_ms -= arrival_ms % choice([1, 500])
            ts_ms = arrival_ms - choice(
                [0] * 12 + [1, -1, 2_000, 5_000, 12_000, 62_000, 72_000, 400_000]
            )
            extreme_ms = EXTREME_TIMESTAMPS[i % len(EXTREME_TIMESTAMPS)] + choice(
                [0, 0, -1, 1_000, -60_000, 100_000]
            )
            rows.append(
                (
                    seq,
                    (
                        choice([ts_ms] * 15 + [None, 7_000, 7_000])
                        if i < count * 0.9
                        else extreme_ms
                    ),
                    arrival_ms,
                )
            )
        return rows

    def make_click_line(ts_ms: int | None) -> str:
        if ts_ms is None:
            return choice(MALFORMED_LINES)
        return f"{choice(USERS) or ''}, {choice(URLS) or ''},\t{ts_ms}".replace(
            "\n", ""
        ).replace("\r", "")

    short_gaps = [0, 0, 1, 499, 500, 1_000, 2_500]
    long_gaps = [0, 1_000, 60_000, 300_000]
    lines = [
        make_click_line(ts_ms) for _, ts_ms, _ in generate_arrivals(size, short_gaps)
    ]
    sent_at = datetime(2025, 3, 9, 5, 29, 59, 999_999, UTC)
    payloads = MALFORMED_PAYLOADS + [line.encode() for line in lines]
    records = [
        (3 * i, choice([0, 0, 1, 2, 3]), payload, sent_at + timedelta(seconds=i))
        for i, payload in enumerate(payloads)
    ]
    provider_payments = [
        (
            seq * 7_919 % 1_000_003,
            choice(ORDERS),
            "gateway",
            choice(["success", "declined", "Success", None]),
            ts_ms,
        )
        for seq, (_, ts_ms, _) in enumerate(generate_arrivals(size // 2, short_gaps))
    ]
    tables = {
        "page_views": [
            (seq, choice(USERS), choice(URLS), ts_ms, arrival_ms)
            for seq, ts_ms, arrival_ms in generate_arrivals(size, short_gaps)
        ],
        "click_lines": [
            (i, choice(["web", "web", "mobile", "Web"]), line)
            for i, line in enumerate(MALFORMED_LINES + lines)
        ],
        "topic_records": records + rng.choices(records, k=size // 4),
        "group_offsets": [
            (1, "consumer-group", 0, 900),
            (2, "consumer-group", 0, 4),
            (3, "consumer-group", 1, 0),
            (4, "consumer-group", 9, 5),
            (5, "audit", 2, 0),
            (6, "Consumer-Group", 3, 0),
        ],
        "saved_last_urls": [("u-kiosk", "./old"), ("gone", ""), ("", "./old")],
        "text_lines": [
            (3 * i, choice([choice(TEXTS), " ".join(rng.choices("aaabc", k=5))]))
            for i in range(size // 6)
        ],
        "login_events": [
            (
                seq,
                choice(USERS),
                choice([None, f"192.0.2.{seq % 251}"]),
                choice(["fail"] * 7 + ["success"] * 2 + ["FAIL", None]),
                ts_ms,
            )
            for seq, ts_ms, _ in generate_arrivals(size, short_gaps)
        ],
        "order_events": [
            (
                seq,
                choice(USERS),
                choice(ORDERS),
                choice(["create"] * 3 + ["pay"] * 3 + ["modify", "Pay", None]),
                ts_ms,
            )
            for seq, (_, ts_ms, _) in enumerate(
                generate_arrivals(size // 2, short_gaps)
                + generate_arrivals(size // 4, long_gaps)
            )
        ],
        "app_payments": [
            (seq, choice(ORDERS), choice(["phone", None]), ts_ms)
            for seq, ts_ms, _ in generate_arrivals(size // 4, short_gaps)
        ]
        + [
            (
                -100 - i,
                order_id,
                "tablet",
                ts_ms - choice([-1, 0, 1, 2_500, 5_000, 5_001]),
            )
            for i, (_, order_id, _, _, ts_ms) in enumerate(
                rng.choices(provider_payments, k=size // 2)
            )
            if ts_ms is not None
        ],
        "provider_payments": provider_payments
        + rng.choices(provider_payments, k=size // 8),
        "user_actions": [
            (seq, choice(USERS), choice(ACTIONS), rng.randrange(-1, 6) * 1_000)
            for seq, _, _ in generate_arrivals(size, short_gaps)
        ],
        "action_rules": [
            (9, "login", "pay", 0),
            (1, "pay", "pay", 2_000),
            (2, "login", "login", 2_000),
            (3, "login", None, 3_000),
            (4, "order", "login", 3_001),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def build_boundary_tables() -> dict[str, list[tuple]]:
    """Build a few rows for one user with timestamps at both ends of the int64 range."""
    int64_min, int64_max = -(2**63), 2**63 - 1
    events = list(
        enumerate(
            [
                int64_min,
                int64_min + 20_000,
                int64_min + 1,
                5,
                int64_max - 3_000,
                int64_max,
                int64_max,
                5,
                int64_min,
            ]
        )
    )
    return {
        "page_views": [(seq, "bo", "./start", ts_ms, 0) for seq, ts_ms in events],
        "click_lines": [(seq, "web", f"bo, ./start, {ts_ms}") for seq, ts_ms in events],
        "login_events": [(seq, "bo", None, "fail", ts_ms) for seq, ts_ms in events],
        "order_events": [(seq, "bo", "o-1", "create", ts_ms) for seq, ts_ms in events],
    }
