"""Small edge-case tables with nulls, duplicates, ties, extremes and a third of rows on one hot key.

All rows, including the corrupted log and feed lines, are synthetic test data.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tallymill.sources.tables import SCHEMAS
from tests.support import arrow_table

INT_MAX = 2**31 - 1

IDS = [0, 0, 0, 0, 1, 2, 3, 5, 14, -7, 2**40, None]
AMOUNTS = [1, 1, 2, 3, 50, 50, 51, 99, 0, -4, None]
TEXTS = [
    "plain",
    "",
    " padded ",
    'a "b", c',
    "back\\slash\\",
    "x|y",
    "1\n2\r\n3\r",
    "\t",
]
TEXTS += ['""', None, "#hash", "NULL", "é", "é", "～", "\U0001f600", "long " * 2000]
LABELS = ["tea", "tea", "tea", "Tea", "tea ", "", "～", "\U0001f600", None]
DAYS = [date(2024, 3, 10)] * 4 + [
    date(2024, 2, 29),
    date(2024, 1, 1),
    date(2023, 12, 31),
    None,
]
DAYS += [date(2023, 3, 10), date(2023, 7, 4), date(2021, 11, 7)]
DAY_TEXTS = [f"2024-03-{day:02d}" for day in (1, 1, 1, 2, 3, 4, 7, 8, 20, 21)] + [
    "2024-02-29"
]
DAY_TEXTS += [
    "2024–03–05",
    "2024-3-6",
    "2024-02-30",
    " 2024-03-02",
    "2024-03-02\n",
    "",
    None,
]
DAY_TEXTS += ["2024-03-2 ", "2024-03-2T", "+2024-03-2", "～", "\U0001f600"]


def log_line(
    url: str, day: str = "2024-09-09", time: str = "08:00:00", address: str = "-"
) -> str:
    """Build a well-formed access log line."""
    return json.dumps({"message": _format_log_message(url, day, time, address)})


def error_url(
    device: str = "BOX-1", action: str = "boot", code: str = "1/2", detail: str = "x"
) -> str:
    """Build the URL a device uses to report an error."""
    return f"http://omwssu.tv.example/errors/{device}/{action}/{code}/{detail}"


def write_empty_tables(folder: Path) -> str:
    """Write an empty table for each schema to ``folder`` and return its path."""
    return write_tables(folder, dict.fromkeys(SCHEMAS, ()))


def write_edge_case_tables(folder: Path) -> str:
    """Write deterministic edge-case tables to ``folder`` and return its path."""
    rng = Random(1)

    def sample_rows(n_rows: int, *columns: Sequence) -> list[tuple]:
        return [tuple(rng.choice(values) for values in columns) for _ in range(n_rows)]

    def add_row_ids(rows: Iterable[tuple]) -> list[tuple]:
        return [(row_id, *row) for row_id, row in enumerate(rows)]

    orders = sample_rows(400, range(40), IDS, IDS, DAYS, AMOUNTS + [100_000], TEXTS)
    midnight = datetime(2024, 3, 11, tzinfo=UTC)
    times = [
        midnight - timedelta(seconds=s) for s in (0, 1e-6, 1, 86_400, 10**7, 10**8)
    ]
    ops = ["append", "append", "delete", "rename"]
    tables = {
        "sales_orders": orders + orders[:30] + orders[:1] * 40,
        "products": sample_rows(14, IDS + [77], TEXTS, AMOUNTS + [INT_MAX])
        + [(0, "zero", INT_MAX)],
        "sellers": sample_rows(14, IDS + [77], TEXTS, AMOUNTS) + [(None, None, None)],
        "product_changes": add_row_ids(
            sample_rows(90, [-1, 2, 3, 10], ops, IDS, TEXTS, AMOUNTS, times)
        ),
        "cdn_log_lines": _to_line_rows(_generate_log_files(rng)),
        "feed_lines": _to_line_rows(_generate_feed_files(rng)),
        "temperatures": add_row_ids(
            sample_rows(200, [0, 0, 1, 2, 3], DAY_TEXTS, AMOUNTS)
        ),
        "item_purchases": sample_rows(200, TEXTS, AMOUNTS + [INT_MAX], LABELS),
        "student_marks": sample_rows(
            60, range(30), ["maths", "art"], [49, 50, 51, 51, 100, None]
        ),
        "regional_sales": sample_rows(
            500, DAY_TEXTS, LABELS[2:], ["a", "a", None], AMOUNTS + [INT_MAX]
        ),
        "employees": add_row_ids(sample_rows(60, TEXTS, AMOUNTS, IDS)),
        "departments": [
            (0, "Sales"),
            (1, "Sales"),
            (2, None),
            (3, ""),
            (4, "Empty"),
            (-7, "IT"),
        ],
    }
    return write_tables(folder, tables)


def write_tables(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write each table as a Parquet file in ``folder`` and return the folder path."""
    for name, rows in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet")
    return str(folder)


def _to_line_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return rows[::-1]


def _format_log_message(
    url: str,
    day: str,
    time: str,
    address: str,
    status: str = "200",
    size: str = "10",
    latency_seconds: str = "0.1",
) -> str:
    return (
        f'edge1 {day} {time} {latency_seconds} {address} 80 net site - - - GET {url} 1.1 "agent/1" - - - '
        f"{status} RAM_HIT {size} 0 192.0.2.1 - -"
    )


def _generate_log_files(rng: Random) -> dict[str, list[str]]:
    days = ["2024-03-10"] * 8 + ["2024-03-08", "2024-03-09", "2024-02-30", "2024-3-9"]

    def generate_url() -> str:
        report_url = error_url(
            rng.choice(
                ["HOT", "HOT", "HOT", "a", "A", "b", "c", "", "～", "\U0001f600"]
            ),
            rng.choice(["boot", "boot", "boot", "tune/lock", ""]),
            rng.choice(["1/1", "1/10", "1/05", "12/0"]),
            rng.choice(["x", "", "no%20signal%207", "3/4", "%zz", "y" * 5000]),
        )
        other_urls = [
            "http://video.tv.example/errors/a/b/1/2",
            "http://OMWSSU.tv.example/errors/a/b/1/2",
            "http://omwssu.tv.example/health",
            "http://omwssu.tv.example/errors/a/b/c/d",
            "http://tv.example/errors/errors/a/b/1/2?from=omwssu",
            "http://omwssu.tv.example/errors/a/b/١/٢",
        ]
        return report_url if rng.random() < 0.8 else rng.choice(other_urls)

    def generate_line() -> str:
        message = _format_log_message(
            generate_url(),
            rng.choice(days),
            rng.choice(
                ["02:00:00", "02:30:00", "03:00:01", "23:59:59", "24:00:00", "8:00:00"]
            ),
            rng.choice(["-"] * 20 + [f"10.0.0.{n}" for n in range(200)]),
            rng.choice(["200", "503", "5000", "5x0", "-"]),
            rng.choice(["10", "-", "-5", "9" * 12, "9" * 13, "1.5"]),
            rng.choice(
                ["0.001", "0.02", "0.02", "3", "9999.999", "10000", "0.0001", "-", "-1"]
            ),
        )
        valid_json = json.dumps({"message": message}, ensure_ascii=rng.random() < 0.5)
        edge_cases = [
            valid_json[:-9],
            valid_json + valid_json,
            valid_json + " x",
            f" {valid_json} ",
            f"[{valid_json}]",
            valid_json.replace("/", "\\/"),
            valid_json.replace("omwssu", "\\u006fmwssu"),
            valid_json.replace("GET ", "GET\t"),
            valid_json.replace("GET ", "GET\\q "),
            valid_json.replace('"message"', '"Message"'),
            valid_json.replace('": "', '":"'),
            json.dumps({"message": "  " + message}),
            json.dumps({"message": message.replace(" ", " \t\n ")}),
            json.dumps({"message": message.replace(" ", "    ")}),
            json.dumps(
                {"message": message.replace("GET ", "GET ")}, ensure_ascii=False
            ),
            json.dumps(
                {"message": message.replace("/x ", '/"x\\ ').replace("edge1", 'e"1')}
            ),
            json.dumps({"message": " ".join(message.split()[:12])}),
            json.dumps({"message": " ".join(message.split()[:12]) + " "}),
            json.dumps({"message": " ".join(message.split()[:13])}),
            json.dumps({"message": " ".join(message.split()[:20]) + " "}),
            json.dumps({"level": [1], "message": message, "more": {"message": "no"}}),
            json.dumps({"message": message, "more": "text"}),
            json.dumps({"message": [message]}),
            json.dumps({"message": {"text": message}}),
            str({"message": message}),
            message,
            *(
                '{"message": null}',
                '{"message": 7}',
                '{"message": "7"}',
                '{"message": ""}',
            ),
            *("{}", "null", "", "   "),
        ]
        return valid_json if rng.random() < 0.6 else rng.choice(edge_cases)

    sizes = {
        "a.json": 250,
        "b.json": 100,
        "B b.json": 100,
        "c%20=.json": 150,
        "d.json": 1,
    }
    return {
        name: [generate_line() for _ in range(n_lines)]
        for name, n_lines in sizes.items()
    }


def _generate_feed_files(rng: Random) -> dict[str, list[str]]:
    numbers = [
        "0",
        "0",
        "0",
        "1",
        "2",
        "3",
        "5",
        "-7",
        "007",
        "",
        " 1",
        "1.5",
        "+1",
        "ten",
        "-",
    ]
    numbers += [str(2**31), "9" * 18, "9" * 19, "١", "1e3"]
    edge_cases = [
        "",
        " ",
        "1|2|3|4",
        "1|0|3|4|",
        "||||",
        "1|0|3|4|a|b|c",
        "header|1",
        " FOOTER|1",
    ]

    def generate_lines(n_lines: int, values: Sequence[str] = numbers) -> list[str]:
        return [
            "|".join(
                [*rng.choices(values, k=4), rng.choice(["note", "", "é \U0001f600"])]
            )
            for _ in range(n_lines)
        ]

    def build_feed(day: str, lines: list[str]) -> list[str]:
        return [f"HEADER|{day}", *lines, f"FOOTER|{len(lines)}"]

    return {
        "a.txt": build_feed("20240310", generate_lines(150) + edge_cases),
        "B b.txt": build_feed("20240310", generate_lines(40, numbers[:9])),
        "c%20=.txt": build_feed("20240304", generate_lines(20, ["0", "1", str(2**31)])),
        "early.txt": build_feed("20240303", generate_lines(5, ["1", "1.5", "9" * 19])),
        "impossible_day.txt": build_feed("20240230", generate_lines(5, numbers[:9])),
        "wordy_day.txt": build_feed("today|more", generate_lines(5)),
        "no_data.txt": build_feed("20240320", []),
        "only_short.txt": build_feed("20240321", ["1|2"]),
        "upside_down.txt": [
            "FOOTER|002",
            *generate_lines(2),
            "HEADERS|20240309",
            "HEADER|x",
            "FOOTER|9",
        ],
        "no_header.txt": [*generate_lines(2), "FOOTER|2"],
        "bare_header.txt": [
            "HEADER",
            *generate_lines(2),
            "HEADER|20240310",
            "FOOTER|2",
        ],
        "empty_header.txt": ["HEADER|", *generate_lines(2), "FOOTER|2"],
        "no_footer.txt": ["HEADER|20240310", *generate_lines(2)],
        "padded_footer.txt": ["HEADER|20240310", *generate_lines(2), "FOOTER| 2"],
        "wrong_count.txt": ["HEADER|20240325", *generate_lines(2), "FOOTER|3"],
    }
