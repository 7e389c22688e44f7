"""Generate small synthetic tables of edge cases for the tests.

The tables include nulls in every nullable column, extreme and negative codes, a skewed IP with a third
of the clicks, one heavily duplicated click, timestamps in a DST gap and across a year boundary,
scores exactly on and adjacent to bin edges, and intentionally malformed CSV lines.
"""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from installcast.sources.click_csv import HEADER
from installcast.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

_TIME = "2024-12-27 10:00:00"

# (CSV line, expected validation verdict) pairs.
EDGE_CASE_LINES = [
    (f"1,2,3,4,5,{_TIME},0", "good"),
    (f'"1","2","3","4","5","{_TIME}","1"', "good"),
    (",,,,,,", "good"),
    ('"","","","","","",""', "good"),
    (
        "-9223372036854775808,2147483647,-2147483648,-0,007,2024-02-29 23:59:59,1",
        "good",
    ),
    ("1,2,3,4,5,2024-03-10 02:30:00,", "good"),
    ("", "empty"),
    (HEADER, "header"),
    (" ", "bad_width"),
    (f"1,2,3,4,5,{_TIME}", "bad_width"),
    (f"1,2,3,4,5,{_TIME},0,", "bad_width"),
    (f'"1,2",2,3,4,5,{_TIME},0', "bad_width"),
    ("x" * 10_000, "bad_width"),
    (HEADER.upper(), "bad_code"),
    (f"9223372036854775808,2,3,4,5,{_TIME},0", "bad_code"),
    (f"1,2147483648,3,4,5,{_TIME},0", "bad_code"),
    (f"+1,2,3,4,5,{_TIME},0", "bad_code"),
    (f"1, 2,3,4,5,{_TIME},0", "bad_code"),
    (f"1,2,3.0,4,5,{_TIME},0", "bad_code"),
    (f"1,2,3,٤,5,{_TIME},0", "bad_code"),
    (f"1,2,3,4,5 ,{_TIME},0", "bad_code"),
    (f'",2,3,4,5,{_TIME},0', "bad_code"),
    (f'""1"",2,3,4,5,{_TIME},0', "bad_code"),
    ("-,2,3,4,5,never,7", "bad_code"),
    ("1,2,3,4,5,2023-02-29 10:00:00,0", "bad_time"),
    ("1,2,3,4,5,2024-12-27 24:00:00,0", "bad_time"),
    ("1,2,3,4,5,2024-12-27 23:59:60,0", "bad_time"),
    ("1,2,3,4,5,2024-12-27T10:00:00,0", "bad_time"),
    ("1,2,3,4,5,2024-1-7 10:00:00,0", "bad_time"),
    (f"1,2,3,4,5,{_TIME}.5,2", "bad_time"),
    (f"1,2,3,4,5,{_TIME},01", "bad_label"),
    (f"1,2,3,4,5,{_TIME},true", "bad_label"),
    (f"1,2,3,4,5,{_TIME},1 ", "bad_label"),
]


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `rows` using the declared schema of the input table `name`."""
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_edge_case_tables(output_dir: str, seed: int = 11) -> None:
    rng = random.Random(seed)
    clicks = [_make_click(rng, click_id) for click_id in range(1, 1200, 2)]
    tables = {
        "click_log": clicks + rng.choices(clicks, k=30) + [clicks[7]] * 90,
        "new_clicks": [
            (*row[:7], row[8])
            for row in (_make_click(rng, 5000 + n, novelty=2) for n in range(200))
        ],
        "label_reports": _with_duplicates(
            rng, [_make_report(rng, index, clicks) for index in range(300)]
        ),
        "click_scores": _with_duplicates(rng, _make_scores(rng, clicks)),
        "click_signals": [_make_signal(rng, row) for row in clicks[:400]],
        "click_lines": _make_lines(rng, clicks),
        "model_weights": [
            *(
                ("full", slot, rng.uniform(-1, 1))
                for slot in range(-1, 29)
                if slot != 12
            ),
            *(("rates", slot, rng.uniform(-9, 9)) for slot in (7, 8, 10)),
            ("Full", 12, 100.0),
            ("rates ", -1, 100.0),
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(name, rng.sample(rows, len(rows))), table_path(output_dir, name)
        )


def _inject_nulls(rng: random.Random, *values) -> tuple:
    return tuple(None if rng.random() < 0.05 else value for value in values)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=20) + [rows[0]] * 40


def _make_click(rng: random.Random, click_id: int, novelty: int = 0) -> tuple:
    ip = (
        7
        if rng.random() < 1 / 3
        else rng.choice([-(2**63), 2**63 - 1, 2**53 + 1, *range(-1, 25 + novelty)])
    )
    app = rng.choice([-1, 0, 0, 1, 2, 99, 2**31 - 1, 2 + novelty])
    device = rng.choice([0, 0, 0, 1, -(2**31), rng.randrange(25 + novelty)])
    start = rng.choice(
        [
            datetime(2024, 3, 10, 1),
            datetime(2024, 12, 10),
            datetime(2024, 12, 31, 22),
            datetime(2025, 1, 2),
        ]
    )
    click_time = start + timedelta(
        seconds=rng.randrange(4 * 3600), microseconds=rng.choice([0, 0, 999_999])
    )
    label = (
        None
        if app == 99
        else int(rng.random() < (0.6 if app == 1 else 0.05) and ip not in (3, 4, 5))
    )
    received_time = datetime(2025, 1, 3) + timedelta(
        days=rng.randrange(3), microseconds=rng.choice([-1, 0])
    )
    codes = (ip, app, device, rng.randrange(4), rng.randrange(6 + novelty))
    return (click_id, *_inject_nulls(rng, *codes, click_time, label), received_time)


def _make_report(rng: random.Random, index: int, clicks: list[tuple]) -> tuple:
    click = rng.choice(clicks[:80])
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    report_time = (click[6] or click[8]) + rng.choice(
        [-microsecond, timedelta(0), day / 2, day, day + microsecond]
    )
    click_id = click[0] + (rng.random() < 0.1)
    return (
        index * 7919 % 1009 - 500,
        *_inject_nulls(rng, click_id, rng.randrange(2), report_time),
    )


def _make_scores(rng: random.Random, clicks: list[tuple]) -> list[tuple]:
    def sample_near_bin_edge() -> float:
        edge = rng.choice([rng.randrange(101) / 100, rng.randrange(11) / 10])
        return rng.choice([edge, math.nextafter(edge, 0), math.nextafter(edge, 1)])

    score_generators = {
        "a": rng.random,
        "A": sample_near_bin_edge,
        "a ": lambda: rng.choice([0.0, 0.5, 1.0, math.nan]),
        "￮": lambda: 0.25,
        "😀": lambda: rng.random() * 1e-9,
        "unusable": lambda: math.nan,
    }
    rows = []
    for run_name, generate_score in score_generators.items():
        for click in rng.sample(clicks, 350):
            label = 0 if run_name == "😀" else click[7]
            click_id = click[0] + (rng.random() < 0.05)
            rows.append(
                (
                    click_id,
                    run_name,
                    *_inject_nulls(rng, label, generate_score()),
                    click[6] or click[8],
                )
            )
    return rows


def _make_signal(rng: random.Random, click: tuple) -> tuple:
    def sample_value() -> float:
        return rng.choice(
            [math.nan, 0.0, *(round(rng.uniform(-5, 50), 1) for _ in range(20))]
        )

    channel = click[5]
    dwell = {0: None, 1: sample_value()}.get(channel, float(rng.randrange(9)))
    touch = list(
        _inject_nulls(
            rng, *(sample_value() for _ in range(rng.choice([0, 2, 4, *[3] * 20])))
        )
    )
    referrer = rng.choice(["", " ", "NaN", " Größe ", "r" * 20_000])
    signals = _inject_nulls(
        rng,
        dwell,
        sample_value(),
        rng.choice([0, rng.randrange(900)]),
        4.0,
        touch,
        referrer,
    )
    return (click[0], channel, click[7], *signals)


def _make_lines(rng: random.Random, clicks: list[tuple]) -> list[tuple]:
    def to_csv_line(click: tuple) -> str:
        fields = (*click[1:6], click[6] and click[6].replace(microsecond=0), click[7])
        return ",".join("" if field is None else str(field) for field in fields)

    files = {
        "clean.csv": [HEADER, *map(to_csv_line, clicks)],
        "corrupted 100%+.csv": [
            HEADER,
            *rng.sample(
                [text for text, _ in EDGE_CASE_LINES] * 2, 2 * len(EDGE_CASE_LINES)
            ),
        ],
        "header only.csv": [HEADER],
        "007": [to_csv_line(clicks[0]), HEADER],
        "größe.csv": [
            HEADER,
            f"1,5000000000,1.5,{'9' * 30},{_TIME},1,",
            f"1,1,1,1,1,{_TIME},",
        ],
    }
    numbered_lines = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(numbered_lines)]
