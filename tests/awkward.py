"""A small synthetic test dataset with ties, duplicates, boundary values and malformed records."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at, make_record, tick, make_trade_frame
from tickweir.defaults import OFFSET_METRIC
from tickweir.operators import hosts
from tickweir.sources.dataset import TABLES, table_path

HOUR = 3600
END = 6 * HOUR
FIRST_TRADE = -96 * HOUR

INSTRUMENT_ROWS = [
    ("X:AD", "X", "A", "DOLQ", 0.01),
    ("Y:AD", "Y", "A", "DOLQ", 0.25),
    ("X:AD2", "X", "A", "DOLQ", None),
    ("X:BA", "X", "B", "A", 0.0),
    ("X:BC", "X", "B", "C", math.nan),
    ("X:EF", "X", "E", "F", 0.001),
    ("X:IDLE", "X", "G", "DOLQ", 1.0),
]
SYMBOLS = (
    ["X:AD"] * 6
    + ["Y:AD", "X:AD2", "X:BA", "X:BC", "X:EF"] * 2
    + ["x:ad", "", ' é/"\\', None]
)
INVALID_AMOUNTS = [None, math.nan, math.inf, 0.0, -1.0]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "LABELS": pa.map_(pa.string(), pa.string()),
}


def write_parquet_file(path: Path | str, schema: str, rows: list[tuple]) -> None:
    """Atomically write rows to a single Parquet file."""
    fields = [
        field.split()
        for field in schema.replace("MAP<STRING, STRING>", "LABELS").split(", ")
    ]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(pa.table(columns), temp_path)
    temp_path.rename(path)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all tables to a data directory. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLES.items():
        write_parquet_file(
            table_path(str(data_dir), name), schema, rows_by_table.get(name, [])
        )
    return str(data_dir)


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tick_history = _ticks(rng)
    rows_by_table = {
        "feed_frames": _generate_frames(rng),
        "subscriptions": [
            ("X:AD",),
            ("X:AD",),
            ("Y:AD",),
            ("X:BA",),
            ("x:ba",),
            ("X:IDLE",),
            ("7",),
        ],
        "instruments": list(INSTRUMENT_ROWS),
        "topic_records": _records(rng, tick_history),
        "consumer_commits": _generate_commits(rng),
        "tick_history": tick_history,
        "price_lookups": _generate_lookups(rng, tick_history),
        "scrape_targets": [
            (1, "kafka", "one.invalid:1"),
            (2, "node_exporter", "two.invalid:2"),
        ],
        "scrapes": _generate_scrapes(rng),
        "metric_samples": _generate_samples(rng),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _ticks(rng: random.Random) -> list[tuple]:
    rows = []
    market_price = 100.0
    symbol_drift = dict.fromkeys(SYMBOLS, 0.0)
    for hour in range(60):
        market_price += rng.choice([-1, -0.5, 0, 0.5, 1])
        for second in sorted(
            rng.choices(
                [0, 0.001, 59.999, 60, 120, 300, 900, 1800, 2700, 3599.999], k=40
            )
        ):
            symbol = rng.choice(SYMBOLS)
            time = FIRST_TRADE + hour * HOUR + second
            symbol_drift[symbol] += rng.choice([-0.125, 0, 0, 0.125]) * (
                1 if symbol and "AD" in symbol else 8
            )
            price = (market_price + symbol_drift[symbol]) * (
                3 if rng.random() < 0.01 and second < 900 else 1
            )
            amounts = price, rng.choice([1.0, 1.0, 2.5, 1e-7, 0.0000025, 1000.0])
            price, volume = (
                rng.choice(INVALID_AMOUNTS) if rng.random() < 0.04 else amount
                for amount in amounts
            )
            delay = rng.choice([0, 0, 0.25, 0.25, 60, 120, 5000, -2, -4000])
            rows += [tick(symbol, time, price, volume, delay)] * rng.choice(
                [1, 1, 1, 1, 2, 3]
            )
    rows += [tick("X:AD", FIRST_TRADE + 30 * HOUR + 300, 140.0, 30.0)] * 1500
    rows += [
        tick("Y:AD", FIRST_TRADE + n_copies * HOUR + 120, 300.0)
        for n_copies in (10, 11)
        for _ in range(n_copies)
    ]
    return rows + [tick("X:BA", -1_710_028_830, 90.0, 1.0, 1_709_900_000)]


def _generate_lookups(rng: random.Random, tick_history: list[tuple]) -> list[tuple]:
    arrival_times = [(row[-1] - at(0)).total_seconds() for row in tick_history]
    lookup_times = [
        rng.choice(arrival_times) + rng.choice([0, -60, -60.000001, -1, 5, -400_000])
        for _ in range(400)
    ]
    return [
        (lookup_id, None, rng.choice([*SYMBOLS, "X:IDLE"]), at(time))
        for lookup_id, time in enumerate(lookup_times)
    ]


def _generate_frames(rng: random.Random) -> list[tuple]:
    def generate_trade() -> object:
        valid_trade = {
            "s": rng.choice(SYMBOLS),
            "p": rng.choice([1, 2.5]),
            "v": 1e-05,
            "t": rng.choice([5000, 5001]),
        }
        overrides = [
            {"p": None},
            {"v": "1"},
            {"t": None},
            {"t": 1.0},
            {"t": -1},
            {"t": 10**17},
        ]
        overrides += [{"s": 7}, {"c": [{"p": 1}]}]
        edge_cases = [
            7,
            None,
            {"s": "X:AD"},
            json.dumps(valid_trade),
            *(valid_trade | override for override in overrides),
        ]
        return rng.choice(edge_cases) if rng.random() < 0.15 else valid_trade

    edge_case_frames = [
        '{"type":"ping"}',
        '{"type":"trade"}',
        '{"type":"trade","data":{}}',
        '{"type":3,"data":[1]}',
        "{}",
        "",
    ]
    edge_case_frames += [
        "[]",
        "{'type':'trade','data':[]}",
        '{"type":"trade","data":[',
        '{"type":"trade","data":[]}{}',
    ]
    rows = []
    for feed_id in (1, 1, 2, 3):
        time = END - 2 * HOUR
        for _ in range(130):
            time += rng.choice([0, 1, 30, 60, 60, 60.000001, 120, 200])
            payload = make_trade_frame(
                *(generate_trade() for _ in range(rng.randrange(5)))
            )
            payload = rng.choice(edge_case_frames) if rng.random() < 0.2 else payload
            rows.append(
                (len(rows), feed_id, payload, None if rng.random() < 0.03 else at(time))
            )
    return rows + [
        (9001, 4, edge_case_frames[0], at(END - 180)),
        (9002, 5, make_trade_frame(), at(0)),
        (9003, 6, edge_case_frames[0], None),
    ]


def _records(rng: random.Random, tick_history: list[tuple]) -> list[tuple]:
    serializable_ticks = [
        row
        for row in tick_history
        if all(amount is None or math.isfinite(amount) for amount in row[3:5])
    ]
    edge_case_values = [
        None,
        b"",
        b"\xff\xfe",
        b'{"timestamp_ms": 5',
        b'{"timestamp_ms": 5}',
        b"x" * 40_000,
    ]
    rows = []
    for topic, partition, count in [
        ("price_ticks", 0, 500),
        ("price_ticks", 1, 150),
        ("feed_status", 0, 30),
    ]:
        offset, time = partition * 2**33, END - count * 130
        for _ in range(count):
            offset += rng.choice([1] * 12 + [2, 70])
            time += rng.choice([0, 0, 0.001, 60, 60, 900, -60])
            value = (
                rng.choice(edge_case_values)
                if rng.random() < 0.06
                else rng.choice(serializable_ticks)
            )
            rows += [make_record(partition, offset, value, time, topic)] * rng.choice(
                [1, 1, 1, 2]
            )
    new_ticks = [
        tick("X:NEW", END, 5.0),
        tick("X:NEW", END, 5.0),
        tick("X:AD", END, 6.0),
        tick("X:AD", END, 5.0),
    ]
    return (
        rows
        + [
            make_record(2, offset, value, END + 1)
            for offset, value in enumerate(new_ticks)
        ]
        + rows[:1] * 300
    )


def _generate_commits(rng: random.Random) -> list[tuple]:
    rows = [("idle", "price_ticks", 0, None, at(0)), ("idle", "unknown", 9, 1, at(0))]
    for group, partition in [("reader", 0), ("reader", 1), ("audit", 0)]:
        for minute in rng.choices(range(-1200, 0), k=200):
            offset = partition * 2**33 + (minute + 1200) * 3 - rng.randrange(400)
            rows.append(
                (
                    group,
                    "price_ticks",
                    partition,
                    rng.choice([offset] * 9 + [None]),
                    at(END + minute * 60),
                )
            )
    return rows


def _generate_scrapes(rng: random.Random) -> list[tuple]:
    lines = ["# note", "", "up 1", "up{} -0.5e+3", "wait NaN", "wait +Inf"]
    lines += [r'text{a="x\\n\"y\"\n",b="{c=1}, d",ab=""} 2']
    lines += [
        'own{job="j",exported_job="old",exported_instance="kept"} 3',
        'twice{a="1",a="2"} 4',
        "up 01",
        "up  1",
    ]
    lines += [
        "up 1\r",
        "bare{a=1} 5",
        r'escape{a="\t"} 6',
        'comma{a="1",} 7',
        'blank{a="1", b="2"} 8',
        'cut{a="1',
    ]
    rows = []
    for scrape_id in range(60):
        offset_line = f'{OFFSET_METRIC}{{topic="price_ticks",partition="0"}} {6000 + scrape_id * 40}'
        body = "\n".join([offset_line, *rng.choices(lines, k=8)])
        rows.append(
            (
                scrape_id,
                1 + scrape_id % 3,
                at(END - 1200 + scrape_id * 20),
                rng.choice([body] * 12 + [None, ""]),
            )
        )
    return rows


def _generate_samples(rng: random.Random) -> list[tuple]:
    series = [
        (
            OFFSET_METRIC,
            {"topic": "price_ticks", "partition": partition, "instance": "a"},
        )
        for partition in "01"
    ]
    series += [(OFFSET_METRIC, {"topic": "price_ticks"}), (OFFSET_METRIC, {})]
    series += [("requests_total", {"a": "1", "a0": "2"})]
    series += [
        (hosts.CPU_SECONDS, {"instance": "a", **mode})
        for mode in ({"mode": "idle"}, {"mode": "Idle"}, {})
    ]
    series += [
        (name, {"instance": "a"})
        for name in ("up", hosts.DISK_AVAILABLE, hosts.MEMORY_TOTAL)
    ]
    rows = []
    for metric, labels in series:
        time, counter = END - 3 * HOUR, 0.0
        for _ in range(170):
            time += rng.choice(
                [0, 6, 54, 60, 60, 60, 60, 60, 300] + [700] * (rng.random() < 0.1)
            )
            counter = (
                2.0 if rng.random() < 0.04 else counter + rng.choice([0, 1000, 7000])
            )
            sample_value = float(rng.random() < 0.5) if metric == "up" else counter
            sample_value = (
                rng.choice(INVALID_AMOUNTS) if rng.random() < 0.05 else sample_value
            )
            rows.append(
                (
                    metric,
                    rng.sample(list(labels.items()), len(labels)),
                    at(time),
                    sample_value,
                )
            )
            if metric == hosts.MEMORY_TOTAL and rng.random() < 0.9:
                rows.append(
                    (hosts.MEMORY_AVAILABLE, list(labels.items()), at(time), 500.0)
                )
    # These samples fall on both sides of the retention cutoffs.
    old_rows = [
        (*row[:2], row[2] - timedelta(hours=hours_back), row[3])
        for hours_back in (10, 16)
        for row in rows[::3]
    ]
    return rows + rows[5:6] * 900 + old_rows
