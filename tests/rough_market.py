"""A small synthetic market dataset covering the dirty data and edge cases that the jobs must handle."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gridmarket.functions.clock import STEP, to_step_number
from gridmarket.operators.blocks import BLOCK_STEPS
from gridmarket.sources import catalog
from gridmarket.sources.landing import landing_name

CUTOFF = datetime(2025, 1, 1)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)
BLOCK_BOUNDARY = CUTOFF - to_step_number(CUTOFF) % BLOCK_STEPS * STEP

# Time ranges with readings for each region, as (start, duration).
_HISTORY_RANGES = {
    "NSW1": [(BLOCK_BOUNDARY - 1.5 * DAY, 3 * DAY), (CUTOFF - 2 * DAY, 3.5 * DAY)],
    "SA1": [
        (BLOCK_BOUNDARY - 3 * HOUR, 6 * HOUR),
        (CUTOFF - DAY, 2 * DAY),
        (datetime(2025, 1, 6, 23), 2 * HOUR),
    ],
    "VIC1": [(CUTOFF - 100 * DAY, 2 * HOUR), (CUTOFF + 3 * HOUR, 4 * HOUR)],
    "NEW1": [(CUTOFF + HOUR, 8 * HOUR)],
    "OLD1": [(datetime(2023, 12, 31, 22), 5 * HOUR)],
    "CLOCKS1": [(datetime(2024, 10, 6), 5 * HOUR)],
    "EPOCH1": [(datetime(1969, 12, 31, 23), 2 * HOUR)],
    "FLAT1": [(CUTOFF - 1.5 * DAY, 2 * DAY)],
    "RAMP1": [(CUTOFF - 1.5 * DAY, 2 * DAY)],
    **{
        region: [(CUTOFF - STEP, 3 * STEP)]
        for region in ("nsw1", " SA1 ", "", 'A,"B"\\', "Zürich\n1", None)
    },
}
NETWORKS = {
    **dict.fromkeys(["NSW1", "QLD1", "VIC1", "SA1", "TAS1"], "MAIN"),
    **dict.fromkeys(["FLAT1", "RAMP1", "NEW1", "OLD1", "CLOCKS1", "IDLE1"], "OUTER"),
}

_REPORT_HEADER = "C,DEMO,DEMO_REPORT,PUBLISHER,PUBLIC,2025/02/07,00:00:08,0000000000000001,,0000000000000001"
_PRICE_LINES = [
    "I,DISPATCH,PRICE,1,SETTLEMENTDATE,REGIONID,RRP,INTERVENTION",
    'D,DISPATCH,PRICE,1,"2025/01/01 00:05:00",NSW1,10.5,0',
    'D,DISPATCH,PRICE,1,"2025/01/01 00:05:00",NSW1,10.5,0',
    'D,DISPATCH,PRICE,1,"2025/01/01 00:10:00",NSW1,,0',
]
EDGE_CASE_FILE_NAMES = ("_b.CSV", ".c.csv", "b 10:15.CSV", "escaped~%5F+{é}.csv")
# Report files, many of them intentionally malformed.
REPORTS = {
    "whole.CSV": [_REPORT_HEADER, *_PRICE_LINES, 'C,"END OF REPORT",6'],
    "copy (1) [a+b] 100%.csv": [
        *reversed(_PRICE_LINES),
        "",
        "C,a comment",
        'C,"END OF REPORT",99',
    ],
    "fewer repeats.Csv": [
        *_PRICE_LINES[:2],
        _PRICE_LINES[3],
        _PRICE_LINES[3],
        _REPORT_HEADER,
        _REPORT_HEADER,
    ],
    "unfinished.CSV.tmp": [_REPORT_HEADER, *_PRICE_LINES],
    "empty.CSV": [],
    "error page.CSV": ["<html>", "C", "D", 'C,"END OF REPORT",4', "C,END OF REPORT,5"],
    "mixed.CSV": [
        'C,DEMO,"A, B",,PUBLIC,2025/02/30,00:00:08,007,,007',
        'D,DISPATCH,PRICE,2,SA1,"late, ""revised""","2025/01/01 00:05:00",1,-3,999',
        'D,"DISPATCH","PRICE","2"," S""A,1",,"2024/10/06 02:30:00","0","1.25",',
        'D,DISPATCH,PRICE,2,QLD1,,"2025/01/01 12:00:00",0,55.0000004,',
        'D,DISPATCH,PRICE,2,QLD1,,"2025/01/01 12:00:00",0,55.00001,',
        "D,DISPATCH,PRICE,2,,,,,,",
        'I,DISPATCH,PRICE,2,REGIONID,NOTE,"SETTLEMENTDATE",INTERVENTION,RRP,RRP',
        'I,DISPATCH,PRICE,2,REGIONID,NOTE,"SETTLEMENTDATE",INTERVENTION,RRP,RRP',
        "I,DISPATCH,REGIONSUM,1,SETTLEMENTDATE,REGIONID,TOTALDEMAND,INTERVENTION,RRP,LASTCHANGED",
        'D,DISPATCH,REGIONSUM,1,"2025/01/01 00:05:00",NSW1,7000,0,junk,soon',
        *(
            f'D,DISPATCH,REGIONSUM,1,"{time}",NSW1,1,0,,'
            for time in (
                "2025/02/29 00:00:00",
                "2025/01/01 24:00:00",
                "2025-01-01 00:05:00",
                "2025/1/1 0:05:00",
                " ",
            )
        ),
        *(
            f'D,DISPATCH,REGIONSUM,1,"2025/01/01 00:10:00",NSW1,{demand},0,,'
            for demand in ("1e3", "+1", ".5", "1.", " 1", "٣", "-0")
        ),
        *(
            f'D,DISPATCH,REGIONSUM,1,"2025/01/01 00:15:00",NSW1,1,{n},,'
            for n in ("-1", "0.0", "1234567890", "007")
        ),
        'D,DISPATCH,REGIONSUM,1,"2025/01/01 00:05:00",NSW1,7000,0,,,surplus',
        'D,DISPATCH,REGIONSUM,1,"2025/01/01 00:0',
        'D,DISPATCH,REGIONSUM,9,"2025/01/01 00:05:00",NSW1,7000,0,,',
        "D,DISPATCH,PRI",
        "I,DISPATCH,PRICE,3,SETTLEMENTDATE,RRP",
        "I,DISPATCH,PRICE,3,RRP,SETTLEMENTDATE",
        'D,DISPATCH,PRICE,3,"2025/01/01 00:05:00",1',
        "I,DISPATCH,PRICE,4,REGIONID",
        "D,DISPATCH,PRICE,4,TAS1",
        "I,DISPATCH,PRICES,1",
        "D,DISPATCH,PRICES,1",
        "I,MARKET,NOTICE,1,ISSUED,BODY",
        'D,MARKET,NOTICE,1,today,"' + 'très ""long"", ' * 5000 + '"',
        "I,CONFIG,RECOVERY_SPLIT,1,SERVICE,EFFECTIVEDATE,VERSIONNO,PAYMENTTYPE,CUSTOMER_PORTION,LASTCHANGED",
        'D,CONFIG,RECOVERY_SPLIT,1,SERVICE_A,"2020/07/01 00:00:00",1,TYPE_A,50,"2021/01/15 09:00:00"',
        'D,CONFIG,RECOVERY_SPLIT,1,SERVICE_A,"2020/07/01 00:00:00",01,"TYPE_A",50.0,"2021/01/15 09:00:00"',
        'D,CONFIG,RECOVERY_SPLIT,1,SERVICE_A,"2020/07/01 00:00:00",1,TYPE_A,50,never',
        "D,CONFIG,RECOVERY_SPLIT,1,,,,,,",
    ],
    **{
        name: [
            "I,DISPATCH,REGIONSUM,2,LASTCHANGED,SETTLEMENTDATE,REGIONID,TOTALDEMAND,INTERVENTION,AVAILABLEGENERATION",
            f'D,DISPATCH,REGIONSUM,2,"2025/01/03 00:00:0{n}","2025/01/02 00:05:00",VIC1,{2400 - 120 * n},0,{capacity}',
        ]
        for n, (name, capacity) in enumerate(
            zip(EDGE_CASE_FILE_NAMES, ("9.5", "", "plenty", "7"), strict=True)
        )
    },
}


def write_market(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all eight catalog tables as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in catalog.TABLES:
        write_rows(Path(table.path(str(data_dir))), table, tables.get(table.name, []))
    return str(data_dir)


def write_rows(path: Path, table: catalog.Table, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema())),
        path,
        row_group_size=2000,
    )


def write_reports(landing_dir: Path, reports: dict[str, list[str]]) -> str:
    """Write report files to a landing directory."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in reports.items():
        (landing_dir / landing_name(name)).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    return str(landing_dir)


def generate_dirty_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows with data quality issues for all tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "dispatch_price": [
            (t, r, v, intervention, "FIRM", last_changed)
            for t, r, v, intervention, last_changed in _generate_dispatch_rows(
                rng, 60, 90
            )
        ],
        "dispatch_regionsum": [
            (
                t,
                r,
                v,
                intervention,
                rng.choice([None, math.nan, 1.0, 2.0]),
                last_changed,
            )
            for t, r, v, intervention, last_changed in _generate_dispatch_rows(
                rng, 5000, 900
            )
        ],
        "forecast_log": _generate_forecast_rows(rng),
        "energy_requests": _generate_request_rows(rng),
        "network_regions": list(NETWORKS.items()),
        "report_files": [
            (file_id, name, CUTOFF + file_id // 2 * HOUR)
            for file_id, name in enumerate(REPORTS)
        ],
        "report_lines": [
            (file_id, line_no, text)
            for file_id, lines in enumerate(REPORTS.values())
            for line_no, text in enumerate(lines, 1)
        ],
        "ancillary_recovery_split": [
            tuple(
                rng.choice([None, *options, *options, *options])
                for options in (
                    [CUTOFF + days * DAY for days in range(6)],
                    [1, 2],
                    ["A", "a"],
                    ["X", "Y"],
                    [0.0, 50.0, 50.0, math.nan],
                    [CUTOFF, CUTOFF + DAY],
                )
            )
            for _ in range(150)
        ],
    }


def _generate_dispatch_rows(
    rng: random.Random, baseline: float, amplitude: float
) -> list[tuple]:
    rows = []
    for region, time_ranges in _HISTORY_RANGES.items():
        for time in (
            start + index * STEP
            for start, duration in time_ranges
            for index in range(duration // STEP)
        ):
            last_changed = time + timedelta(
                seconds=rng.choice([-2, 5, 20.5, 300, 301, 90_000])
            )
            if region in ("FLAT1", "RAMP1"):
                rows.append(
                    (
                        time,
                        region,
                        baseline
                        + 0.1
                        + (region == "RAMP1") * ((time - CUTOFF) // STEP),
                        0,
                        last_changed,
                    )
                )
            elif abs(time - BLOCK_BOUNDARY) <= 4 * STEP:
                rows += [
                    (time, region, 777.0, intervention, last_changed)
                    for intervention in (0, 1)
                ]
            else:
                value = round(
                    baseline
                    + amplitude
                    * (math.sin((time - CUTOFF) / DAY * math.tau) + rng.gauss(0, 0.05)),
                    1,
                )
                rows += _generate_row_versions(
                    rng, (time, region, value, 0, last_changed)
                )
    hot_key_rows = [
        (CUTOFF + 12 * HOUR, "QLD1", 55.0 + n // 20 % 2, 0, CUTOFF + n // 3 * HOUR)
        for n in range(90)
    ]
    null_key_rows = [
        (None, region, 1.0, 0, CUTOFF) for region in ("NSW1", "NSW1", None)
    ]
    spike_offsets = [
        timedelta(minutes=minutes, microseconds=micros)
        for minutes, micros in ((-20, 1), (10, 1), (40, 2))
    ]
    midnight_spike_rows = [
        (CUTOFF + DAY + offset, "TAS1", 900.0, 0, None) for offset in spike_offsets
    ]
    rows += hot_key_rows + null_key_rows + midnight_spike_rows
    rng.shuffle(rows)
    return rows


def _generate_row_versions(rng: random.Random, row: tuple) -> list[tuple]:
    """Return the row unchanged most of the time; otherwise inject a gap, duplicate, revision or bad value."""
    time, region, value, _, last_changed = row
    if rng.random() < 0.85:
        return [row]
    invalid_value = rng.choice([None, math.nan, math.inf, -math.inf])
    return rng.choice(
        [
            [],
            [row, row],
            [
                row,
                (
                    time,
                    region,
                    value - 7,
                    0,
                    last_changed + rng.choice([STEP, 9 * DAY]),
                ),
            ],
            [row, (time, region, value + 7, 0, rng.choice([last_changed, None]))],
            [row, (time, region, invalid_value, 0, last_changed + HOUR)],
            [
                row,
                (time, region, value + 40, rng.choice([1, 1, 2, None]), last_changed),
            ],
            [
                row,
                (
                    time + timedelta(seconds=rng.choice([0.000001, 60])),
                    region,
                    value,
                    0,
                    last_changed,
                ),
            ],
            [(time, region, value, 1, last_changed)],
            [(time, region, value, 0, None)],
            [
                (
                    time,
                    region,
                    rng.choice([0.0, -0.0, 300.0, -1000.0, 17_500.0]),
                    0,
                    last_changed,
                )
            ],
        ]
    )


def _generate_forecast_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for run_id in range(260):
        model = rng.choice(["lstm", "gru", "Desk"])
        region = rng.choice(["NSW1", "NSW1", "VIC1", "FLAT1", "IDLE1"])
        metric, baseline = rng.choice(
            [("price", 60), ("demand", 5000), ("price", 60), ("Price", 60)]
        )
        issued_at = (
            CUTOFF
            + rng.randrange(-4, 3) * 12 * HOUR
            + rng.choice([0, 0, 0, 61]) * timedelta(seconds=1)
        )
        stddev = 20 if issued_at <= CUTOFF else 400
        for lead_steps in range(-1, 14):
            target_time = issued_at.replace(minute=0, second=0) + lead_steps * STEP
            target_time += timedelta(seconds=rng.choice([0] * 18 + [0.000001, 120]))
            row = [
                run_id,
                model,
                metric,
                region,
                issued_at,
                target_time,
                round(rng.gauss(baseline, stddev), 1),
            ]
            if rng.random() < 0.05:
                row[rng.randrange(1, 7)] = None
            rows += [tuple(row)] * rng.choice([1, 1, 1, 2])
            if rng.random() < 0.05:
                rows.append(
                    (*row[:-1], rng.choice([math.nan, math.inf, 0.0, -0.0, 61.0]))
                )
    rng.shuffle(rows)
    return rows


def _generate_request_rows(rng: random.Random) -> list[tuple]:
    def generate_time_bound(offset_days: int) -> str | None:
        time = (
            CUTOFF
            + offset_days * DAY
            + rng.choice([0, 0, 7, 60, 425, 1439]) * timedelta(minutes=1)
        )
        malformed = rng.choice([None, "", "2025/02/30 00:00:00", "2025-01-01 00:00:00"])
        return rng.choice(
            [time.isoformat(), f"{time:%Y/%m/%d %H:%M:%S}"] * 6 + [malformed]
        )

    return [
        (
            request_id,
            rng.choice(["MAIN", "MAIN", "OUTER", "OUTER", "main", None]),
            rng.choice(["5m", "30m", "1h", "1d"] * 3 + ["1H", None]),
            generate_time_bound(rng.choice([-40, -2, -1, 0])),
            generate_time_bound(rng.choice([-1, 0, 1, 35])),
            rng.choice(["network", "network_region"] * 4 + ["station", None]),
            rng.choice([None, None, [], ["NSW1", "NSW1", None, "FLAT1", "NOWHERE1"]]),
        )
        for request_id in range(120)
    ]
