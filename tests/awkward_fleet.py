"""Generate a small synthetic disk fleet in which nearly every row is an edge case.

The data is skewed, with a third of the rows belonging to one disk. Row IDs are not in date order, a third of the values
are missing, and rows arrive weeks late or early. This exercises ordering, tie-breaking, expiry and period boundaries.
"""

import random
import shutil
from datetime import date, timedelta
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spindlecast.smart import FEED_METRICS, RARE_METRICS, COMMON_METRICS

LOOPING_DISK = ("disk_loop", 2)
DISKS = [
    *((f"disk_{number}", model) for number in range(9) for model in (1, 2)),
    ("disk_1", 3),
    ("DISK_1", 1),
    ("disk_1 ", 1),
    ("", 2),
    ('a,"b"\\\n_c', 2),
    ("Ａ", 2),
    ("\U0001f4be", 2),
    ("x" * 3000, 1),
]
_DISK_KEYS_WITH_NULLS = [*DISKS, (None, 1), ("disk_2", None)]
_LOG_METRICS = (*COMMON_METRICS, *(name for name in RARE_METRICS if "196" not in name))
_INVALID_DATE_INTS = (
    None,
    0,
    -20180601,
    20180230,
    20180431,
    20181301,
    20180600,
    201806,
    9991231,
    100000101,
    2**31 - 1,
)
_EDGE_CASE_DATE_INTS = (19700101, 10000101, 20160229, 99991231)
_INVALID_DATE_STRINGS = (
    None,
    "",
    " 20180905",
    "2018-09-05 ",
    "2018-9-5",
    "2018-0905",
    "2018-09-31",
    "20180905\n",
    "0999-01-01",
)
_INVALID_NUMBERS = (
    "x",
    "1e999",
    "inf",
    "0x10",
    "1d",
    " 1",
    "1 ",
    "1.2.3",
    "+",
    ".",
    "1e",
    "-nan",
    "9" * 400,
)
_PLAIN_NUMBERS = ("", "0", "12", "100.0")
_EDGE_CASE_NUMBERS = (
    "",
    "nan",
    "NaN",
    "NAN",
    "12.",
    ".5",
    "+3",
    "-4",
    "1.2e1",
    "1E-3",
    "007",
    "1e-999",
)

# The ingestion jobs must skip the last two file names in each list.
_DAILY_FILES = (
    "smart_20181001.csv",
    "smart_20181002_east.csv",
    "smart_20181002_west.csv",
    "smart_20181003.csv",
    "smart_20181004.csv",
    "smart_20181032.csv",
    "smart_20181001.csv.part",
)
_MONTHLY_FILES = (
    "smart_201807_site002.csv",
    "smart_201707_site001.csv",
    "smart_201807_site001.csv",
    "smart_201801_site001.csv",
    "smart_201711_site001.csv",
    "smart_201808_site001.csv",
    "smart_201806_site001.csv\n",
)


def _random_metric_value(
    rng: random.Random, metric: str, serial: str | None
) -> float | None:
    if metric.startswith(("smart_2_", "smart_2raw", "smart_8")):
        return None
    if metric.startswith("smart_11"):
        return rng.choice([None, float("nan"), float("inf")])
    if rng.random() < (0.95 if metric == "smart_188raw" or serial == "disk_3" else 0.3):
        return rng.choice([None, None, float("nan"), float("inf"), float("-inf")])
    if metric == "smart_192_normalized":
        return 0.125
    if metric.endswith("normalized"):
        return rng.randrange(120, 204) / 2
    return float(
        rng.randrange(3)
        * rng.randrange(10**11 if metric.startswith("smart_24") else 40)
    )


def _random_reading(rng: random.Random, metrics: tuple[str, ...]) -> dict:
    serial, model = (
        LOOPING_DISK if rng.random() < 1 / 3 else rng.choice(_DISK_KEYS_WITH_NULLS)
    )
    values = {name: _random_metric_value(rng, name, serial) for name in metrics}
    return {
        "serial_number": serial,
        "manufacturer": rng.choice(["A", None]),
        "model": model,
        **values,
    }


def _day(rng: random.Random, start_date: date, n_days: int) -> date:
    return start_date + timedelta(rng.randrange(n_days))


def _random_date_int(rng: random.Random, day: date) -> int | None:
    return (
        rng.choice(_INVALID_DATE_INTS + _EDGE_CASE_DATE_INTS)
        if rng.random() < 0.03
        else int(f"{day:%Y%m%d}")
    )


def _generate_logs(rng: random.Random) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(-500, 4000), 1500):
        day = (
            date(2018, 6, 15)
            if rng.random() < 0.1
            else _day(rng, date(2018, 2, 20), 170)
        )
        delivery_date = day + timedelta(40 if rng.random() < 0.02 else 0)
        metadata = {
            "row_id": row_id,
            "source_file": f"smart_{delivery_date:%Y%m}.csv".replace(
                "04.csv", "04.CSV"
            ),
        }
        rows.append(
            {
                **metadata,
                "dt": _random_date_int(rng, day),
                **_random_reading(rng, _LOG_METRICS),
            }
        )
    return rows


def _generate_test_logs(rng: random.Random) -> list[dict]:
    return [
        {
            "row_id": row_id,
            "test_set": rng.choice("abb"),
            "dt": _random_date_int(rng, _day(rng, date(2018, 7, 25), 42)),
            **_random_reading(rng, _LOG_METRICS),
        }
        for row_id in rng.sample(range(1000), 400)
    ]


def _generate_daily_rows(rng: random.Random) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(4000), 1800):
        file_day = (
            date(2018, 9, 10) if rng.random() < 0.1 else _day(rng, date(2018, 8, 8), 57)
        )
        day = file_day - timedelta(rng.randint(-25, 35) if rng.random() < 0.3 else 0)
        date_str = (
            rng.choice(_INVALID_DATE_STRINGS)
            if rng.random() < 0.03
            else rng.choice([f"{day:%Y%m%d}", str(day)])
        )
        if file_day != date(2018, 9, 20):
            rows.append(
                {
                    "row_id": row_id,
                    "file_day": file_day,
                    "dt": date_str,
                    **_random_reading(rng, FEED_METRICS),
                }
            )
    return rows


def _generate_faults(rng: random.Random, start_date: date, n_days: int) -> list[dict]:
    records = []
    for serial, model in [
        LOOPING_DISK,
        ("unknown", 1),
        *rng.choices(_DISK_KEYS_WITH_NULLS, k=12),
    ]:
        for _ in range(rng.randint(1, 3)):
            invalid_time = rng.choice(
                [None, "unknown", "20180701", "2018-02-30", "2018-07-01 "]
            )
            fault_time = (
                invalid_time
                if rng.random() < 0.2
                else str(_day(rng, start_date, n_days))
            )
            record = {
                "manufacturer": "A",
                "model": model,
                "serial_number": serial,
                "fault_time": fault_time,
            }
            records += [{**record, "tag": rng.choice([None, *range(7)])}] * rng.randint(
                1, 2
            )
    return records


def _generate_csv_lines(rng: random.Random, file_names: tuple[str, ...]) -> list[dict]:
    """Generate CSV lines for each file, some deliberately malformed.

    The third file is missing most metrics, the fourth a key column, and the fifth its header.
    """
    keys = ["serial_number", "model", "dt"]
    default_columns = [*keys, "manufacturer", *COMMON_METRICS]
    shuffled_columns = [
        *rng.sample([*keys, "rack", "smart_183raw", *COMMON_METRICS], 53),
        "serial_number",
        "smart_5raw",
    ]
    layouts = [
        default_columns,
        shuffled_columns,
        [*keys, "smart_5raw"],
        ["model", "dt", "smart_5raw"],
        keys,
    ]
    headers = dict(zip_longest(file_names, layouts, fillvalue=default_columns))

    def generate_line(columns: list[str]) -> str:
        numbers = rng.choice([_PLAIN_NUMBERS, _EDGE_CASE_NUMBERS])
        return ",".join(generate_field(name, numbers) for name in columns)

    def generate_field(name: str, numbers: tuple[str, ...]) -> str:
        typical_values, edge_cases = {
            "serial_number": (["disk_1", " disk_2", "nan"], [""]),
            "model": (["1", "002", "999999999"], ["", "-1", "1.0", "1234567890", "٣"]),
            "dt": (
                ["20181001", "2018-10-02"],
                [text for text in _INVALID_DATE_STRINGS if text is not None],
            ),
            "manufacturer": (["A", ""], ["nan"]),
            "rack": (["r01"], [""]),
        }.get(name, (numbers, _INVALID_NUMBERS))
        return rng.choice(
            edge_cases
            if rng.random() < (0.008 if name.startswith("smart_") else 0.06)
            else typical_values
        )

    lines = []
    for file_name, columns in headers.items():
        texts = [",".join(columns), *(generate_line(columns) for _ in range(90))]
        texts += [
            "",
            texts[0],
            texts[1],
            texts[2] + ",",
            texts[3][:20],
            texts[4] + texts[5],
        ]
        lines += [(file_name, line_no, text) for line_no, text in enumerate(texts, 1)][
            file_name == file_names[4] :
        ]
    return [
        dict(line_id=i, file_name=name, line_no=line_no, line_text=text)
        for i, (name, line_no, text) in enumerate(lines)
    ]


def write_edge_case_fleet(output_dir: Path, models_from: Path, seed: int = 7) -> None:
    """Write all input tables to `output_dir` and copy the saved models from the `models_from` directory."""
    rng = random.Random(seed)
    disk_fields = [
        ("serial_number", pa.string()),
        ("manufacturer", pa.string()),
        ("model", pa.int32()),
    ]
    fault_fields = [
        disk_fields[1],
        disk_fields[2],
        disk_fields[0],
        ("fault_time", pa.string()),
        ("tag", pa.int32()),
    ]

    def build_telemetry_fields(
        source_field: tuple, date_type: pa.DataType, metrics: tuple[str, ...]
    ) -> list:
        return [
            ("row_id", pa.int64()),
            source_field,
            *disk_fields,
            ("dt", date_type),
            *((name, pa.float64()) for name in metrics),
        ]

    tables = {
        "smart_logs": (
            _generate_logs(rng),
            build_telemetry_fields(
                ("source_file", pa.string()), pa.int32(), _LOG_METRICS
            ),
        ),
        "smart_test_logs": (
            _generate_test_logs(rng),
            build_telemetry_fields(("test_set", pa.string()), pa.int32(), _LOG_METRICS),
        ),
        "smart_daily": (
            _generate_daily_rows(rng),
            build_telemetry_fields(
                ("file_day", pa.date32()), pa.string(), FEED_METRICS[::-1]
            ),
        ),
        "fault_tags": (_generate_faults(rng, date(2018, 4, 15), 108), fault_fields),
        "fault_tags_extra": (
            _generate_faults(rng, date(2018, 7, 1), 120),
            [*fault_fields, ("disk_key", pa.string())],
        ),
        "smart_csv_lines": (_generate_csv_lines(rng, _DAILY_FILES), None),
        "smart_monthly_lines": (_generate_csv_lines(rng, _MONTHLY_FILES), None),
    }
    for name, (rows, fields) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, fields and pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    for name in ("saved_trees.parquet", "feature_manifest.parquet"):
        shutil.copyfile(models_from / name, output_dir / name)
