"""Builders for small test datasets. All values are synthetic, and the invalid ones are intentional."""

import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from stayscope.schema import (
    CATEGORICAL_COLUMNS,
    CUSTOMERS,
    DOMAINS,
    SUBSCRIBERS,
    TABLES,
    Schema,
)

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_EDGE_CASE_IDS = [
    "",
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    'a "quote", a comma',
    "back\\slash",
    "#hash",
    "customer_id",
    "é",
]
_EDGE_CASE_TEXT = [
    None,
    "",
    "0",
    "yes",
    "Yes ",
    "it's",
    "a\\",
    "${env:HOME}",
    "{x}",
    "～",
    "\U0001f600",
    "automatic",
]
_EDGE_CASE_TOTALS = [
    None,
    "",
    " ",
    "n/a",
    "$84.20",
    "1,204.50",
    "1.2e+03",
    "NaN",
    "inf",
    "Infinity",
    " 7.5 ",
    "-3",
]
_EDGE_CASE_TOTALS += [
    "1d",
    "2f",
    "0x1p3",
    "1e999",
    ".5",
    "5.",
    ".",
    "+.5E1",
    "\t5",
    "5\n",
    "1_0",
    "١٢",
    "-0",
    "1e",
]
_EDGE_CASE_SCORES = [
    None,
    nan,
    inf,
    -0.1,
    1.1,
    0.0,
    -0.0,
    1.0,
    0.3,
    0.35,
    0.4,
    0.5,
    0.55,
    0.6,
    0.7,
    0.75,
    0.8,
    1e-300,
]
_EDGE_CASE_LABELS = [None, "yes", "1", "0", "Pending", "", "No "]


def make_arrow_table(rows: Iterable[Mapping], schema: Schema) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: Schema
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet(path: Path, rows: Iterable[Mapping], schema: Schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_files(
    base_dir: Path, files: Mapping[str, list[str]], line_ending: str = "\n"
) -> str:
    for path, lines in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(base_dir)


def write_data_dir(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every declared table to a data directory. Tables not provided are written empty."""
    for name, schema in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def customer(customer_id: str | None = "0001-AAAAA", **changes) -> dict:
    """Return a valid subscriber with no add-ons and no other risk factors, overridden by `changes`."""
    defaults = dict.fromkeys(CATEGORICAL_COLUMNS, "No") | {
        "customer_id": customer_id,
        "gender": "Female",
        "senior_citizen": 0,
        "tenure": 18,
        "phone_service": "Yes",
        "internet_service": "DSL",
        "contract": "One year",
        "payment_method": "Mailed check",
        "monthly_charges": 50.0,
        "total_charges": "900",
        "churn": "No",
    }
    return defaults | changes


def make_learnable_subscribers(num_rows: int, seed: int = 1) -> list[dict]:
    """Generate valid subscribers whose churn is driven by short tenure and month-to-month contracts."""
    rng, rows = random.Random(seed), []
    for i in range(num_rows):
        row = {name: rng.choice(DOMAINS[name]) for name in CATEGORICAL_COLUMNS}
        tenure = rng.randint(0, 72)
        charges = round(rng.uniform(18, 120), 2)
        churn_probability = (
            0.02 + 0.55 * (tenure < 18) + 0.4 * (row["contract"] == "Month-to-month")
        )
        rows.append(
            row
            | {
                "customer_id": f"{i:04}-AAAAA",
                "senior_citizen": int(rng.random() < 0.2),
                "tenure": tenure,
                "monthly_charges": charges,
                "total_charges": f"{tenure * charges * rng.uniform(0.9, 1.1):.2f}",
                "churn": "Yes" if rng.random() < churn_probability else "No",
            }
        )
    return rows


def _maybe_pick_edge_case(
    rng: random.Random, edge_cases: list, default, probability: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _corrupt_row(rng: random.Random, row: dict, edge_case_text: list) -> dict:
    return (
        row
        | {
            name: _maybe_pick_edge_case(rng, edge_case_text, row[name], 0.1)
            for name in CATEGORICAL_COLUMNS
        }
        | {
            "senior_citizen": _maybe_pick_edge_case(
                rng, [None, -1, 2], row["senior_citizen"]
            ),
            "tenure": _maybe_pick_edge_case(
                rng,
                [None, -13, -1, 0, 5, 6, 11, 12, 24, 25, 60, 61],
                row["tenure"],
                0.3,
            ),
            "monthly_charges": _maybe_pick_edge_case(
                rng,
                [None, nan, inf, -inf, -1.0, 0.0, -0.0, 70.0],
                row["monthly_charges"],
            ),
            "total_charges": _maybe_pick_edge_case(
                rng, _EDGE_CASE_TOTALS, row["total_charges"], 0.4
            ),
            "gender": _maybe_pick_edge_case(
                rng, [f"note {i}" for i in range(200)], row["gender"], 0.4
            ),
            "partner": _maybe_pick_edge_case(
                rng, ["long note " * 2000], row["partner"], 0.02
            ),
            "churn": _maybe_pick_edge_case(rng, _EDGE_CASE_LABELS, row["churn"], 0.1),
        }
    )


def make_training_extract() -> list[dict]:
    """Generate subscribers with a learnable churn signal, corrupting 10% of the rows."""
    rng = random.Random(3)
    rows = make_learnable_subscribers(1500)
    return [_corrupt_row(rng, row, _EDGE_CASE_TEXT) for row in rows[:150]] + rows[150:]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 30
    rng.shuffle(rows)
    return rows


def format_csv_line(row: Mapping, columns: Iterable[str]) -> str:
    return ",".join(str(row.get(name, "")) for name in columns)


def make_edge_case_files() -> dict[str, list[str]]:
    """Return the lines of edge-case CSV uploads, keyed by file path."""
    files = {}
    for directory, schema in (("raw", SUBSCRIBERS), ("new", CUSTOMERS)):
        columns = list(schema)
        header = ",".join(columns)
        valid_line = format_csv_line(customer(), columns)
        overrides = [
            {"tenure": value}
            for value in (
                "7 months",
                "+7",
                "-0",
                " 7",
                "7.0",
                "2147483648",
                "-2147483648",
                "",
                '"7"',
            )
        ]
        overrides += [
            {"monthly_charges": value}
            for value in ('"49,90"', "1e999", "NaN", " 5", ".5", "5.e1", "1d", "")
        ]
        quoting_cases = [
            '""',
            '""""',
            '"a ""b"", c"',
            'a"b',
            '"a"b',
            ' "a"',
            '"open',
            '"' + 'x""' * 9000 + '"',
        ]
        overrides += [{"gender": value} for value in (*quoting_cases, " x ", "a\rb")]
        overrides += [
            {"customer_id": ""},
            {"churn": "yes"},
            {"churn": ""},
            {"total_charges": " "},
        ]
        body = [
            valid_line,
            valid_line,
            "",
            header,
            valid_line + ",",
            valid_line.rpartition(",")[0],
            "\ufeff" + valid_line,
        ]
        body += [
            format_csv_line(customer() | override, columns) for override in overrides
        ]
        reordered = ["", "remarks", *reversed(SUBSCRIBERS), "remarks"]
        files |= {
            f"{directory}/lines.csv": [header, *body],
            f"{directory}/a b+c%20/é.csv": [
                "\ufeff" + ",".join(f'"{name}"' for name in columns),
                valid_line,
            ],
            f"{directory}/reordered.csv": [
                ",".join(reordered),
                format_csv_line(customer(remarks='"a, b"'), reordered),
            ],
            f"{directory}/header only.csv": [header],
            f"{directory}/doubled.csv": [
                header + ",tenure,gender",
                valid_line + ",1,Male",
            ],
            f"{directory}/renamed.csv": [
                header.replace("tenure", "Tenure").replace("gender", " gender"),
                valid_line,
            ],
            f"{directory}/broken header.csv": ['"' + header, valid_line, '"'],
            f"{directory}/blank header.csv": ["", valid_line, ""],
        }
    return files


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables with nulls, boundary values, ties, duplicates and one skewed customer ID."""
    rng = random.Random(seed)
    subscribers = [
        _corrupt_row(rng, row, _EDGE_CASE_TEXT)
        for row in make_learnable_subscribers(400)
    ]
    for row, edge_case_id in zip(subscribers, _EDGE_CASE_IDS):
        row.update(customer_id=edge_case_id, churn="Yes")
    customer_ids = [row["customer_id"] for row in subscribers[:150]] + [
        "stranger",
        "STRANGER",
    ]

    def random_customer_id() -> str | None:
        return _maybe_pick_edge_case(
            rng, [customer_ids[20]] * 5 + [None], rng.choice(customer_ids), 0.4
        )

    def random_timestamp() -> datetime:
        day_offset = _maybe_pick_edge_case(rng, [-20100], rng.randrange(0, 90, 5), 0.02)
        return START_TIME + timedelta(
            days=day_offset, microseconds=rng.choice([0, 0, 1, -1])
        )

    def random_scores() -> dict:
        return {
            name: _maybe_pick_edge_case(rng, _EDGE_CASE_SCORES, rng.random(), 0.4)
            for name in ("p_tree", "p_net")
        }

    requests = [
        _corrupt_row(rng, row, [*_EDGE_CASE_TEXT, "Satellite", "Three year"])
        | {
            "request_id": i,
            "customer_id": random_customer_id(),
            "requested_at": random_timestamp(),
            "received_at": random_timestamp(),
        }
        for i, row in enumerate(make_learnable_subscribers(300, seed=2), start=-5)
    ]
    holdout_scores = [
        random_scores()
        | {
            "eval_id": i,
            "model_version": rng.choice(["v1", "v1", "v2", ""]),
            "customer_id": random_customer_id() or "stranger",
            "actual_churn": rng.choice([0, 0, 1, 1, 1, None, -1, 2]),
        }
        for i in range(700)
    ]
    for row in holdout_scores[:40]:
        row.update(model_version="no churners", actual_churn=0)
    for row in holdout_scores[40:80]:
        row.update(model_version="all tied", p_tree=0.2, p_net=0.5)
    for row in holdout_scores[80:120]:
        row.update(model_version="no network", p_net=None)
    live_scores = [
        random_scores()
        | {
            "score_id": i,
            "customer_id": random_customer_id(),
            "model_version": rng.choice(["v1", "v2", "v3", "unregistered"]),
            "scored_at": random_timestamp(),
            "logged_at": random_timestamp(),
        }
        for i in range(700)
    ]
    outcomes = [
        {
            "outcome_id": i,
            "customer_id": random_customer_id(),
            "churn": rng.choice(["Yes", "No"] * 4 + _EDGE_CASE_LABELS),
            "observed_at": random_timestamp(),
            "reported_at": random_timestamp(),
        }
        for i in range(400)
    ]
    training_log = [
        {
            "run_id": run_id,
            "model_name": ("tree", "net", "Tree")[run_id % 3],
            "iteration": step * stride + first_iteration,
            "data_split": split,
            "auc": _maybe_pick_edge_case(
                rng,
                [None, nan, inf],
                round(0.7 + trend + rng.gauss(0, 0.0003), 4),
                0.05,
            ),
            "log_loss": _maybe_pick_edge_case(
                rng,
                [None, nan, -inf],
                round(0.5 - trend + rng.gauss(0, 0.0003), 4),
                0.05,
            ),
        }
        for run_id, (first_iteration, stride) in enumerate(
            [(1, 1)] * 9 + [(-20, 1), (1, 1500), (65500, 1)]
        )
        for plateau_step in [rng.randrange(10, 90)]
        for step in range(100)
        for trend in [0.0002 * min(step, plateau_step)]
        for split in ("train", "validation", "test", "Validation")
        if rng.random() < 0.9 and (run_id, split) != (4, "validation")
    ]
    registry = [
        {
            "entry_id": i,
            "model_name": rng.choice(["tree", "net", "Tree"]),
            "model_version": rng.choice(["v1", "v2", "v3", "v10"]),
            "threshold": rng.choice([None, nan, 55.0, -0.1, 0.0, 1.0, 0.3, 0.5, 0.6]),
            "model_path": rng.choice([None, "", f"models/{i}", " "]),
        }
        for i in range(40)
    ] + [
        {
            "entry_id": 99,
            "model_name": "draft",
            "model_version": "v9",
            "model_path": "models/draft",
        }
    ]
    return {
        "subscribers": subscribers,
        "score_requests": _add_duplicates(rng, requests),
        "upload_lines": [
            {
                "file_path": path,
                "line_no": 2 * position + len(path) % 3,
                "line_text": line,
            }
            for path, lines in make_edge_case_files().items()
            for position, line in enumerate(lines)
        ],
        "holdout_scores": holdout_scores,
        "live_scores": _add_duplicates(rng, live_scores),
        "churn_outcomes": _add_duplicates(rng, outcomes),
        "training_log": _add_duplicates(rng, training_log),
        "model_registry": registry,
    }


NUMERIC_FEATURES = ("price", "months", "plan", "flag", "noise", "constant")


def make_numeric_rows(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Generate synthetic model-ready rows whose label depends on the first four features plus noise."""
    features_df = spark.range(start, end, 1, 2).selectExpr(
        "string(id) AS customer_id",
        "hash(id, 1) / 2e9 AS price",
        "pmod(hash(id, 2), 72) AS months",
        "pmod(hash(id, 3), 4) AS plan",
        "pmod(hash(id, 4), 2) AS flag",
        "hash(id, 5) / 2e9 AS noise",
        "1 AS constant",
    )
    risk_expr = "price - months / 40 + plan * flag / 3 + hash(customer_id) / 1e9"
    return features_df.selectExpr("*", f"int({risk_expr} > 0.3) AS churn")
