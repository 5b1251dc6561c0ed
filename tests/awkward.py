"""Small synthetic input tables with a high proportion of edge-case values."""

import math
import random
from datetime import timedelta
from itertools import cycle
from pathlib import Path

from fieldtally import schemas
from fieldtally.settings import HEADER_ALIASES
from fieldtally.sources.tables import INPUT_SCHEMAS
from tests.builders import (
    RECEIVED_AT,
    append_input_file,
    make_edition_rows,
    make_file_rows,
    make_indicator_rows,
)

NO_BREAK_SPACE, WIDE_SPACE, ZERO_WIDTH_SPACE, NEXT_LINE = map(
    chr, (0xA0, 0x3000, 0x200B, 0x85)
)
SPECIAL_CHARS_TEXT = ' said "no", then\r\nleft\rC:\\tallies\\ \n#1 🌱'

# The month folders have a gap, cross a year boundary and include invalid months.
FOLDERS = ["2024-11", "2024-12", "2025-01", "2025-04", "2025-13", "old=50% [x]"]
FILE_NAMES = ["a.csv", "B (2).xlsx", "é+%20.csv", "🌱.csv", "ｚ.csv"]
PATHS = [
    "2025-01/a.csv",
    "2025-01/.xlsx",
    "2025-01/a.CSV",
    "2025-01/x/a.csv",
    "2025-99/a.csv\n",
    "x/a.csv",
    "2025-02",
]
TARGETS = {
    "A": 800.0,
    "B": 0.0,
    "C": None,
    "D": math.nan,
    "E": -40.0,
    "F": 0.5,
    "G": 800.0,
    "é": 1e7,
    " ": 3.0,
}

TYPICAL_VALUES = {
    "team": ["Hill", "Lake", "Vale"],
    "indicator_code": list(TARGETS),
    "region": ["North", "South"],
    "gender": ["Female", "Male"],
    "age_band": ["18-29"],
    "value": ["0", "1", "2", "3", "4", "5", "6", "7", "57"],
    "submitted_on": ["2025-02-01", "2025/01/31", "2024-02-29"],
}
BLANKS = [
    None,
    "",
    " ",
    f"\t{NO_BREAK_SPACE}{WIDE_SPACE}{NEXT_LINE}",
    ZERO_WIDTH_SPACE,
    "\x1f",
    SPECIAL_CHARS_TEXT,
]
EDGE_CASE_VALUES = {
    "report_month": [
        "2024-12",
        "2026-01",
        "2025/01",
        "2025-01 ",
        "2025-01\n",
        "0000-01",
        "0001-01",
        "other",
        "#",
    ],
    "team": ["hill", "Hil", "H_i-l l", "🌱", "ｚ", "N/A", "null", '"', "\\"],
    "indicator_code": ["a", " A", "NEW", "É"],
    "region": [
        "NORTH",
        "\tNrth\t",
        f"West{NO_BREAK_SPACE}",
        "SOUTH",
        "Lakeside",
        "%s",
        "East",
    ],
    "gender": ["F", "male"],
    "age_band": ["18-29 ", "18–29"],
    "value": "-1 -0 +7 12. .5 2E1 0.25 1e999 -1e-999 NaN inf 12d 1_0 ٤٢ . 1e 40 900 2.5e8".split()
    + ["\v3\f", "3\n"],
    "submitted_on": [
        "2025-1-5",
        "01-12-2025",
        "2025-02-30",
        "0000-01-01",
        "1582-10-10",
        "2025-02-01\n",
        "🌱" * 9,
    ],
}


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def generate_file_rows(month: str, name: str, **shared: object) -> list[dict]:
        edge_case_rate = rng.choice([0, 0.1, 0.2, 0.6])
        row_overrides = [
            {column: rng.choice(values) for column, values in TYPICAL_VALUES.items()}
            | {
                column: rng.choice(values + BLANKS)
                for column, values in EDGE_CASE_VALUES.items()
                if rng.random() < edge_case_rate
            }
            | {"received_at": RECEIVED_AT + timedelta(hours=rng.randrange(-30, 30))}
            for _ in range(rng.choice([1, 10, 11, 12, 40, 70]))
        ]
        return make_file_rows(*row_overrides, name=name, month=month, **shared)

    file_keys = [(month, name) for month in FOLDERS for name in FILE_NAMES]
    submissions = [
        row
        for file_key in rng.sample(file_keys, 24)
        for row in generate_file_rows(*file_key)
    ]
    resubmissions = [
        row
        for file_key in rng.sample(file_keys[5:], 8)
        for revision in rng.sample([1, 2, 10], rng.randint(1, 2))
        for row in generate_file_rows(*file_key, revision=revision)
    ]
    disagg_options = [
        None,
        "",
        "region",
        f" gender{NO_BREAK_SPACE},gender,ward",
        "age_band,region,gender",
        "Region",
    ]
    registry = [
        row | {"disagg_required": rng.choice(disagg_options)}
        for row in make_indicator_rows(TARGETS)
    ]
    for row, frequency in zip(
        registry, cycle(["monthly", " Quarterly", "ANNUAL", None, "now and then"])
    ):
        row |= {"frequency": frequency, "owner": " Water Office"}
    registry += [
        row | {"indicator_code": f"UNUSED {n}"} for n, row in enumerate(registry[:5])
    ]
    registry[0] |= {
        "indicator_name": "🌱" * 60,
        "definition": SPECIAL_CHARS_TEXT,
        "baseline": math.nan,
    }
    edition_pool = [
        *registry,
        *make_indicator_rows({"NEW": 9.0, "A": 900.0, None: 1.0, "": 1.0}),
        {"indicator_code": "C"},
        {},
    ]
    issue_dates = ["2024-12-01", "2024-12-31", "2025-02-01", "2025-03-01", "2025-06-01"]
    headers = [
        *schemas.SUBMISSION_COLUMNS,
        *HEADER_ALIASES,
        f" value{NO_BREAK_SPACE}",
        "Month",
        "notes",
        "",
        None,
    ]
    tables = {
        "submission_rows": submissions,
        "resubmission_rows": resubmissions + rng.sample(resubmissions, 20),
        "sheet_rows": [
            row
            | {"headers": rng.choices(headers, k=rng.randrange(14))}
            | {"cells": rng.choices([None, "", "x", "y", "z "], k=rng.randrange(14))}
            for row in submissions
        ],
        "submission_files": [
            {
                "file_id": n,
                "file_path": path,
                "received_at": RECEIVED_AT,
                "content": b"x" * n,
            }
            for n, path in enumerate(PATHS)
        ],
        "indicator_registry": registry,
        "registry_editions": [
            row
            for day in issue_dates
            for row in make_edition_rows(day, *rng.choices(edition_pool, k=14))
        ],
        "registry_workbooks": [],
        "portal_feed": [
            row
            | {alias: row[name] for alias, name in HEADER_ALIASES.items()}
            | {
                "entry_id": 3 * n - 50,
                "value": {0: "8", 1: ""}.get(n % 9),
                "comments": SPECIAL_CHARS_TEXT,
            }
            for n, row in enumerate(submissions)
        ],
    }
    for table, rows in tables.items():
        rows = rng.sample(rows, len(rows))
        for part in (rows[::2], rows[1::2]):
            append_input_file(data_dir, table, part, INPUT_SCHEMAS[table])
    return str(data_dir)
