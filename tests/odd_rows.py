"""Edge-case rows to append to the generated tables. All data is synthetic."""

import datetime
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    '""',
    ' a "quoted", back\\slashed\\" text \r\nover\rthree\nlines ',
    "GOOD GREAT",
    "GOOD but not very bad!!!!!!",
    "never really so AMAZING, BUT slightly awful but nice",
    "...good... (bad) a I ! don't love it　terrible",
    "İstanbul Kelvin café naïve 世界 snake_case 42 \U0001f600\U0001f600 good",
    "skin " * 600 + "mascara lipstick good",
]
INVALID_TIMESTAMPS = [
    "2023-02-30T10:00:00Z",
    "2023-03-01T24:00:00Z",
    "2023-3-1T10:00:00Z",
    "2023-03-01T10:00:00Z\n",
]
VALID_TIMESTAMP = "2023-03-01T10:00:00Z"


def _make_comment_rows() -> list[dict]:
    base_row = {"channel_id": "odd", "video_id": "odd", "published_at": VALID_TIMESTAMP}
    rows = [
        base_row | {"comment_id": f"text{n}", "text_original": t}
        for n, t in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        {"comment_id": f"time{n}", "published_at": t}
        for n, t in enumerate(INVALID_TIMESTAMPS)
    ]
    rows += [
        base_row | {"comment_id": comment_id, "author_id": "", "text_original": "good"}
        for comment_id in ("", " ")
    ]
    # Hot key: one comment with many versions, the latest of which has only its ID set.
    rows += [
        base_row
        | {"comment_id": "hot", "text_original": "lovely skin", "like_count": n}
        for n in range(400)
    ]
    rows += [{"comment_id": "hot"}]
    return [
        row | {"load_seq": 10**12 + n, "file_no": (1, -3, 6)[n % 3]}
        for n, row in enumerate(rows)
    ]


def _make_case_count_rows() -> list[dict]:
    series = {
        "constant": [5] * 40,
        "linear": [3 * day for day in range(40)],
        "one day": [7],
        "one week": [1, 5, 2, 8, 3, 9, 4],
        "only nulls": [None] * 9,
        "gappy": [4, *[None] * 20, -6, 2, 2_000_000_000],
    }
    start_date = datetime.date(2022, 1, 3)
    return [
        {
            "state_name": state,
            "report_date": start_date + datetime.timedelta(day),
            "cases_new": value,
        }
        for state, values in series.items()
        for day, value in enumerate(values)
    ]


def _assign_negative_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [row | {id_column: -1 - n} for n, row in enumerate([{}, *rows])]


EDGE_CASE_ROWS = {
    "word_list": [],
    "video_comments": _make_comment_rows(),
    "case_counts": [
        {},
        {"state_name": "undated", "cases_new": 1},
        *_make_case_count_rows(),
    ],
    "drug_reviews": _assign_negative_ids(
        "review_id",
        [
            {"review": t, "rating": n - 1, "drug_name": "GOOD skin!", "ailment": ""}
            for n, t in enumerate(EDGE_CASE_TEXTS)
        ]
        + [{"ailment": "no words", "review": "?", "drug_name": "unheardof"}],
    ),
    "job_postings": _assign_negative_ids(
        "line_no",
        [
            {
                "work_type": " On-site!",
                "job_title": "x" * 30 + " y",
                "total_applicants": " +3.50 ",
            },
            {
                "work_type": "Remote work",
                "comp_name": "Not Avilable",
                "follower_count": "1e3",
            },
            {
                "work_type": "Remote",
                "industry": "\tpadded\n",
                "employees_count": ".",
                "city": " ",
            },
            {
                "work_type": "Remote",
                "total_applicants": "5.",
                "job_details": 'a "b",\r\nc',
            },
        ],
    ),
    "work_survey": _assign_negative_ids(
        "employee_id",
        [
            {
                "employment_type": " In-Office desk",
                "hours_worked_per_week": -4,
                "productivity_score": 1,
            }
        ],
    ),
    "telco_accounts": _assign_negative_ids(
        "account_id", [{"monthly_charges": math.inf, "total_charges": "1e3"}]
    ),
    "mobile_subscribers": _assign_negative_ids(
        "subscriber_id",
        [
            {"churn": 2, "rev_mean": 1e9, "marital": ""},
            {"churn": 1, "change_mou": -0.0, "mou_mean": math.inf, "marital": "a"},
            {"churn": 0, "change_mou": 0.0, "lor": -math.inf, "ethnic": "x.`y`"},
        ],
    ),
    "page_posts": _assign_negative_ids(
        "post_id", [{"post_type": "", "like_count": -7}, {"post_type": "a;b"}]
    ),
    "baskets": _assign_negative_ids(
        "basket_id",
        [
            {"item_list": items}
            for items in (
                [],
                [None, ""],
                ["Tea", "tea", "tea"],
                ["a.b", 'c"d', "items"],
            )
        ],
    ),
    "housing_blocks": _assign_negative_ids(
        "block_id",
        [
            {
                "longitude": math.inf,
                "latitude": 0.0,
                "housing_median_age": 1.0,
                "median_income": 1.0,
            }
        ]
        + [
            dict.fromkeys(["housing_median_age", "median_income", "total_rooms"], 3.0)
            | {
                "longitude": -139.0,
                "latitude": -42.0,
                "median_house_value": 1e5 + n,
                "ocean_proximity": "",
            }
            for n in range(100)
        ],
    ),
    "maze_cells": [
        {"maze_id": maze_id, "grid_row": 0, "grid_col": col, "kind": kind}
        for maze_id, kinds in {
            -1: ["entry"],
            -2: ["treasure", "empty"],
            -3: ["entry", "obstacle", "treasure"],
            -4: ["treasure", "entry", "treasure", "Obstacle", "entry"],
        }.items()
        for col, kind in enumerate(kinds)
    ],
    "embeddings": _assign_negative_ids(
        "vec_id",
        [
            {"embedding": v}
            for v in (
                [],
                [1.0, None],
                [math.nan, 1.0],
                [0.5],
                [2.0, 1.0],
                *[[0.0, 1.0]] * 9,
            )
        ],
    ),
}


def copy_with_edge_case_rows(source: Path, target: Path) -> str:
    """Copy each table and append its edge-case rows, filling omitted columns with null."""
    for name, rows in EDGE_CASE_ROWS.items():
        source_table = pq.read_table(source / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(rows, source_table.schema)
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target / f"{name}.parquet",
        )
    return str(target)
