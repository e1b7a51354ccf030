"""Small input tables consisting mostly of edge cases. All texts and records are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rubric_spark.sources.schemas import RESPONSE_FIELDS, TABLES

TEXTS = [
    None,
    "",
    " \t\r\n",
    " " * 20,
    "\n" * 25,
    "\r" * 20 + "carriage returns make a run too",
    "ok",
    "ab!!!",
    "___",
    "\u200b",
    "été ½ ﬁne Ａ…",
    "e\u200b\u0301 and e\u0301 differ only in a hidden character",
    "a\x00b\x1fc\x7fd\x85e\xa0f\u2028g\u3000h",
    "\U0001f600" * 20,
    "Слова из другого письма тоже слова. 漢字も文字です。",
    "A literal <|endoftext|> and a [SEP] in the middle! Then  two   spaces.",
    'He said "yes, please" and left a back\\slash.',
    "The river floods the valley. The council builds a wall. Nobody agrees? It holds!",
    "the river floods the valley.  The council builds a wall. ",
    "x" * 1500,
    "Long answers go on and on. " * 60,
    "word " * 2500,
]

# Covers both DST transitions in the test time zone, tied timestamps, and dates far outside the school year.
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 10),
    datetime(2025, 11, 1),
    datetime(2025, 11, 1),
    datetime(2025, 11, 1, 0, 0, 0, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 11, 3),
    datetime(2025, 11, 3, 0, 0, 1),
    datetime(2035, 1, 1),
]

LOGITS = [
    None,
    [],
    [1.0, 2.0],
    [0.5, None, 0.25, 0.0, 0.0],
    [0.0, math.nan, 3.0, math.nan, 0.0],
    [0.0, math.inf, 0.0, 0.0, -math.inf],
    [1.0] * 5,
    [900.0, 901.5, 899.0, 901.5, 900.0],
]

JSON_LINES = [
    "",
    "null",
    "[4, 1]",
    '[{"response_id": "J1"}]',
    "{}",
    '{"response_id": "J2"',
    '{"response_id": "J3"} trailing words',
    '{"response_id": "J4"}{"response_id": "J5"}',
    '{"response_id": "J6"},{"response_id": "J7"}',
    '{"response_id": "J8"}]}',
    "{'response_id': 'J9'}",
    '{"Response_Id": "J10", "prompt_id": null, "device": {"response_id": "inner"}}',
    ' {"response_id": 11, "prompt_id": true, "response_text": {"a":[1,2]}, "human_score": "-3"} ',
    '{"response_id": "R1", "human_score": 2.0, "created_ts": "2026-02-30 10:00:00"}',
    '{"response_id": "J12", "human_score": 1234567890, "created_ts": "2026-01-12T08:15:00"}',
    '{"response_id": "J13", "human_score": "007", "created_ts": "2026-01-12 08:15"}',
    '{"response_id": "J14", "human_score": "+1", "created_ts": "2026-01-12 24:00:00"}',
]

CSV_RECORDS = [
    "C1,P1,plain,3,2026-03-08 02:30:00",
    'C2,P1,"with, comma and ""quotes""\nand a line break",-1,2026-01-12T08:15:00',
    '"C3","", back\\slash and spaces ,2.5,yesterday',
    ",,,,",
    'R2,P2,"""",four,2026-13-01 00:00:00',
    'C4,P1,"never closed,1,',
    'C5,P1,stray " quote,1,',
    'C6,P1,"closed" early,1,',
    "C7,P1,too few",
    "C8,P1,too,many,fields,here",
    "",
]
CSV_HEADER = "response_id,prompt_id,response_text,human_score,created_ts"

# Nested values whose text can change in a JSON round trip.
NESTED_JSON_VALUES = ['{"human_score":3}', "[3.10,1e3]", '{"a": 1, "b": [1, 2]}']


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    table = pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))
    pq.write_table(table, data_dir / f"{name}.parquet")


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    tables = {
        "responses": _make_responses(rng, 240, students=40),
        "new_responses": [
            row | {"flag_proctor": rng.choice([True, False, None])}
            for row in _make_responses(rng, 60, students=60)
        ],
        "upload_records": _with_duplicates(rng, _make_upload_records(rng)),
        "students": _with_duplicates(rng, _make_students(rng)),
        "predictions": _make_predictions(rng),
        "eval_logits": _with_duplicates(rng, _make_eval_logits(rng)),
        "chunk_scores": _with_duplicates(rng, _make_chunk_scores(rng)),
        "token_sequences": _make_token_sequences(rng),
        "documents": [
            {"doc_id": 10 * i, "text": text, "source": rng.choice(["web", None])}
            for i, text in enumerate(TEXTS)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(data_dir, name, rows)


def _random_key(rng: random.Random, prefix: str, cardinality: int) -> str | None:
    """Sample a skewed key: a hot key, a case or whitespace variant of it, null, an empty string or a regular key."""
    if rng.random() < 0.3:
        return rng.choice(
            [f"{prefix}1"] * 4 + [None, "", f"{prefix}1 ", f"{prefix.lower()}1"]
        )
    return f"{prefix}{rng.randrange(cardinality)}"


def _random_score(rng: random.Random) -> int | None:
    return rng.choice([0, 1, 2, 3, 4] * 2 + [None, -1, 9, 10])


def _random_logits(rng: random.Random) -> list | None:
    return (
        rng.choice(LOGITS)
        if rng.random() < 0.35
        else [rng.randrange(-16, 16) / 4 for _ in range(5)]
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 3)


def _make_responses(rng: random.Random, count: int, students: int) -> list[dict]:
    return [
        {
            "ingest_seq": 7 * i - 20,
            "response_id": _random_key(rng, "R", 150),
            "prompt_id": _random_key(rng, "P", 26),
            "prompt_text": rng.choice([None, "", "Why?", " Untidy\xa0wording\n"]),
            "response_text": rng.choice(TEXTS),
            "human_score": _random_score(rng),
            "student_id": _random_key(rng, "S", students),
            "created_ts": rng.choice(TIMES),
        }
        for i in range(count)
    ]


def _make_upload_records(rng: random.Random) -> list[dict]:
    valid_json_lines = [
        json.dumps(
            {name: row[name] for name in RESPONSE_FIELDS.names},
            default=str,
            ensure_ascii=rng.random() < 0.5,
        )
        for row in _make_responses(rng, 40, students=10)
    ]
    files = {
        "b.jsonl": dict(enumerate(JSON_LINES, 1)),
        "B.jsonl": dict(enumerate(valid_json_lines, 1)),
        "unreadable.jsonl": {1: "upload interrupted", 2: '{"prompt_id": null}'},
        "a.csv": dict(enumerate([CSV_HEADER, *CSV_RECORDS], 1)),
        "é.csv": {
            1: 'device,"response_text",prompt_id,response_id',
            2: "pad,reordered,P3,C1",
            9: "pad,gap,P3,C9",
        },
        "cased.csv": {
            1: "RESPONSE_ID,prompt_id, response_text",
            2: "C10,P1,text",
            3: 'C11,"open',
        },
        "headless.csv": {2: "C12,P1,text"},
        "only_header.csv": {1: CSV_HEADER},
        "notes.txt": {1: '{"response_id": "T1"}'},
    }
    return [
        {
            "source_file": name,
            "record_no": record_no,
            "raw_record": record,
            "received_ts": datetime(2026, 1, 12) + timedelta(hours=len(name) % 2),
        }
        for name, records in files.items()
        for record_no, record in records.items()
    ]


def _make_students(rng: random.Random) -> list[dict]:
    return [
        {
            "student_id": student_id,
            "school_id": rng.choice(["north", "south", "", None]),
            "grade_level": rng.choice([4, 10, None]),
            "language_group": rng.choice(["bilingual", "learner", None]),
        }
        for student_id in ["", *(f"S{i}" for i in range(30))]
    ]


def _make_predictions(rng: random.Random) -> list[dict]:
    labels_by_model = {
        "a": [0, 1, 2, 3, 4, None],
        "B": [0, 2, 4],
        "constant": [2],
        "silent": [None],
    }
    models = rng.choices(list(labels_by_model), [10, 6, 2, 1], k=500)
    return [
        {
            "prediction_id": 3 * i,
            "response_id": _random_key(rng, "R", 170),
            "prompt_id": _random_key(rng, "P", 26),
            "student_id": _random_key(rng, "S", 40),
            "model_name": model,
            "y_true": 2 if model == "constant" else _random_score(rng),
            "y_pred": rng.choice(labels_by_model[model]),
            "confidence": rng.choice(
                [None, math.nan, 0.0, 0.15, 0.35, 0.349, 0.55, 0.7, 1.0]
            ),
            "scored_ts": rng.choice(TIMES),
        }
        for i, model in enumerate(models)
    ]


def _make_eval_logits(rng: random.Random) -> list[dict]:
    shared_outputs = [(_random_score(rng), _random_logits(rng)) for _ in range(40)]
    correlated_outputs = [
        (i % 5, [rng.gauss(2.0 * (label == i % 5), 1.5) for label in range(5)])
        for i in range(40)
    ]
    checkpoints = {
        ("twins", 1): shared_outputs,
        ("twins", 2): shared_outputs,
        ("mixed", 1): correlated_outputs,
        ("mixed", 2): [
            (i % 5, [float(label == i % 5) for label in range(5)]) for i in range(10)
        ],
        ("mixed", 3): [(0, [7.0] * 5), (0, [0.0] * 5)],
        ("unusable", 1): [(None, [1.0] * 5), (2, None)],
    }
    return [
        {
            "run_id": run_id,
            "epoch": epoch,
            "response_id": f"R{i}",
            "y_true": y_true,
            "logits": logits,
        }
        for (run_id, epoch), outputs in checkpoints.items()
        for i, (y_true, logits) in enumerate(outputs)
    ]


def _make_chunk_scores(rng: random.Random) -> list[dict]:
    chunk_layouts = [
        [0],
        [0],
        [0, 1, 2],
        [1],
        [0, 2, 3],
        [-1, 0],
        [0, 1023, 1024, 5000],
    ]
    return [
        {
            "response_id": response_id,
            "chunk_index": chunk_index,
            "score": rng.choice(
                [
                    None,
                    math.nan,
                    2.0,
                    2.0,
                    *(rng.randrange(256) / 64 for _ in range(10)),
                ]
            ),
            "logits": _random_logits(rng),
            "scored_ts": rng.choice(TIMES[1:]),
        }
        for response_id in ["", *(f"R{i}" for i in range(0, 170, 2))]
        for chunk_index in rng.choice(chunk_layouts)
    ]


def _make_token_sequences(rng: random.Random) -> list[dict]:
    lengths = [
        (n_tokens, n_tokens)
        for n_tokens in (
            0,
            1,
            2,
            128,
            255,
            256,
            257,
            384,
            385,
            512,
            513,
            2048,
            2049,
            5000,
        )
    ]
    lengths += [(0, 128), (3, 256), (100, 512), (300, 512)]
    return [
        {
            "sequence_id": i,
            "tok_input_ids": [rng.randrange(6) for _ in range(n_tokens)]
            + [1] * (padded_length - n_tokens),
            "tok_attention_mask": [1] * n_tokens + [0] * (padded_length - n_tokens),
        }
        for i, (n_tokens, padded_length) in enumerate(lengths)
    ]
