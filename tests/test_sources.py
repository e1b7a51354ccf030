"""Tests for readers, record parsing and table storage. All malformed records are synthetic."""

import csv
import io
import json
import random
from datetime import datetime
from pathlib import Path

import pytest

from rubric_spark import (
    MissingColumnsError,
    Table,
    keep_first,
    later_duplicates,
    read_responses,
)
from rubric_spark.sources import store, uploads
from rubric_spark.sources.readers import FORMAT_OPTIONS, read_table
from rubric_spark.sources.store import KeyedTable, Load
from tests.odd_tables import NESTED_JSON_VALUES
from tests.support import assert_same_rows, column, make_df


def records(spark, file_name, lines):
    schema = "source_file string, record_no long, raw_record string, received_ts timestamp_ntz"
    return make_df(
        spark,
        schema,
        [
            (file_name, record_no, line, datetime(2026, 1, 1))
            for record_no, line in enumerate(lines, 1)
        ],
    )


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_read_responses_preserves_types_and_numbers_rows_in_file_order(
    spark, output, file_format
):
    rows = [
        (
            f"R{9 - n}",
            'two\nlines, "quoted" \\',
            n,
            datetime(2025, 3, 9, 2, 30),
            "extra",
        )
        for n in range(5)
    ]
    source_df = make_df(
        spark,
        "id string, response_text string, human_score int, created_ts timestamp_ntz, note string",
        rows,
    )
    source_df.coalesce(1).write.options(
        maxRecordsPerFile=2, **FORMAT_OPTIONS[file_format]
    ).save(output, file_format)
    loaded_df = read_responses(spark, output, file_format, {"response_id": "id"})
    assert "prompt_id" not in loaded_df.columns
    assert loaded_df.orderBy("ingest_seq").select(
        "ingest_seq", "response_id", *source_df.columns
    ).collect() == [
        (ingest_seq, row[0], *row) for ingest_seq, row in enumerate(rows, 1)
    ]


def test_json_with_explicit_schema_skips_inference(spark, tmp_path):
    (tmp_path / "rows.json").write_text(
        "not JSON, which a pass over the file would refuse"
    )
    df = read_responses(
        spark,
        str(tmp_path),
        "json",
        {"response_text": "body"},
        "ingest_seq int, body string",
    )
    assert df.dtypes == [
        ("ingest_seq", "bigint"),
        ("body", "string"),
        ("response_text", "string"),
    ]


def test_column_mapping_rejects_unknown_columns(spark, odd_dir):
    with pytest.raises(MissingColumnsError, match="body"):
        read_responses(
            spark, f"{odd_dir}/documents.parquet", columns={"response_text": "body"}
        )
    with pytest.raises(ValueError, match="answer"):
        read_responses(
            spark, f"{odd_dir}/documents.parquet", columns={"answer": "text"}
        )


def test_deduplication_accounts_for_all_rows_and_is_idempotent(spark, odd_dir):
    responses = read_table(spark, odd_dir, "responses")
    deduped_df = keep_first(responses)
    assert_same_rows(
        deduped_df.collect() + later_duplicates(responses).collect(),
        responses.collect(),
    )
    assert_same_rows(keep_first(deduped_df).collect(), deduped_df.collect())


def test_fuzzed_json_parsing_matches_strict_parser(spark):
    rng = random.Random(2)
    valid_json = json.dumps(
        {
            "response_id": 10.5,
            "device": {"tags": [1, "é\n"]},
            "response_text": 'a "b" \\ }',
            "x": None,
        }
    )
    lines = [valid_json[:length] for length in range(len(valid_json) + 1)]
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        lines.append(
            valid_json[:pos]
            + rng.choice(["", *'{}[]",:\\ 0\t\x00', "}]}", "},{"])
            + valid_json[pos + rng.randrange(3) :]
        )
    for row in uploads.parse_json_uploads(records(spark, "f.jsonl", lines)).collect():
        line = lines[row.record_no - 1]
        try:
            expected = ("loaded", json.loads(line).get("response_text"), None)
        except ValueError:
            expected = ("malformed", None, line)
        assert (row.status, row.response_text, row.raw_record) == expected


def test_non_string_json_values_preserve_raw_text(spark):
    values = [
        "3.10",
        "-0",
        "1E+3",
        "12345678901234567890.5",
        "true",
        '{"a":[1,null]}',
        *NESTED_JSON_VALUES,
    ]
    invalid_numbers = ["01", "1.", "1e", "+1", "NaN"]
    lines = [f'{{"response_text" : {value} }}' for value in values + invalid_numbers]
    parsed_df = uploads.parse_json_uploads(records(spark, "f.jsonl", lines)).orderBy(
        "record_no"
    )
    expected = [("loaded", value) for value in values] + [("malformed", None)] * len(
        invalid_numbers
    )
    assert parsed_df.select("status", "response_text").collect() == expected


def test_json_values_are_extracted_from_matching_top_level_key(spark):
    expected = {
        r'{"é😀": "\"response_text\": [1], }", "response\u005ftext" :	[ 1.0, "],{" ] , "x": {}}': '[ 1.0, "],{" ]',
        '{"x": {"response_text": 1.0}, "response_text": "2.0", "y": [{"response_text": 3.0}]}': "2.0",
        '{"response_text": [1.0], "response_text": {\n}}': "{\n}",
        '{"response_text": null, "x": 1.0}': None,
        '{"x": {"response_text": 1.0}}': None,
    }
    parsed_df = uploads.parse_json_uploads(records(spark, "f.jsonl", expected)).orderBy(
        "record_no"
    )
    assert parsed_df.select("status", "response_text").collect() == [
        ("loaded", text) for text in expected.values()
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark):
    rng = random.Random(4)
    rows = [
        ["".join(rng.choices('a ,"\n\r\\\x00é', k=rng.randrange(6))) for _ in range(3)]
        for _ in range(1000)
    ]
    rows.append(["R", "P", '"quoted", ' * 30_000])

    def format_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    header = ["response_id", "prompt_id", "response_text"]
    parsed_df = uploads.parse_csv_uploads(
        records(spark, "f.csv", map(format_csv_record, [header, *rows]))
    )
    expected = [tuple(field or None for field in row) for row in rows]
    assert parsed_df.orderBy("record_no").select(header).collect() == expected


def test_parses_only_valid_timestamps_and_integer_scores(spark):
    cases = {
        "2024-02-29T23:59:59": (None, datetime(2024, 2, 29, 23, 59, 59)),
        "-000000012": (-12, None),
        **dict.fromkeys(
            [
                "2025-02-29 00:00:00",
                "2025-01-01 00:00:60",
                "2025-01-01 00:00:00Z",
                "2025-1-1 0:0:0",
            ],
            (None, None),
        ),
        **dict.fromkeys(
            ["0000-01-01 00:00:00", "3\n", " 3", "３", "1e1", "-"], (None, None)
        ),
    }
    lines = [json.dumps({"human_score": text, "created_ts": text}) for text in cases]
    parsed_df = uploads.parse_json_uploads(records(spark, "f.jsonl", lines)).orderBy(
        "record_no"
    )
    assert parsed_df.select("human_score", "created_ts").collect() == list(
        cases.values()
    )


def test_failed_write_leaves_table_unchanged(spark, output):
    table = Table(spark, output)
    table.append(spark.range(3), "first")
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(3, 6).selectExpr(
                "if(id < 5, id, raise_error('stopped')) AS id"
            ),
            Load("second"),
        )
    assert sorted(column(table.read(), "id")) == [0, 1, 2]
    for _ in range(2):
        table.append(spark.range(3, 6), "second")
    assert sorted(column(table.read(), "id")) == list(range(6))


def test_replace_does_not_delete_existing_files(spark, output):
    table = Table(spark, output, ["part"])
    previous_df = table.replace(make_df(spark, "part string, id int", [("007", 1)]))
    (Path(output) / "notes.txt").write_text("not the library's")
    paths_before = set(Path(output).rglob("*"))
    assert table.replace(make_df(spark, "part string, id int", [])).collect() == []
    assert paths_before < set(Path(output).rglob("*"))
    assert previous_df.collect() == [("007", 1)]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, output):
    table = Table(spark, output)
    table.append(make_df(spark, "id int", [(1,)]), "first")
    table.append(make_df(spark, "flag boolean, id int", [(True, 2)]), "second")
    with pytest.raises(ValueError, match="flag"):
        table.append(make_df(spark, "id int, flag string", [(3, "yes")]), "third")
    assert sorted(table.read().collect()) == [(1, None), (2, True)]


def test_keyed_table_compaction_preserves_rows(spark, output):
    table = KeyedTable(spark, output, ["key"], compact_after=2)
    for load_id in [0, 1, 2, 3, 0]:
        table.upsert(
            make_df(spark, "key int, value int", [(None, load_id), (load_id, load_id)]),
            str(load_id),
        )
    assert dict(Table(spark, output).read().collect()) == {
        None: 3,
        0: 0,
        1: 1,
        2: 2,
        3: 3,
    }
    assert len(table.last_commit()["builds_on"]) == 1


@pytest.mark.parametrize(("keep", "pick"), [("latest", max), ("earliest", min)])
@pytest.mark.parametrize("most_changes", [100, 3], ids=["in place", "too many changes"])
def test_large_keyed_table_deduplicates_only_changed_key_hashes(
    spark, output, monkeypatch, keep, pick, most_changes
):
    monkeypatch.setattr(store, "LARGE_VERSION_BYTES", 0)
    monkeypatch.setattr(store, "MAX_CHANGED_ROWS", most_changes)
    # Hashing skips nulls, so the distinct keys (None, 1) and (1, None) collide.
    loads = [
        [(None, None, 5), (None, 1, 5), (1, None, 5), *((i, i, 5) for i in range(50))],
        [(None, None, 9), (None, 1, 1), (7, 7, 6), (99, 99, 5)],
        [(7, 7, 2), (99, 99, 8)],
    ]
    table = KeyedTable(spark, output, ["a", "b"], ["at"], keep)
    input_counts = []
    dedupe = store._DEDUPE_STRATEGIES[keep]
    for load_id, rows in enumerate(loads):
        table.upsert(make_df(spark, "a int, b int, at int", rows), str(load_id))
    monkeypatch.setitem(
        store._DEDUPE_STRATEGIES,
        keep,
        lambda df, *args: input_counts.append(df.count()) or dedupe(df, *args),
    )

    all_rows = [row for rows in loads for row in rows]
    expected = {
        (*row[:2], pick(other[2] for other in all_rows if other[:2] == row[:2]))
        for row in all_rows
    }
    assert_same_rows(Table(spark, output).read().collect(), expected)
    assert input_counts == [10 if most_changes == 100 else len(all_rows)]


def test_append_compaction_limits_versions_and_marker_size_and_preserves_idempotency(
    spark, output
):
    table = Table(spark, output, ["part"], compact_after=2)
    loads = [
        spark.range(i, i + 1, numPartitions=1).selectExpr("id", "id % 2 AS part")
        for i in range(10)
    ]
    live_version_counts = []
    for i, df in enumerate(loads):
        table.append(df, f"load {i}")
        live_version_counts.append(len(table.last_commit()["builds_on"]) + 1)
    assert live_version_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert "load 8" not in json.dumps(table.last_commit())
    Table(spark, output).append(loads[0], "load 0")
    Table(spark, output).compact()
    assert sorted(table.read().collect()) == [(i, i % 2) for i in range(10)]
    assert all("/part=" in path for path in table.read().inputFiles())


def test_reusing_load_name_with_different_rows_raises(spark, output):
    table = Table(spark, output)
    schema = "a int, b int"
    table.append(make_df(spark, schema, [(1, None), (2, 2)]), "first")
    table.append(make_df(spark, schema, [(3, 3)]), "second")
    table.append(make_df(spark, schema, [(2, 2), (1, None)]).select("b", "a"), "first")
    for load_name in ("first", "second"):
        with pytest.raises(ValueError, match="other rows"):
            table.append(make_df(spark, schema, [(None, 1), (2, 2)]), load_name)
    assert table.read().count() == 3


def test_reading_missing_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()
