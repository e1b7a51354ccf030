"""Compare the block-based CSV reader with Spark's whole-file reader. All files are synthetic."""

import csv
import random
from itertools import product

import pytest
from pyspark.sql.types import StructType

from rubric_spark import read_responses, runtime
from rubric_spark.sources import csv_blocks
from rubric_spark.sources.csv_blocks import IrregularCsvError, read_csv_in_blocks
from tests.support import physical_plan

HEADER = ["response_id", "response_text", "human_score"]
SCHEMA = "response_id string, response_text string, human_score int"


def write_csv(path, rows, line_terminator="\n", encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_terminator).writerows([HEADER, *rows])


def make_csv_rows(seed, count):
    rng = random.Random(seed)
    parts = [
        "word",
        "é😀",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        "#",
        '\nR9,"a record?",3\n',
    ]
    return [
        (f"R{seed}-{i}", "x" + "".join(rng.choices(parts, k=rng.randrange(12))), i % 5)
        for i in range(count)
    ]


@pytest.mark.parametrize(
    ("batch_bytes", "broadcast_rows"), [(1 << 20, 1000), (300, 1000), (5000, 0)]
)
def test_block_read_matches_whole_file_read(
    spark, tmp_path, monkeypatch, batch_bytes, broadcast_rows
):
    monkeypatch.setattr(
        csv_blocks, "_BATCHES", dict.fromkeys(csv_blocks._BATCHES, str(batch_bytes))
    )
    monkeypatch.setattr(csv_blocks, "MAX_BROADCAST_ROWS", broadcast_rows)
    input_dir = tmp_path / "in"
    blocks = []
    original_openings = csv_blocks._openings
    multi_block_row = ("long", "a line of an answer that spans many blocks\n" * 150, 4)
    write_csv(
        input_dir / "week=1" / "a.csv",
        [*make_csv_rows(1, 120), multi_block_row, *make_csv_rows(2, 40)],
    )
    write_csv(input_dir / "week=1" / "b.csv", [])
    write_csv(input_dir / "week=2" / "c.csv", make_csv_rows(3, 80), "\r\n", "utf-8-sig")
    (input_dir / "week=2" / "d.csv").write_text(
        f'{",".join(HEADER)}\n\nR1,"",\n\n,,\nR2,"no line end",1'
    )
    expected_df = read_responses(spark, str(input_dir), "csv")
    monkeypatch.setattr(
        csv_blocks,
        "_openings",
        lambda df: blocks.extend(original_openings(df).collect())
        or original_openings(df),
    )

    actual_df = read_csv_in_blocks(
        spark, str(input_dir), expected_df.drop("ingest_seq").schema, block_bytes=700
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert (
        actual_df.orderBy("ingest_seq").collect()
        == expected_df.orderBy("ingest_seq").collect()
    )
    assert actual_df.filter("ingest_seq = 121").first()[:3] == multi_block_row
    assert len(blocks) > 15 and {block.quotes_before % 2 for block in blocks} == {0, 1}


def test_records_are_parsed_without_shuffle(spark, tmp_path, monkeypatch):
    plans, materialize = {}, runtime.materialize

    def materialize_spy(df, label):
        plans[label] = physical_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(runtime, "materialize", materialize_spy)
    write_csv(tmp_path / "in.csv", make_csv_rows(5, 50))
    read_csv_in_blocks(
        spark, str(tmp_path / "in.csv"), StructType.fromDDL(SCHEMA), block_bytes=500
    )
    assert (
        "FileScan text" in plans["csv-records"]
        and " Exchange " not in plans["csv-records"]
    )


def test_large_file_is_read_in_blocks_and_preserves_mapped_ingest_seq(
    spark, tmp_path, caplog
):
    rows = [*make_csv_rows(4, 50), ("controls", "\\\0\n\0,\uffff\r", 0)]
    write_csv(tmp_path / "in.csv", rows)
    df = read_responses(
        spark,
        str(tmp_path / "in.csv"),
        "csv",
        {"ingest_seq": "human_score"},
        block_bytes=500,
    )
    assert sorted(df.collect()) == sorted((*row, row[2]) for row in rows)
    assert not caplog.records and not any(
        path.endswith(".csv") for path in df.inputFiles()
    )


@pytest.mark.parametrize("block_bytes", [900, 1 << 20], ids=["in blocks", "whole"])
def test_control_characters_are_preserved_at_any_position(spark, tmp_path, block_bytes):
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product('\0",\nx', repeat=length)
    ]
    rows = [(f"R{i}", text, 0) for i, text in enumerate(texts)]
    write_csv(tmp_path / "in.csv", rows)
    df = read_responses(spark, str(tmp_path / "in.csv"), "csv", block_bytes=block_bytes)
    assert df.orderBy("ingest_seq").drop("ingest_seq").collect() == rows


def test_unescaped_quotes_fall_back_to_whole_file_reader(spark, tmp_path, caplog):
    path = tmp_path / "in.csv"
    path.write_text(
        f'{",".join(HEADER)}\nR1,a 5" nail,1\nR2,"two\nlines",2\nR3,12",3\n'
    )
    rows = (
        read_responses(spark, str(path), "csv", block_bytes=30)
        .orderBy("ingest_seq")
        .collect()
    )
    assert rows == [
        ("R1", 'a 5" nail', 1, 1),
        ("R2", "two\nlines", 2, 2),
        ("R3", '12"', 3, 3),
    ]
    assert "one task" in caplog.text


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("response_text,response_id,human_score\na,R1,1\n", "header"),
        ("response_id,response_text,human_score\nR1,a,1\nR2,b,high\n", "does not fit"),
        (
            'response_id,response_text,human_score\nR1,"open,1\n' + "R2,b,2\n" * 40,
            "not closed",
        ),
    ],
    ids=["header", "type", "open quote"],
)
def test_malformed_files_are_rejected(spark, tmp_path, monkeypatch, content, message):
    monkeypatch.setattr(csv_blocks, "MAX_RECORD_BYTES", 200)
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(IrregularCsvError, match=message):
        read_csv_in_blocks(
            spark, str(tmp_path / "in.csv"), StructType.fromDDL(SCHEMA), block_bytes=100
        )
