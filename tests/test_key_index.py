"""Key index tests: lookups, bucket pruning, shuffle avoidance and incremental refresh."""

import re

import pytest

from rubric_spark import Table
from rubric_spark.sources import key_index
from rubric_spark.sources.key_index import KeyIndex
from tests.support import column, make_df, physical_plan


def make_keyed_df(spark, start, stop):
    return spark.range(start, stop, numPartitions=2).selectExpr(
        "concat('R', id) AS id", "id AS seq"
    )


def shuffles_index(df):
    """Return whether any index scan in the physical plan has an Exchange ancestor."""
    ancestors, shuffle_flags = [], []
    for line in physical_plan(df).splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        ancestors = [
            (node_depth, node) for node_depth, node in ancestors if node_depth < depth
        ] + [(depth, line)]
        if "FileScan" in line:
            assert "Bucketed: true" in line
            shuffle_flags.append(any("Exchange" in node for _, node in ancestors))
    assert shuffle_flags
    return any(shuffle_flags)


@pytest.mark.parametrize(
    ("listed", "hashed"),
    [(1000, 1000), (0, 1000), (0, 0)],
    ids=["listed", "hashed", "merged"],
)
def test_lookup_matches_exact_keys_without_shuffling_index(
    spark, tmp_path, monkeypatch, listed, hashed
):
    monkeypatch.setattr(key_index, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(key_index, "MAX_HASHED_KEYS", hashed)
    table = Table(spark, str(tmp_path / "it's 100% here"))
    schema = "id string, seq long"
    index = KeyIndex(table, "id", ["seq"])
    keys_df = make_df(
        spark,
        "id string",
        [(key,) for key in (None, "", "=", "a", "A", "a ", "b", "c")],
    )
    assert index.unseen(keys_df).count() == 8
    table.append(make_df(spark, schema, [("", 1), ("a", 2)]), "first")
    assert set(column(index.unseen(keys_df), "id")) == {None, "=", "A", "a ", "b", "c"}
    table.append(make_df(spark, schema, [(None, 3), ("b", None)]), "second")

    result_df = index.look_up(keys_df)
    assert not shuffles_index(result_df)
    seq_by_key = {row.id: row.stored.seq for row in result_df.collect() if row.stored}
    assert seq_by_key == {"": 1, "a": 2, None: 3, "b": None}
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("rubric_spark")
    ]


def test_small_lookup_prunes_buckets(spark, output):
    table = Table(spark, output)
    table.append(make_keyed_df(spark, 0, 300), "first")
    unseen_df = KeyIndex(table, "id", keys_per_bucket=100).unseen(
        make_keyed_df(spark, 299, 301)
    )
    assert re.search(r"SelectedBucketsCount: [12] out of 16", physical_plan(unseen_df))
    assert column(unseen_df, "id") == ["R300"]


def test_index_tracks_appends_compaction_and_overwrites_and_scales_buckets(
    spark, output
):
    table = Table(spark, output, compact_after=2)
    index = KeyIndex(table, "id", keys_per_bucket=12)
    bucket_counts = []
    for batch_id in range(6):
        table.append(
            make_keyed_df(spark, 10 * batch_id, 10 * batch_id + 10), str(batch_id)
        )
        if batch_id not in (1, 4):
            index.refresh(room_for=200 * (batch_id == 5))
            bucket_counts.append(index.entries.last_commit()["buckets"])
            index_keys = column(index.entries.read(), "index_key")
            assert sorted(index_keys) == sorted(
                f"=R{i}" for i in range(10 * batch_id + 10)
            )
    assert bucket_counts == [4, 16, 16, 128]
    table.replace(make_keyed_df(spark, 55, 65))
    assert sorted(column(index.unseen(make_keyed_df(spark, 50, 70)), "seq")) == [
        *range(50, 55),
        *range(65, 70),
    ]


def test_refresh_writes_only_new_keys_after_failed_commit(
    spark, output, stop_before_commit
):
    table = Table(spark, output)
    table.append(make_keyed_df(spark, 0, 100), "first")
    KeyIndex(table, "id").refresh()
    table.append(make_keyed_df(spark, 100, 103), "second")
    stop_before_commit("_indexes/id/table_version=2")
    with pytest.raises(RuntimeError):
        KeyIndex(table, "id").refresh()
    index = KeyIndex(table, "id")
    assert column(index.unseen(make_keyed_df(spark, 99, 104)), "seq") == [103]
    assert index.entries.read(after=1).count() == 3
