"""Tests for scratch tables, upsert tables and output validation."""

from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tests.support import make_df, collect_sorted_rows
from tillwatch.risk.validation import (
    ValidationError,
    compute_validation_counts,
    require_valid,
)
from tillwatch.sources.files import to_absolute_uri
from tillwatch.sources.scratch import (
    materialize,
    materialize_result,
    drop_scratch_tables,
    new_scratch_path,
    scratch_scope,
)
from tillwatch.sources.upsert_table import UpsertTable

SCHEMA = "key int, value string"


def test_scratch_scope_drops_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3), "outside-the-scope")
    with scratch_scope(spark):
        assert materialize(outer_df, "inside-the-scope").count() == 3
        assert list(checkpoint_dir.glob("*/inside-the-scope-*"))
    assert not list(checkpoint_dir.glob("*/inside-the-scope-*"))
    assert outer_df.count() == 3


def test_drop_scratch_tables_removes_only_scratch_tables(spark, output):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    published_df = output.publish("kept", spark.range(3))
    scratch_df = materialize(published_df, "to-be-released")
    drop_scratch_tables(published_df, scratch_df.select("id"))
    assert list(checkpoint_dir.glob("to-be-released-*"))
    drop_scratch_tables(scratch_df)
    assert (
        not list(checkpoint_dir.glob("to-be-released-*")) and published_df.count() == 3
    )


def test_materialized_result_is_readable_after_intermediate_tables_are_dropped(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    input_df = materialize(spark.range(5), "given")
    result_df = materialize_result(
        spark,
        lambda: materialize(input_df, "on-the-way").where("id > 1"),
        "only-result",
    )
    assert not list(checkpoint_dir.rglob("on-the-way-*"))
    assert (
        collect_sorted_rows(result_df) == [(2,), (3,), (4,)] and input_df.count() == 5
    )
    drop_scratch_tables(result_df)
    assert not list(checkpoint_dir.glob("only-result-*"))


def test_path_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    hadoop_conf = spark._jvm.org.apache.hadoop.conf.Configuration()
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster/")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./data", tmp_path.as_uri())
    fake_spark = SimpleNamespace(
        _jvm=spark._jvm, _jsc=SimpleNamespace(hadoopConfiguration=lambda: hadoop_conf)
    )
    assert (
        to_absolute_uri(fake_spark, "/data/run #1")
        == "viewfs://cluster/data/run%20%231"
    )
    assert (
        urlsplit(to_absolute_uri(fake_spark, "file:/data"))
        == urlsplit(to_absolute_uri(spark, "/data"))
        == urlsplit("file:/data")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=fake_context), "table")


def test_upsert_table_matches_dict_model_at_every_version(spark, output):
    table = UpsertTable(output, "table", ["key"], SCHEMA)
    rng = Random(6)
    expected_states = [{}]
    for version in range(18):
        *upserted_keys, deleted_key = rng.sample(range(12), 4)
        upserts = {key: f"version {version}" for key in upserted_keys}
        committed_df = table.commit(
            version,
            make_df(spark, SCHEMA, upserts.items()),
            make_df(spark, "key int", [(deleted_key,)]),
        )
        assert dict(collect_sorted_rows(committed_df)) == upserts
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | upserts).items()
                if key != deleted_key
            }
        )
    assert table.commits() == 18
    for before_version in (0, 1, 7, 8, 9, 16, 18):
        assert collect_sorted_rows(table.read(before_version)) == sorted(
            expected_states[before_version].items()
        )
    lookup_keys = [2, 2, 5, 9, 99]
    matched_df = table.read(matching=make_df(spark, "key int", zip(lookup_keys)))
    assert collect_sorted_rows(matched_df) == sorted(
        item for item in expected_states[-1].items() if item[0] in lookup_keys
    )


def test_upsert_table_without_history_deletes_only_its_own_compacted_versions(
    spark, output
):
    previous_instance, table = (
        UpsertTable(output, "table", ["key"], SCHEMA, keep_history=False)
        for _ in range(2)
    )
    for version in range(10):
        (table if version else previous_instance).commit(
            version, make_df(spark, SCHEMA, [(version % 4, str(version))])
        )
    assert sorted(path.name for path in Path(output.path("table")).iterdir()) == [
        "0",
        "7",
        "8",
        "9",
    ]
    assert collect_sorted_rows(table.read(before=9)) == [
        (0, "8"),
        (1, "5"),
        (2, "6"),
        (3, "7"),
    ]
    assert previous_instance.commits() == 10


def test_commits_are_idempotent_ordered_and_atomic(spark, output):
    table = UpsertTable(output, "table", ["key"], SCHEMA)
    with pytest.raises(ValueError, match="before version 0"):
        table.commit(1, make_df(spark, SCHEMA, []))
    table.commit(0, make_df(spark, SCHEMA, [(1, "first")]))
    table.commit(0, make_df(spark, SCHEMA, [(1, "replayed")]))

    partial_commit_dir = Path(output.path("table/1"))
    partial_commit_dir.mkdir()
    (partial_commit_dir / "part-00000.parquet").write_bytes(b"PAR1")
    assert collect_sorted_rows(table.read()) == [(1, "first")]
    table.commit(1, make_df(spark, SCHEMA, [(2, "second")]))
    assert collect_sorted_rows(table.read()) == [(1, "first"), (2, "second")]


def test_validation_counts_each_defect_type(spark):
    invalid_df = make_df(
        spark,
        "order_id int, risk_score int",
        [(1, 0), (1, 100), (1, 101), (2, -1), (None, 5)],
    )
    assert collect_sorted_rows(compute_validation_counts(invalid_df)) == [
        (5, 1, 2, 2, False)
    ]
    with pytest.raises(ValidationError, match="2 surplus rows"):
        require_valid(invalid_df)
    with pytest.raises(ValidationError, match="no order_id"):
        compute_validation_counts(invalid_df.drop("order_id"))
