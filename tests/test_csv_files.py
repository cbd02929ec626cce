"""Tests for reading CSV files written by other tools. All test data, including the corrupt files, is synthetic."""

import gzip
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import SparkSession

from tests.support import written_plans
from tillwatch.sources.csv_files import read_csv_text

# Maps raw field text to its expected parsed value.
FIELD_PARSING_CASES = {
    "": None,
    '""': "",
    " a\\b ": " a\\b ",
    '5" disk': '5" disk',
    '"a,""b"""': 'a,"b"',
    '"so"me"': 'some"',
    '"a\r\nb"': "a\r\nb",
    '"\r"': "\r",
    '"\n\n1,x\n"': "\n\n1,x\n",
    '"""\r\r"""': '"\r\r"',
    '",\n,"': ",\n,",
    "é\uffff\x85\u2028": "é\uffff\x85\u2028",
}


def session_with_block_size(spark: SparkSession, block_bytes: int) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    return session


def read_csv_rows(spark: SparkSession, path: Path, **options: bool) -> list[dict]:
    rows = [
        row for df in read_csv_text(spark, str(path), **options) for row in df.collect()
    ]
    return [
        dict(zip(row.__fields__[:-1], row))
        for row in sorted(rows, key=lambda row: row.file_position)
    ]


@pytest.mark.parametrize("block_bytes", [97, 1 << 20])
def test_parsing_is_independent_of_line_endings_and_block_size(
    spark, tmp_path, block_bytes
):
    rng, expected = Random(block_bytes), []
    for file_index, line_endings in enumerate(
        [["\n"], ["\r\n"], ["\r"], ["\r", "\n", "\r\n", "\n \n", "\r\r"]] * 2
    ):
        raw_fields = [
            text
            for text in FIELD_PARSING_CASES
            if file_index < 4 or not {"\r", "\n"} & set(text)
        ]
        records = [[str(row_id), *rng.choices(raw_fields, k=2)] for row_id in range(25)]
        lines = ['\ufeff,"Export\nNote",Order ID', *map(",".join, records)]
        text = (
            "".join(line + rng.choice(line_endings) for line in lines[:-1]) + lines[-1]
        )
        (tmp_path / f"{file_index} [1%].csv").write_bytes(text.encode())
        columns = "unnamed:_0", "export\nnote", "order_id"
        expected += [
            dict(
                zip(
                    columns,
                    (row_id, FIELD_PARSING_CASES[note], FIELD_PARSING_CASES[order_id]),
                )
            )
            for row_id, note, order_id in records
        ]
    assert (
        read_csv_rows(session_with_block_size(spark, block_bytes), tmp_path) == expected
    )


def test_handles_short_records_trailing_commas_repeated_headers_gzip_and_subdirectories(
    spark, tmp_path
):
    (tmp_path / "later").mkdir()
    (tmp_path / "joined.csv").write_bytes(b"\n\na,b\n1\n2,x,,\n\na,b\n,\n")
    (tmp_path / "later" / "packed.csv.gz").write_bytes(
        gzip.compress(b'a,b\r3,"y\rz"\r')
    )
    (tmp_path / "later" / "bare.csv").write_bytes(b"a,b")
    values = [tuple(row.values()) for row in read_csv_rows(spark, tmp_path)]
    assert values == [("1", None), ("2", "x"), (None, None), ("3", "y\rz")]


@pytest.mark.parametrize(
    ("name", "content", "problem"),
    [
        ("bad.csv", b'a,b\n1,"cut off\n2,x\n', "ends inside quotes"),
        ("bad.csv", b"a,b\n1,2,3\n", "has more fields than its header"),
        ("bad.csv", "a,b\n1,Köln\n".encode("latin-1"), "isn't UTF-8"),
        ("bad.csv", "a,b\n1,2\n".encode("utf-16"), "isn't UTF-8"),
        ("bad.csv", b'a,"b\n1,2\n', "has a header that doesn't end"),
        pytest.param(
            "bad.csv", b"a" * 100_000, "has a header that doesn't end", id="endless"
        ),
        ("bad.csv.gz", b"a,b\n1,2\n", "can't be read"),
    ],
)
def test_malformed_file_raises_error_with_file_name(
    spark, tmp_path, name, content, problem
):
    (tmp_path / "good.csv").write_bytes(b"a,b\n1,2\n")
    (tmp_path / name).write_bytes(content)
    with pytest.raises(Exception, match=f"{name} {problem}"):
        read_csv_rows(spark, tmp_path)


def test_single_line_mode_is_lazy_and_rejects_quoted_newlines(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b'a,b\n1,"x\ny"\n')
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    (df,) = read_csv_text(spark, str(tmp_path), multiline=False)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup(tmp_path.name) == []
    with pytest.raises(Exception, match="notes.csv has a line that ends inside quotes"):
        df.collect()


def test_files_without_quoted_newlines_avoid_shuffle_and_split_lines_once(
    spark, tmp_path, capsys
):
    (tmp_path / "plain.csv").write_bytes(b'a,b\n1,"x,y"\n')
    read_csv_text(spark, str(tmp_path))[0].where("a > 0 AND b != ''").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("split(") == 1


def test_multiline_records_are_reassembled_within_partition(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b"a,b\n" + b'1,"x\ny\nz"\n' * 500)
    with written_plans(spark) as plans:
        (df,) = read_csv_text(spark, str(tmp_path))
    assert len(plans) == 1 and "Exchange" not in plans[0]
    # Only the first record is stored as fragments, since both candidate parses of the block converge after it.
    assert spark.read.parquet(*df.inputFiles()).count() == 1 + 3 + 499
    assert [row[:2] for row in df.collect()] == [("1", "x\ny\nz")] * 500


@pytest.mark.parametrize("batch_lines", [1, 3])
def test_parsing_is_independent_of_arrow_batch_size(spark, tmp_path, batch_lines):
    rng = Random(batch_lines)
    session = session_with_block_size(spark, 700)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_lines)
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 150 * batch_lines)
    records = [rng.choices(list(FIELD_PARSING_CASES), k=2) for _ in range(300)]
    (tmp_path / "notes.csv").write_bytes(
        "\n".join(["a,b", *map(",".join, records)]).encode()
    )
    assert read_csv_rows(session, tmp_path) == [
        {"a": FIELD_PARSING_CASES[a], "b": FIELD_PARSING_CASES[b]} for a, b in records
    ]


def test_rejects_non_utf8_file_with_quoted_newlines(spark, tmp_path):
    (tmp_path / "bad.csv").write_bytes('a,b\n1,"x\nKöln"\n'.encode("latin-1"))
    with pytest.raises(Exception, match="bad.csv isn't UTF-8"):
        read_csv_rows(spark, tmp_path)
