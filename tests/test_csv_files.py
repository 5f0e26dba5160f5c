"""Tests for strict CSV reading. The malformed files are synthetic."""

import codecs
import csv
import gzip
import hashlib
import io
import os
import random

import pytest

from starwright.errors import SourceError
from starwright.sources.csv_files import read_csv, write_csv
from starwright.sources.digests import compute_file_digests
from starwright.sources.tables import read_delivery
from tests.helpers import create_df, collect_sorted_rows

COLUMNS = ["id", "note"]
ONE_LINE_VALUES = [
    "",
    " ",
    " padded\t",
    "007",
    "NULL",
    "NA",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\",
    '\\"',
    "#x",
    "ñ",
]
ONE_LINE_VALUES += ["\0", "a\0b", '\0"\0', "\0,\0\0"]
MULTI_LINE_VALUES = ["a\nb", "a\r\nb", "a\rb", "\n", '"\r\n"', "id,note\n", "\n\n#"]


def to_csv_bytes(
    rows, line_terminator="\r\n", encoding="utf-8", quoting=csv.QUOTE_MINIMAL
) -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        [COLUMNS, *rows]
    )
    return buffer.getvalue().encode(encoding)


def make_edge_case_rows(values, count=300):
    rng = random.Random(6)
    random_rows = [
        tuple("".join(rng.choices(values, k=2)) for _ in COLUMNS) for _ in range(count)
    ]
    return [*zip(values, values, strict=True), tuple(COLUMNS), *random_rows]


@pytest.mark.parametrize(
    "values",
    [ONE_LINE_VALUES, ONE_LINE_VALUES + MULTI_LINE_VALUES],
    ids=["one_line", "multi_line"],
)
@pytest.mark.parametrize(
    "dialect",
    [
        ("\n", "utf-8", csv.QUOTE_MINIMAL),
        ("\r\n", "utf-8-sig", csv.QUOTE_MINIMAL),
        ("\r\n", "utf-8-sig", csv.QUOTE_ALL),
    ],
)
def test_read_csv_preserves_values_and_row_numbers(spark, tmp_path, values, dialect):
    rows = make_edge_case_rows(values)
    (tmp_path / "a.csv").write_bytes(to_csv_bytes(rows, *dialect))
    df = read_csv(spark, str(tmp_path), COLUMNS)
    assert collect_sorted_rows(df, "source_row", *COLUMNS) == [
        (row_number, *row) for row_number, row in enumerate(rows, start=2)
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = make_edge_case_rows(ONE_LINE_VALUES + MULTI_LINE_VALUES)
    write_csv(
        create_df(spark, "id string, note string", [*rows, (None, None)]),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "out"), COLUMNS), *COLUMNS
    ) == sorted([*rows, ("", "")])


def test_large_file_is_split_and_preserves_row_numbers(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 2048})
    (tmp_path / "a.csv").write_bytes(
        to_csv_bytes((str(n), "x" * (n % 9)) for n in range(2, 2000))
    )
    df = read_csv(spark, str(tmp_path), COLUMNS)
    assert len(df.inputFiles()) > 5
    assert collect_sorted_rows(df, "source_row", "id") == [
        (n, str(n)) for n in range(2, 2000)
    ]


def test_reads_mixed_csv_dialects_in_one_batch(spark, tmp_path):
    (tmp_path / "a 1+ñ.csv").write_bytes(to_csv_bytes([("1", "x\r\ny"), ("2", "")]))
    (tmp_path / "b.csv").write_bytes(to_csv_bytes([("3", "x\r\ny")], "\n"))
    (tmp_path / "c.csv").write_bytes(to_csv_bytes([]))
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(to_csv_bytes([("4", "z")])))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), COLUMNS).drop("source_path")
    ) == [
        (1, "a 1+ñ.csv", 2, "1", "x\r\ny"),
        (2, "a 1+ñ.csv", 3, "2", ""),
        (3, "b.csv", 2, "3", "x\r\ny"),
        (4, "d.csv.gz", 2, "4", "z"),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"note,id\n1,x\n", "wrong header"),
        (b"ID,note\n1,x\n", "wrong header"),
        (b"id,note,more\n1,x,y\n", "wrong header"),
        (b"", "header"),
        (b"id,note\n1\n", "2 fields"),
        (b"id,note\n1,x,y\n", "2 fields"),
        (b'id,note\n1,"x\ny",z\n', "2 fields"),
        (b'id,note\n1,"x\n2,y\n', "unterminated"),
        (b'id,note\n1,"x"y"z"\n', "stray quote"),
        (b"id,note\n1,\xff\n", "UTF-8"),
    ],
)
def test_one_malformed_file_fails_the_batch(spark, tmp_path, content, complaint):
    (tmp_path / "good.csv").write_bytes(to_csv_bytes([("1", "x")]))
    (tmp_path / "bad.csv").write_bytes(content)
    with pytest.raises(SourceError, match=complaint):
        read_csv(spark, str(tmp_path), COLUMNS)


@pytest.mark.parametrize("name", ["absent.csv", "absent.parquet"])
def test_missing_source_raises_source_error(spark, tmp_path, name):
    with pytest.raises(SourceError, match="cannot read"):
        read_delivery(spark, str(tmp_path / name), COLUMNS)


def test_file_digests_match_raw_bytes_across_formats_and_sizes(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 2048,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    payloads = [
        b"",
        b"\n",
        b"abc",
        b"a\r\n\r\n",
        b"\xef\xbb",
        b"\0\xff\n\n\rx",
        random.Random(1).randbytes(90_000),
    ]
    bom_variants = [
        bom + payload
        for bom in (b"", codecs.BOM_UTF8, codecs.BOM_UTF8 * 2)
        for payload in payloads
    ]
    contents = {
        f"file {index}.csv": content for index, content in enumerate(bom_variants)
    }
    contents |= {
        "packed.csv.gz": gzip.compress(payloads[-1]),
        "unnamed": payloads[-1] + b"\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        (len(content), hashlib.sha256(content).hexdigest())
        for content in contents.values()
        if content
    ]
    assert collect_sorted_rows(
        compute_file_digests(spark, str(tmp_path)), "source_bytes", "source_sha256"
    ) == sorted(expected)


def test_file_digests_use_session_scoped_filesystem_config(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"abc")
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.deliveries.link./in", tmp_path.as_uri())
    digests_df = compute_file_digests(session, "viewfs://deliveries/in/a.csv")
    assert collect_sorted_rows(digests_df, "source_sha256") == [
        (hashlib.sha256(b"abc").hexdigest(),)
    ]


def test_many_files_are_ordered_by_modification_time_then_name(
    spark, tmp_path, as_if_large
):
    for day in range(40):
        (tmp_path / f"day{day}.csv").write_bytes(to_csv_bytes([(str(day), "")]))
        os.utime(tmp_path / f"day{day}.csv", (0, 2_000 if day else 3_000))
    df = read_csv(spark, str(tmp_path), COLUMNS, oldest_first=True)
    assert collect_sorted_rows(df, "file_pos", "id") == [
        (day, str(day % 40)) for day in range(1, 41)
    ]
