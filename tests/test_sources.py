"""Tests for CSV and JSON I/O, the table store, scratch storage and HTTP requests."""

import csv
import io
import random
import urllib.error
import urllib.response
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from tallyhouse.scratch import materialize, scratch_path
from tallyhouse.session import session_settings
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.http import http_fetcher
from tallyhouse.sources.json_files import read_json
from tallyhouse.sources.ordered_csv import read_ordered_csv
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import literal_table
from tests.support import assert_rows


@pytest.fixture(scope="module")
def awkward_records():
    # Synthetic fuzz data, deliberately full of special characters.
    tokens = [
        "a",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "😀",
        "'",
        "\0",
    ]
    rng = random.Random(6)
    return [
        tuple("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in "ab")
        for _ in range(3000)
    ]


def write_records(path, records, encoding="utf-8", **dialect):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows([("a", "b"), *records])


def test_csv_round_trip(spark, tmp_path, awkward_records):
    records = [*awkward_records, (None, None)]
    write_csv(
        literal_table(spark, records, "a string, b string"), str(tmp_path / "out")
    )
    assert_rows(read_csv(spark, str(tmp_path / "out"), "a string, b string"), records)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_read_csv_supports_external_dialects(
    spark, tmp_path, awkward_records, line_end, encoding, quoting
):
    path = tmp_path / "in.csv"
    write_records(
        path, awkward_records, encoding, lineterminator=line_end, quoting=quoting
    )
    assert_rows(read_csv(spark, str(path), "a string, b string"), awkward_records)


@pytest.fixture
def small_tasks(spark, as_if_large):
    """Limit input partitions to a few kilobytes so that files are read in many splits."""
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        yield


@pytest.fixture(params=["whole files", "split files"])
def either_way(request):
    if request.param == "split files":
        request.getfixturevalue("small_tasks")


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_preserves_record_order(
    spark, tmp_path, either_way, awkward_records, line_end, encoding
):
    records = [("NA", " 007 "), *awkward_records]
    file_ranges = {
        "a b.csv": (0, 3),
        "a!.csv": (3, 2900),
        "b.csv": (2900, 2900),
        "c.csv": (2900, None),
    }
    for name, (start, end) in file_ranges.items():
        write_records(
            tmp_path / name,
            [*records[start:end], ()],
            encoding,
            lineterminator=line_end,
        )
    expected = [
        (n, None if a == "NA" else a, b) for n, (a, b) in enumerate(records, start=1)
    ]
    assert_rows(read_ordered_csv(spark, str(tmp_path), ["a", "b"]), expected)


@pytest.mark.parametrize(
    "content", ["b,a\n1,2\n", "a\n1\n", "a,b,c\n1,2,3\n", "a,b\n1,2,3\n"]
)
def test_rejects_mismatched_headers_and_extra_fields(
    spark, tmp_path, either_way, content
):
    write_records(tmp_path / "1.csv", [("1", "2")] * 3000, lineterminator="\n")
    (tmp_path / "2.csv").write_text(content)
    with pytest.raises(Exception, match=r"2\.csv|too many fields: 1,2,3"):
        read_ordered_csv(spark, str(tmp_path), ["a", "b"])


def test_pads_short_records_with_nulls(spark, tmp_path, either_way):
    write_records(tmp_path / "in.csv", [("a, b, c",), *[("1", "2")] * 3000])
    assert_rows(
        read_ordered_csv(spark, str(tmp_path), ["a", "b"]).filter("line_no = 1"),
        [(1, "a, b, c", None)],
    )


def test_quote_in_unquoted_field_is_literal(spark, tmp_path, either_way):
    records = [
        (n, str(n), '15" screen' if n in (10, 510, 3000) else "mug")
        for n in range(1, 3502)
    ]
    (tmp_path / "in.csv").write_text(
        "a,b\n" + "".join(f"{a},{b}\n" for _, a, b in records)
    )
    assert_rows(read_ordered_csv(spark, str(tmp_path), ["a", "b"]), records)


def test_reads_long_multiline_fields(spark, tmp_path, either_way):
    records = [("1", "x\n" * 10_001), ("2", '"\n,' * 4000), ("3", "y")]
    write_records(tmp_path / "in.csv", records)
    assert_rows(
        read_ordered_csv(spark, str(tmp_path), ["a", "b"]),
        [(int(a), a, b) for a, b in records],
    )


def test_irregular_quoting_and_mixed_line_endings_match_python_csv(
    spark, tmp_path, either_way
):
    # Synthetic fuzz data with deliberately irregular quoting.
    rng = random.Random(8)
    fields = [
        "a",
        'a"',
        'a""b"',
        ' "',
        '"a"',
        '"\n"',
        '","',
        '"""\r\n,"',
        '"\n\n"",""\n"',
        '"a,\n,"',
        "\uffff",
    ]
    records = []
    for name in "123":
        text = "a,b\n" + "".join(
            ",".join(rng.choices(fields, k=2)) + rng.choice(["\n", "\r\n"])
            for _ in range(900)
        )
        (tmp_path / f"{name}.csv").write_bytes(text.removesuffix("\n").encode())
        records += list(csv.reader(io.StringIO(text, newline="")))[1:]
    expected = [(line_no, *record) for line_no, record in enumerate(records, start=1)]
    assert_rows(read_ordered_csv(spark, str(tmp_path), ["a", "b"]), expected)


def test_rejects_unterminated_quote(spark, tmp_path, either_way):
    (tmp_path / "in.csv").write_text('a,b\n1,2\n1,"15 screen\n' + "1,2\n" * 10_001)
    with pytest.raises(ValueError, match="never closed in in.csv"):
        read_ordered_csv(spark, str(tmp_path), ["a", "b"])


def test_preserves_order_past_100000_files_without_broadcast(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.ordered_csv.MAX_BROADCAST_PIECES", 1)
    part_ids = ["00002", "10001", "99999", "100000", "1000000"]
    for part_id in part_ids:
        write_records(tmp_path / f"part-{part_id}-c000.csv", [(part_id, "x")])
    assert_rows(
        read_ordered_csv(spark, str(tmp_path), ["a", "b"]).drop("b"),
        enumerate(part_ids, start=1),
    )


@pytest.mark.parametrize("name", ["", "notes.txt"])
def test_write_csv_overwrites_only_previous_exports(spark, tmp_path, name):
    for row_count in (3, 1):
        write_csv(spark.range(row_count), str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path), "id long"), [(0,)])

    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / name))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_json_returns_one_row_per_object(spark, tmp_path):
    (tmp_path / "array.json").write_text('[{"id": 1, "other": true},\n {"id": null}]')
    (tmp_path / "object.json").write_text('{\n"id": 3}')
    assert_rows(read_json(spark, str(tmp_path), "id bigint"), [(1,), (None,), (3,)])


def test_failed_publish_leaves_all_tables_unchanged(spark, store):
    store.publish(replace={"a": spark.range(2), "b": spark.range(1)})
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(Exception, match="is not true"):
        store.publish(replace={"a": spark.range(5)}, append={"b": failing_df})
    assert_rows(store.read("a"), [(0,), (1,)])
    assert_rows(store.read("b"), [(0,)])


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, store):
    store.publish(append={"a": spark.range(1)})
    store.publish(append={"a": spark.range(1, 2)})
    snapshot_df = store.read("a")
    store.publish(replace={"a": snapshot_df.selectExpr("id + 10 AS id")})
    assert_rows(snapshot_df, [(0,), (1,)])
    assert_rows(store.read("a"), [(10,), (11,)])


def test_write_conflict_fails_without_overwriting_concurrent_commit(spark, store):
    class ConflictingStore(TableStore):
        def stage(self, name, rows):
            store.publish(replace={"a": spark.range(1)})
            return super().stage(name, rows)

    with pytest.raises(FileExistsError):
        ConflictingStore(spark, store.root).publish(replace={"a": spark.range(5)})
    assert_rows(TableStore(spark, store.root).read("a"), [(0,)])


def test_store_rejects_schema_mismatch_and_unknown_tables(spark, store):
    store.publish(replace={"a": spark.range(1)})
    with pytest.raises(ValueError, match="Cannot append"):
        store.publish(append={"a": spark.range(1).toDF("other")})
    with pytest.raises(LookupError, match="no table b"):
        store.read("b")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert (
        materialize(spark.range(3), "rows").inputFiles()[0].startswith(checkpoint_uri)
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")


def mock_responses(monkeypatch, *statuses):
    """Mock urlopen to respond with the given HTTP statuses in order; None simulates a timeout."""
    pending = list(statuses)

    def urlopen(url, timeout):
        status = pending.pop(0)
        body = io.BytesIO("é".encode())
        if status is None:
            raise TimeoutError
        if status != 200:
            raise urllib.error.HTTPError(url, status, "", {}, body)
        return urllib.response.addinfourl(body, {}, url, status)

    monkeypatch.setattr("urllib.request.urlopen", urlopen)


@pytest.mark.parametrize("outcomes", [[None, 503, 200], [404], [500, 500, 429]])
def test_transient_failures_are_retried(monkeypatch, outcomes):
    mock_responses(monkeypatch, *outcomes)
    assert http_fetcher(pause=0)({"url": "https://shop.example/"}) == (
        outcomes[-1],
        "é",
    )


@pytest.mark.parametrize("url", ["https://shop.example/", "file:///etc/hostname"])
def test_requests_without_a_response_raise(monkeypatch, url):
    mock_responses(monkeypatch, *([None] * 3 if url.startswith("https") else []))
    with pytest.raises(OSError):
        http_fetcher(pause=0)({"url": url})
