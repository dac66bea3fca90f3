"""Test that streaming results match batch results regardless of arrival order, restarts and replayed batches."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from jobloom.jobs import load
from jobloom.operators.bounded import WHOLE_FILE_BYTES
from jobloom.queries import pages, sql
from jobloom.sources import direct
from jobloom.sources.landing import LandingFiles
from jobloom.sources.tables import OutputFolder, read_table_stream
from jobloom.sources.versioned import VersionedTable
from jobloom.streaming.jobs import (
    BestRecords,
    DailyCalls,
    FileIngest,
    SkillDemand,
    UrlQueue,
    get_file_backlog,
)
from jobloom.streaming.upsert import UpsertTable
from tests.support import assert_same_rows, write_files


def stream_in_two_batches(spark, samples, table_name, input_dir):
    """Write a shuffled table as two files, the second with a very old mtime, and yield a stream after each."""
    table = pq.read_table(f"{samples}/{table_name}.parquet")
    shuffled = table.take(
        pa.array(random.Random(1).sample(range(len(table)), len(table)))
    )
    input_dir.mkdir()
    for batch_id, batch in enumerate(
        (shuffled[: len(table) // 2], shuffled[len(table) // 2 :])
    ):
        pq.write_table(batch, input_dir / f"{batch_id}.parquet")
        if batch_id:
            os.utime(input_dir / f"{batch_id}.parquet", (1e9, 1e9))
        yield read_table_stream(spark, str(input_dir), table_name, files_per_batch=1)


def test_url_queue_deduplicates_across_restart(spark, samples, tmp_path):
    for stream_df in stream_in_two_batches(
        spark, samples, "listing_pages", tmp_path / "in"
    ):
        queue_df = UrlQueue(spark, str(tmp_path / "job")).catch_up(stream_df)
    assert_same_rows(
        queue_df, pages.listing_links(spark, samples).select("crawl_id", "board", "url")
    )


def test_streaming_ingest_matches_batch_load(
    spark, rules, tmp_path, configure, monkeypatch
):
    configure({WHOLE_FILE_BYTES: 24})
    monkeypatch.setattr("jobloom.streaming.upsert.PARTS_PER_MERGE", 2)
    initial_csv = 'job_title\n"A\n1"\nA2\n'
    file_batches = (
        {
            "_x.csv": initial_csv,
            "empty.csv": "",
            "_temporary/no.csv": "job_title\nno",
            "y.csv.tmp": "job_title\nno",
        },
        {"deep/.x.csv": "job_title\nB1", "_x.csv": f"{initial_csv}too,many\nA4\n"},
        {},
        {"empty.csv": "job_title\nC1\n"},
    )
    for files in file_batches:
        landing = LandingFiles.of(spark, folder=write_files(tmp_path / "in", files))
        job = FileIngest(spark, str(tmp_path / "job"), rules)
        job.catch_up(landing.watch(".csv"))

    batch_df = load.load_csv(
        landing, OutputFolder(spark, str(tmp_path / "batch"))
    ).table
    assert_same_rows(
        *(df.select(*load.ORIGIN_COLUMNS) for df in (job.table(), batch_df))
    )
    assert sorted(row.job_title for row in job.table().collect()) == [
        "A 1",
        "A2",
        "A4",
        "B1",
        "C1",
    ]
    assert sorted(job.ledger().collect()) == [
        ("_x.csv", 31, 4),
        ("deep/.x.csv", 12, 1),
        ("empty.csv", 13, 1),
    ]
    assert VersionedTable(spark, job.table_path).latest_version() == 2


@pytest.mark.parametrize("arrow_can_open", [True, False])
def test_appended_file_resumes_from_last_chunk(
    spark, rules, tmp_path, configure, monkeypatch, arrow_can_open
):
    configure({WHOLE_FILE_BYTES: 64})
    monkeypatch.setattr(direct, "can_reach", lambda _: arrow_can_open)
    lines = [
        f'"Kỹ sư\n""{record_no}"""' + "\n" * (record_no % 7 == 0)
        for record_no in range(1, 71)
    ]
    job = FileIngest(spark, str(tmp_path / "job"), rules)
    for record_count, line_ending in ((30, ""), (31, "\r\n"), (70, "")):
        content = "\r\n".join(["\ufeffjob_title", *lines[:record_count]]) + line_ending
        if arrow_can_open and record_count > 30:
            # Deliberately corrupt the first record so that re-reading it would yield two records.
            content = content.replace('"', "x", 1)
        job.catch_up(
            LandingFiles.of(
                spark, folder=write_files(tmp_path / "in", {"a.csv": content})
            ).watch(".csv")
        )
    expected = [(record_no, f'Kỹ sư "{record_no}"') for record_no in range(1, 71)]
    assert sorted(job.table().select("record_no", "job_title").collect()) == expected
    assert job.ledger().collect() == [("a.csv", len(content.encode()), 70)]


def test_backlog_reports_state_of_every_file(spark, rules, tmp_path):
    base_csv = "job_title\nA\nB\n"
    before = dict.fromkeys(
        ("_same.csv", "longer.csv", "shorter.csv", "moved.csv"), base_csv
    )
    after = {
        "_same.csv": base_csv,
        "longer.csv": base_csv + "C\n",
        "shorter.csv": base_csv[:-2],
        "late.csv": base_csv,
        "empty.csv": "",
    }
    landing = LandingFiles.of(spark, folder=write_files(tmp_path / "before", before))
    job = FileIngest(spark, str(tmp_path / "job"), rules)
    assert [row.state for row in get_file_backlog(landing, job.folder).collect()] == [
        "new"
    ] * 4
    job.catch_up(landing.watch(".csv"))
    landing = LandingFiles.of(spark, folder=write_files(tmp_path / "after", after))
    assert sorted(get_file_backlog(landing, job.folder).collect()) == [
        ("_same.csv", "taken", 14, 2, 0),
        ("empty.csv", "new", 0, 0, 0),
        ("late.csv", "new", 14, 0, 14),
        ("longer.csv", "grown", 16, 2, 2),
        ("moved.csv", "gone", None, 2, 0),
        ("shorter.csv", "shrunk", 12, 2, 0),
    ]


def land_files_at(spark, input_dir, files, mtime):
    write_files(input_dir, files)
    for name in files:
        os.utime(input_dir / name, (mtime, mtime))
    return LandingFiles.of(spark, folder=str(input_dir))


def collect_titles(df):
    return sorted(df.select("file_name", "record_no", "job_title").collect())


def test_overwritten_file_is_reported_and_replaced_only_on_request(
    spark, rules, tmp_path, configure
):
    configure({WHOLE_FILE_BYTES: 24})
    draft_csv = "job_title\n" + "".join(f"Draft {i}\n" for i in range(9)) + "too,many\n"
    cases = {
        "emptied.csv": ("", "shrunk"),
        "equally long.csv": (
            draft_csv.replace("Draft", "Final").replace(",", " "),
            "rewritten",
        ),
        "longer.csv": ("job_title\n" + '"Final, title"\n' * 12, "rewritten"),
        "shorter.csv": ("job_title\nFinal", "shrunk"),
        "touched.csv": (draft_csv, "taken"),
    }
    job = FileIngest(spark, str(tmp_path / "job"), rules)
    draft_titles = collect_titles(
        job.catch_up(
            land_files_at(
                spark, tmp_path / "in", dict.fromkeys(cases, draft_csv), 2000
            ).watch(".csv")
        )
    )

    landing = land_files_at(
        spark,
        tmp_path / "in",
        {name: content for name, (content, _) in cases.items()},
        1000,
    )
    assert collect_titles(job.catch_up(landing.watch(".csv"))) == draft_titles
    backlog_df = get_file_backlog(landing, job.folder).select(
        "file_name", "state", "waiting_bytes"
    )
    assert sorted(backlog_df.collect()) == [
        (name, state, 0) for name, (_, state) in cases.items()
    ]

    batch_df = load.load_csv(
        landing, OutputFolder(spark, str(tmp_path / "batch"))
    ).table
    for _ in range(2):
        assert collect_titles(
            job.catch_up(landing.watch(".csv", replace_changed=True))
        ) == collect_titles(batch_df)
    assert [row.file_name for row in job.quarantine().collect()] == ["touched.csv"]
    assert VersionedTable(spark, job.table_path).latest_version() == 2
    assert {row.state for row in get_file_backlog(landing, job.folder).collect()} == {
        "taken"
    }

    landing = land_files_at(
        spark, tmp_path / "in", {"shorter.csv": "job_title\nFinal\nAdded"}, 3000
    )
    assert collect_titles(job.catch_up(landing.watch(".csv"))) == sorted(
        [*collect_titles(batch_df), ("shorter.csv", 2, "Added")]
    )


@pytest.mark.parametrize("committed", [False, True])
def test_ingest_is_exactly_once_on_failure_before_or_after_commit(
    spark, rules, tmp_path, monkeypatch, committed
):
    def write_and_fail(
        store, df, *versions, write_part=VersionedTable.write_part, **kwargs
    ):
        write_part(
            store,
            df if committed else df.filter("raise_error('stopped') IS NULL"),
            *versions,
            **kwargs,
        )
        raise RuntimeError("stopped")

    file_source = LandingFiles.of(
        spark, folder=write_files(tmp_path / "in", {".x.csv": "job_title\nA"})
    ).watch(".csv")
    job = FileIngest(spark, str(tmp_path / "job"), rules)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(VersionedTable, "write_part", write_and_fail)
        job.catch_up(file_source)
    assert job.catch_up(file_source).select("file_name", "job_title").collect() == [
        (".x.csv", "A")
    ]


def test_recently_modified_file_is_deferred(spark, rules, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"old.csv": "job_title\nA", "fresh.csv": "job_title\nB"}
    )
    os.utime(f"{input_dir}/old.csv", (1e9, 1e9))
    file_source = LandingFiles.of(spark, folder=input_dir).watch(
        ".csv", quiet_seconds=3600
    )
    assert [
        row.job_title
        for row in FileIngest(spark, str(tmp_path / "job"), rules)
        .catch_up(file_source)
        .collect()
    ] == ["A"]


def test_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("jobloom.streaming.upsert.PARTS_PER_MERGE", 2)
    table = UpsertTable(
        VersionedTable(spark, str(tmp_path)),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        table.upsert(
            spark.range(0, batch_id + 1, 1, 1).withColumn("n", lit(1)), batch_id
        )
    assert [(part.first, part.last) for part in table.store.parts()] == [
        (6, 6),
        (4, 5),
        (0, 3),
    ]
    assert dict(table.read().collect()) == {key: 7 - key for key in range(7)}


def test_compaction_does_not_restore_deleted_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("jobloom.streaming.upsert.PARTS_PER_MERGE", 2)
    table, expected = (
        UpsertTable(VersionedTable(spark, str(tmp_path)), lambda df: df),
        [],
    )
    for batch_id, deleted_key in enumerate((None, 0, 1, None, 2, None, 0, 3)):
        deletes_df = (
            None
            if deleted_key is None
            else spark.range(deleted_key, deleted_key + 1, 1, 1)
        )
        table.upsert(
            spark.range(0, 4, 1, 1).withColumn("batch", lit(batch_id)),
            batch_id,
            deletes_df,
        )
        expected = [row for row in expected if row[0] != deleted_key] + [
            (key, batch_id) for key in range(4)
        ]
        assert sorted(table.read().collect()) == sorted(expected)
    assert not table.store.has_beside("removed")
