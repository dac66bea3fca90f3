"""Tests for the batch job CLI commands: their outputs and rerun behaviour."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from jobloom import cli
from jobloom.jobs import archive as archive_job
from jobloom.jobs import clean as clean_job
from jobloom.jobs import reports
from jobloom.plans import cleaning
from jobloom.plans.crawls import BOARD_COLUMNS
from jobloom.queries import files, pages, sql
from jobloom.schemas import (
    ARCHIVE_COLUMNS,
    CLEANED_COLUMNS,
    FEATURE_COLUMNS,
    SKILL_FAMILIES,
)
from jobloom.sources.csv_tables import read_postings
from jobloom.sources.rules import RuleBook
from jobloom.sources.tables import OutputFolder
from jobloom.sources.versioned import VersionedTable
from jobloom.streaming.jobs import FileIngest
from tests import plain
from tests.support import (
    create_cleaned_postings_df,
    assert_same_rows,
    records,
    run_sql,
    read_sample_table,
    copy_tables_with_overrides,
    write_files,
)


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command and parses the metrics it prints."""

    def run_command(name, *flags, **options):
        cli.main(
            [
                name,
                *flags,
                *(
                    f"--{option.replace('_', '-')}={value}"
                    for option, value in options.items()
                ),
            ]
        )
        return json.loads(capsys.readouterr().out)

    return run_command


def test_rerun_overwrites_outputs_and_features_job_reads_csv_export(
    spark, run, small_samples, tmp_path
):
    header = "job_title,salary_min,salary_max,location,recruiter.note\n"
    crawl_csv = (
        header
        + 'Java Dev,30M,20M,"Hanoi, Hue", as is \nSenior Java Dev,,,Ha Noi,\nTester,5,6,,\n'
    )
    output = tmp_path / "out"
    run(
        "clean",
        table=f"{small_samples}/raw_postings.parquet",
        rules=small_samples,
        output=output,
    )
    metrics = run(
        "rebuild",
        folder=write_files(tmp_path / "in", {"boardb_20260401_080000.csv": crawl_csv}),
        rules=small_samples,
        output=output,
    )

    counts = {
        "raw_rows": 3,
        "clean_rows": 2,
        "dropped_rows": 1,
        "swapped_salaries": 1,
        "invalid_salaries": 1,
    }
    assert metrics == {
        "loaded_records": 3,
        "quarantined_records": 0,
        **counts,
        "feature_rows": 2,
        "mean_skills": 0.5,
    }
    row_counts = {
        "cleaned": 2,
        "salary_subset": 1,
        "qa_summary": 11,
        "qa_missingness": 41,
        "qa_categories": 15,
        "qa_anomalies": 3,
    }
    assert {
        name: spark.read.parquet(str(output / name)).count() for name in row_counts
    } == row_counts

    features_df = spark.read.parquet(str(output / "features"))
    assert features_df.columns == [*CLEANED_COLUMNS, "recruiter.note", *FEATURE_COLUMNS]
    run(
        "features",
        "--no-csv",
        input=output / "jobs_cleaned.csv",
        rules=small_samples,
        output=tmp_path / "again",
    )
    assert [path.name for path in (tmp_path / "again").iterdir()] == ["features"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "again" / "features")), features_df
    )
    assert_same_rows(read_postings(spark, str(output / "features.csv")), features_df)


def test_csv_export_round_trips_with_empty_strings_as_null(spark, tmp_path):
    # Synthetic strings covering every case that requires CSV quoting.
    texts = [
        'a,"b"',
        "back\\slash\\",
        '\\"',
        " padded ",
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "#note",
        "Hà Nội 🍜",
        '""',
        "",
        None,
    ]
    rows = [
        (text, ["A", "B"][:i], datetime(2026, 4, 1, 8, 0, 0, i), 1e7 / 3)
        for i, text in enumerate(texts)
    ]
    postings_df = spark.createDataFrame(
        rows,
        "experience_raw string, location_list array<string>, crawl_date timestamp_ntz, salary_avg double",
    )
    OutputFolder(spark, str(tmp_path)).export_csv(
        postings_df, f"{tmp_path}/postings.csv"
    )
    expected_df = postings_df.replace("", None, "experience_raw")
    assert_same_rows(read_postings(spark, str(tmp_path / "postings.csv")), expected_df)
    parts = [
        plain.csv_table(path.read_bytes().decode())
        for path in (tmp_path / "postings.csv").glob("*.csv")
    ]
    assert sorted(row[0] for _, part in parts for row in part) == sorted(
        text or "" for text in texts
    )
    assert {row[1] for _, part in parts for row in part} == {"", "A", "A | B"}


@pytest.mark.parametrize("name", ["cleaned", "cleaned/payroll.txt"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    with pytest.raises(FileExistsError):
        OutputFolder(spark, write_files(tmp_path, {name: "keep"})).write(
            "cleaned", spark.range(1)
        )
    assert (tmp_path / name).read_text() == "keep"


def test_clean_accepts_arbitrary_input_schema(spark, rules):
    rows = [
        ("Tester", 900, " BoardA feed", "2026-04-01", "first"),
        ("Tester", 800, "boarda", "never", "second"),
    ]
    input_df = spark.createDataFrame(
        rows,
        "job_title string, salary_min int, source string, crawl_date string, quality string",
    )
    cleaned_df = cleaning.clean(cleaning.prepare_raw(input_df), rules)
    assert cleaned_df.dtypes == [*CLEANED_COLUMNS.items(), ("quality", "string")]
    (row,) = cleaned_df.collect()
    assert (row.source, row.crawl_date) == ("boarda", datetime(2026, 4, 1))
    assert (row.salary_avg, row.quality) == (22.5e6, "first")


def test_clean_without_ids_is_deterministic_across_storage_layouts(
    spark, rules, tmp_path, monkeypatch
):
    tied_rows = [("Tester", f"note {i % 40}") for i in range(50)]
    results = []
    for i, (rows, threshold_bytes) in enumerate(
        [(tied_rows, 1 << 20), (tied_rows, 0), (tied_rows[::-1], 0)]
    ):
        monkeypatch.setattr(
            "jobloom.sources.tables.SMALL_INPUT_BYTES_PER_CORE", threshold_bytes
        )
        spark.createDataFrame(rows, "job_title string, `a.note` string").write.parquet(
            f"{tmp_path}/{i}"
        )
        raw_df = cleaning.prepare_raw(read_postings(spark, f"{tmp_path}/{i}"))
        results.append(records(cleaning.clean(raw_df, rules)))
    assert len(results[0]) == 1 and results[0] == results[1] == results[2]


def test_clean_job_scans_raw_records_twice(spark, rules, small_samples, tmp_path):
    raw_df = spark.read.parquet(f"{small_samples}/raw_postings.parquet")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    clean_job.run(
        raw_df.mapInArrow(count_rows, raw_df.schema),
        rules,
        OutputFolder(spark, str(tmp_path)),
    )
    assert rows_read.value == 2 * raw_df.count()


def test_rebuild_with_starter_rules_and_custom_export_paths(spark, run, tmp_path):
    content = 'job_title,location,tech_stack\nSenior Backend Developer,Saigon,"Go, k8s"\n" Chef ""é"",\nde\\",,\n'
    shared = Path(
        write_files(
            tmp_path / "shared",
            {"notes.txt": "keep", "qa.csv": "an earlier, longer report" * 99},
        )
    )
    paths = {
        "cleaned_csv": tmp_path / "a/b/all.csv",
        "salary_csv": shared / "paid.csv",
        "qa_csv": shared / "qa.csv",
    }
    run(
        "rebuild",
        folder=write_files(tmp_path / "in", {"boarda.csv": content}),
        output=tmp_path / "out",
        **paths,
    )

    features_df = spark.read.parquet(f"{tmp_path}/out/features").filter(
        "level = 'Senior'"
    )
    actual = features_df.select(
        "location", "job_title_group", "main_language", "skill_domain"
    ).collect()
    assert actual == [("Ho Chi Minh", "Back-end", "golang", "Cloud/DevOps")]
    qa_reports = {
        path.name: plain.csv_table(path.read_bytes().decode())
        for path in shared.glob("qa*")
    }
    assert set(qa_reports) == {
        "qa.csv",
        "qa_missingness.csv",
        "qa_categories.csv",
        "qa_anomalies.csv",
    }
    assert (
        qa_reports["qa.csv"][0] == ["metric", "value"]
        and len(qa_reports["qa.csv"][1]) == 11
    )
    assert ' Chef "é",\nde\\' in [
        category for _, _, category, _ in qa_reports["qa_categories.csv"][1]
    ]
    assert (shared / "notes.txt").read_text() == "keep"
    assert read_postings(spark, str(paths["cleaned_csv"])).count() == 2
    salary_df = read_postings(spark, str(paths["salary_csv"]))
    assert salary_df.columns == list(CLEANED_COLUMNS) and salary_df.isEmpty()


def test_starter_rules_are_consistent_and_label_most_sample_postings(
    spark, small_samples
):
    starter = RuleBook.starter(spark)
    assert {
        family for term in starter._rows("skill_terms") for family in term["families"]
    } == set(SKILL_FAMILIES)
    assert {alias["skill"] for alias in starter._rows("skill_aliases")} <= set(
        starter.vocabulary.skills
    )
    label_conditions = (
        "job_title_group != 'Other IT Roles'",
        "location_bucket != 'Others'",
        "skills_count > 0",
    )
    postings_df = files.run_with_starter_rules(spark, small_samples)
    assert (
        min(
            postings_df.selectExpr(
                *(f"avg(int({condition}))" for condition in label_conditions)
            ).first()
        )
        > 0.7
    )


def test_loads_rules_from_json(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"place_aliases.json": '[\n{"spelling": "sg", "city": "Ho Chi Minh"}\n]'},
    )
    assert RuleBook.from_folder(spark, folder).places == {"sg": "Ho Chi Minh"}


def test_archive_upsert_survives_failed_write_and_is_idempotent(
    spark, tmp_path, limits
):
    existing_df = create_cleaned_postings_df(
        spark,
        {"job_title": "Same id"},
        {"job_title": "Stays"},
        *[{"job_title": "Senior Tester"}] * 40,
    )
    updates_df = create_cleaned_postings_df(
        spark,
        {"job_title": "Renamed"},
        {"job_id": "b", "job_title": "tester"},
        {"job_id": "c", "job_title": "Stays", "source": "x"},
    )
    archive = VersionedTable(spark, str(tmp_path))
    archive.replace(existing_df)
    with pytest.raises(PySparkException):
        archive.replace(
            existing_df.withColumn(
                "level",
                when(col("job_title") == "Stays", raise_error("stopped")).otherwise(""),
            )
        )
    assert_same_rows(archive.read(), existing_df)

    outcomes = [
        (row.job_title, row.outcome)
        for row in archive_job.run(updates_df, archive)
        .table.orderBy("job_id")
        .collect()
    ]
    assert outcomes == [
        ("Renamed", "updated"),
        ("Stays", "kept"),
        ("tester", "updated"),
        ("Stays", "inserted"),
    ]
    merged_rows = records(archive.read())
    assert tuple(merged_rows[0]) == ARCHIVE_COLUMNS
    archive_job.run(updates_df, archive)
    assert_same_rows(read_postings(spark, str(tmp_path)), merged_rows)


def test_small_upsert_writes_only_changed_rows(spark, tmp_path, monkeypatch):
    archive = VersionedTable(spark, str(tmp_path))
    archive_job.run(
        create_cleaned_postings_df(
            spark, *({"job_title": f"Job {i}"} for i in range(500))
        ),
        archive,
    )
    updates_df = create_cleaned_postings_df(
        spark, {"job_id": "new", "job_title": "Senior Job 7"}
    )
    failing_df = updates_df.withColumn("level", raise_error("stopped").cast("string"))
    with pytest.raises(PySparkException):
        archive.append(failing_df, removed=archive.read().select("job_id"))
    assert archive.read().count() == 500

    archive_job.run(updates_df, archive)
    assert [spark.read.parquet(part.path).count() for part in archive.parts()] == [
        1,
        500,
    ]
    merged_rows = records(archive.read())
    assert len(merged_rows) == 500 and "Job 7" not in {
        row["job_title"] for row in merged_rows
    }
    monkeypatch.setattr(archive_job, "MAX_PARTS", 2)
    archive_job.run(updates_df, archive)
    assert len(archive.parts()) == 2
    assert_same_rows(archive.read(), merged_rows)


@pytest.mark.parametrize("board", ["boarda", "boardb"])
def test_resumed_crawl_appends_only_missing_records(
    spark, run, small_samples, tmp_path, board
):
    def run_crawl(folder, output):
        page_paths = {
            name: f"{folder}/{name}.parquet"
            for name in ("listing_pages", "detail_pages")
        }
        return run("crawl", board=board, output=tmp_path / output, **page_paths)

    def read_output(output):
        return {
            path: plain.csv_table(path.read_bytes().decode())
            for path in (tmp_path / output).rglob("*.csv")
        }

    partial_pages = read_sample_table(small_samples, "detail_pages")[::2]
    run_crawl(
        copy_tables_with_overrides(
            small_samples, tmp_path / "half", detail_pages=partial_pages
        ),
        "stopped",
    )
    before = read_output("stopped")
    # A killed run leaves uncommitted files from its completed tasks.
    part_path = next(iter(before))
    uncommitted_path = (
        f"_temporary/0/task_1_0001_m_000000/{part_path.parent.name}/part-killed.csv"
    )
    write_files(
        tmp_path / "stopped" / board,
        {uncommitted_path: part_path.read_text(encoding="utf-8")},
    )
    metrics = run_crawl(small_samples, "stopped")
    after = read_output("stopped")

    assert before and before.items() < after.items()
    assert {tuple(header) for header, _ in after.values()} == {BOARD_COLUMNS[board]}
    assert sum(len(rows) for _, rows in after.values()) == metrics["records"]
    assert (
        run_crawl(small_samples, "stopped") == metrics
        and read_output("stopped") == after
    )

    assert (
        run("load", folder=tmp_path / "stopped", output=tmp_path / "loaded")[
            "loaded_records"
        ]
        == metrics["records"]
    )
    expected_crawls = {
        (board, page["crawl_started"])
        for page in read_sample_table(small_samples, "listing_pages")
        if page["board"] == board
    }
    loaded_df = spark.read.parquet(str(tmp_path / "loaded" / "raw_records"))
    assert set(loaded_df.select("source", "crawl_date").collect()) == expected_crawls


def test_market_report_writes_all_tables(spark, rules, small_samples, tmp_path):
    postings_df = read_postings(spark, f"{small_samples}/posting_archive.parquet")
    overview_df = reports.write_market_report(
        postings_df, rules, OutputFolder(spark, str(tmp_path))
    ).table
    output_tables = {
        path.name: spark.read.parquet(str(path)) for path in tmp_path.iterdir()
    }
    for name in reports.MARKET_TABLES:
        assert_same_rows(
            output_tables[name], run_sql(small_samples, sql.build_statement(name))
        )
    assert_same_rows(
        *(
            output_tables[name]
            .select("cluster_id", "cluster_name", "postings")
            .distinct()
            for name in ("cluster_profiles", "cluster_map")
        )
    )

    shapes = {name: (df.count(), len(df.columns)) for name, df in output_tables.items()}
    shapes |= {
        "cleaned": (postings_df.count(), 18),
        "features": (postings_df.count(), 36),
        "salaried": (cleaning.salaried(postings_df).count(), 18),
    }
    assert len(shapes) == 18
    assert {
        row.dataset: (row.row_count, row.column_count) for row in overview_df.collect()
    } == shapes


def test_skill_growth_months_are_configurable(spark, run, small_samples, tmp_path):
    days = [date(2027, 5, 1), date(2027, 6, 1), date(2027, 6, 30), date(2027, 6, 30)]
    create_cleaned_postings_df(
        spark, *({"tech_stack": "Java", "posted_date": day} for day in days)
    ).write.parquet(f"{tmp_path}/in")
    run(
        "market-report",
        "--months",
        "2027-5",
        "2027-06",
        input=tmp_path / "in",
        output=tmp_path / "out",
    )
    assert spark.read.parquet(f"{tmp_path}/out/skill_hotness").select(
        "skill", "growth"
    ).collect() == [("java", 2)]


def test_call_report_reads_csv_columns_as_strings(spark, run, tmp_path):
    # Synthetic call records.
    call_log = (
        "lat,lng,desc,zip,title,timeStamp,twp,addr,e\n"
        '1,2,"A ST,\nB ST",00119,EMS: FALL,2026-01-05 07:00:00,,X,1\n'
        "1,2,,,Fire,soon,Y,X,1\n"
    )
    metrics = run(
        "call-report",
        input=Path(write_files(tmp_path, {"log.csv": call_log})) / "log.csv",
        output=tmp_path / "out",
    )
    assert (metrics["description"], metrics["time_stamp"], len(metrics)) == (1, 2, 9)
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        *reports.CALL_TABLES,
        "call_column_counts",
    }
    time_features_df = spark.read.parquet(str(tmp_path / "out" / "call_time_features"))
    actual = set(time_features_df.select("zip", "reason", "day_of_week").collect())
    assert actual == {("00119", "EMS", "Mon"), (None, "Fire", None)}


def test_training_metrics_match_for_parquet_and_csv_export(
    spark, run, small_samples, tmp_path
):
    archive_path = f"{small_samples}/posting_archive.parquet"
    OutputFolder(spark, str(tmp_path)).export_csv(
        spark.read.parquet(archive_path), f"{tmp_path}/postings.csv"
    )
    metrics = run("train", input=archive_path, output=tmp_path / "model")
    assert metrics["n_test"] > 0
    assert run(
        "train", input=tmp_path / "postings.csv", output=tmp_path / "model"
    ) == pytest.approx(metrics)


def test_load_json_and_stream_files_commands(
    spark, run, rules, small_samples, tmp_path
):
    folder = write_files(
        tmp_path / "in",
        {"a.json": "[{}]", "b.json": "[", "boarda.csv": "job_title\nTester"},
    )
    assert run("load-json", folder=folder, output=tmp_path / "json") == {
        "loaded_files": 1,
        "quarantined_files": 1,
    }
    assert run(
        "stream-files", watch=folder, rules=small_samples, output=tmp_path / "stream"
    ) == {"last_batch": 0}
    assert (
        FileIngest(spark, str(tmp_path / "stream"), rules).table().first().job_title
        == "Tester"
    )


def test_archive_command_creates_table_on_first_run(
    spark, run, small_samples, tmp_path
):
    input_path = f"{small_samples}/posting_archive.parquet"
    assert run("archive", input=input_path, output=tmp_path) == {"version": 0}
    assert_same_rows(
        read_postings(spark, str(tmp_path)), spark.read.parquet(input_path)
    )


def test_rebuild_exits_with_error_when_no_csv_files_exist(
    run, capsys, small_samples, tmp_path
):
    with pytest.raises(SystemExit, match="1"):
        run("rebuild", folder=tmp_path, rules=small_samples, output=tmp_path / "out")
    assert "no .csv file" in capsys.readouterr().err


def test_stream_backlog_counts_files_by_state(run, tmp_path):
    folders = {
        "watch": write_files(tmp_path / "in", {"a.csv": "job_title\nA\n"}),
        "output": tmp_path / "out",
    }
    zero_counts = {
        f"{state}_files": 0
        for state in ("new", "grown", "taken", "shrunk", "rewritten", "gone")
    }
    assert run("stream-backlog", **folders) == zero_counts | {"new_files": 1}
    run("stream-files", **folders)
    assert run("stream-backlog", **folders) == zero_counts | {"taken_files": 1}
    write_files(tmp_path / "in", {"a.csv": "job_title\nB\nC\n"})
    assert run("stream-backlog", **folders) == zero_counts | {"rewritten_files": 1}
    run("stream-files", "--replace-changed", **folders)
    assert run("stream-backlog", **folders) == zero_counts | {"taken_files": 1}


def test_merge_command_combines_csv_and_json(spark, run, tmp_path):
    # The record with too many fields and the truncated file are synthetic.
    contents = {
        "a.csv": "job_title\nA\ntoo,many\n",
        "b.json": '[{"job_title": "B"}]',
        "c.json": '[{"job_title"',
    }
    folder = write_files(tmp_path / "in", contents)
    metrics = run(
        "merge", folder=folder, output=tmp_path, merged_csv=tmp_path / "m.csv"
    )
    assert metrics == {
        "merged_records": 2,
        "quarantined_records": 1,
        "quarantined_files": 1,
    }
    assert sorted(
        row.job_title
        for row in spark.read.csv(f"{tmp_path}/m.csv", header=True).collect()
    ) == ["A", "B"]


def test_from_pages_preserves_posting_urls(spark, run, small_samples, tmp_path):
    page_paths = {
        name: f"{small_samples}/{name}.parquet"
        for name in ("listing_pages", "detail_pages")
    }
    metrics = run(
        "from-pages", "--no-csv", **page_paths, rules=small_samples, output=tmp_path
    )
    urls = [row["url"] for row in records(spark.read.parquet(f"{tmp_path}/features"))]
    assert 0 < len(urls) == metrics["clean_rows"] == metrics["feature_rows"]
    assert set(urls) <= {
        row["url"] for row in read_sample_table(small_samples, "detail_pages")
    }


def test_curation_command_metrics_match_output_tables(
    spark, run, small_samples, tmp_path
):
    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    archive_path, raw_path = (
        f"{small_samples}/{name}.parquet"
        for name in ("posting_archive", "raw_postings")
    )
    link_metrics = run(
        "link-employers", raw=raw_path, earlier=archive_path, output=tmp_path
    )
    assert (
        0
        < link_metrics["linked_records"]
        <= link_metrics["records"]
        == len(read_sample_table(small_samples, "raw_postings"))
    )
    matched_df = read_output("employer_links").join(
        read_output("employer_directory"), "employer_key"
    )
    assert matched_df.count() == link_metrics["linked_records"]

    review_metrics = run("review-roles", input=archive_path, output=tmp_path)
    assert review_metrics == {
        "postings_to_review": read_output("role_suggestions")
        .filter("needs_review")
        .count()
    }

    audit_metrics = run(
        "audit-skills", input=archive_path, rules=small_samples, output=tmp_path
    )
    assert (
        audit_metrics["skills"]
        == read_output("skill_terms").count()
        == len(read_sample_table(small_samples, "skill_terms"))
    )

    tag_metrics = run(
        "mine-tags", input=archive_path, rules=small_samples, output=tmp_path
    )
    assert (
        0
        < tag_metrics["unknown_tags"]
        < tag_metrics["tags"]
        == read_output("tag_mentions").count()
    )
    assert (
        0
        < run("premiums", input=archive_path, output=tmp_path)["employers"]
        == read_output("employer_premiums").count()
    )
