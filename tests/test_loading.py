"""Test CSV and JSON loading against the standard library parsers."""

import json
import random
import re

import pytest
from pyspark.sql.functions import lit

from jobloom.jobs import clean, load
from jobloom.operators.bounded import EXTRA_CSV_COLUMNS, WHOLE_FILE_BYTES
from jobloom.queries import files as queries
from jobloom.schemas import JSON_RECORD_COLUMNS, RAW_COLUMNS
from jobloom.scratch import get_checkpoint_folder
from jobloom.sources import csv_records, direct, pieces, storage
from jobloom.sources.csv_tables import read_call_log, read_postings
from jobloom.sources.landing import LandingFiles
from jobloom.sources.tables import OutputFolder
from tests import plain
from tests.support import (
    assert_same_rows,
    records,
    read_sample_files,
    table,
    write_files,
)


def expected_json_rows(files):
    def null_if_wrong_type(value, dtype):
        if dtype == "bigint":
            return value if type(value) is int and -(2**63) <= value < 2**63 else None
        if dtype == "string":
            return value if isinstance(value, str) else None
        return (
            value
            if isinstance(value, list) and all(isinstance(item, str) for item in value)
            else None
        )

    for name, content in files.items():
        try:
            objects = (
                json.loads(content, parse_constant=int)
                if name.endswith(".json")
                else None
            )
        except ValueError:
            continue
        if isinstance(objects, list) and all(isinstance(obj, dict) for obj in objects):
            for record_no, obj in enumerate(objects, 1):
                fields = {
                    key: null_if_wrong_type(obj.get(key), dtype)
                    for key, dtype in JSON_RECORD_COLUMNS.items()
                }
                yield {"file_name": name, "record_no": record_no, **fields}


def test_loads_sample_csv_files(spark, samples):
    loaded_df = queries.load_crawl_files(spark, samples).drop("source", "crawl_date")
    assert_same_rows(loaded_df, plain.loaded_records(read_sample_files(samples)))


def test_file_audit(spark, samples):
    tables = {
        name: plain.csv_table(content)
        for name, content in read_sample_files(samples).items()
        if name.endswith(".csv")
    }
    expected = [
        {
            "file_name": name,
            "records": len(rows),
            "overlong_records": sum(len(row) > len(header) for row in rows),
            "short_records": sum(len(row) < len(header) for row in rows),
            "missing_columns": [
                column for column in RAW_COLUMNS if column not in header
            ],
            "unknown_columns": [
                column
                for column in dict.fromkeys(header)
                if column and column not in RAW_COLUMNS
            ],
        }
        for name, (header, rows) in tables.items()
    ]
    assert_same_rows(queries.crawl_file_audit(spark, samples), expected)


def test_loads_sample_json_files(spark, samples):
    assert_same_rows(
        queries.load_json_records(spark, samples),
        list(expected_json_rows(read_sample_files(samples))),
    )


def generate_random_csv_files(count, max_tokens):
    # Synthetic, deliberately malformed CSV: stray and unclosed quotes, mixed line endings and blank lines.
    rng = random.Random(count)
    tokens = ["a", "é ", "\\", ",", ",", '"', '"', '""', "\n", "\n", "\r\n"]
    return {
        f"f{i}.csv": "".join(rng.choices(tokens, k=rng.randrange(max_tokens)))
        for i in range(count)
    }


def expected_fields(files):
    tables = {name: plain.csv_table(content) for name, content in files.items()}
    return [
        {
            "file_name": name,
            "record_no": record_no,
            "header": [f or None for f in header],
            "fields": [f or None for f in row],
        }
        for name, (header, rows) in tables.items()
        for record_no, row in enumerate(rows, 1)
    ]


def test_malformed_csv_parsing_matches_csv_module(spark):
    files = generate_random_csv_files(1500, 40)
    files_df = table(
        spark,
        "crawl_files",
        [{"file_name": name, "content": content} for name, content in files.items()],
    )
    expected = expected_fields(files)
    assert_same_rows(csv_records.split_records(files_df), expected)
    first_or_malformed = [
        row
        for row in expected
        if row["record_no"] == 1 or len(row["fields"]) > len(row["header"])
    ]
    assert_same_rows(
        csv_records.select_first_and_malformed_records(files_df, lit(False)),
        first_or_malformed,
    )


def test_split_reads_of_large_files_match_csv_module(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 400,
            "spark.jobloom.rowsPerTask": 200,
            WHOLE_FILE_BYTES: 100,
        }
    )
    files = {
        name: f"\N{ZERO WIDTH NO-BREAK SPACE}{content}\n"
        for name, content in generate_random_csv_files(4, 3000).items()
    }
    files["small.csv"] = "a,b\n1,2"
    landing = LandingFiles.of(spark, folder=write_files(tmp_path, files))
    assert_same_rows(csv_records.read_records(landing), expected_fields(files))


def test_loads_csv_files_with_different_schemas(spark, tmp_path):
    files = {
        "boardb 50%+ é_20260401_080000.csv": (
            'level,job_title,Job_Title,job_title,a.b`c\r\nL1,"x\r\ny",X,z,note\r\n1,2,3,4,5,\r\nL3'
        ),
        "nested/fair.csv": f'job_title,source\n"{"long, " * 100_000}",web\n',
        "header_only.csv": "job_title\n",
        "empty.csv": "",
        "UPPER.CSV": "job_title\nignored",
        "partial.csv.tmp": "job_title\nignored",
    }
    output = OutputFolder(spark, str(tmp_path / "out"))
    loaded_df, metrics = load.load_csv(
        LandingFiles.of(spark, folder=write_files(tmp_path / "in", files)), output
    )

    assert metrics == {"loaded_records": 3, "quarantined_records": 1}
    assert loaded_df.columns == [
        *load.ORIGIN_COLUMNS,
        *RAW_COLUMNS,
        "extra_Job_Title",
        "a.b`c",
        "extra_source",
    ]
    assert_same_rows(
        loaded_df.select("file_name", "record_no", *RAW_COLUMNS),
        plain.loaded_records(files),
    )
    assert {(row["source"], row["a.b`c"]) for row in records(loaded_df)} == {
        ("boardb", "note"),
        ("boardb", None),
        ("fair", None),
    }
    (quarantined_row,) = spark.read.parquet(
        output.table_path("quarantined_records")
    ).collect()
    assert (quarantined_row.file_name, quarantined_row.record_no) == (
        next(iter(files)),
        2,
    )


def test_file_list_takes_precedence_over_folder(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {name: "job_title\nx" for name in ("one.csv", "other.csv", "old/one.csv")},
    )
    for file_names in (
        ["one.csv"],
        ["one.csv", "other.csv"],
        ["old/one.csv", "one.csv"],
    ):
        landing = LandingFiles.of(
            spark, files=[f"{folder}/{name}" for name in file_names], folder=folder
        )
        assert (
            sorted(row.file_name for row in csv_records.read_records(landing).collect())
            == file_names
        )


def test_missing_csv_input_raises_but_empty_file_is_accepted(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no input folder"):
        LandingFiles.of(spark, folder=str(tmp_path / "absent"))
    for source in (
        LandingFiles.of(spark, folder=write_files(tmp_path, {"notes.txt": "x"})),
        table(spark, "crawl_files", []),
    ):
        with pytest.raises(FileNotFoundError, match="no .csv file"):
            csv_records.read_records(source)
    assert csv_records.read_records(
        LandingFiles.of(spark, folder=write_files(tmp_path, {"empty.csv": ""}))
    ).isEmpty()


def test_files_without_records_load_as_empty_table(spark, tmp_path):
    landing = LandingFiles.of(
        spark,
        folder=write_files(
            tmp_path / "in", {"empty.csv": "", "header.csv": "job_title\n"}
        ),
    )
    loaded_df, metrics = load.load_csv(
        landing, OutputFolder(spark, str(tmp_path / "out"))
    )
    assert loaded_df.isEmpty() and metrics == {
        "loaded_records": 0,
        "quarantined_records": 0,
    }


def test_infers_source_from_file_name_including_hidden_and_glob_names(spark, tmp_path):
    sources = {
        "boarda_vs_others/boardb_jobs_20260401_080000.csv": "boardb",
        "may [2026]/fair.csv": "fair",
        "boarda/crawl=boardc_jobs_20260401_080000/part-0.csv": "boardc",
        "_boardc_jobs.csv": "boardc",
        "deep/er/.x.csv": "x",
        "jobs[1].csv": "jobs 1",
        "jobs{a,b}*.csv": "jobs a b",
    }
    folder = write_files(
        tmp_path / "in[0]",
        dict.fromkeys([*sources, "_temporary/part-1.csv"], "job_title\nx"),
    )
    output = OutputFolder(spark, str(tmp_path / "out"))
    for paths in ([], [f"{folder}/{name}" for name in sources]):
        loaded_df, _ = load.load_csv(
            LandingFiles.of(spark, files=paths, folder=folder), output
        )
        assert sorted(loaded_df.select("file_name", "source").collect()) == sorted(
            sources.items()
        )
    single_file_df, _ = load.load_csv(
        LandingFiles.of(spark, files=[f"{folder}/_boardc_jobs.csv"]), output
    )
    assert single_file_df.select("file_name", "job_title").collect() == [
        ("_boardc_jobs.csv", "x")
    ]
    with pytest.raises(FileNotFoundError, match="no input file"):
        LandingFiles.of(spark, files=[f"{folder}/jobs1.csv"])


def test_load_tolerates_many_headerless_files_and_unknown_columns(
    spark, tmp_path, configure
):
    configure({EXTRA_CSV_COLUMNS: 1})
    files = {
        f"{n}.csv": ",".join(f"v{n}.{k}" for k in range(13)) + "\nTester,Java"
        for n in range(300)
    }
    files |= {"a.csv": "job_title,common,rare\nA,1,2", "b.csv": "job_title,common\nB,3"}
    files_df = table(
        spark,
        "crawl_files",
        [{"file_name": name, "content": content} for name, content in files.items()],
    )
    output = OutputFolder(spark, str(tmp_path))
    loaded_df, metrics = load.load_csv(files_df, output)

    assert metrics == {"loaded_records": 302, "quarantined_records": 300}
    assert loaded_df.columns[-3:] == ["level", "common", "other_fields"]
    with_title_df = loaded_df.select("job_title", "common", "other_fields").dropna(
        subset="job_title"
    )
    assert sorted(with_title_df.collect()) == [
        ("A", "1", '{"rare":"2"}'),
        ("B", "3", None),
    ]
    quarantined_df = spark.read.parquet(output.table_path("quarantined_records"))
    assert quarantined_df.select("reason", "fields").distinct().collect() == [
        ("no known column", ["Tester", "Java"])
    ]


def test_audit_includes_landing_files_without_records(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {"empty é.csv": "", "header.csv": "job_title\n", "one.csv": "job_title\nx"},
    )
    audit_df, _ = load.audit_csv(
        LandingFiles.of(spark, folder=folder),
        OutputFolder(spark, str(tmp_path / "out")),
    )
    actual = audit_df.selectExpr(
        "file_name", "records", "size(missing_columns)"
    ).collect()
    assert sorted(actual) == [
        ("empty é.csv", 0, 15),
        ("header.csv", 0, 14),
        ("one.csv", 1, 14),
    ]


@pytest.mark.parametrize("read", [read_postings, read_call_log])
def test_large_csv_is_parsed_once_in_parallel(
    spark, tmp_path, configure, monkeypatch, read
):
    configure({"spark.sql.files.maxPartitionBytes": 1000, WHOLE_FILE_BYTES: 1000})
    split_counts = []

    def spy_read_ranges(ranges, syntax, read_ranges=pieces.read_ranges):
        split_counts.append(ranges.count())
        return read_ranges(ranges, syntax)

    monkeypatch.setattr(pieces, "read_ranges", spy_read_ranges)
    rows = [(str(i), f'one,\n"two"\r\n{i}') for i in range(300)]
    content = "job_id,job_title\n" + "".join(
        f'{key},"{text.replace('"', '""')}"\n' for key, text in rows
    )
    loaded_df = read(spark, write_files(tmp_path, {"big.csv": content}) + "/big.csv")
    assert sorted(row[:2] for row in loaded_df.collect()) == sorted(rows)
    assert (
        len(split_counts) == 1
        and split_counts[0] > 5
        and all(path.endswith(".parquet") for path in loaded_df.inputFiles())
    )


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0])
def test_load_json_quarantines_invalid_files_and_enforces_field_types(
    spark, tmp_path, configure, whole_file_bytes
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, WHOLE_FILE_BYTES: whole_file_bytes}
    )
    valid = {
        "types.json": json.dumps(
            [
                {
                    "job_id": 7,
                    "job_title": 'a "b"\n🍜',
                    "salary_min": "5",
                    "salary_max": 2**63,
                    "salary_avg": -(2**63),
                    "x": {},
                },
                {
                    "experience_years": 1.0,
                    "salary_min": True,
                    "level": ["x"],
                    "skills_extracted": [],
                    "Job_Title": "x",
                },
                *(
                    {"skills_extracted": tags}
                    for tags in (
                        ["b", "a", "b"],
                        ["a", 1],
                        ["a", None],
                        [None],
                        [["a"]],
                        "a",
                        "[]",
                        {},
                    )
                ),
                {},
            ]
        ),
        "none.json": " [ ]\n",
        "_braces.json": json.dumps(
            [{"job_title": '},{"\\' + "}" * n, "x": [{"y": {}}]} for n in range(20)],
            indent=1,
        ),
    }
    # Synthetic, deliberately invalid exports.
    invalid_contents = [
        '[{"job_id": "a"}, {"job',
        '{"job_id": "a"}',
        "[{}, null]",
        "[{}, 1]",
        "[{}] x",
        "[{}], [{}]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        " ",
        "",
        '[{"job_id":"x"}],[]] junk',
        *(
            "[{}]}",
            "[{},]",
            "[{}{}]",
            "[{}",
            "[{}}]",
            "[,{}]",
            '[{"a":"}]',
            "[{}],[{}]",
            "}",
        ),
    ]
    invalid = {f"bad{i}.json": content for i, content in enumerate(invalid_contents)}
    output = OutputFolder(spark, str(tmp_path / "out"))
    loaded_df, _ = load.load_json(
        LandingFiles.of(spark, folder=write_files(tmp_path / "in", valid | invalid)),
        output,
    )
    assert_same_rows(loaded_df, list(expected_json_rows(valid | invalid)))
    assert {
        row.file_name
        for row in spark.read.parquet(output.table_path("quarantined_files")).collect()
    } == set(invalid)


@pytest.mark.parametrize("split_bytes", [6, 23])
def test_parses_malformed_csv_with_arbitrary_split_boundaries(
    spark, tmp_path, configure, split_bytes
):
    configure({WHOLE_FILE_BYTES: split_bytes})
    files = generate_random_csv_files(400, 120)
    files["late header.csv"] = (
        "\N{ZERO WIDTH NO-BREAK SPACE}\r\n"
        + "\n" * 5000
        + '"a\nb",c\n1,2\n\n3,4\n5,6\n7,8'
    )
    files["marked.csv"] = (
        '\N{ZERO WIDTH NO-BREAK SPACE}"a\n",c\n'
        + "\N{ZERO WIDTH NO-BREAK SPACE}🍜,2\n" * 9
    )
    landing = LandingFiles.of(spark, folder=write_files(tmp_path, files))
    assert_same_rows(csv_records.read_records(landing), expected_fields(files))
    assert csv_records.read_records(landing, headers=True).filter(
        "record_no = 0"
    ).count() == len(files)


def test_split_reads_of_corrupt_json_match_json_module(spark, tmp_path, configure):
    configure({WHOLE_FILE_BYTES: 16})
    # Synthetic exports, most of them deliberately corrupted at a single position.
    rng, files = random.Random(2), {}
    for i in range(500):
        titles = (
            "".join(rng.choices('{}"\\,é', k=rng.randrange(5)))
            for _ in range(rng.randrange(6))
        )
        text = json.dumps(
            [{"job_title": title, "x": [{}] * len(title)} for title in titles],
            ensure_ascii=False,
        )
        offset = rng.randrange(len(text))
        files[f"{i}.json"] = (
            text[:offset]
            + rng.choice([text[offset]] * 4 + [*'{}",', ""])
            + text[offset + 1 :]
        )
    landing = LandingFiles.of(spark, folder=write_files(tmp_path / "in", files))
    loaded_df, _ = load.load_json(landing, OutputFolder(spark, str(tmp_path / "out")))
    assert_same_rows(loaded_df, list(expected_json_rows(files)))


def test_large_hidden_file_content_is_not_copied_checkpointed_or_shuffled(
    spark, tmp_path, configure, capsys
):
    configure({WHOLE_FILE_BYTES: 1 << 20})
    titles = [random.Random(seed).randbytes(1000).hex() for seed in range(2500)]
    files = {
        "_a.csv": "\n".join(["job_title", *titles]),
        ".b.json": json.dumps([{"job_title": t} for t in titles]),
    }
    landing = LandingFiles.of(spark, folder=write_files(tmp_path / "in", files))
    bytes_before = storage.size_in_bytes(spark, get_checkpoint_folder(spark))
    for job in (load.load_csv, load.load_json):
        loaded_df = job(landing, OutputFolder(spark, str(tmp_path / "out"))).table
        assert sorted(loaded_df.select("record_no", "job_title").collect()) == list(
            enumerate(titles, 1)
        )
    assert (
        storage.size_in_bytes(spark, get_checkpoint_folder(spark)) - bytes_before
        < len(files["_a.csv"]) / 50
    )
    csv_records.read_records(landing).explain("formatted")
    assert not re.search(
        r"\) Exchange\nInput.*(content|record)", capsys.readouterr().out
    )


def test_falls_back_to_spark_reader_without_direct_storage_access(
    spark, tmp_path, monkeypatch
):
    assert not direct.can_reach("unheard-of://host/folder")
    monkeypatch.setattr(direct, "can_reach", lambda _: False)
    files = {"a 50%+ é.csv": "a,b\n1,2", "deep/b.csv": 'a\n"1\n2"'}
    landing = LandingFiles.of(spark, folder=write_files(tmp_path, files))
    assert_same_rows(csv_records.read_records(landing), expected_fields(files))
    with pytest.raises(OSError, match="_c.csv"):
        csv_records.read_records(
            LandingFiles.of(
                spark, folder=write_files(tmp_path, {"deep/_c.csv": "a\n1"})
            )
        )


def expected_merged_rows(files):
    def to_raw_record(row):
        row = row | {
            "tech_stack": ", ".join(row["skills_extracted"] or ()),
            "currency": row["salary_currency"],
        }
        if row["salary_min"] is None and row["salary_max"] is None:
            row["salary_min"] = row["salary_max"] = row["salary_avg"]
        fields = {
            name: None if row.get(name) in (None, "") else str(row[name])
            for name in (*RAW_COLUMNS, "job_url")
        }
        return {
            "file_name": row["file_name"],
            "record_no": row["record_no"],
            "file_format": "json",
            **fields,
        }

    csv_rows = [
        row | {"file_format": "csv", "job_url": None}
        for row in plain.loaded_records(files)
    ]
    return [*csv_rows, *map(to_raw_record, expected_json_rows(files))]


def test_merges_sample_csv_and_json_files(spark, samples):
    merged_df = queries.merge_raw_sources(spark, samples).drop("source", "crawl_date")
    assert_same_rows(merged_df, expected_merged_rows(read_sample_files(samples)))


def test_merges_and_cleans_json_only_input(spark, rules, tmp_path):
    posting = {
        "job_title": "Tester",
        "source": "other",
        "salary_avg": 20_000_000,
        "level": "",
        "skills_extracted": [],
    }
    files = {"boardb_20260401_080000.json": json.dumps([posting]), "cut.json": "[{"}
    output = OutputFolder(spark, str(tmp_path / "out"))
    merged_df, metrics = load.merge_sources(
        LandingFiles.of(spark, folder=write_files(tmp_path / "in", files)), output
    )
    assert metrics == {
        "merged_records": 1,
        "quarantined_records": 0,
        "quarantined_files": 1,
    }
    assert_same_rows(
        merged_df.drop("source", "crawl_date"), expected_merged_rows(files)
    )
    assert (
        read_postings(spark, output.table_path("jobs_merged_raw.csv")).columns
        == merged_df.columns
    )
    cleaned_df = clean.run(
        merged_df, rules, OutputFolder(spark, output.path, csv_exports=False)
    ).table
    assert cleaned_df.select("source", "salary_avg").collect() == [("boardb", 2e7)]
    with pytest.raises(FileNotFoundError):
        load.merge_sources(
            LandingFiles.of(
                spark, folder=write_files(tmp_path / "none", {"a.txt": ""})
            ),
            output,
        )


def test_counts_records_and_empty_fields_without_unquoting(spark):
    # Synthetic, deliberately malformed CSV: stray and unclosed quotes, blank lines and mixed LF/CRLF line endings.
    rng = random.Random(5)
    tokens = ["a", "ệ", " ", ",", ",", '"', '""', "\\", "\n", "\r\n"]
    contents = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(3000)]
    contents.append('text,note\n"' + 'long, ""quoted""\n' * 50_000 + '",\n')
    files_df = spark.createDataFrame(
        [("jobs.csv", content) for content in contents],
        "file_name string, content string",
    )
    assert records(csv_records.count_records(files_df)) == [
        {
            "header": [name or None for name in header],
            "records": len(rows),
            "empty_fields": sum(row.count("") for row in rows),
        }
        for header, rows in map(plain.csv_table, contents)
    ]
