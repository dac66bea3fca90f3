"""Test helpers for building small inputs and comparing results regardless of row order."""

import math
from decimal import Decimal

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from jobloom.schemas import TABLE_SCHEMAS


def table(spark, name, rows):
    """Create a DataFrame with the named table's schema from dicts that may omit columns."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(2)


def raw_postings(spark, *postings):
    """Create raw postings with sequential row IDs, defaulting to a boarda source file."""
    defaults = {"file_name": "boarda_jobs_20260401_080000.csv"}
    return table(
        spark,
        "raw_postings",
        [
            {"row_id": row_id, **defaults, **posting}
            for row_id, posting in enumerate(postings)
        ],
    )


def create_cleaned_postings_df(spark, *postings):
    """Create cleaned postings with sequential job IDs."""
    defaults = {"level": "Unknown", "remote_option": "unknown"}
    rows = [
        {"job_id": f"{index:016x}", **defaults, **posting}
        for index, posting in enumerate(postings)
    ]
    return table(spark, "posting_archive", rows)


def read_sample_table(data_dir, name):
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_sample_files(data_dir):
    """Read the sample landing files as a {file name: content} dict."""
    return {
        row["file_name"]: row["content"]
        for row in read_sample_table(data_dir, "crawl_files")
    }


def copy_tables_with_overrides(source_dir, target_dir, **overrides):
    """Copy the sample tables to a new directory, replacing the rows of any table in `overrides`."""
    target_dir.mkdir()
    for name in TABLE_SCHEMAS:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = (
            pa.Table.from_pylist(overrides[name], source_table.schema)
            if name in overrides
            else source_table
        )
        pq.write_table(rows, target_dir / f"{name}.parquet")
    return str(target_dir)


def records(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_column(df, column, order_by="row_id"):
    """Collect one column's values, sorted by the `order_by` column."""
    return [row[column] for row in sorted(records(df), key=lambda row: row[order_by])]


def by_job(rows):
    """Convert a Spark DataFrame or list of dicts to a pandas DataFrame indexed and sorted by job_id."""
    return (
        pd.DataFrame(rows if isinstance(rows, list) else records(rows))
        .set_index("job_id")
        .sort_index()
    )


def pivot_to_dense(features):
    """Pivot long-format features to one column per feature, filling missing values with zero."""
    return by_job(features).pivot(columns="feature", values="value").fillna(0)


def squared_distances(points, centroids):
    """Compute the squared Euclidean distance from each point to each centroid."""
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def run_sql(data_dir, statement):
    """Run a DuckDB statement over a directory of Parquet tables and return the rows as dicts."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = conn.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row):
    exact = [
        repr(value)
        for _, value in sorted(row.items())
        if not isinstance(value, float | Decimal)
    ]
    return exact, [
        float(f"{value:.6e}")
        for _, value in sorted(row.items())
        if isinstance(value, float | Decimal)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float | Decimal):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of dicts have the same rows in any order, within float tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else records(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys()
        mismatches = {
            col: (row[col], expected_row[col])
            for col in row
            if not _values_match(row[col], expected_row[col])
        }
        assert not mismatches, row
    assert len(actual) == len(expected)


def evaluate_column_function(spark, column_fn, texts):
    """Apply a column function to each input string and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(texts)), "row_id int, text string"
    ).coalesce(1)
    return collect_column(df.withColumn("result", column_fn(df["text"])), "result")


def assert_maps(spark, column_fn, expected):
    """Assert that a column function maps each input string to its expected value."""
    assert (
        dict(zip(expected, evaluate_column_function(spark, column_fn, list(expected))))
        == expected
    )


def write_files(output_dir, contents):
    """Write each string to a UTF-8 file without newline translation and return the directory path."""
    for name, content in contents.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content.encode())
    return str(output_dir)
