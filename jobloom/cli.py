"""Command-line interface with one subcommand per job. Each prints its run metrics as JSON."""

from __future__ import annotations

import argparse
import json
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from jobloom.jobs import (
    archive,
    clean,
    crawl,
    curate,
    features,
    load,
    reports,
    segment,
    train,
)
from jobloom.plans import demand
from jobloom.plans.crawls import BOARD_COLUMNS
from jobloom.session import build_session
from jobloom.sources.csv_tables import read_call_log, read_postings
from jobloom.sources.landing import LandingFiles
from jobloom.sources.rules import RuleBook
from jobloom.sources.tables import OutputFolder, read_parquet, read_table_stream
from jobloom.sources.versioned import VersionedTable
from jobloom.streaming import jobs as streams
from jobloom.streaming import ledger


def _parse_month(text: str) -> str:
    return datetime.strptime(text, "%Y-%m").strftime("%Y-%m")


OPTIONS = {
    "table": {"help": "a Parquet table of raw records"},
    "files": {
        "nargs": "+",
        "default": (),
        "help": "input files; they win over --folder",
    },
    "folder": {"help": "a folder of input files"},
    "input": {
        "required": True,
        "help": "a Parquet table, or a file or export folder that ends in .csv",
    },
    "watch": {"required": True, "help": "the folder in which new files arrive"},
    "rules": {
        "help": "the folder of the rule tables; by default the example rules that ship with jobloom"
    },
    "output": {"required": True, "help": "the folder for the results"},
    "no-csv": {
        "action": "store_true",
        "help": "write Parquet only, without the CSV exports",
    },
    "cleaned-csv": {
        "help": "where to export the cleaned table; by default jobs_cleaned.csv in --output"
    },
    "salary-csv": {
        "help": "where to export the salary subset; by default jobs_salary_subset.csv in --output"
    },
    "qa-csv": {
        "help": "the file for the quality summary, beside which the other three reports go"
    },
    "months": {
        "nargs": 2,
        "type": _parse_month,
        "metavar": ("EARLIER", "LATER"),
        "default": (demand.EARLIER_MONTH, demand.LATER_MONTH),
        "help": "the two months, like 2026-02, between which the growth of skills is measured",
    },
    "raw": {"required": True, "help": "a Parquet table of raw records"},
    "earlier": {
        "required": True,
        "help": "the earlier cleaned postings to compare with",
    },
    "model": {
        "required": True,
        "help": "the model that store-model or store-segments wrote",
    },
    "initial": {"help": "the cleaned table from which a new archive starts"},
    "board": {"required": True, "choices": sorted(BOARD_COLUMNS)},
    "listing-pages": {
        "required": True,
        "help": "the Parquet table of stored listing pages",
    },
    "detail-pages": {"required": True, "help": "the Parquet table of stored job pages"},
    "every": {
        "help": "keep running at this interval, such as '1 minute'; by default, stop once caught up"
    },
    "quiet-seconds": {
        "type": int,
        "default": 0,
        "help": "leave a file alone until it has not changed for this long",
    },
    "replace-changed": {
        "action": "store_true",
        "help": "read a shrunk or rewritten file anew, in place of its rows",
    },
    "merged-csv": {
        "help": "where to export the merged table; by default jobs_merged_raw.csv in --output"
    },
}


def _resolve_input_files(spark: SparkSession, args: Namespace) -> LandingFiles:
    return LandingFiles.of(spark, files=args.files, folder=args.folder)


def _load_rules(spark: SparkSession, args: Namespace) -> RuleBook:
    return (
        RuleBook.from_folder(spark, args.rules)
        if args.rules
        else RuleBook.starter(spark)
    )


def _build_csv_paths(args: Namespace) -> clean.CsvPaths:
    return clean.CsvPaths(args.cleaned_csv, args.salary_csv, args.qa_csv)


def _build_output_folder(spark: SparkSession, args: Namespace) -> OutputFolder:
    return OutputFolder(
        spark, args.output, csv_exports=not getattr(args, "no_csv", False)
    )


def _crawl(spark: SparkSession, args: Namespace) -> dict:
    """Parse a job board's stored pages into one CSV output per crawl."""
    page_dfs = (
        read_parquet(spark, path) for path in (args.listing_pages, args.detail_pages)
    )
    return crawl.run(args.board, *page_dfs, _build_output_folder(spark, args)).figures


def _load(spark: SparkSession, args: Namespace) -> dict:
    """Merge crawl CSV files into one raw table."""
    return load.load_csv(
        _resolve_input_files(spark, args), _build_output_folder(spark, args)
    ).figures


def _audit(spark: SparkSession, args: Namespace) -> dict:
    """Report malformed records, missing columns and unknown columns for each crawl CSV file."""
    return load.audit_csv(
        _resolve_input_files(spark, args), _build_output_folder(spark, args)
    ).figures


def _load_json(spark: SparkSession, args: Namespace) -> dict:
    """Load the job boards' JSON exports into one typed table."""
    return load.load_json(
        _resolve_input_files(spark, args), _build_output_folder(spark, args)
    ).figures


def _merge(spark: SparkSession, args: Namespace) -> dict:
    """Merge crawl CSV files and JSON exports into one raw table."""
    return load.merge_sources(
        _resolve_input_files(spark, args),
        _build_output_folder(spark, args),
        args.merged_csv,
    ).figures


def _clean(spark: SparkSession, args: Namespace) -> dict:
    """Clean a raw table or CSV files; write the cleaned table, the salary subset and the quality reports."""
    job_args = (
        _load_rules(spark, args),
        _build_output_folder(spark, args),
        _build_csv_paths(args),
    )
    if args.table:
        return clean.run(read_parquet(spark, args.table), *job_args).figures
    return clean.run_on_files(_resolve_input_files(spark, args), *job_args).figures


def _features(spark: SparkSession, args: Namespace) -> dict:
    """Add skill features to cleaned postings."""
    return features.run(
        read_postings(spark, args.input),
        _load_rules(spark, args),
        _build_output_folder(spark, args),
    ).figures


def _rebuild(spark: SparkSession, args: Namespace) -> dict:
    """Load, clean and add features in one run."""
    return features.rebuild(
        _resolve_input_files(spark, args),
        _load_rules(spark, args),
        _build_output_folder(spark, args),
        _build_csv_paths(args),
    ).figures


def _from_pages(spark: SparkSession, args: Namespace) -> dict:
    """Parse the stored pages of all job boards, clean the records and add features in one run."""
    page_dfs = (
        read_parquet(spark, path) for path in (args.listing_pages, args.detail_pages)
    )
    return features.run_from_pages(
        *page_dfs,
        _load_rules(spark, args),
        _build_output_folder(spark, args),
        _build_csv_paths(args),
    ).figures


def _archive(spark: SparkSession, args: Namespace) -> dict:
    """Upsert cleaned postings into the archive in the output folder."""
    initial_df = read_postings(spark, args.initial) if args.initial else None
    return archive.run(
        read_postings(spark, args.input), VersionedTable(spark, args.output), initial_df
    ).figures


def _market_report(spark: SparkSession, args: Namespace) -> dict:
    """Write the market analysis tables."""
    postings_df = read_postings(spark, args.input)
    return reports.write_market_report(
        postings_df,
        _load_rules(spark, args),
        _build_output_folder(spark, args),
        tuple(args.months),
    ).figures


def _change_report(spark: SparkSession, args: Namespace) -> dict:
    """Clean a raw table and compare its demand and salaries with earlier postings."""
    input_dfs = read_parquet(spark, args.raw), read_postings(spark, args.earlier)
    return reports.write_change_report(
        *input_dfs, _load_rules(spark, args), _build_output_folder(spark, args)
    ).figures


def _call_report(spark: SparkSession, args: Namespace) -> dict:
    """Write the emergency-call analysis tables."""
    return reports.write_call_report(
        read_call_log(spark, args.input), _build_output_folder(spark, args)
    ).figures


def _train(spark: SparkSession, args: Namespace) -> dict:
    """Train the baseline salary model and report its error."""
    return train.run(
        read_postings(spark, args.input), _build_output_folder(spark, args)
    ).figures


def _store_model(spark: SparkSession, args: Namespace) -> dict:
    """Fit the salary model on all postings that have a salary and save it."""
    return train.store_model(
        read_postings(spark, args.input), _build_output_folder(spark, args)
    ).figures


def _score(spark: SparkSession, args: Namespace) -> dict:
    """Predict salaries for cleaned postings with a saved model."""
    return train.score(
        read_postings(spark, args.input), args.model, _build_output_folder(spark, args)
    ).figures


def _premiums(spark: SparkSession, args: Namespace) -> dict:
    """Estimate each employer's salary premium relative to the market."""
    return train.write_employer_premiums(
        read_postings(spark, args.input), _build_output_folder(spark, args)
    ).figures


def _store_segments(spark: SparkSession, args: Namespace) -> dict:
    """Fit a clustering model on cleaned postings and save it."""
    return segment.fit_and_save_model(
        read_postings(spark, args.input),
        _load_rules(spark, args),
        _build_output_folder(spark, args),
    ).figures


def _segment(spark: SparkSession, args: Namespace) -> dict:
    """Clean a raw table and assign each posting to a cluster with a saved model."""
    return segment.assign(
        read_parquet(spark, args.raw),
        _load_rules(spark, args),
        args.model,
        _build_output_folder(spark, args),
    ).figures


def _neighbours(spark: SparkSession, args: Namespace) -> dict:
    """Find each cleaned posting's nearest neighbours and compute coordinates for plotting."""
    return segment.write_nearest_neighbours(
        read_postings(spark, args.input),
        _load_rules(spark, args),
        _build_output_folder(spark, args),
    ).figures


def _link_employers(spark: SparkSession, args: Namespace) -> dict:
    """Match the employers in a raw table to those in earlier postings."""
    input_dfs = read_parquet(spark, args.raw), read_postings(spark, args.earlier)
    return curate.link_employers(*input_dfs, _build_output_folder(spark, args)).figures


def _review_roles(spark: SparkSession, args: Namespace) -> dict:
    """List cleaned postings whose role family differs from the one predicted from other postings."""
    return curate.review_roles(
        read_postings(spark, args.input), _build_output_folder(spark, args)
    ).figures


def _audit_skills(spark: SparkSession, args: Namespace) -> dict:
    """Count the cleaned postings matched by each skill dictionary entry."""
    return curate.audit_skills(
        read_postings(spark, args.input),
        _load_rules(spark, args),
        _build_output_folder(spark, args),
    ).figures


def _mine_tags(spark: SparkSession, args: Namespace) -> dict:
    """Count how often titles and descriptions mention each stack tag."""
    return curate.mine_tags(
        read_postings(spark, args.input),
        _load_rules(spark, args),
        _build_output_folder(spark, args),
    ).figures


def _run_stream(job: streams.StreamJob, args: Namespace, table: str | None) -> dict:
    if table:
        input_stream = read_table_stream(job.spark, args.watch, table)
    else:
        landing_files = LandingFiles.of(job.spark, folder=args.watch)
        input_stream = landing_files.watch(
            ".csv",
            quiet_seconds=args.quiet_seconds,
            replace_changed=args.replace_changed,
        )
    query = job.start(input_stream, args.every)
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress["batchId"]}


def _stream_files(spark: SparkSession, args: Namespace) -> dict:
    """Normalise and append records from incoming crawl CSV files."""
    return _run_stream(
        streams.FileIngest(spark, args.output, _load_rules(spark, args)), args, None
    )


def _stream_backlog(spark: SparkSession, args: Namespace) -> dict:
    """Show which files the stream-files job in the output folder has yet to read, and which have shrunk or gone."""
    backlog_df = streams.get_file_backlog(
        LandingFiles.of(spark, folder=args.watch), args.output
    )
    file_counts = dict(
        _build_output_folder(spark, args)
        .write("backlog", backlog_df)
        .groupBy("state")
        .count()
        .collect()
    )
    return {f"{state}_files": file_counts.get(state, 0) for state in ledger.STATES}


def _stream_urls(spark: SparkSession, args: Namespace) -> dict:
    """Queue job URLs from incoming listing pages."""
    return _run_stream(streams.UrlQueue(spark, args.output), args, "listing_pages")


def _stream_best_records(spark: SparkSession, args: Namespace) -> dict:
    """Deduplicate incoming raw records, keeping the best record for each posting."""
    return _run_stream(
        streams.BestRecords(spark, args.output, _load_rules(spark, args)),
        args,
        "raw_postings",
    )


def _stream_calls(spark: SparkSession, args: Namespace) -> dict:
    """Update daily call counts from the call log stream."""
    return _run_stream(streams.DailyCalls(spark, args.output), args, "emergency_calls")


def _stream_skills(spark: SparkSession, args: Namespace) -> dict:
    """Update monthly skill demand from a stream of cleaned postings."""
    return _run_stream(
        streams.SkillDemand(spark, args.output, _load_rules(spark, args)),
        args,
        "posting_archive",
    )


_EXPORT_OPTIONS = ("no-csv", "cleaned-csv", "salary-csv", "qa-csv")

COMMANDS = {
    "crawl": (_crawl, ("board", "listing-pages", "detail-pages")),
    "load": (_load, ("files", "folder")),
    "audit": (_audit, ("files", "folder")),
    "load-json": (_load_json, ("files", "folder")),
    "merge": (_merge, ("files", "folder", "no-csv", "merged-csv")),
    "clean": (_clean, ("table", "files", "folder", "rules", *_EXPORT_OPTIONS)),
    "features": (_features, ("input", "rules", "no-csv")),
    "rebuild": (_rebuild, ("files", "folder", "rules", *_EXPORT_OPTIONS)),
    "from-pages": (
        _from_pages,
        ("listing-pages", "detail-pages", "rules", *_EXPORT_OPTIONS),
    ),
    "archive": (_archive, ("input", "initial")),
    "market-report": (_market_report, ("input", "rules", "months")),
    "change-report": (_change_report, ("raw", "earlier", "rules")),
    "call-report": (_call_report, ("input",)),
    "train": (_train, ("input",)),
    "store-model": (_store_model, ("input",)),
    "score": (_score, ("input", "model")),
    "premiums": (_premiums, ("input",)),
    "store-segments": (_store_segments, ("input", "rules")),
    "segment": (_segment, ("raw", "model", "rules")),
    "neighbours": (_neighbours, ("input", "rules")),
    "link-employers": (_link_employers, ("raw", "earlier")),
    "review-roles": (_review_roles, ("input",)),
    "audit-skills": (_audit_skills, ("input", "rules")),
    "mine-tags": (_mine_tags, ("input", "rules")),
    "stream-files": (
        _stream_files,
        ("watch", "rules", "every", "quiet-seconds", "replace-changed"),
    ),
    "stream-backlog": (_stream_backlog, ("watch",)),
    "stream-urls": (_stream_urls, ("watch", "every")),
    "stream-best-records": (_stream_best_records, ("watch", "rules", "every")),
    "stream-calls": (_stream_calls, ("watch", "every")),
    "stream-skills": (_stream_skills, ("watch", "rules", "every")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="jobloom", description="Clean and analyse job postings on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "output"):
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        print(json.dumps(args.run(build_session(), args)))
    except (FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"jobloom: {error}\n")
