"""Allow or block pages by URL host and path rules, without joining the pages to the rules."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
)

from jobloom.functions.columns import nested_literal
from jobloom.llm.bloom_cascade import build_cascade, estimate_cascade_bytes, hash_key
from jobloom.llm.expressions import build_struct, temp_column_name
from jobloom.operators.bounded import get_max_broadcast_bytes, collect_at_most
from jobloom.scratch import checkpoint_with_count, stage_as_parquet

ALLOW, BLOCK = "allow", "block"
# A rule's shape is its (verdict, host label count, path length).
MAX_RULE_SHAPES = 20_000


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if there is none."""
    return _ascii_lower(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if the URL has no ``://``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` to rows with a ``url``.

    ``rules`` has a ``host``, a ``path`` (null matches any) and a ``verdict`` of 'allow' or 'block'; invalid rules
    are ignored. A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    match takes precedence, and ties resolve to block. If no rule matches, as for a null or malformed URL, ``rule``
    is null and the verdict is ``default``. Duplicate rows get the same verdict, empty input gives empty output,
    and existing columns with the four output names are replaced.

    Each URL is expanded into the keys of all rules that could match it. A Bloom filter cascade built over the keys
    of the whole corpus then gives an exact membership test, so ``pages`` must return the same URLs on every read.
    If the cascade would be too large to broadcast, the rules are applied one partition at a time.
    """
    spark = pages.sparkSession
    rules, rule_count = checkpoint_with_count(
        rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")).select(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        )
    )
    shapes = _collect_rule_shapes(rules)
    candidates = transform(_filter_applicable_shapes(shapes), _build_candidate_rule)
    universe_size = pages.count() * len(shapes)
    num_partitions = max(
        1,
        -(
            -estimate_cascade_bytes(rule_count, universe_size)
            // max(get_max_broadcast_bytes(spark), 1024)
        ),
    )

    result = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    best_col = temp_column_name()
    result = result.withColumn(best_col, lit(None))
    for partition_id in range(num_partitions):
        partition_rules = rules.filter(
            _rule_partition_id(struct("*"), num_partitions) == partition_id
        )
        partition_candidates = F.filter(
            candidates,
            lambda rule: _rule_partition_id(rule, num_partitions) == partition_id,
        )
        previous = stage_as_parquet(result) if partition_id else result
        result = _with_best_rule(
            previous,
            best_col,
            partition_candidates,
            partition_rules,
            universe_size // num_partitions,
        )
    output_columns = {
        "rule": col(best_col)["text"],
        "verdict": coalesce(col(best_col)["verdict"], lit(default)),
    }
    return result.withColumns(output_columns).drop(best_col)


def _collect_rule_shapes(rules: DataFrame) -> list[dict]:
    shapes = rules.select(
        "verdict",
        size(split("host", r"\.")).alias("labels"),
        length("path").alias("length"),
    )
    return [
        row.asDict()
        for row in collect_at_most(
            shapes.distinct(), MAX_RULE_SHAPES, "list of rule shapes"
        )
    ]


def _filter_applicable_shapes(shapes: list[dict]) -> Column:
    """Keep the shapes the row's URL is long enough to match, so URL size bounds the key count for any number of shapes."""
    all_shapes = nested_literal(
        shapes, "array<struct<verdict:string,labels:int,length:int>>"
    )
    label_count = 1 + length("host") - length(replace("host", lit(".")))
    return F.filter(
        all_shapes,
        lambda shape: (shape["length"] <= length("path"))
        & (shape["labels"] <= label_count),
    )


def _build_candidate_rule(shape: Column) -> Column:
    """Build the only rule of this shape that could match the row's URL. Struct field order defines rule precedence."""
    host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
    path = left(col("path"), shape["length"])
    text = concat(host, path)
    return build_struct(
        length=length(text), verdict=shape["verdict"], text=text, host=host, path=path
    )


def _rule_key(rule: Column) -> Column:
    return hash_key(rule["verdict"], rule["host"], rule["path"])


def _rule_partition_id(rule: Column, num_partitions: int) -> Column:
    return pmod(F.hash(rule["host"], rule["path"]), num_partitions)


def _with_best_rule(
    pages: DataFrame,
    best_col: str,
    candidates: Column,
    rules: DataFrame,
    universe_size: int,
) -> DataFrame:
    """Update ``best_col`` where one of a page's ``candidates`` is in ``rules`` and has higher precedence."""
    keys = transform(candidates, _rule_key)
    membership_col = temp_column_name()
    rule_keys = rules.select(_rule_key(struct("*")).alias("key")).select("key.*")
    cascade = build_cascade(rule_keys, pages.select(inline(keys)), universe_size)
    matching_rules = F.filter(candidates, lambda _, i: get(membership_col, i))
    with_membership = pages.withColumn(
        membership_col, cascade.are_listed(pages.sparkSession, keys)
    )
    return with_membership.withColumn(
        best_col, greatest(best_col, array_max(matching_rules))
    ).drop(membership_col)
