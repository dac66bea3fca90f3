"""Load rule tables. Small tables are inlined into query plans as literals; large ones remain DataFrames."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache, cached_property, partial
from importlib import resources

from pyspark.sql import DataFrame, Row, SparkSession

from jobloom.functions.skills import Vocabulary, VocabularyTables
from jobloom.operators.bounded import collect_at_most, get_max_inline_rules
from jobloom.operators.tallies import create_literal_df
from jobloom.schemas import TABLE_SCHEMAS
from jobloom.sources import storage
from jobloom.sources.tables import read_table

# Row limit for a table that must be inlined, such as when each skill becomes a column.
MAX_RULE_ROWS = 20_000


class RuleBook:
    """The six rule tables, each loaded lazily through ``load_table(table_name)``."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)
        self._first_rows = cache(self._read_first_rows)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> RuleBook:
        """Load rules from ``<table>.parquet`` or, for easier manual editing, a JSON array in ``<table>.json``."""
        return cls(partial(_read_rule_table, spark, folder))

    @classmethod
    def starter(cls, spark: SparkSession) -> RuleBook:
        """Load the example rules bundled in ``starter_rules``, which can be copied as a template for custom rules."""
        return cls(partial(_read_starter_table, spark))

    def _read_first_rows(self, table_name: str) -> tuple[list[Row], int]:
        """Return up to ``limit + 1`` rows along with ``limit``, the maximum number of phrases to inline."""
        limit = get_max_inline_rules(self.table(table_name).sparkSession)
        return self.table(table_name).take(limit + 1), limit

    def is_large(self, table_name: str) -> bool:
        """Return whether a table has too many phrases to match sequentially."""
        rows, limit = self._first_rows(table_name)
        return (
            sum(max(len(row.asDict().get("any_of") or ()), 1) for row in rows) > limit
        )

    def _rows(self, table_name: str) -> list[dict]:
        rows, limit = self._first_rows(table_name)
        if len(rows) > limit:
            rows = collect_at_most(
                self.table(table_name), MAX_RULE_ROWS, f"rule table {table_name}"
            )
        return [row.asDict() for row in rows]

    def _by_priority(self, table_name: str) -> list[dict]:
        return sorted(self._rows(table_name), key=lambda rule: rule["priority"])

    @cached_property
    def places(self) -> dict[str, str]:
        """A mapping from place name slugs to canonical city labels."""
        return {row["spelling"]: row["city"] for row in self._rows("place_aliases")}

    @cached_property
    def levels(self) -> list[dict]:
        """The seniority keywords, in priority order."""
        return self._by_priority("level_rules")

    @cached_property
    def roles(self) -> list[dict]:
        """The role-family rules, in priority order."""
        return self._by_priority("role_rules")

    @cached_property
    def companies(self) -> list[dict]:
        """The company-type rules, in priority order."""
        return self._by_priority("company_rules")

    @cached_property
    def constant_vocabulary(self) -> Vocabulary:
        """The known skills and their aliases, for callers that need them all in driver memory."""
        aliases = {row["spelling"]: row["skill"] for row in self._rows("skill_aliases")}
        return Vocabulary(self._rows("skill_terms"), aliases)

    @cached_property
    def vocabulary(self) -> Vocabulary | VocabularyTables:
        """The known skills and their aliases: DataFrames if either table is large, otherwise in memory."""
        if self.is_large("skill_terms") or self.is_large("skill_aliases"):
            return VocabularyTables(
                self.table("skill_terms"), self.table("skill_aliases")
            )
        return self.constant_vocabulary


def _read_rule_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    json_path = f"{folder}/{name}.json"
    if storage.exists(spark, json_path):
        return spark.read.schema(TABLE_SCHEMAS[name]).json(
            json_path, multiLine=True, mode="FAILFAST"
        )
    return read_table(spark, folder, name)


def _read_starter_table(spark: SparkSession, name: str) -> DataFrame:
    text = (
        resources.files("jobloom")
        .joinpath("starter_rules", f"{name}.json")
        .read_text(encoding="utf-8")
    )
    return create_literal_df(spark, json.loads(text), TABLE_SCHEMAS[name])
