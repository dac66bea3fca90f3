"""Tests for the query plan properties required to scale to very large inputs."""

import re

import pytest

from jobloom import scratch
from jobloom.operators.correlation import pearson_matrix
from jobloom.plans import cleaning as cleaning_plan
from jobloom.queries import calls, cleaning, inputs, market, pages, quality, skills, sql
from tests.support import raw_postings


@pytest.fixture
def plan_of(spark, small_samples, capsys, monkeypatch, configure):
    """Return a function that gets a query's physical plan with small-input optimizations disabled."""
    monkeypatch.setattr("jobloom.sources.tables.SMALL_INPUT_BYTES_PER_CORE", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def explain_query(query):
        query(spark, small_samples).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def test_filters_are_pushed_down_before_skill_extraction(plan_of):
    assert "IsNotNull(job_title_group), IsNotNull(experience_years)" in plan_of(
        market.breadth_fit_by_role
    )
    assert "PushedFilters: [In(level" in plan_of(market.level_skill_matrix)


def test_pearson_does_not_explode_input_rows(spark, capsys):
    pearson_matrix(
        spark.range(9).selectExpr("id", "id * 2 AS twice"), ["id", "twice"]
    ).explain()
    assert "Generate" not in capsys.readouterr().out.partition("MapInArrow")[2]


def test_expensive_expressions_are_evaluated_once(plan_of):
    assert len(re.findall(r"\) ArrowEvalPython", plan_of(pages.detail_fields_a))) == 1
    assert (
        len(re.findall(r"\) ArrowEvalPython", plan_of(cleaning.near_duplicate_pairs)))
        == 1
    )
    assert plan_of(skills.skill_hotness).count("regexp_extract_all") == 1


def test_deduplication_and_top_n_reduce_rows_before_shuffle(plan_of):
    assert "partial_min_by" in plan_of(cleaning.dedup_best_row)
    assert re.search(r"row_number\(\), 5, Partial", plan_of(calls.call_top_places))


def test_cleaning_shuffles_job_descriptions_once(plan_of):
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan_of(inputs.cleaned))
    assert sum("job_description" in columns for columns in exchange_inputs) == 1


def test_most_duplicates_are_filtered_before_description_shuffle(
    spark, rules, monkeypatch
):
    filtered_dfs = []

    def spy_possibly_among(*args, possibly_among=cleaning_plan.possibly_among):
        filtered_dfs.append(possibly_among(*args))
        return filtered_dfs[-1]

    monkeypatch.setattr(cleaning_plan, "possibly_among", spy_possibly_among)
    raw_df = raw_postings(
        spark, *({"company_name": f"Firm {i % 100}"} for i in range(2100))
    )
    assert cleaning_plan.clean(cleaning_plan.prepare_raw(raw_df), rules).count() == 100
    assert 100 <= filtered_dfs[0].count() < 200


def test_near_duplicate_pairs_use_equi_join_with_reused_exchange(plan_of, configure):
    configure({"spark.sql.adaptive.enabled": False})
    plan = plan_of(cleaning.near_duplicate_pairs)
    assert (
        "SortMergeJoin" in plan
        and "ReusedExchange" in plan
        and not re.search("Cartesian|NestedLoop", plan)
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "test"
    )


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(spark)
