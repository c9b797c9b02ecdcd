"""Check the scans, shuffles and joins in physical plans for scalability regressions."""

from __future__ import annotations

import re

import pytest

from reelpulse.plans.index import all_queries


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name: str) -> str:
        result_df = all_queries()[name](spark, str(data_root / "sf0.001"))
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_report_prunes_columns_and_shuffles_once(plan_of):
    plan = plan_of("genre_stats")
    assert (
        "ReadSchema: struct<title:string,rating_score:string,collect_count:string,genres:string>"
        in plan
    )
    assert extract_plan_operators(plan).count("Exchange") == 1 and "partial_avg" in plan


@pytest.mark.parametrize(
    "name",
    ["missing_profile", "numeric_summary", "numeric_cast_audit", "cleaning_audit"],
)
def test_profiling_query_scans_once(plan_of, name):
    assert extract_plan_operators(plan_of(name)).count("Scan") == 1


@pytest.mark.parametrize("name", ["most_rated_films", "recent_messages"])
def test_top_k_avoids_shuffle(plan_of, name):
    operators = extract_plan_operators(plan_of(name))
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators


@pytest.mark.parametrize(
    "name", ["country_top_films", "recent_messages_per_sensor", "weighted_genre_top"]
)
def test_top_n_per_group_applies_limit_before_shuffle(plan_of, name):
    operators = extract_plan_operators(plan_of(name))
    assert operators.index("WindowGroupLimit") + 1 == operators.index(
        "Exchange", operators.index("WindowGroupLimit")
    )


def test_topic_filter_is_pushed_down_and_payloads_are_parsed_once(plan_of):
    plan = plan_of("delivery_reconciliation")
    assert "Or(EqualTo(topic,edge/sensor),StringStartsWith(topic,edge/sensor/))" in plan
    assert plan.count("from_json(StructField(sensor_id") == 1


@pytest.mark.parametrize(
    "name", ["topic_routing", "genre_pairs", "genre_top_words", "sensor_silences"]
)
def test_query_avoids_cartesian_and_nested_loop_joins(plan_of, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_plan_operators(plan_of(name))
    )
