"""Physical plans: no Python per row, no cartesian products, pushed filters and pruned scans."""

from __future__ import annotations

import inspect

import pytest

from feedkit.plans import chats, curation, feeds, mixed, segments

MODULES = (chats, curation, feeds, mixed, segments)
# Queries that publish side outputs or run sketches; checked elsewhere.
SKIP = {"chat_keywords_heavy_hitters", "catalog_tables", "stage_schema_report"}


def published_queries():
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                if name not in SKIP:
                    yield name, fn


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", list(published_queries()), ids=[n for n, _ in published_queries()])
def test_plan_has_no_python_rows_or_cartesian_products(spark, sf001, name, fn):
    plan = physical_plan(fn(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_feed_filter_reaches_the_parquet_scan(spark, sf001):
    plan = physical_plan(feeds.feed_accept_arity(spark, sf001))
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,feed1)]" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = physical_plan(curation.network_url_protocols(spark, sf001))
    assert "ReadSchema: struct<NetworkURL:string>" in plan
    plan = physical_plan(chats.chat_parse(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_heavy_hitters_use_arrow_batches_not_rows(spark, sf001):
    plan = physical_plan(chats.chat_keywords_heavy_hitters(spark, sf001))
    assert "MapInPandas" in plan or "MapInArrow" in plan
    assert "BatchEvalPython" not in plan


def test_small_dimensions_are_broadcast(spark, sf001):
    plan = physical_plan(segments.segment_rank(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "query,call,times",
    [
        (feeds.feed_accept_arity, "split(line", 1),
        (feeds.feed_reject_reasons, "split(line", 1),
        (chats.chat_parse, "split(", 1),
        (mixed.customer_records, "from_csv(", 1),
        (segments.segment_rank, "from_csv(", 2),  # one scan for states, one for customers
    ],
    ids=["feed_accept_arity", "feed_reject_reasons", "chat_parse", "customer_records", "segment_rank"],
)
def test_each_line_is_parsed_once(spark, sf001, query, call, times):
    assert optimized_plan(query(spark, sf001)).count(call) == times
