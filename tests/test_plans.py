"""Physical plans: the fact path stays in the JVM and the dimension is broadcast."""

from __future__ import annotations

from statmart import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_join_is_broadcast_and_facts_skip_python(spark, sf001):
    plan = _plan(jobs.single_plan_mart(spark, sf001))
    assert "BroadcastHashJoin" in plan
    fact_side = plan.split("BroadcastExchange")[0]
    assert "ArrowEvalPython" not in fact_side and "BatchEvalPython" not in fact_side


def test_scan_reads_only_needed_columns_with_pushed_filters(spark, sf001):
    plan = _plan(jobs.build_monthly(spark, sf001))
    assert "PushedFilters: [IsNotNull(period)]" in plan
    assert "ReadSchema: struct<item:string,industry:string,area:string,period:string,unit:string,value:bigint>" in plan


def test_section_keys_normalise_without_python(spark, sf001):
    for df in (jobs.single_plan_mart(spark, sf001), jobs.label_catalog(spark, sf001),
               jobs.spurious_headers_report(spark, sf001), jobs.classify_new_labels(spark, sf001)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_whole_label_nfkc_runs_after_the_distinct(spark, sf001):
    plan = _plan(jobs.normalize_nfkc(spark, sf001))
    python_at = plan.find("ArrowEvalPython")
    agg_at = plan.find("HashAggregate", python_at)
    assert python_at >= 0 and agg_at > python_at


def test_latest_revision_is_reduced_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.latest_revision_monthly(spark, sf001))
    # The last line of a plan runs first.
    assert plan.rindex("WindowGroupLimit") > plan.rindex("Exchange hashpartitioning")


def test_summaries_of_days_are_not_joined_with_every_range(spark, sf001):
    assert "Join" not in _plan(jobs.sketches_by_landing_day(spark, sf001))


def test_keys_of_names_are_not_broadcast(spark, sf001):
    plan = _plan(jobs.match_misspelt_labels(spark, sf001))
    assert "Generate explode" in plan and "Generate explode" not in "".join(
        part.split("Exchange hashpartitioning")[0] for part in plan.split("BroadcastExchange")[1:])


def test_copies_are_counted_after_the_shuffle(spark, sf001):
    plan = _plan(jobs.dedupe_raw_records(spark, sf001))
    # The last line of a plan runs first.
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("HashAggregate") and plan.count("Exchange") == 1
