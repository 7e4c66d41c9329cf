"""Plan shape: scans are pruned, lookups are broadcast, and no batch job evaluates Python per row."""

from lendspark.plans import market, portfolio, servicing
from oracle import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_board_report_broadcasts_lookups_and_prunes_columns(spark):
    plan = _plan(market.board_report(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ReadSchema: struct<customer_id:bigint,current_city:string>" in plan


def test_batch_jobs_stay_in_the_jvm(spark):
    root = data_dir("sf0.001")
    for job in (market.market_penetration, portfolio.city_portfolio_summary, servicing.loan_balances,
                servicing.collections_register):
        plan = _plan(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_facts_are_shuffled_once_per_key(spark):
    """Plans as they are for tables too large to broadcast."""
    root, setting = data_dir("sf0.001"), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plans = {job: _plan(job(spark, root)) for job in (market.market_penetration, servicing.missed_installments, servicing.loan_balances)}
    finally:
        spark.conf.set(setting, before)
    exchanges = {job: [line.split("Exchange ")[1] for line in plan.splitlines() if "Exchange hashpartitioning" in line] for job, plan in plans.items()}
    assert sum("customer_id" in e for e in exchanges[market.market_penetration]) == 2
    assert len(exchanges[servicing.missed_installments]) == 4
    # Payments meet the loan book in parts, so that those of one loan_id are not one task's.
    assert sum("_part" in e for e in exchanges[servicing.loan_balances]) == 2
