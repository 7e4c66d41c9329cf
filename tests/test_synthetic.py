"""Synthetic tables: mixes, bounds, unique keys, and the same rows whatever the partitioning."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendspark.operators import synthetic
from lendspark.operators.weighted_choice import alias_table, choose_weighted, running_sums
from lendspark.plans import quality, underwriting
from lendspark.plans import synthetic as jobs
from lendspark.session import output_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_running_sums(spark):
    rows = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("id"))
    assert all(r.total == r.id * (r.id + 1) // 2 and r.n == r.id + 1 for r in running_sums(rows, ["id"], {"total": F.col("id"), "n": F.lit(1)}).collect())


@pytest.mark.parametrize("weights", [[5], [1, 1, 1], [0, 0, 7], [3, 1, 0, 9, 2, 2, 2, 40, 1, 1, 5, 0], [k**3 % 101 for k in range(120)]])
def test_alias_slots_add_up_to_the_weights(spark, weights):
    items = spark.createDataFrame([(f"c{k:03}", w) for k, w in enumerate(weights)], "city string, n int")
    slots, found = alias_table(items, "city", "n").collect(), Counter()
    for s in slots:
        found[s.own.city] += s.share
        if s.share < 1:
            found[s.other.city] += 1 - s.share
    assert sorted(s.slot for s in slots) == list(range(len(weights)))
    assert all(found[f"c{k:03}"] == pytest.approx(w * len(weights) / sum(weights)) for k, w in enumerate(weights))


def test_choices_follow_the_weights(spark):
    table = alias_table(spark.createDataFrame([("a", 70), ("b", 25), ("c", 5), ("d", 0)], "city string, n int"), "city", "n")
    drawn = [choose_weighted(spark.range(0, 20000, numPartitions=n), "id", table, "t", "home").select("id", "home.city").orderBy("id").collect() for n in (1, 7)]
    assert drawn[0] == drawn[1]
    share = Counter(r.city for r in drawn[0])
    assert [share[c] / 20000 for c in "abcd"] == pytest.approx([0.7, 0.25, 0.05, 0], abs=0.012)


def test_generators_keep_their_bounds_and_mixes(spark):
    key = F.col("id")
    rows = spark.range(0, 20000).select(
        synthetic.weighted_category(key, (("x", 3), ("y", 1)), "c").alias("c"),
        synthetic.uniform_range(key, 5, 9, "u").alias("u"),
        synthetic.bounded_normal(key, 10, 4, 3, 15, "n").alias("n"),
    ).collect()
    assert Counter(r.c for r in rows)["x"] / 20000 == pytest.approx(0.75, abs=0.015)
    assert all(n / 20000 == pytest.approx(0.2, abs=0.015) for n in Counter(r.u for r in rows).values()) and {r.u for r in rows} == {5, 6, 7, 8, 9}
    assert min(r.n for r in rows) == 3 and max(r.n for r in rows) == 15 and sum(r.n for r in rows) / 20000 == pytest.approx(9.7, abs=0.2)


def test_synthetic_customers(spark, folder):
    cities = synthetic.city_profile(spark.read.parquet(f"{folder}/customers.parquet"))
    rows = synthetic.synthetic_customers(spark, 20000, cities).collect()
    assert [*sorted(r.customer_id for r in rows)] == list(range(1, 20001))
    known = {r.current_city: r.customers for r in cities.collect()}
    seen = Counter(r.current_city for r in rows)
    for city, n in sorted(known.items(), key=lambda x: -x[1])[:5]:
        assert seen[city] / 20000 == pytest.approx(n / sum(known.values()), abs=0.015)
    bands = {"excellent": (750, 849), "good": (650, 748), "fair": (550, 648), "poor": (300, 548)}
    assert all(bands[r.customer_profile][0] <= r.cibil_score <= bands[r.customer_profile][1] + 1 for r in rows)
    assert sum(r.mobile_number is None for r in rows) / 20000 == pytest.approx(0.05, abs=0.01)
    assert sum(r.email.endswith("invalid") for r in rows) / 20000 == pytest.approx(0.03, abs=0.01)
    assert all(len(r.aadhar_number) == 12 and len(r.pan_number) == 10 and len(r.application_number) == 12 for r in rows)


def test_synthetic_schools_have_a_tier(spark, folder):
    rows = jobs.synthetic_institutions(spark, folder).collect()
    given = Counter(r.institution_type for r in spark.read.parquet(f"{folder}/institutions.parquet").collect())
    assert Counter(r.institution_type for r in rows) == given and len({r.institution_id for r in rows}) == len(rows)
    assert {r.tier_classification for r in rows} <= {"Tier1", "Tier2", "Tier3"} and len({r.tier_classification for r in rows}) > 1


def test_whole_data_set(spark, folder):
    counts = {r.table_name: r for r in jobs.portfolio_dataset_build(spark, folder).collect()}
    assert all(r.rows == r.distinct_keys > 0 for r in counts.values())
    out = f"{output_root(spark)}/portfolio_dataset"
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in counts}
    assert tables["loans"].join(tables["customers"], "customer_id", "left_anti").isEmpty()
    assert tables["payments"].join(tables["loans"], "loan_id", "left_anti").isEmpty()
    assert {"Successful", "Failed"} == {r[0] for r in tables["payments"].select("payment_status").distinct().collect()}
    # What was lent, less the principal of all payments, is the last balance.
    last = tables["payments"].groupBy("loan_id").agg(F.sum("principal_amount").alias("repaid"), F.max_by("total_outstanding_principal", "payment_sequence_number").alias("left"))
    off = tables["loans"].join(last, "loan_id").where(F.abs(F.col("sanctioned_amount") - F.col("repaid") - F.col("left")) > 1)
    assert off.isEmpty()


def test_default_model_after_a_logged_run(spark, folder):
    """The log observes its run; the model must still reach the executors in the same session."""
    log = quality.query_run_log(spark, folder).first()
    assert log.rows_processed > 0 and log.execution_duration_ms > 0
    scores = underwriting.default_risk_model(spark, folder).collect()
    assert len({r.loan_id for r in scores}) == len(scores) > 0
    bad, good = ([r.default_probability for r in scores if r.label == k] for k in (1, 0))
    wins = sum((b > g) + 0.5 * (b == g) for b in bad for g in good)
    assert wins / (len(bad) * len(good)) >= 0.6
