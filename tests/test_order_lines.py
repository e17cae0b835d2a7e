"""Order lines without copies, numbered within their orders."""

from decimal import Decimal

from starspark.operators import keys
from starspark.plans.retail import dedupe_lines, numbered_lines
from starspark.plans.retail_etl import build_fact_order_enrichment, build_fact_sales_reason

LINES = [(1, 12, "0.1"), (1, 11, "0.3"), (1, 12, "0.1"), (2, 13, None), (2, None, "0.5"), (2, None, "0.5"), (3, 14, "0")]


def order_lines(spark):
    return spark.createDataFrame([(o, i, d and Decimal(d)) for o, i, d in LINES],
                                 "salesorderid long, salesorderdetailid long, unitpricediscount decimal(19,4)")


def operators(df):
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def test_copies_go_and_lines_are_numbered_in_one_sort(spark):
    numbered = numbered_lines(dedupe_lines(order_lines(spark)))
    assert sorted((r.salesorderid, r.linenumber, r.salesorderdetailid) for r in numbered.collect() if r.salesorderdetailid) == [
        (1, 1, 11), (1, 2, 12), (2, 1, 13), (3, 1, 14)]
    assert numbered.count() == 5
    plan = operators(numbered)
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_more_lines_give_more_tasks(spark, monkeypatch):
    few = numbered_lines(dedupe_lines(order_lines(spark)))
    monkeypatch.setattr(keys, "TASK_ROWS", 1)
    many = numbered_lines(dedupe_lines(order_lines(spark)))
    assert many.rdd.getNumPartitions() == len(LINES) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert operators(many).count("Exchange") == 1
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))


def test_mean_discount_needs_no_second_pass_over_the_lines(spark):
    headers = spark.sql("""select 1L salesorderid, timestamp_ntz'2012-01-01' orderdate, timestamp_ntz'2012-01-03' shipdate,
                           cast(9000 as decimal(19,4)) totaldue""")
    fact = build_fact_order_enrichment(headers, order_lines(spark))
    got = sorted((r.salesordernumber, r.salesorderlinenumber, r.average_discount, r.is_high_value_order) for r in fact.collect())
    assert got == [("SO1", 1, 0.2, 1), ("SO1", 2, 0.2, 1), ("SO2", 1, 0.5, 0), ("SO2", 2, 0.5, 0), ("SO3", 1, 0.0, 0)]
    assert operators(fact).count("Join") == 1


def test_reasons_of_lines_are_distinct_without_another_shuffle(spark):
    headers = spark.createDataFrame([(1,), (1,), (2,)], "salesorderid long")
    reasons = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (3, 5)], "salesorderid long, salesreasonid int")
    fact = build_fact_sales_reason(headers, order_lines(spark), reasons)
    assert sorted(tuple(r) for r in fact.collect()) == [("SO1", 1, 5), ("SO1", 1, 6), ("SO1", 2, 5), ("SO1", 2, 6)]
    assert "hashpartitioning(salesordernumber" not in operators(fact)
