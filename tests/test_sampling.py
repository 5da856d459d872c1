"""Keyed sampling: repeatable, partition-independent, nested, whole id groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from commonground.operators.overlap import keyed_sample
from commonground.plans import overlap
from commonground.sources.tables import read_comments


def _ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_same_rows_on_any_partitioning(spark, sf01):
    c = read_comments(spark, sf01)
    assert _ids(keyed_sample(c, 0.5)) == _ids(keyed_sample(c.repartition(7, "author"), 0.5))


def test_nested_and_whole(spark, sf01):
    c = read_comments(spark, sf01)
    small, large = set(_ids(keyed_sample(c, 0.25))), set(_ids(keyed_sample(c, 0.5)))
    assert small <= large
    assert keyed_sample(c, 1.0).count() == c.count()
    kept = keyed_sample(c, 0.5).groupBy("id").count()
    everything = c.groupBy("id").count()
    assert kept.join(everything, ["id", "count"], "left_anti").count() == 0


def test_fraction_sweep_ends_at_the_full_overlap(spark, sf01):
    sweep = {r.fraction_sixths: r for r in overlap.overlap_by_sample_fraction(spark, sf01).collect()}
    full = overlap.community_overlap(spark, sf01)
    assert sweep[6].sampled_rows == read_comments(spark, sf01).count()
    assert sweep[6].result_rows == full.count()
    assert sweep[6].shared_total == full.agg(F.sum("shared_authors")).first()[0]
    assert [sweep[k].sampled_rows for k in range(1, 7)] == sorted(sweep[k].sampled_rows for k in range(1, 7))
