"""Approximate per-paper statistics against exact computations on the same rows."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from tutorlake.plans import quizzes as Q
from tutorlake.sources.ingest import clean_table


def test_distinct_users_estimate(spark, medium):
    answers = clean_table(spark, medium, "answer")
    est = Q.distinct_users_estimate(answers)
    exact = (answers.where("userid IS NOT NULL").groupBy("paperviewid", "dt", "dn")
             .agg(F.countDistinct("userid").alias("exact")))
    keys = ["paperviewid", "dt", "dn"]
    cond = [est[k].eqNullSafe(exact[k]) for k in keys]  # keys may be NULL in the raw log
    rows = est.join(exact, cond, "full_outer").collect()
    assert all(r.users is not None and r.exact is not None for r in rows)
    assert all(r.users == r.exact for r in rows if r.exact < 100)
    within = sum(abs(r.users - r.exact) <= 0.05 * r.exact for r in rows)
    assert within >= 0.95 * len(rows)


def test_distinct_users_estimate_on_large_groups(spark):
    # 40 groups of 1,000 to 40,000 distinct users each, every user repeated three times
    df = (spark.range(0, 40).withColumnRenamed("id", "g")
          .withColumn("userid", F.explode(F.sequence(F.lit(1), (F.col("g") + 1) * 1000)))
          .withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))))
          .select(F.col("g").cast("int").alias("paperviewid"), F.lit("20260304").alias("dt"),
                  F.lit("webA").alias("dn"), (F.col("userid") * 7919 + F.col("g")).alias("userid")))
    got = {r.paperviewid: r.users for r in Q.distinct_users_estimate(df).collect()}
    assert sum(abs(got[g] - (g + 1) * 1000) <= 0.05 * (g + 1) * 1000 for g in range(40)) >= 38


def test_score_quantiles(spark, medium):
    answers = clean_table(spark, medium, "answer").where("score IS NOT NULL")
    est = Q.score_quantiles_estimate(answers)
    w = Window.partitionBy("paperviewid", "dt", "dn").orderBy("score")
    ranked = answers.select("paperviewid", "dt", "dn", "score",
                            F.row_number().over(w).alias("pos"),
                            F.count(F.lit(1)).over(Window.partitionBy("paperviewid", "dt", "dn")).alias("n"))
    cond = [ranked[k].eqNullSafe(est[k]) for k in ("paperviewid", "dt", "dn")]
    checks = (ranked.join(est, cond).select(ranked.paperviewid, ranked.dt, ranked.dn, "median", "p90", "n",
                                             "pos", "score")
              .groupBy("paperviewid", "dt", "dn", "median", "p90", "n")
              .agg(F.collect_list(F.struct("pos", "score")).alias("ordered")).collect())
    for r in checks:
        scores = {p: s for p, s in r.ordered}
        for value, q in ((r.median, 0.5), (r.p90, 0.9)):
            target = math.ceil(q * r.n)
            slack = max(1, math.ceil(0.01 * r.n))
            near = [scores[p] for p in range(max(1, target - slack), min(r.n, target + slack) + 1)]
            assert value in near, (r.paperviewid, q, value)
