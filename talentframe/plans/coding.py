"""Suggests occupations for positions without a usable code, from how coded
positions are titled and what they require."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentframe.operators.hierarchy import leaves
from talentframe.session import deal, materialize
from talentframe.sources.tables import Tables


def _features(positions: DataFrame, requires: DataFrame, each: int = 10) -> DataFrame:
    """(pos_code, feature): the different words of each title and skills required.
    Positions are dealt out so that a task can hold `each` rows for every one of its own."""
    words = F.filter(F.split(F.lower("title"), r"\s+"), lambda w: w != "")
    said = positions.select("pos_code", F.explode(F.transform(words, lambda w: F.concat(F.lit("word "), w))).alias("feature"))
    needed = requires.where(F.col("ks_code").isNotNull()).join(positions.select("pos_code"), "pos_code", "left_semi")
    features = said.unionByName(needed.select("pos_code", F.concat(F.lit("skill "), "ks_code").alias("feature")))
    return deal(features, positions.count() * each, "pos_code").distinct()


def suggest_occupations(coded: DataFrame, uncoded: DataFrame, requires: DataFrame, occupations: DataFrame, doubt: float = 0.1) -> DataFrame:
    """(pos_code, suggested_cate) for every row of `uncoded` (pos_code, title), by naive
    Bayes over the `coded` positions (pos_code, title, job_cate).

    A feature that an occupation was never seen with counts as seen `doubt` times.
    The occupations that share a word or skill with a position compete for it; where
    none does, it gets the commonest. `occupations` (job_cate) are those to choose from."""
    coded = coded.join(occupations.select("job_cate"), "job_cate", "left_semi")
    seen = _features(coded, requires).join(coded.select("pos_code", "job_cate"), "pos_code").groupBy("feature", "job_cate").agg(F.count(F.lit(1)).alias("n"))
    seen = materialize(seen, "occupation-features")
    # One row per occupation: how many positions and features it has.
    sizes = (occupations.select("job_cate").distinct().join(coded.groupBy("job_cate").agg(F.count(F.lit(1)).alias("positions")), "job_cate", "left")
             .join(seen.groupBy("job_cate").agg(F.sum("n").alias("features")), "job_cate", "left").na.fill(0))
    sizes = materialize(sizes, "occupation-sizes")
    different = seen.agg(F.count_distinct("feature")).first()[0]
    # What each known feature of a position costs every occupation, and what it gains those that were seen with it.
    cost = F.log(F.col("features") + F.lit(doubt * different))
    model = seen.groupBy("feature").agg(F.collect_list(F.struct("job_cate", F.log1p(F.col("n") / doubt).alias("gain"))).alias("gains"))
    model = materialize(model, "occupation-model")
    # Every occupation may compete for a position.
    found = _features(uncoded, requires, max(10, sizes.count())).join(model, "feature").select("pos_code", "gains", F.count(F.lit(1)).over(Window.partitionBy("pos_code")).alias("known"))
    rivals = found.select("pos_code", "known", F.explode("gains").alias("g")).groupBy("pos_code", "known", "g.job_cate").agg(F.sum("g.gain").alias("gain"))
    rivals = rivals.join(sizes, "job_cate").withColumn("score", F.log("positions") + F.col("gain") - F.col("known") * cost)
    best = rivals.groupBy("pos_code").agg(F.max_by("job_cate", F.struct("score", "job_cate")).alias("best"))
    commonest = sizes.select(F.max_by("job_cate", F.struct("positions", "job_cate"))).scalar()
    return uncoded.select("pos_code").join(best, "pos_code", "left").select("pos_code", F.coalesce("best", commonest).alias("suggested_cate"))


def held_back(code: str = "pos_code") -> Column:
    """The positions whose codes don't teach, so that suggestions can be judged by them."""
    return F.right(code, F.lit(1)).isin("0", "1", "2", "3")


def occupation_coding(t: Tables) -> DataFrame:
    """An occupation for every position whose own code is missing, unknown or a
    heading, and for those held back from teaching, whose codes aren't looked at."""
    lowest = leaves(t.job_category.select("job_cate", "parent_cate"), "job_cate", "parent_cate").select("job_cate")
    positions = t.job_position.select("pos_code", "title", "job_cate")
    usable = positions.where(~held_back()).join(lowest, "job_cate", "left_semi")
    rest = positions.join(usable.select("pos_code"), "pos_code", "left_anti").select("pos_code", "title")
    return suggest_occupations(usable, rest, t.requires.select("pos_code", "ks_code"), lowest)


def occupation_coding_job(spark: SparkSession, path: str) -> DataFrame:
    return occupation_coding(Tables.read(spark, path))
