"""Resampling for experiments: Poisson bootstrap, A/A replicates and sampled superiority.

Every random draw is a hash of (seed, arm, unit or draw index, replicate), so results do not
depend on partitioning, task retries or row order. Replicates are generated next to the data
with ``explode(sequence())`` and partially aggregated before the shuffle; draws with replacement
index the units densely per arm without sorting an arm in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import md5_u32, ratio, uniform_from_hash
from ..functions.distributions import poisson_weight
from .experiments import rank_test, welch_from_moments

INDEX_RANGE_BITS = 12


def poisson_bootstrap(units: DataFrame, n: int = 2000, seed: int = 0, groups=None) -> DataFrame:
    """Per arm and replicate 0..n-1: sum(w * likes) / sum(w * views), w ~ Poisson(1) per user.

    w is the inverse-cdf draw at u = (h + 0.5) / 2^32, h being the first 8 hex digits of
    MD5('seed:exp_group:user_id:replicate'). The same weight multiplies likes and views.
    """
    u = units if groups is None else units.where(F.col("exp_group").isin(list(groups)))
    # Each unit becomes n rows: spread the units over a fixed number of tasks first (one row per
    # user moves), so a small, coalesced unit table does not put the whole expansion in one task.
    parts = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reps = u.repartition(parts, "user_id").select("exp_group", "user_id", "likes", "views",
                    F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("replicate"))
    u = uniform_from_hash(md5_u32(F.lit(seed), F.col("exp_group"), F.col("user_id"), F.col("replicate")))
    # The draw is its own column so the hash is computed once, not once per branch of the weight.
    drawn = reps.select("exp_group", "replicate", "likes", "views", u.alias("u"))
    weighted = drawn.select("exp_group", "replicate", poisson_weight(F.col("u")).alias("w"), "likes", "views")
    return (weighted.groupBy("exp_group", "replicate")
            .agg(F.sum(F.col("w") * F.col("likes")).alias("wl"), F.sum(F.col("w") * F.col("views")).alias("wv"))
            .select("exp_group", F.col("replicate").cast("int").alias("replicate"), ratio("wl", "wv").alias("ctr")))


def bootstrap_summary(replicates: DataFrame, a, b) -> DataFrame:
    """Per arm: replicate count, range, 2.5th and 97.5th percentiles (linear interpolation at
    p*(n-1)), and whether the two arms' closed intervals overlap."""
    r = replicates.where(F.col("ctr").isNotNull() & F.col("exp_group").isin([a, b]))
    s = (r.groupBy("exp_group")
         .agg(F.count(F.lit(1)).alias("replicates"), F.min("ctr").alias("min_ctr"), F.max("ctr").alias("max_ctr"),
              F.percentile("ctr", F.array(F.lit(0.025), F.lit(0.975))).alias("_p"))
         .select("exp_group", "replicates", "min_ctr", "max_ctr",
                 F.col("_p")[0].alias("lower"), F.col("_p")[1].alias("upper")))
    both = s.agg(F.max("lower").alias("_lo"), F.min("upper").alias("_hi"), F.count(F.lit(1)).alias("_arms"))
    return (s.crossJoin(F.broadcast(both))
            .withColumn("overlap", (F.col("_arms") == 2) & (F.col("_lo") <= F.col("_hi")))
            .drop("_lo", "_hi", "_arms"))


def bootstrap_difference(replicates: DataFrame, control, treatment) -> DataFrame:
    """Distribution of treatment - control ctr over replicates with both arms non-null."""
    per = (replicates.groupBy("replicate")
           .agg(F.max(F.when(F.col("exp_group") == treatment, F.col("ctr"))).alias("t"),
                F.max(F.when(F.col("exp_group") == control, F.col("ctr"))).alias("c"))
           .where(F.col("t").isNotNull() & F.col("c").isNotNull())
           .select((F.col("t") - F.col("c")).alias("diff")))
    return per.agg(F.count(F.lit(1)).alias("replicates"), F.avg("diff").alias("mean_diff"),
                   F.percentile("diff", F.array(F.lit(0.025), F.lit(0.975))).alias("_p"),
                   F.avg((F.col("diff") > 0).cast("double")).alias("share_positive")) \
              .select("replicates", "mean_diff", F.col("_p")[0].alias("lower"), F.col("_p")[1].alias("upper"),
                      "share_positive")


def dense_index(df: DataFrame, group: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Number the rows of each group 0..n-1 in a fixed pseudo-random order of ``key``.

    Rows are ordered by a 64-bit hash of the key, cut into 2^12 ranges by its top bits. Range
    sizes become offsets on a table of at most 4096 rows per group (broadcast; the group count
    is the caller's small set of arms), and each range is numbered by its own window.
    Returns (indexed rows with ``idx``, sizes per group with ``n``).
    """
    h = F.xxhash64(F.col(key))
    tagged = df.withColumns({"_h": h, "_r": F.shiftright(h, 64 - INDEX_RANGE_BITS)})
    sizes = tagged.groupBy(group, "_r").agg(F.count(F.lit(1)).alias("_c"))
    wr = Window.partitionBy(group).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_r", F.coalesce(F.sum("_c").over(wr), F.lit(0)).alias("_o"))
    wi = Window.partitionBy(group, "_r").orderBy("_h", key)
    indexed = (tagged.join(F.broadcast(offsets), [group, "_r"])
               .withColumn("idx", F.row_number().over(wi) - 1 + F.col("_o"))
               .drop("_h", "_r", "_o"))
    totals = sizes.groupBy(group).agg(F.sum("_c").alias("n"))
    return indexed, totals


def _draw_index(seed, group_col: Column, draw: Column, n: Column) -> Column:
    """Uniform index in [0, n) from a hash of (seed, group, draw)."""
    h = F.pmod(F.xxhash64(F.lit(seed), group_col, draw), F.lit(1 << 53)).cast("double")
    return F.floor((h + 0.5) / float(1 << 53) * n).cast("long")


def resample(values: DataFrame, value: str, group: str, groups, draws: int, seed: int) -> DataFrame:
    """``draws`` rows drawn uniformly with replacement from each group: (group, draw, value)."""
    spark = values.sparkSession
    indexed, totals = dense_index(values, group, "user_id")
    # every draw is repeated for each of the few groups, then given its group's size
    grid = (spark.range(draws).select(F.col("id").alias("draw"), F.explode(F.array(*map(F.lit, groups))).alias(group))
            .join(F.broadcast(totals), group))
    picks = grid.select(group, "draw", _draw_index(seed, F.col(group), F.col("draw"), F.col("n")).alias("idx"))
    return picks.join(indexed.select(group, "idx", value), [group, "idx"]).select(group, "draw", value)


def aa_resample_tests(units: DataFrame, a, b, n_tests: int = 10000, size: int = 500, seed: int = 0,
                      value: str = "ctr") -> DataFrame:
    """``n_tests`` replicates, each a Welch test on ``size`` values drawn with replacement from
    each arm. Draw d belongs to replicate d // size."""
    vals = units.where(F.col(value).isNotNull() & F.col("exp_group").isin([a, b]))
    drawn = resample(vals, value, "exp_group", [a, b], n_tests * size, seed) \
        .withColumn("replicate", (F.col("draw") / size).cast("int"))
    v = F.col(value)
    ina, inb = F.col("exp_group") == a, F.col("exp_group") == b
    m = (drawn.groupBy("replicate")
         .agg(F.count_if(ina).alias("n_a"), F.count_if(inb).alias("n_b"),
              F.avg(F.when(ina, v)).alias("mean_a"), F.avg(F.when(inb, v)).alias("mean_b"),
              F.var_samp(F.when(ina, v)).alias("var_a"), F.var_samp(F.when(inb, v)).alias("var_b")))
    return welch_from_moments(m).select("replicate", "t", "dof", "p_value")


def aa_false_positive_rate(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Replicates with a p-value, those with p <= alpha, and their share in percent."""
    return (tests.agg(F.count("p_value").alias("n_tests"),
                      F.count_if(F.col("p_value") <= alpha).alias("false_positives"))
            .withColumn("fpr", F.try_divide(100.0 * F.col("false_positives"), F.col("n_tests").cast("double"))))


def sampled_prob_superiority(units: DataFrame, a, b, draws: int = 10000, seed: int = 0,
                             value: str = "ctr") -> DataFrame:
    """Share of ``draws`` random (a, b) pairs, drawn with replacement, where a's value is larger."""
    vals = units.where(F.col(value).isNotNull() & F.col("exp_group").isin([a, b]))
    drawn = resample(vals, value, "exp_group", [a, b], draws, seed)
    pairs = (drawn.groupBy("draw")
             .agg(F.max(F.when(F.col("exp_group") == a, F.col(value))).alias("va"),
                  F.max(F.when(F.col("exp_group") == b, F.col(value))).alias("vb")))
    return pairs.agg(F.count(F.lit(1)).alias("draws"),
                     F.avg((F.col("va") > F.col("vb")).cast("double")).alias("p"))


def draw_sample_pairs(units: DataFrame, n_tests: int = 10000, size: int = 500, seed: int = 0) -> DataFrame:
    """Two samples per replicate, a and b, each of ``size`` units drawn with replacement from all units with a ctr.

    One row per replicate, sample and unit drawn: replicate, in_b, draws (how often), likes, views.
    """
    pool = (units.where(F.col("ctr").isNotNull())
            .select(F.lit(0).alias("pool"), F.struct("exp_group", "user_id").alias("unit"), "likes", "views"))
    indexed, totals = dense_index(pool, "pool", "unit")
    draw = F.col("id")
    picks = (units.sparkSession.range(2 * n_tests * size).crossJoin(F.broadcast(totals))  # one row: the size of the pool
             .groupBy(F.floor(draw / (2 * size)).cast("int").alias("replicate"), (F.floor(draw / size) % 2 == 1).alias("in_b"),
                      _draw_index(seed, F.col("pool"), draw, F.col("n")).alias("idx"))
             .agg(F.count(F.lit(1)).alias("draws")))
    return picks.join(indexed.select("idx", "likes", "views"), "idx").select("replicate", "in_b", "draws", "likes", "views")


def _sample_moments(samples: DataFrame) -> DataFrame:
    """Per replicate and sample: its ctr (g) and means and covariances of what the tested metrics are made of."""
    parts = {"ctr": F.col("likes") / F.col("views"), "x": F.col("likes") / (F.col("views") + F.col("alpha")),
             "y": F.col("alpha") / (F.col("views") + F.col("alpha")), "likes": F.col("likes").cast("double"), "views": F.col("views").cast("double")}
    pairs = [("ctr", "ctr"), ("x", "x"), ("x", "y"), ("y", "y"), ("likes", "likes"), ("likes", "views"), ("views", "views")]
    w, n = F.col("draws"), F.col("n")
    sums = samples.groupBy("replicate", "in_b").agg(
        F.sum(w).alias("n"), *(F.sum(w * v).alias(f"s_{k}") for k, v in parts.items()),
        *(F.sum(w * parts[a] * parts[b]).alias(f"s_{a}_{b}") for a, b in pairs))

    def covariance(a: str, b: str) -> Column:
        return (F.col(f"s_{a}_{b}") - F.col(f"s_{a}") * F.col(f"s_{b}") / n) / (n - 1)

    return sums.select("replicate", "in_b", "n", (F.col("s_likes") / F.col("s_views")).alias("g"),
                       *((F.col(f"s_{k}") / n).alias(k) for k in parts), *(covariance(a, b).alias(f"{a}_{b}") for a, b in pairs))


def calibration_tests(samples: DataFrame, lifts=(0.0, 0.25), alpha: float = 5.0) -> DataFrame:
    """p-values of four tests of sample a (control) against b, for each replicate and each lift of the likes in b.

    ctr, smoothed ctr and linearized likes are linear in likes and views once the samples' ctrs are known, so all Welch
    tests of a replicate follow from one aggregate. For the rank test a window orders the drawn values of a replicate,
    which are at most twice the sample size.
    """
    moments = _sample_moments(samples.withColumn("alpha", F.lit(float(alpha))))
    both = moments.groupBy("replicate").agg(*(
        F.max(F.when(F.col("in_b") == in_b, F.struct(*moments.columns[2:]))).alias(side) for side, in_b in (("a", False), ("b", True))))
    both = both.withColumn("lift", F.explode(F.array(*map(F.lit, lifts))))
    up = 1 + F.col("lift")

    def linear(side: str, scale: Column, first: str, second: str, factor: Column) -> tuple[Column, Column]:
        """Mean and variance of scale * first + factor * second in one sample."""
        m = F.col(side)
        noise = scale * scale * m[f"{first}_{first}"] + factor * factor * m[f"{second}_{second}"]
        variance = noise + 2 * scale * factor * m[f"{first}_{second}"]
        # what rounding leaves of a variance of nothing is no variance
        square = scale * scale * m[first] * m[first] + factor * factor * m[second] * m[second]
        return scale * m[first] + factor * m[second], F.when(variance > 1e-13 * square, variance).otherwise(0.0)

    one, none = F.lit(1.0), F.lit(0.0)
    a_ctr = F.col("a.g")
    metrics = {
        "ctr_welch": [(F.col("a.ctr"), F.col("a.ctr_ctr")), (up * F.col("b.ctr"), up * up * F.col("b.ctr_ctr"))],
        "smoothed_welch": [linear("a", one, "x", "y", a_ctr), linear("b", up, "x", "y", up * F.col("b.g"))],
        "linearized_welch": [linear("a", one, "likes", "views", -a_ctr), linear("b", up, "likes", "views", -a_ctr)],
    }
    rows = both.select("replicate", "lift", F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"), F.inline(F.array(*(
        F.struct(F.lit(test).alias("test"), mean_a.alias("mean_a"), mean_b.alias("mean_b"),
                 F.greatest(var_a, none).alias("var_a"), F.greatest(var_b, none).alias("var_b"))
        for test, ((mean_a, var_a), (mean_b, var_b)) in metrics.items()))))
    welch = welch_from_moments(rows).select("test", "lift", "replicate", "p_value")

    by = ["lift", "replicate"]
    lifted = samples.withColumn("lift", F.explode(F.array(*map(F.lit, lifts))))
    value = F.col("likes") * F.when(F.col("in_b"), up).otherwise(1.0) / F.col("views")
    counts = lifted.groupBy(*by, value.alias("value")).agg(
        F.sum(F.when(F.col("in_b"), 0).otherwise(F.col("draws"))).alias("cx"), F.sum(F.when(F.col("in_b"), F.col("draws")).otherwise(0)).alias("cy"))
    below = Window.partitionBy(*by).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranks = rank_test(counts.withColumn("below_cy", F.coalesce(F.sum("cy").over(below), F.lit(0))), "less", by)
    return welch.unionByName(ranks.select(F.lit("ctr_mann_whitney").alias("test"), *by, "p_value"))


def rejection_rates(tests: DataFrame, lifts=(0.0, 0.25), level: float = 0.05) -> DataFrame:
    """Per test and lift: replicates with a p-value, those with p <= level, and their share in percent (NULL for none)."""
    names = ("ctr_welch", "smoothed_welch", "linearized_welch", "ctr_mann_whitney")
    every = tests.sparkSession.createDataFrame([(name, float(lift)) for name in names for lift in lifts], "test string, lift double")
    found = tests.groupBy("test", "lift").agg(F.count("p_value").alias("n_tests"), F.count_if(F.col("p_value") <= level).alias("rejected"))
    return (every.join(found, ["test", "lift"], "left").na.fill(0, ["n_tests", "rejected"])
            .withColumn("rate", ratio(100 * F.col("rejected"), "n_tests")))
