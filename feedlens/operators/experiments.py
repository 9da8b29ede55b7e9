"""A/B experiment metrics and tests, computed from sufficient statistics in Spark.

User-level rows never leave the executors: every test aggregates to counts, sums and variances
(or, for rank tests, counts per distinct value) and evaluates its p-value on the resulting small
rows. Each test takes optional ``by`` columns so that one job can test many segments, days or
replicates at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import age_band, as_date, count_action, gender_label, md5_u32, ratio, time_in_days, utc_date
from ..functions.distributions import chi_square_sf, normal_cdf, normal_sf, student_t_two_sided
from ..sources.workspace import checkpointed

WELCH_COLUMNS = ["n_a", "n_b", "mean_a", "mean_b", "t", "dof", "p_value"]
RANGES = 256


def experiment_units(feed: DataFrame, start, end, groups=(1, 2)) -> DataFrame:
    """Per (exp_group, user_id) over the inclusive dates [start, end]: likes, views, ctr.

    ctr is NULL for users with no views; they stay in the output.
    """
    rows = feed.where(time_in_days("time", start, as_date(end) + dt.timedelta(days=1))
                      & F.col("exp_group").isin(list(groups)))
    return (rows.groupBy("exp_group", "user_id")
            .agg(count_action("like").alias("likes"), count_action("view").alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def user_ctr(feed: DataFrame, start, end) -> DataFrame:
    """Per user over the inclusive dates [start, end], whatever the arm: ctr, NULL without views."""
    rows = feed.where(time_in_days("time", start, as_date(end) + dt.timedelta(days=1)))
    return rows.groupBy("user_id").agg(ratio(count_action("like"), count_action("view")).alias("ctr"))


def group_ctr(units: DataFrame, by=()) -> DataFrame:
    """Per arm: users, summed likes and views, and ctr = sum(likes) / sum(views)."""
    return (units.groupBy(*by, "exp_group")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("likes").cast("long").alias("likes"),
                 F.sum("views").cast("long").alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def welch_from_moments(m: DataFrame) -> DataFrame:
    """Welch statistic, degrees of freedom and two-sided p-value from n, mean and var per arm."""
    qa = F.col("var_a") / F.col("n_a")
    qb = F.col("var_b") / F.col("n_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.col("var_a") > 0) | (F.col("var_b") > 0))
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(qa + qb))
    dof = F.when(ok, (qa + qb) * (qa + qb) / (qa * qa / (F.col("n_a") - 1) + qb * qb / (F.col("n_b") - 1)))
    out = m.withColumns({"t": t, "dof": dof})
    return out.withColumn("p_value", student_t_two_sided(F.col("t"), F.col("dof")))


def welch_ttest(df: DataFrame, value: str, a, b, group: str = "exp_group", by=()) -> DataFrame:
    """Two-sided unequal-variance t-test of ``value`` between arms a and b; NULL values ignored.

    t, dof and p_value are NULL when an arm has fewer than two values or both variances are 0.
    """
    v = F.col(value)
    ina, inb = (F.col(group) == a) & v.isNotNull(), (F.col(group) == b) & v.isNotNull()
    m = (df.where(F.col(group).isin([a, b])).groupBy(*by)
         .agg(F.count_if(ina).alias("n_a"), F.count_if(inb).alias("n_b"),
              F.avg(F.when(ina, v)).alias("mean_a"), F.avg(F.when(inb, v)).alias("mean_b"),
              F.var_samp(F.when(ina, v)).alias("var_a"), F.var_samp(F.when(inb, v)).alias("var_b")))
    return welch_from_moments(m).select(*by, *WELCH_COLUMNS)


def smoothed_ctr(units: DataFrame, alpha: float = 5.0, by=()) -> DataFrame:
    """(likes + alpha * G) / (views + alpha), G being the ctr of the user's own arm."""
    g = group_ctr(units, by).select(*by, "exp_group", F.col("ctr").alias("_g"))
    return (units.join(F.broadcast(g) if not by else g, [*by, "exp_group"])
            .withColumn("smoothed_ctr", (F.col("likes") + alpha * F.col("_g")) / (F.col("views") + alpha))
            .drop("_g"))


def smoothed_ttest(units: DataFrame, a, b, alpha: float = 5.0) -> DataFrame:
    s = smoothed_ctr(units.where(F.col("exp_group").isin([a, b])), alpha)
    return welch_ttest(s, "smoothed_ctr", a, b)


def linearized_likes(units: DataFrame, control, by=()) -> DataFrame:
    """likes - G * views for every unit, G being the control arm's ctr (sum likes / sum views)."""
    g = (group_ctr(units.where(F.col("exp_group") == control), by)
         .select(*by, F.col("ctr").alias("_g")))
    joined = units.join(g, list(by)) if by else units.crossJoin(F.broadcast(g))
    return joined.withColumn("linearized_likes", F.col("likes") - F.col("_g") * F.col("views")).drop("_g")


def linearized_ttest(units: DataFrame, control, treatment, by=()) -> DataFrame:
    pair = units.where(F.col("exp_group").isin([control, treatment]))
    return welch_ttest(linearized_likes(pair, control, by), "linearized_likes", control, treatment, by=by)


def ratio_delta_ttest(units: DataFrame, control: int, treatment: int) -> DataFrame:
    """Delta-method test of sum(likes) / sum(views) between two arms: one row.

    A unit deviates from its arm's ratio by (likes - ratio * views) / mean(views); the variance of these
    deviations is that of the ratio. t, dof and p_value are NULL when an arm has fewer than two units or no
    views, or when no unit deviates.
    """
    pair = units.where(F.col("exp_group").isin([control, treatment]))
    arms = pair.groupBy("exp_group").agg(F.sum("likes").alias("_likes"), F.sum("views").alias("_views"), F.avg("views").alias("_mean"))

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    # the products are exact, so units that all share one ratio have no variance at all
    off = exact("likes") * exact("_views") - exact("_likes") * exact("views")
    scored = (pair.join(F.broadcast(arms), "exp_group")
              .withColumns({"_ratio": ratio("_likes", "_views"), "_off": ratio(off, F.col("_mean") * F.col("_views"))}))
    a, b = F.col("exp_group") == control, F.col("exp_group") == treatment
    m = scored.agg(F.count_if(a).alias("n_a"), F.count_if(b).alias("n_b"),
                   F.max(F.when(a, F.col("_ratio"))).alias("mean_a"), F.max(F.when(b, F.col("_ratio"))).alias("mean_b"),
                   F.var_samp(F.when(a, F.col("_off"))).alias("var_a"), F.var_samp(F.when(b, F.col("_off"))).alias("var_b"))
    return welch_from_moments(m).select(
        F.lit(control).alias("control"), F.lit(treatment).alias("treatment"), F.col("n_a").alias("n_control"),
        F.col("n_b").alias("n_treatment"), F.col("mean_a").alias("ratio_control"), F.col("mean_b").alias("ratio_treatment"),
        "t", "dof", "p_value")


def cuped_ttest(units: DataFrame, before: DataFrame, control: int, treatment: int) -> DataFrame:
    """Welch test of ctr less what the ctr of an earlier period (``before``: user_id, ctr) explains: one row.

    theta is the slope of ctr on the earlier ctr over both arms' users that have one. Users without it keep
    their ctr, as do all when fewer than two have it or it never varies (theta is NULL). variance_ratio
    compares the squared standard error with that of the plain test.
    """
    pair = (units.where(F.col("exp_group").isin([control, treatment]) & F.col("ctr").isNotNull())
            .join(before.select("user_id", F.col("ctr").alias("_x")), "user_id", "left"))
    known = pair.where(F.col("_x").isNotNull()).agg(
        F.avg("_x").alias("_m"), F.when(F.min("_x") < F.max("_x"), F.try_divide(F.covar_samp("_x", "ctr"), F.var_samp("_x"))).alias("theta"))
    adjusted = F.col("ctr") - F.coalesce(F.col("theta") * (F.col("_x") - F.col("_m")), F.lit(0.0))
    a, b = F.col("exp_group") == control, F.col("exp_group") == treatment

    def variance(of_a: str, of_b: str) -> Column:
        return F.try_divide(F.col(of_a), F.col("n_a")) + F.try_divide(F.col(of_b), F.col("n_b"))

    m = (pair.crossJoin(F.broadcast(known)).withColumn("_adjusted", adjusted)
         .agg(F.count_if(a).alias("n_a"), F.count_if(b).alias("n_b"), F.max("theta").alias("theta"),
              *[f(F.when(arm, F.col(c))).alias(name) for f, c, arm, name in (
                  (F.avg, "_adjusted", a, "mean_a"), (F.avg, "_adjusted", b, "mean_b"),
                  (F.var_samp, "_adjusted", a, "var_a"), (F.var_samp, "_adjusted", b, "var_b"),
                  (F.var_samp, "ctr", a, "_plain_a"), (F.var_samp, "ctr", b, "_plain_b"))]))
    return welch_from_moments(m).select(
        F.lit(control).alias("control"), F.lit(treatment).alias("treatment"), F.col("n_a").alias("n_control"),
        F.col("n_b").alias("n_treatment"), "theta", F.col("mean_a").alias("mean_control"),
        F.col("mean_b").alias("mean_treatment"), "t", "dof", "p_value",
        F.try_divide(variance("var_a", "var_b"), variance("_plain_a", "_plain_b")).alias("variance_ratio"))


def holm_adjusted(tests: DataFrame, p_value: str = "p_value", order=()) -> DataFrame:
    """Adds p_adjusted: Holm's correction over all non-null p-values of a small table of tests; NULL stays NULL."""
    tested = Window.partitionBy(F.col(p_value).isNull())
    ordered = tested.orderBy(p_value, *order)
    steps = (F.count(F.lit(1)).over(tested) - F.row_number().over(ordered) + 1) * F.col(p_value)
    return (tests.withColumn("_step", steps)
            .withColumn("p_adjusted", F.when(F.col(p_value).isNotNull(), F.least(F.lit(1.0), F.max("_step").over(ordered))))
            .drop("_step"))


def experiment_segments(feed: DataFrame, start, end, control: int, treatment: int) -> DataFrame:
    """The ctr test within each OS, source, gender label and age band, Holm-corrected over all segments.

    A user counts in each segment with the rows made there. Rows are first summed per user and attributes,
    so only these sums are spread over the four dimensions.
    """
    rows = feed.where(time_in_days("time", start, as_date(end) + dt.timedelta(days=1))
                      & F.col("exp_group").isin([control, treatment]))
    sums = (rows.groupBy("exp_group", "user_id", "os", "source", gender_label("gender").alias("gender"), age_band("age").alias("age"))
            .agg(count_action("like").alias("likes"), count_action("view").alias("views")))
    segments = F.stack(F.lit(4), *[c for d in ("os", "source", "gender", "age") for c in (F.lit(d), F.coalesce(F.col(d), F.lit("unknown")))])
    units = (sums.select("exp_group", "user_id", "likes", "views", segments.alias("dimension", "value"))
             .groupBy("dimension", "value", "exp_group", "user_id").agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
             .withColumn("ctr", ratio("likes", "views")))
    tests = welch_ttest(units, "ctr", control, treatment, by=["dimension", "value"])
    return holm_adjusted(tests, order=["dimension", "value"]).select(
        "dimension", "value", F.col("n_a").alias("n_control"), F.col("n_b").alias("n_treatment"),
        F.col("mean_a").alias("mean_control"), F.col("mean_b").alias("mean_treatment"), "t", "p_value", "p_adjusted")


def exclusive_cumsum(counts: DataFrame, value: str, cols: list[str], by=(), ranges: int = RANGES) -> DataFrame:
    """For each row (one per distinct ``value`` within ``by``), add ``below_<c>``: the sum of ``c``
    over rows with a strictly smaller value.

    No single task sorts all values: values are cut into ``ranges`` ordered ranges on approximate
    quantiles, each range is summed with a window of its own, and range totals are turned into
    offsets on a table of at most ``ranges`` rows per group.
    """
    by = list(by)
    splits = counts.groupBy(*by).agg(
        F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 10000).alias("_splits"))
    v = F.col(value)
    # Without ``by`` the split table is one row; with it, one row per group, left to the planner.
    tagged = counts.join(splits, by) if by else counts.crossJoin(F.broadcast(splits))
    tagged = tagged.withColumn("_range", F.size(F.filter("_splits", lambda s: s < v))).drop("_splits")
    totals = tagged.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    wr = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_range", *[F.coalesce(F.sum(f"_t_{c}").over(wr), F.lit(0)).alias(f"_o_{c}")
                                            for c in cols])
    wv = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(offsets, [*by, "_range"])
    return out.select(*counts.columns, *[
        (F.coalesce(F.sum(c).over(wv), F.lit(0)) + F.col(f"_o_{c}")).alias(f"below_{c}") for c in cols])


def _value_counts(df: DataFrame, value: str, group: str, x, y, by) -> DataFrame:
    v = F.col(value)
    return (df.where(v.isNotNull() & F.col(group).isin([x, y]))
            .groupBy(*by, value)
            .agg(F.count_if(F.col(group) == x).alias("cx"), F.count_if(F.col(group) == y).alias("cy")))


def mann_whitney(df: DataFrame, value: str, x, y, alternative: str = "less", group: str = "exp_group",
                 by=()) -> DataFrame:
    """Mann-Whitney U test of x against y with mid-ranks for ties and the tie-corrected normal
    approximation with continuity correction.

    U = sum over distinct values of cx * (By + cy / 2), By being the y values below the value.
    """
    by = list(by)
    return rank_test(exclusive_cumsum(_value_counts(df, value, group, x, y, by), value, ["cy"], by), alternative, by)


def rank_test(counts: DataFrame, alternative: str = "less", by=()) -> DataFrame:
    """The test of ``mann_whitney`` from one row per distinct value: cx, cy and below_cy."""
    c = (F.col("cx") + F.col("cy")).cast("double")
    s = (counts.groupBy(*by)
         .agg(F.sum("cx").alias("n_x"), F.sum("cy").alias("n_y"),
              F.sum(F.col("cx") * (F.col("below_cy") + F.col("cy") / 2.0)).alias("u"),
              F.sum(c * c * c - c).alias("_ties")))
    nx, ny = F.col("n_x").cast("double"), F.col("n_y").cast("double")
    n = nx + ny
    sigma = F.sqrt(nx * ny / 12.0 * ((n + 1) - F.col("_ties") / (n * (n - 1))))
    mu = nx * ny / 2.0
    if alternative == "less":
        z = (F.col("u") - mu + 0.5) / sigma
    elif alternative == "greater":
        z = (F.col("u") - mu - 0.5) / sigma
    else:
        z = (F.greatest(F.col("u"), nx * ny - F.col("u")) - mu - 0.5) / sigma
    z = F.when((n > 1) & (sigma > 0), z)
    s = s.withColumn("z", z)
    if alternative == "less":
        p = normal_cdf(F.col("z"))
    elif alternative == "greater":
        p = normal_sf(F.col("z"))
    else:
        p = F.least(F.lit(1.0), 2.0 * normal_sf(F.col("z")))
    return s.withColumn("p_value", p).select(*by, "n_x", "n_y", F.col("u").cast("double").alias("u"), "z", "p_value")


def prob_superiority(df: DataFrame, value: str, a, b, group: str = "exp_group", by=()) -> DataFrame:
    """Exact share of (a, b) pairs with a's value strictly greater; ties count as not greater."""
    by = list(by)
    counts = exclusive_cumsum(_value_counts(df, value, group, a, b, by), value, ["cy"], by)
    s = counts.groupBy(*by).agg(F.sum("cx").alias("n_a"), F.sum("cy").alias("n_b"),
                                F.sum(F.col("cx") * F.col("below_cy")).alias("_wins"))
    return s.select(*by, "n_a", "n_b",
                    F.when((F.col("n_a") > 0) & (F.col("n_b") > 0),
                           F.col("_wins").cast("double") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("p"))


def histogram(df: DataFrame, value: str, groups, group: str = "exp_group", bins: int = 100) -> DataFrame:
    """Equal-width counts per group on edges shared by all groups; empty bins give n = 0.

    Bin i is [lower, upper) and the last bin also holds the maximum. When every value is equal
    all of them fall in bin 0.
    """
    spark = df.sparkSession
    vals = df.where(F.col(value).isNotNull() & F.col(group).isin(list(groups))).select(group, F.col(value).alias("v"))
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins

    def edge(i):
        return F.col("lo") + i * width

    raw = F.when(F.col("hi") > F.col("lo"), F.floor((F.col("v") - F.col("lo")) / width)).otherwise(0)
    b0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")
    b1 = (F.when((b0 > 0) & (F.col("v") < edge(b0)), b0 - 1)
          .when((b0 < bins - 1) & (F.col("v") >= edge(b0 + 1)) & (F.col("hi") > F.col("lo")), b0 + 1)
          .otherwise(b0))
    counts = (vals.crossJoin(F.broadcast(rng)).select(group, b1.alias("bin"))
              .groupBy(group, "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = (spark.createDataFrame([(g,) for g in groups], f"{group} int")
            .crossJoin(spark.range(bins).select(F.col("id").cast("int").alias("bin")))
            .crossJoin(F.broadcast(rng)))
    return (grid.join(counts, [group, "bin"], "left")
            .select(group, "bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def metric_histograms(units: DataFrame, pairs=((1, 2), (0, 3)), alpha: float = 5.0, buckets: int = 50, bins: int = 100) -> DataFrame:
    """Histograms per arm of smoothed and bucket ctr (first pair) and of linearized likes (every pair).

    Each histogram has its own edges, shared by its two arms. One without values has no rows.
    """
    def of(metric: str, values: DataFrame, control: int, treatment: int) -> DataFrame:
        return (histogram(values, metric, [control, treatment], bins=bins).where(F.col("lower").isNotNull())
                .select(F.lit(metric).alias("metric"), F.lit(control).alias("control"), F.lit(treatment).alias("treatment"), "*"))

    def arms(pair) -> DataFrame:
        return units.where(F.col("exp_group").isin(list(pair)))

    out = of("smoothed_ctr", smoothed_ctr(arms(pairs[0]), alpha), *pairs[0])
    out = out.union(of("bucket_ctr", bucket_ctr(arms(pairs[0]), buckets), *pairs[0]))
    for pair in pairs:
        out = out.union(of("linearized_likes", linearized_likes(arms(pair), pair[0]), *pair))
    return out


def auto_histograms(values: DataFrame) -> DataFrame:
    """Histograms per arm, with the number of bins chosen from the data of both arms together.

    ``values`` has one row per unit: metric, a, b (the arms of the histogram), exp_group and value; NULL values are
    ignored. The bins are as many as the narrower of two widths asks for: the range over log2(n) + 1 (Sturges) and
    2 * iqr / n^(1/3) (Freedman-Diaconis), the latter never giving more than 2 * sqrt(n) bins. Quartiles are exact and
    interpolated; they are looked up in cumulated counts per value, so no task holds all values.
    Bin i is [lower, upper) and the last bin also holds the maximum. Empty bins give n = 0, a histogram without values no rows.
    """
    of = ["metric", "a", "b"]
    values = values.where("value is not null and exp_group in (a, b)")
    counts = values.groupBy(*of, "value").agg(F.count(F.lit(1)).alias("_count"))
    sizes = counts.groupBy(*of).agg(F.sum("_count").alias("_n"), F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    placed = exclusive_cumsum(counts, "value", ["_count"], of).join(F.broadcast(sizes), of)
    begin, end = F.col("below__count"), F.col("below__count") + F.col("_count")

    def quartile(p: float) -> Column:
        rank = p * (F.col("_n") - 1)
        below, above = (F.max(F.when((begin <= r) & (r < end), F.col("value"))) for r in (F.floor(rank), F.ceil(rank)))
        return below + F.max(rank - F.floor(rank)) * (above - below)

    n, span = F.col("_n"), F.col("_hi") - F.col("_lo")
    by_spread = F.least(2 * F.sqrt(n), F.coalesce(F.try_divide(span * F.cbrt(n), 2 * F.col("_iqr")), F.lit(float("inf"))))
    by_size = F.length(F.bin(n - 1)) + 1  # log2(n) + 1 rounded up, for n > 1
    # a number that is whole but for rounding must not get one more bin
    bins = F.when(span == 0, 1).otherwise(F.greatest(F.ceil(by_spread * (1 - 1e-12)), by_size)).cast("long")
    # one row for each histogram
    edges = (placed.groupBy(*of, "_n", "_lo", "_hi").agg((quartile(0.75) - quartile(0.25)).alias("_iqr"))
             .select(*of, "_lo", span.alias("_span"), bins.alias("bins")))
    edges = checkpointed(edges)

    def edge(i: Column) -> Column:
        return F.col("_lo") + i * F.col("_span") / F.col("bins")

    v, last = F.col("value"), F.col("bins") - 1
    near = F.when(F.col("_span") > 0, F.least(F.floor((v - F.col("_lo")) * F.col("bins") / F.col("_span")), last)).otherwise(0)
    # rounding can put a value beside an edge on its wrong side
    exact = F.when((F.col("_near") > 0) & (v < edge(F.col("_near"))), F.col("_near") - 1) \
        .when((F.col("_near") < last) & (v >= edge(F.col("_near") + 1)), F.col("_near") + 1).otherwise(F.col("_near"))
    filled = (values.join(F.broadcast(edges), of).withColumn("_near", near)
              .groupBy(*of, "exp_group", exact.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    grid = (edges.withColumn("exp_group", F.explode(F.array("a", "b")))
            .withColumn("bin", F.explode(F.sequence(F.lit(0).cast("long"), last))))
    return (grid.join(filled, [*of, "exp_group", "bin"], "left")
            .select(*of, "exp_group", "bins", "bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def metric_values(units: DataFrame, metric: str, a: int, b: int, alpha: float = 5.0, buckets: int = 50) -> DataFrame:
    """Values of ctr, smoothed_ctr, bucket_ctr or linearized_likes (a as control) of two arms, for ``auto_histograms``."""
    pair = units.where(F.col("exp_group").isin([a, b]))
    found = {"ctr": lambda: pair, "smoothed_ctr": lambda: smoothed_ctr(pair, alpha), "bucket_ctr": lambda: bucket_ctr(pair, buckets),
             "linearized_likes": lambda: linearized_likes(pair, a)}[metric]()
    return found.select(F.lit(metric).alias("metric"), F.lit(a).alias("a"), F.lit(b).alias("b"), "exp_group", F.col(metric).alias("value"))


def user_bucket(user_id: Column, buckets: int) -> Column:
    """Bucket of a user from MD5 of the decimal user id (first 8 hex digits, unsigned)."""
    return F.pmod(md5_u32(user_id), F.lit(buckets)).cast("int")


def bucket_ctr(units: DataFrame, buckets: int = 50) -> DataFrame:
    """Per (arm, bucket): users, summed likes and views, and bucket_ctr as a ratio of sums."""
    return (units.groupBy("exp_group", user_bucket(F.col("user_id"), buckets).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("users"), F.sum("likes").cast("long").alias("likes"),
                 F.sum("views").cast("long").alias("views"))
            .withColumn("bucket_ctr", ratio("likes", "views")))


def bucket_tests(units: DataFrame, control, treatment, buckets: int = 50) -> DataFrame:
    """Welch (control as a) and one-sided rank test (treatment as x, 'less') on bucket ctrs."""
    b = bucket_ctr(units.where(F.col("exp_group").isin([control, treatment])), buckets) \
        .where(F.col("bucket_ctr").isNotNull())
    w = welch_ttest(b, "bucket_ctr", control, treatment).select(
        F.lit("welch").alias("test"), "n_a", "n_b", F.col("t").alias("statistic"), "p_value")
    mw = mann_whitney(b, "bucket_ctr", treatment, control, "less").select(
        F.lit("mann_whitney").alias("test"), F.col("n_x").alias("n_a"), F.col("n_y").alias("n_b"),
        F.col("z").alias("statistic"), "p_value")
    return w.unionByName(mw)


def ab_tests(units: DataFrame, control, treatment, alpha: float = 5.0, buckets: int = 50) -> DataFrame:
    """The five A/B tests of one arm pair, one row per test: test, n_a, n_b, effect, statistic, p_value."""
    pair = units.where(F.col("exp_group").isin([control, treatment]))

    def welch_row(name, df, value):
        return welch_ttest(df, value, control, treatment).select(
            F.lit(name).alias("test"), "n_a", "n_b", (F.col("mean_b") - F.col("mean_a")).alias("effect"),
            F.col("t").alias("statistic"), "p_value")

    rows = [
        welch_row("ctr_welch", pair, "ctr"),
        welch_row("smoothed_welch", smoothed_ctr(pair, alpha), "smoothed_ctr"),
        welch_row("linearized_welch", linearized_likes(pair, control), "linearized_likes"),
        mann_whitney(pair, "ctr", treatment, control, "less").select(
            F.lit("ctr_mann_whitney").alias("test"), F.col("n_x").alias("n_a"), F.col("n_y").alias("n_b"),
            F.lit(None).cast("double").alias("effect"), F.col("z").alias("statistic"), "p_value"),
        welch_row("bucket_welch", bucket_ctr(pair, buckets).where(F.col("bucket_ctr").isNotNull()), "bucket_ctr"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def experiment_scorecard(feed: DataFrame, start, end, pairs=((1, 2), (0, 3)), alpha: float = 5.0,
                         buckets: int = 50) -> DataFrame:
    """All five tests for several (control, treatment) pairs in one table.

    The units of every arm involved are computed once and written to the checkpoint folder
    (one row per arm and user), so the ten tests read them instead of rescanning the log.
    """
    arms = sorted({g for p in pairs for g in p})
    units = checkpointed(experiment_units(feed, start, end, arms))
    out = None
    for control, treatment in pairs:
        t = ab_tests(units, control, treatment, alpha, buckets).select(
            F.lit(control).alias("control"), F.lit(treatment).alias("treatment"), "*")
        out = t if out is None else out.unionByName(t)
    return out


def cumulative_ab_tests(feed: DataFrame, start, end, control, treatment) -> DataFrame:
    """For each day d in [start, end], the CTR and linearized Welch tests on data [start, d].

    Each user's daily counts are expanded to every later ``through`` day and summed there, so
    all days are tested in one aggregation instead of one job per day. A day before the first data
    has its two rows as well, with n = 0 and no statistics.
    """
    s, e = as_date(start), as_date(end)
    rows = feed.where(time_in_days("time", s, e + dt.timedelta(days=1)) & F.col("exp_group").isin([control, treatment]))
    daily = (rows.groupBy("exp_group", "user_id", utc_date("time").alias("day"))
             .agg(count_action("like").alias("likes"), count_action("view").alias("views")))
    units = (daily.select("exp_group", "user_id", "likes", "views",
                          F.explode(F.sequence("day", F.lit(e))).alias("through"))
             .groupBy("through", "exp_group", "user_id")
             .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
             .withColumn("ctr", ratio("likes", "views")))
    ctr = welch_ttest(units, "ctr", control, treatment, by=["through"]).select(
        "through", F.lit("ctr_welch").alias("test"), "n_a", "n_b", "t", "p_value")
    lin = linearized_ttest(units, control, treatment, by=["through"]).select(
        "through", F.lit("linearized_welch").alias("test"), "n_a", "n_b", "t", "p_value")
    days = (feed.sparkSession.range((e - s).days + 1)
            .select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("through"),
                    F.explode(F.array(F.lit("ctr_welch"), F.lit("linearized_welch"))).alias("test")))
    return (days.join(ctr.unionByName(lin), ["through", "test"], "left")
            .fillna(0, ["n_a", "n_b"]).select("through", "test", "n_a", "n_b", "t", "p_value"))


def sample_ratio_check(feed: DataFrame, start, end, groups=(0, 1, 2, 3), shares=None) -> DataFrame:
    """Sample-ratio mismatch check: distinct users per arm over [start, end] against the planned
    shares (equal by default), with the chi-square statistic and its p-value on every row.

    A small p-value means the split itself is broken, so no A/B result on these arms can be read.
    """
    groups = list(groups)
    shares = list(shares) if shares is not None else [1.0 / len(groups)] * len(groups)
    spark = feed.sparkSession
    plan = spark.createDataFrame([(int(g), float(s)) for g, s in zip(groups, shares)], "exp_group int, share double")
    rows = feed.where(time_in_days("time", start, as_date(end) + dt.timedelta(days=1)) & F.col("exp_group").isin(groups))
    users = rows.groupBy("exp_group").agg(F.count_distinct("user_id").alias("users"))
    arms = plan.join(users, "exp_group", "left").select(
        "exp_group", F.coalesce("users", F.lit(0)).cast("long").alias("users"), "share")
    total = arms.agg(F.sum("users").alias("_total"))
    arms = arms.crossJoin(F.broadcast(total)).withColumn("expected", F.col("_total") * F.col("share"))
    stat = arms.agg(F.sum(F.pow(F.col("users") - F.col("expected"), 2) / F.col("expected")).alias("chi2"),
                    (F.count(F.lit(1)) - 1).alias("dof"))
    stat = stat.withColumn("p_value", chi_square_sf(F.col("chi2"), F.col("dof").cast("double")))
    return (arms.crossJoin(F.broadcast(stat))
            .select("exp_group", "users", "share", "expected", "chi2", "dof", "p_value"))
