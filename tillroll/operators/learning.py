"""Learned models with Spark MLlib: rating prediction, recommendations,
customer segments and a seasonal revenue forecast.

Features are built with DataFrame operations from the cleaned and
deduplicated tables; models are fitted with MLlib's distributed
estimators (linear regression, ALS, k-means). Splits between training and
held-out rows are decided per key by a seeded hash, so they are
reproducible whatever the partitioning.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import as_of_literal, nulls_for_na_tokens, parse_iso_timestamp, strip, whole_days_between
from tillroll.functions.dates import DEFAULT_AS_OF, ntz_literal
from tillroll.operators.ranking import count_smaller
from tillroll.session import checkpoint_root, materialize

HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 17
EPOCH = dt.datetime(1970, 1, 1)


def holdout_flag(key: str, fraction: float = HOLDOUT_FRACTION, seed: int = SPLIT_SEED):
    """True for the keys of the held-out set: a seeded hash of the key."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    u = F.abs(h % F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))
    return u < F.lit(fraction)


def rating_examples(reviews_once: DataFrame, first_catalogue_row: DataFrame, customers_dedup: DataFrame) -> DataFrame:
    """Labelled reviews (rating within 1..5) with their product, category,
    price band and reviewer age group; nothing from the rating or text."""
    labels = reviews_once.where(F.col("rating").between(1, 5)).select("review_id", "product_id", "customer_id", "rating")
    products = first_catalogue_row.select("product_id", "category", "price_category")
    ages = customers_dedup.select("customer_id", "age_group")
    df = labels.join(products, "product_id", "left").join(ages, "customer_id", "left")
    return df.select(
        "review_id", "rating",
        F.coalesce(F.col("product_id").cast("string"), F.lit("none")).alias("product"),
        F.coalesce(F.col("category"), F.lit("none")).alias("category"),
        F.coalesce(F.col("price_category"), F.lit("none")).alias("price_band"),
        F.coalesce(F.col("age_group"), F.lit("none")).alias("age_group"),
    )


# Candidate ridge penalties, tried against the plain training mean.
RIDGE_GRID: tuple[float, ...] = (0.01, 0.1, 1.0)
CV_FOLDS = 3


def _fold(key: str, folds: int, seed: int):
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed + 1)), F.lit(folds)).cast("int")


FACTORS = ("category", "price_band", "age_group")


def _ridge_effects(train: DataFrame, grid: tuple[float, ...]) -> tuple[DataFrame, DataFrame]:
    """Ridge regressions of the rating on one-hot products and levels, for each ``fit`` and each penalty of ``grid``.

    The solution is exact and takes no iterations: a product's effect follows from
    its sums once the levels' effects are known. So grouped sums take the products,
    however many, out of the equations, and a small system over the levels remains.
    Penalties count as in MLlib's LinearRegression without standardization. Returns
    the effects per fit (a map by level) and those per fit and product; each effect
    is an array with one value per penalty.
    """
    spark, each = train.sparkSession, range(len(grid))
    sizes = train.groupBy("fit").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("rating").alias("std")).collect()
    penalties = spark.createDataFrame([(r.fit, [p * r.n / (r.std or 1.0) for p in grid]) for r in sizes], "fit int, penalty array<double>")
    per_level = train.select("fit", "product", "rating", F.explode("levels").alias("level")).groupBy("fit", "product", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("y"))
    whole = lambda c: F.max(F.when(F.col("level") == "", F.col(c)))  # every review has the intercept's level
    products = materialize(per_level.groupBy("fit", "product").agg(
        F.collect_list(F.struct("level", "n", "y")).alias("has"), whole("n").alias("rows"), whole("y").alias("total"),
    ).join(F.broadcast(penalties), "fit"))
    shrunk = lambda value: [F.sum(value / (F.col("rows") + F.col("penalty")[j])).alias(f"s{j}") for j in each]

    one = products.select("*", F.explode("has").alias("a"))
    right = one.groupBy("fit", "a.level").agg(F.sum("a.y").alias("y"), *shrunk(F.col("a.n") * F.col("total"))).collect()
    taken = one.select("*", F.explode("has").alias("b")).groupBy("fit", F.col("a.level").alias("i"), F.col("b.level").alias("j")).agg(
        *shrunk(F.col("a.n") * F.col("b.n"))).collect()
    cells = train.groupBy("fit", "levels").count().select("fit", "count", "levels", F.explode("levels").alias("i"))
    shared = cells.select("fit", "count", "i", F.explode("levels").alias("j")).groupBy("fit", "i", "j").agg(F.sum("count").alias("n")).collect()

    solved = []
    for fit, penalty in ((r.fit, r.penalty) for r in penalties.collect()):
        at = {r.level: k for k, r in enumerate(r for r in right if r.fit == fit)}
        effects = []
        for j in each:
            left, y = np.diag([0.0 if level == "" else penalty[j] for level in at]), np.zeros(len(at))
            for r in (r for r in shared if r.fit == fit):
                left[at[r.i], at[r.j]] += r.n
            for r in (r for r in taken if r.fit == fit):
                left[at[r.i], at[r.j]] -= r[f"s{j}"]
            for r in (r for r in right if r.fit == fit):
                y[at[r.level]] = r.y - r[f"s{j}"]
            effects.append(np.linalg.solve(left, y))
        solved.append((fit, {level: [float(e[k]) for e in effects] for level, k in at.items()}))
    by_level = spark.createDataFrame(solved, "fit int, by_level map<string, array<double>>")
    explained = lambda j: F.aggregate("has", F.lit(0.0), lambda sum_, h: sum_ + h["n"] * F.col("by_level")[h["level"]][j])
    by_product = products.join(F.broadcast(by_level), "fit").select(
        "fit", "product", F.array(*[(F.col("total") - explained(j)) / (F.col("rows") + F.col("penalty")[j]) for j in each]).alias("by_product"))
    return by_level, by_product


def _ridge_prediction(j: int):
    """The prediction with the ``j``-th penalty; what was not seen in training has no effect."""
    known = F.aggregate("levels", F.lit(0.0), lambda sum_, level: sum_ + F.coalesce(F.try_element_at("by_level", level)[j], F.lit(0.0)))
    return known + F.coalesce(F.col("by_product")[j], F.lit(0.0))


def rating_prediction(examples: DataFrame, grid: tuple[float, ...] = RIDGE_GRID, folds: int = CV_FOLDS) -> DataFrame:
    """Predict the held-out reviews' ratings from one-hot features.

    Ridge regressions with several penalties and the plain training mean are
    compared by k-fold cross-validation on the training reviews; the winner,
    fitted on all training reviews, predicts. When the features carry no signal
    the mean wins, and predictions fall back to it. Predictions are clipped
    to 1..5.
    """
    levels = F.array(F.lit(""), *[F.concat(F.lit(f"{c}="), F.col(c)) for c in FACTORS])
    flagged = materialize(examples.select(
        "review_id", "rating", "product", levels.alias("levels"),
        _fold("review_id", folds, SPLIT_SEED).alias("_fold"), holdout_flag("review_id").alias("_held_out"),
    ))
    train = flagged.where(~F.col("_held_out"))
    test = flagged.where(F.col("_held_out"))
    # Fit k leaves out fold k; the last one has all training reviews.
    fits = train.withColumn("fit", F.explode(F.array(*[F.lit(k) for k in range(folds + 1)]))).where("fit <> _fold")
    by_level, by_product = _ridge_effects(fits, grid)

    def scored(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(by_level), "fit").join(by_product, ["fit", "product"], "left")

    clipped = lambda value: F.least(F.greatest(value, F.lit(1.0)), F.lit(5.0))
    error = lambda value: F.coalesce(F.sum((clipped(value) - F.col("rating")) ** 2), F.lit(0.0))
    means = fits.groupBy("fit").agg(F.avg("rating").alias("mean"))
    checked = scored(train.withColumn("fit", F.col("_fold"))).join(F.broadcast(means), "fit")
    sse_mean, *sse = checked.agg(error(F.col("mean")), *[error(_ridge_prediction(j)) for j in range(len(grid))]).first()
    best = min(range(len(grid)), key=lambda j: sse[j])
    if sse[best] < sse_mean:
        return scored(test.withColumn("fit", F.lit(folds))).select("review_id", "rating", clipped(_ridge_prediction(best)).alias("predicted"))
    mean = train.agg(F.avg("rating")).first()[0]
    return test.select("review_id", "rating", clipped(F.lit(float(mean))).alias("predicted"))


def purchase_strength(order_items_dedup: DataFrame, orders_latest: DataFrame, reviews_once: DataFrame) -> DataFrame:
    """Implicit preference per (customer, product): units bought plus a
    bonus from the customer's rating of the product (centred at 3 stars)."""
    buys = (
        order_items_dedup.where(F.col("product_id").isNotNull())
        .join(orders_latest.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    rated = (
        reviews_once.where(F.col("customer_id").isNotNull() & F.col("rating").between(1, 5))
        .groupBy("customer_id", "product_id").agg(F.avg("rating").alias("_rating"))
    )
    both = buys.join(rated, ["customer_id", "product_id"], "full")
    strength = F.coalesce(F.col("_lines"), F.lit(0)) + F.coalesce(F.col("_rating") - 3, F.lit(0))
    return both.select("customer_id", "product_id", F.greatest(strength, F.lit(0.1)).alias("strength"))


_INT_MAX = 2**31 - 1


def _dense_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """Map ``col`` to ``out``: the id itself when it fits 32 bits, else its
    dense rank among distinct ids (computed with range-split windows)."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if bounds["lo"] is not None and bounds["lo"] >= 0 and bounds["hi"] <= _INT_MAX:
        return df.withColumn(out, F.col(col).cast("int"))
    ranks = count_smaller(df.select(col).distinct(), col, out, distinct=True)
    return df.join(ranks.withColumn(out, F.col(out).cast("int")), col)


# Factor rows are multiplied in blocks of this many; one task meets at most ITEMS_A_TASK products.
FACTOR_BLOCK = 2048
ITEMS_A_TASK = 1 << 21


def _factor_blocks(factors: DataFrame, block: int = FACTOR_BLOCK) -> DataFrame:
    """Factor rows (id, features) packed into matrices, each with the length of its longest row."""

    def packed(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                rows = part.column("features").flatten().to_numpy().astype(np.float32).reshape(part.num_rows, -1)
                ids = part.column("id").to_numpy().astype(np.int32)
                values = ([ids.tobytes()], [rows.tobytes()], [float(np.linalg.norm(rows, axis=1).max())])
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["ids", "rows", "longest"])

    return factors.select("id", "features").mapInArrow(packed, "ids binary, rows binary, longest double")


class _Best:
    """The ``n`` best items so far of each user in a block, ties to the smaller item."""

    def __init__(self, ids: bytes, rows: bytes, n: int):
        self.key, self.users, self.n = ids, np.frombuffer(ids, np.int32), n
        self.rows = np.frombuffer(rows, np.float32).reshape(len(self.users), -1)
        self.lengths = np.linalg.norm(self.rows, axis=1)
        self.scores = np.full((len(self.users), n), -np.inf, np.float32)
        self.items = np.full((len(self.users), n), -1, np.int32)

    def meet(self, ids: bytes, rows: bytes, longest: float) -> None:
        """Score a block of items, only for users whom an item of that length could still suit better."""
        near = np.flatnonzero(self.lengths * longest * 1.0001 >= self.scores[:, -1])
        if not len(near):
            return
        items = np.frombuffer(ids, np.int32)
        scores = self.rows[near] @ np.frombuffer(rows, np.float32).reshape(len(items), -1).T
        floor = self.scores[near, -1]
        if len(items) > self.n and np.isneginf(floor).any():
            floor = np.maximum(floor, np.partition(scores, len(items) - self.n, axis=1)[:, len(items) - self.n])
        user, item = np.nonzero(scores >= floor[:, None])
        changed = np.unique(user)
        known = near[changed]
        user_all = np.concatenate([user, np.repeat(changed, self.n)])
        score_all = np.concatenate([scores[user, item], self.scores[known].ravel()])
        item_all = np.concatenate([items[item], self.items[known].ravel()])
        order = np.lexsort((item_all, -score_all, user_all))
        first = order[np.searchsorted(user_all[order], changed)[:, None] + np.arange(self.n)]
        self.scores[known], self.items[known] = score_all[first], item_all[first]

    def found(self) -> pa.RecordBatch:
        full = self.items.ravel() >= 0
        columns = (np.repeat(self.users, self.n), self.items.ravel(), self.scores.ravel())
        return pa.RecordBatch.from_arrays([pa.array(c[full]) for c in columns], names=["user", "item", "score"])


def best_items(user_factors: DataFrame, item_factors: DataFrame, n: int, block: int = FACTOR_BLOCK) -> DataFrame:
    """(user, item, score, rank): the ``n`` items with the greatest inner product for each user, exactly.

    No product exceeds the lengths of its two vectors multiplied. Items come
    longest first, so most blocks of them are passed over once a user has ``n``
    good ones.
    """
    spark = user_factors.sparkSession
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = item_factors.withColumn("_length", length).repartitionByRange(F.desc("_length")).sortWithinPartitions(F.desc("_length"))
    shares = 1 + item_factors.count() // ITEMS_A_TASK
    items = materialize(_factor_blocks(ordered, block).repartition(shares).sortWithinPartitions(F.desc("longest")))
    users = materialize(_factor_blocks(user_factors.repartition(parts), block))
    pairs = users.select("ids", "rows").crossJoin(items.toDF("item_ids", "item_rows", "longest"))

    def scored(batches):
        best = None
        for batch in batches:
            for ids, rows, *block_of_items in zip(*(c.to_pylist() for c in batch.columns)):
                if best is None or best.key != ids:
                    if best is not None:
                        yield best.found()
                    best = _Best(ids, rows, n)
                best.meet(*block_of_items)
        if best is not None:
            yield best.found()

    found = pairs.mapInArrow(scored, "user int, item int, score float")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return found.withColumn("rank", rank).where(F.col("rank") <= n)


def product_recommendations(strength: DataFrame, n: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """Top ``n`` products per customer from an implicit-feedback ALS model.

    ALS needs 32-bit ids; wider ids are mapped to dense ranks and back.
    """
    checkpoint_root(strength.sparkSession)
    data = _dense_ids(_dense_ids(strength, "customer_id", "user"), "product_id", "item")
    users = data.select("user", "customer_id").distinct()
    items = data.select("item", "product_id").distinct()
    als = ALS(
        userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=rank,
        regParam=0.05, alpha=10.0, maxIter=10, seed=seed, coldStartStrategy="drop",
        checkpointInterval=5,
    )
    model = als.fit(data.select("user", "item", "strength"))
    recs = best_items(model.userFactors, model.itemFactors, n)
    return recs.join(users, "user").join(items, "item").select(
        "customer_id", "rank", "product_id", F.col("score").cast("double").alias("score")
    )


def customer_segments(one_per_customer: DataFrame, k: int = 5, seed: int = 11, as_of: dt.datetime | None = None) -> DataFrame:
    """k-means segments on log recency, log frequency and log spend (scaled)."""
    df = one_per_customer.select(
        "customer_id", "order_count", "total_spent",
        whole_days_between(F.col("last_order"), as_of_literal(as_of)).cast("int").alias("recency_days"),
    ).where(F.col("recency_days").isNotNull())
    feats = df.select(
        "*",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0))).alias("_r"),
        F.log1p(F.col("order_count")).alias("_f"),
        F.log1p(F.greatest(F.col("total_spent"), F.lit(0.0))).alias("_m"),
    )
    assembler = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=30)
    model = Pipeline(stages=[assembler, scaler, km]).fit(feats)
    out = model.transform(feats)
    return out.select("customer_id", F.col("segment").cast("int").alias("segment"), "recency_days", "order_count", "total_spent")


def segment_profile(segments: DataFrame) -> DataFrame:
    """Size and mean recency, frequency and spend of each segment."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("order_count").alias("avg_orders"),
        F.avg("total_spent").alias("avg_spent"),
    )


def monthly_revenue_forecast(monthly_sales: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast the next ``horizon`` months: a linear trend on log revenue
    plus a month-of-year effect, fitted by least squares on the history.

    The history has one row per month, so the model is fitted on a small
    table; the months to forecast are generated from the last month seen.
    """
    hist = monthly_sales.where(F.col("total_revenue") > 0).select(
        (F.col("order_year") * 12 + F.col("order_month") - 1).alias("t"),
        "order_month",
        F.log(F.col("total_revenue")).alias("y"),
    )
    month_oh = OneHotEncoder(inputCols=["month_ix"], outputCols=["month_oh"], dropLast=True)
    assembler = VectorAssembler(inputCols=["t_scaled", "month_oh"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="y", regParam=0.0)
    stats = hist.agg(F.min("t").alias("t0"), F.max("t").alias("t1")).first()
    t0, t1 = int(stats["t0"]), int(stats["t1"])
    span = max(t1 - t0, 1)

    def prep(df: DataFrame) -> DataFrame:
        return df.withColumn("t_scaled", (F.col("t") - t0) / F.lit(float(span))).withColumn(
            "month_ix", (F.col("order_month") - 1).cast("double")
        )

    model = Pipeline(stages=[month_oh, assembler, lr]).fit(prep(hist))
    spark = monthly_sales.sparkSession
    future = spark.range(1, horizon + 1).select((F.lit(t1) + F.col("id")).alias("t"))
    future = future.select("t", (F.col("t") % 12 + 1).cast("int").alias("order_month"))
    scored = model.transform(prep(future))
    return scored.select(
        F.floor(F.col("t") / 12).cast("int").alias("order_year"),
        "order_month",
        F.exp("prediction").alias("forecast_revenue"),
    )


def forecast_backtest(monthly_sales: DataFrame, months: int = 12) -> DataFrame:
    """The forecast of the last known months when fitted only on those before them.

    Beside it stands the revenue of the same month a year earlier, the figure that
    a forecast has to beat. Without any revenue before these months there is no
    forecast, and its columns are null.
    """
    keys = ["order_year", "order_month"]
    sales = materialize(monthly_sales.select(*keys, "total_revenue"))
    number = F.col("order_year") * 12 + F.col("order_month")
    held_out = materialize(sales.orderBy(number.desc()).limit(months))  # a handful of months
    history = sales.join(held_out.select(*keys), keys, "left_anti")
    ends = [df.agg(F.max(number)).first()[0] for df in (history.where("total_revenue > 0"), held_out)]
    if None in ends:
        forecast = held_out.select(*keys, F.lit(None).cast("double").alias("forecast_revenue"))
    else:
        forecast = monthly_revenue_forecast(history, horizon=ends[1] - ends[0])
    before = sales.select((F.col("order_year") + 1).alias("order_year"), "order_month", F.col("total_revenue").alias("naive_revenue"))
    error = F.col("forecast_revenue") - F.col("total_revenue")
    found = held_out.join(forecast, keys, "left").join(before, keys, "left")
    return found.select(
        *keys, F.col("total_revenue").alias("actual_revenue"), "forecast_revenue", error.alias("error"),
        F.when(F.col("total_revenue") != 0, error / F.col("total_revenue")).alias("pct_error"), "naive_revenue",
    )


BUYING_HABITS = ("orders", "recent_orders", "last_quarter", "days_since_last", "days_known")


def repurchase_prediction(orders_latest: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """How likely each customer is to buy again within ``days`` of the cut-off, which lies that long before ``as_of``.

    A logistic regression learns from two earlier cut-offs what buying habits say
    about the following weeks: the latest one whose weeks were over at the cut-off,
    and the same time of year. No order placed later has any part in a score. All
    three views of a customer come from one aggregation.
    """
    cut_off = as_of - dt.timedelta(days=days)
    views = {"asked": cut_off, "latest": cut_off - dt.timedelta(days=days), "last_year": cut_off - dt.timedelta(days=364)}
    orders = orders_latest.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select("customer_id", "order_date")

    def habits(name: str, at: dt.datetime):
        placed, now = F.col("order_date"), ntz_literal(at)
        since = lambda n: (placed < now) & (placed >= ntz_literal(at - dt.timedelta(days=n)))
        age = lambda found: F.timestamp_diff("DAY", found, now).cast("double")
        return F.struct(
            F.lit(name).alias("view"),
            F.count_if(placed < now).alias("orders"), F.count_if(since(365)).alias("recent_orders"), F.count_if(since(90)).alias("last_quarter"),
            age(F.max(F.when(placed < now, placed))).alias("days_since_last"), age(F.min(F.when(placed < now, placed))).alias("days_known"),
            F.max((placed >= now) & (placed < ntz_literal(at + dt.timedelta(days=days)))).alias("again"),
        )

    seen = orders.groupBy("customer_id").agg(F.array(*[habits(n, at) for n, at in views.items()]).alias("views"))
    examples = seen.select("customer_id", F.explode("views").alias("v")).select("customer_id", "v.*").where("orders > 0")
    examples = materialize(examples.withColumns({f"log_{c}": F.log1p(F.col(c).cast("double")) for c in BUYING_HABITS}))
    asked, known = examples.where("view = 'asked'"), examples.where("view <> 'asked'").withColumn("label", F.col("again").cast("double"))
    shown = [F.col("customer_id"), F.col("orders").alias("orders_before"), F.col("again").alias("bought_again")]
    share = known.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):  # nothing to tell apart
        return asked.select(*shown, F.lit(0.5 if share is None else share).alias("score"))
    features = VectorAssembler(inputCols=[f"log_{c}" for c in BUYING_HABITS], outputCol="features")
    model = LogisticRegression(regParam=0.001).fit(features.transform(known))
    odds = F.lit(float(model.intercept))
    for name, weight in zip(BUYING_HABITS, model.coefficients):
        odds += F.lit(float(weight)) * F.col(f"log_{name}")
    return asked.select(*shown, (1 / (1 + F.exp(-odds))).alias("score"))


# Records per arrival chunk when ordering one customer's records.
HISTORY_CHUNK_ROWS = 1 << 16


def customer_history(
    customers_in_arrival: DataFrame,
    tracked: tuple[str, ...] = ("email", "city", "country_code"),
    chunk_rows: int = HISTORY_CHUNK_ROWS,
) -> DataFrame:
    """Slowly changing history of customer records (type 2).

    Records of one customer are ordered by arrival (file, row); a record
    starts a new version when any tracked column differs (nulls compared as
    values) from the customer's previous record. Each version is valid from
    its arrival position up to the next version's; the last one is current.

    Orderings are cut into arrival chunks per customer: windows run within
    a (customer, chunk), and each chunk's last record, change count and
    first change are carried across chunks from a small per-chunk summary,
    so a customer id re-exported very many times never fills one window.
    """
    df = customers_in_arrival.withColumn("_chunk", F.floor(F.col("_row") / F.lit(chunk_rows)))
    chunk_key = ["customer_id", "_file", "_chunk"]
    in_chunk = Window.partitionBy(*chunk_key).orderBy("_row")
    by_chunk = Window.partitionBy("customer_id").orderBy("_file", "_chunk")

    last = df.groupBy(*chunk_key).agg(
        F.max_by(F.struct(*[F.col(c) for c in tracked]), F.col("_row")).alias("_last")
    )
    last = last.withColumn("_prev_chunk_last", F.lag("_last").over(by_chunk)).drop("_last")
    df = df.join(last, chunk_key)
    prev_in_chunk = [F.lag(F.col(c)).over(in_chunk) for c in tracked]
    first_in_chunk = F.row_number().over(in_chunk) == 1
    changed = None
    for c, p in zip(tracked, prev_in_chunk):
        prev = F.when(first_in_chunk, F.col(f"_prev_chunk_last.{c}")).otherwise(p)
        term = ~F.col(c).eqNullSafe(prev)
        changed = term if changed is None else changed | term
    starts_history = first_in_chunk & F.col("_prev_chunk_last").isNull()
    df = df.withColumn("_new", starts_history | changed).drop("_prev_chunk_last")
    versions = df.where(F.col("_new"))

    # Version numbers and the next version's position, carried across chunks.
    summary = versions.groupBy(*chunk_key).agg(
        F.count(F.lit(1)).alias("_changes"), F.min("_row").alias("_first_change")
    )
    carried = F.coalesce(F.sum("_changes").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    summary = summary.select(
        *chunk_key, carried.alias("_before"), F.lead("_first_change").over(by_chunk).alias("_next_chunk_change")
    )
    versions = versions.join(summary, chunk_key)
    vorder = Window.partitionBy(*chunk_key).orderBy("_row")
    keep = [c for c in customers_in_arrival.columns if c not in ("customer_id", "_file", "_row")]
    out = versions.select(
        "customer_id",
        (F.col("_before") + F.row_number().over(vorder)).cast("int").alias("version"),
        *keep,
        F.col("_row").alias("valid_from_position"),
        F.coalesce(F.lead("_row").over(vorder), F.col("_next_chunk_change")).alias("valid_to_position"),
    )
    return out.withColumn("is_current", F.col("valid_to_position").isNull())


def dated_customer_history(exports: DataFrame) -> DataFrame:
    """The versions of each customer's record with their validity, from records exported over time.

    A version begins with the first export that shows another email, city or
    country and ends where the next one begins, whatever order the records arrived
    in. Of several records exported at the same moment the first by its columns
    counts. The other columns are those of the export that began the version.
    """
    clean = nulls_for_na_tokens(exports).withColumn("email", strip(F.lower("email")))
    moment = F.timestamp_diff("SECOND", ntz_literal(EPOCH), parse_iso_timestamp("exported_at"))
    others = [c for c in exports.columns if c not in ("customer_id", "exported_at")]
    once = clean.groupBy("customer_id", moment.alias("_row")).agg(F.min(F.struct(*others)).alias("r")).select("customer_id", "_row", "r.*", F.lit("").alias("_file"))
    at = lambda c: F.timestamp_add("SECOND", F.col(c), ntz_literal(EPOCH))
    found = customer_history(materialize(once), chunk_rows=30 * 86_400)
    return found.select("customer_id", "version", *others, at("valid_from_position").alias("valid_from"), at("valid_to_position").alias("valid_to"), "is_current")


def recommendation_hit_rate(
    order_items_dedup: DataFrame,
    orders_latest: DataFrame,
    reviews_once: DataFrame,
    cut: dt.datetime = dt.datetime(2024, 7, 1),
    n: int = 10,
) -> DataFrame:
    """Held-out check of the factor model: fit on purchases and reviews
    before ``cut``, recommend ``n`` products per customer, and measure how
    many customers buy a recommended product on or after ``cut``; the same
    measure for the ``n`` best sellers before ``cut`` is the baseline."""
    cut_lit = ntz_literal(cut)
    dated = orders_latest.where(F.col("order_date").isNotNull())
    before = dated.where(F.col("order_date") < cut_lit)
    after = dated.where(F.col("order_date") >= cut_lit)
    reviews_before = reviews_once.where(F.col("review_date") < cut_lit)
    recs = materialize(product_recommendations(purchase_strength(order_items_dedup, before, reviews_before), n=n))  # read twice below
    lines = order_items_dedup.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    bought_after = (
        lines.join(after.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id"), "order_id")
        .select("customer_id", "product_id").distinct()
    )
    popular = (
        lines.join(before.select("order_id"), "order_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
        .orderBy(F.col("_lines").desc(), F.col("product_id")).limit(n).select("product_id")
    )
    return hit_rates(recs, bought_after, popular).select(ntz_literal(cut).alias("cut"), "*")


def hit_rates(recs: DataFrame, bought_after: DataFrame, popular: DataFrame) -> DataFrame:
    """One row: customers with recommendations who bought anything later,
    and the shares of them who bought a recommended / a popular product."""
    evaluated = recs.select("customer_id").distinct().join(bought_after.select("customer_id").distinct(), "customer_id")
    model_hits = recs.join(bought_after, ["customer_id", "product_id"]).select("customer_id").distinct()
    popular_hits = bought_after.join(popular, "product_id").select("customer_id").distinct()
    flags = (
        evaluated.join(model_hits.withColumn("_m", F.lit(1)), "customer_id", "left")
        .join(popular_hits.withColumn("_p", F.lit(1)), "customer_id", "left")
    )
    return flags.agg(
        F.count(F.lit(1)).alias("customers_evaluated"),
        (F.count("_m") / F.count(F.lit(1))).alias("model_hit_rate"),
        (F.count("_p") / F.count(F.lit(1))).alias("popular_hit_rate"),
    )
