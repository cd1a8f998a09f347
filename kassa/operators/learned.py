"""Models learned from the shop's tables with Spark ML.

Training and scoring run as distributed Spark ML jobs over DataFrames; features are
built with built-in expressions and feature transformers, never collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.dates import as_date
from kassa.operators.best_products import best_new_products
from kassa.operators.near_duplicates import normalize_name, shingles
from kassa.operators.sales import order_totals_from, priced_lines, sales_lines_from
from kassa.session import ensure_checkpoint_dir
from kassa.sources.staging import stage


def _name_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Adds ``terms``: the lower-cased words of the text, its word pairs and the
    3-character shingles of each word, so model codes and units ("24 гб", "850 вт",
    '27"') carry signal even when whole words are new."""
    norm = normalize_name(F.col(text_col))
    words = F.split(norm, " ")
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
        lambda i: F.concat_ws(" ", F.element_at(words, i), F.element_at(words, i + 1)),
    )
    grams = F.flatten(F.transform(words, lambda w: shingles(F.concat(F.lit("^"), w, F.lit("$")))))
    return df.withColumn("terms", F.concat(F.transform(words, lambda w: F.concat(F.lit("w:"), w)),
                                            F.transform(pairs, lambda p: F.concat(F.lit("p:"), p)),
                                            grams))


def category_classifier(products: DataFrame, num_features: int = 1 << 18):
    """A fitted pipeline from a product ``name`` to ``predicted_category``: hashed term
    counts and multinomial naive Bayes, trained on the catalog. Naive Bayes fits in one
    distributed aggregation of term counts per category, so training cost is one pass
    over the catalog however large it grows."""
    train = _name_terms(products.where(F.col("name").isNotNull() & F.col("category").isNotNull()), "name")
    label = StringIndexer(inputCol="category", outputCol="label").fit(train)
    pipeline = Pipeline(
        stages=[
            label,
            HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1),
            IndexToString(inputCol="prediction", outputCol="predicted_category", labels=label.labels),
        ]
    )
    return pipeline.fit(train)


def predict_card_categories(products: DataFrame, cards: DataFrame) -> DataFrame:
    """``page_no, card_no, predicted_category`` for every card with a title, from a model
    trained on the catalog's names and categories. The page's category is not an input."""
    model = category_classifier(products)
    titled = _name_terms(cards.where(F.col("raw_name").isNotNull()).select("page_no", "card_no", "raw_name"), "raw_name")
    return model.transform(titled).select("page_no", "card_no", "predicted_category")


def customer_features(orders_clean: DataFrame, lines: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """Per customer with orders: ``orders``, ``completed_orders``, ``revenue`` (completed),
    ``avg_order_value``, ``days_since_last`` (to ``as_of``) and ``cancel_share``."""
    per_cust = orders_clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "completed").cast("long").alias("completed_orders"),
        F.count_if(F.col("status") == "cancelled").cast("long").alias("_cancelled"),
        F.max("order_date").alias("_last"),
    )
    revenue = (
        order_totals_from(sales_lines_from(orders_clean, lines, products, "completed"))
        .groupBy("customer_id")
        .agg(F.sum("order_total").alias("_rev"))
    )
    return (
        per_cust.where(F.col("customer_id").isNotNull())
        .join(revenue, "customer_id", "left")
        .select(
            "customer_id",
            "orders",
            "completed_orders",
            F.coalesce("_rev", F.lit(0)).cast("double").alias("revenue"),
            (F.coalesce("_rev", F.lit(0)) / F.greatest("completed_orders", F.lit(1))).alias("avg_order_value"),
            F.coalesce(F.datediff(as_date(as_of), F.col("_last")), F.lit(0)).cast("double").alias("days_since_last"),
            (F.col("_cancelled") / F.col("orders")).alias("cancel_share"),
        )
    )


SEGMENT_INPUTS = ("orders", "completed_orders", "revenue", "avg_order_value", "days_since_last", "cancel_share")


def customer_segments(features: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """``customer_id, segment`` and the inputs: k-means clusters over log-scaled,
    standardised spending and ordering measures. Segments are renumbered 0.. by mean
    revenue, highest first, so the numbering is stable across runs."""
    logged = features.select(
        "customer_id",
        *SEGMENT_INPUTS,
        *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"_l_{c}") for c in SEGMENT_INPUTS],
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_l_{c}" for c in SEGMENT_INPUTS], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="_cluster", k=k, seed=seed),
        ]
    )
    scored = pipeline.fit(logged).transform(logged)
    order = (
        scored.groupBy("_cluster")
        .agg(F.avg("revenue").alias("_mean"))
        .select("_cluster", (F.row_number().over(Window.orderBy(F.col("_mean").desc(), "_cluster")) - 1).alias("segment"))
    )
    # ``order`` has at most k rows; it is joined by broadcast.
    return scored.join(F.broadcast(order), "_cluster").select("customer_id", "segment", *SEGMENT_INPUTS)


def purchase_counts(orders_clean: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """``customer_id, product_id, units``: units of each product a customer received in
    completed orders."""
    return (
        sales_lines_from(orders_clean, lines, products, "completed")
        .where(F.col("customer_id").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").cast("double").alias("units"))
    )


INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _dense_ids(df: DataFrame, col: str) -> DataFrame | None:
    """``col, _dense``: the distinct values of ``col`` numbered 0.. when some value does
    not fit a 32-bit integer, else ``None``. Numbering uses ``zipWithIndex``, which
    counts each partition and offsets it, so no task sees all values."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None or (lo >= INT_MIN and hi <= INT_MAX):
        return None
    values = df.select(col).distinct()
    numbered = values.rdd.zipWithIndex().map(lambda r: (r[0][0], r[1]))
    return df.sparkSession.createDataFrame(numbered, f"{col} bigint, _dense bigint").withColumn(
        "_dense", F.col("_dense").cast("int")
    )


def product_recommendations(purchases: DataFrame, k: int = 5, rank: int = 16, seed: int = 0) -> DataFrame:
    """``customer_id, rank, product_id, score``: the ``k`` products with the highest
    implicit-feedback ALS score for each customer, among products the customer has not
    bought yet. Ranks run 1..k by score, ties by product id.

    ALS takes 32-bit ids; when customer or product ids do not fit, they are re-numbered
    densely for training and mapped back in the result.
    """
    purchases = stage(purchases, "purchases")
    maps = {c: _dense_ids(purchases, c) for c in ("customer_id", "product_id")}
    dense = purchases
    for c, m in maps.items():
        if m is not None:
            dense = dense.join(m, c).drop(c).withColumnRenamed("_dense", c)
    recs = _recommend(dense.select("customer_id", "product_id", "units"), k, rank, seed)
    for c, m in maps.items():
        if m is not None:
            back = m.select(F.col("_dense").alias(c), F.col(c).alias("_orig"))
            recs = recs.join(back, c).drop(c).withColumnRenamed("_orig", c)
    if maps["product_id"] is not None:
        # Ties were broken by dense id; re-rank so they are broken by the real id.
        w = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
        recs = recs.withColumn("rank", F.row_number().over(w))
    return recs.select("customer_id", "rank", "product_id", "score")


def _recommend(purchases: DataFrame, k: int, rank: int, seed: int) -> DataFrame:
    ensure_checkpoint_dir(purchases.sparkSession)
    als = ALS(
        userCol="customer_id",
        itemCol="product_id",
        ratingCol="units",
        implicitPrefs=True,
        rank=rank,
        maxIter=10,
        regParam=0.1,
        alpha=10.0,
        seed=seed,
        coldStartStrategy="drop",
        # With a checkpoint, what earlier steps have shuffled is deleted.
        checkpointInterval=2,
    )
    model = als.fit(purchases)
    bought = purchases.select(F.col("customer_id").cast("int"), F.col("product_id").cast("int"))
    fresh = best_new_products(model.userFactors, model.itemFactors, bought, k)
    w = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return (
        fresh.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("customer_id", "rank", "product_id", "score")
    )


def order_features(orders_now: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: ``lines``, ``units``, ``distinct_products``, ``order_total`` (known
    products), ``weekday`` and ``month`` of the order date, plus its current status."""
    per_order = (
        priced_lines(lines, products)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"),
            F.count_distinct("product_id").cast("double").alias("distinct_products"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("order_total"),
        )
    )
    return orders_now.select(F.col("id").alias("order_id"), "customer_id", "order_date", "status").join(
        per_order, "order_id", "left"
    ).select(
        "order_id",
        "status",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("lines", "units", "distinct_products", "order_total")],
        F.dayofweek("order_date").cast("double").alias("weekday"),
        F.month("order_date").cast("double").alias("month"),
    )


RISK_INPUTS = ("lines", "units", "distinct_products", "order_total", "weekday", "month")


def cancellation_risk(features: DataFrame) -> DataFrame:
    """``order_id, cancel_probability`` for every order still processing, from a
    logistic regression trained on finished orders (completed or cancelled)."""
    # Every step of the training and the scoring read them.
    features = stage(features, "order-features")
    finished = features.where(F.col("status").isin("completed", "cancelled")).withColumn(
        "label", (F.col("status") == "cancelled").cast("double")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[*RISK_INPUTS[:4]], outputCol="_num"),
            StandardScaler(inputCol="_num", outputCol="_scaled", withMean=True, withStd=True),
            OneHotEncoder(inputCols=["weekday", "month"], outputCols=["_wd", "_mo"], handleInvalid="keep"),
            VectorAssembler(inputCols=["_scaled", "_wd", "_mo"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(finished)
    open_orders = features.where(F.col("status") == "processing")
    return model.transform(open_orders).select(
        "order_id", vector_to_array("probability")[1].alias("cancel_probability")
    )


def daily_completed_revenue(orders_clean: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """``day, revenue``: completed revenue per order day, days without sales as 0, from
    the first to the last order day."""
    daily = (
        sales_lines_from(orders_clean, lines, products, "completed")
        .groupBy(F.col("order_date").alias("day"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue"))
    )
    span = orders_clean.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(daily, "day", "left").select("day", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def daily_revenue_forecast(daily: DataFrame, horizon: int = 14) -> DataFrame:
    """``day, forecast_revenue`` for the ``horizon`` days after the last day of history.

    A linear regression on a day index and the day of week, fitted with the normal
    equations in one distributed pass; forecasts are clipped at 0.
    """
    first = daily.agg(F.min("day")).first()[0]
    last = daily.agg(F.max("day")).first()[0]
    if first is None:
        return daily.sparkSession.createDataFrame([], "day date, forecast_revenue double")

    def with_inputs(df: DataFrame) -> DataFrame:
        return df.withColumn("t", F.datediff("day", F.lit(first)).cast("double")).withColumn(
            "weekday", F.dayofweek("day").cast("double")
        )

    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["weekday"], outputCols=["_wd"], handleInvalid="keep"),
            VectorAssembler(inputCols=["t", "_wd"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="revenue", solver="normal", regParam=0.0),
        ]
    )
    model = pipeline.fit(with_inputs(daily))
    future = daily.sparkSession.range(1, horizon + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("day"))
    return model.transform(with_inputs(future)).select(
        "day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue")
    )
