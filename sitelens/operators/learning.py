"""Models learned from crawl data with Spark ML.

Both models are linear on log-scaled page-weight features (plus, for the
classifier, detected technologies as a binary bag of apps).  Feature building
and training run as distributed Spark jobs; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions import lab
from sitelens.functions.urls import origin_of_home_page
from sitelens.operators.quantiles import values_at_ranks
from sitelens.session import materialize
from sitelens.sources.schemas import BYTE_COLUMNS
from sitelens.sources.tables import Sources

NUMERIC_FEATURES = ["reqTotal", *BYTE_COLUMNS]


def _numeric_features(prefix: str = "f_") -> list[Column]:
    """log(1 + x) of each count column, 0 when null, plus a null indicator."""
    cols = []
    for name in NUMERIC_FEATURES:
        cols.append(F.coalesce(F.log1p(F.col(name).cast("double")), F.lit(0.0)).alias(f"{prefix}{name}"))
        cols.append(F.col(name).isNull().cast("double").alias(f"{prefix}{name}_missing"))
    return cols


def _feature_names(prefix: str = "f_") -> list[str]:
    return [n for name in NUMERIC_FEATURES for n in (f"{prefix}{name}", f"{prefix}{name}_missing")]


def _cdn_stages() -> list:
    return [
        StringIndexer(inputCol="cdn_name", outputCol="cdn_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["cdn_idx"], outputCols=["cdn_vec"], handleInvalid="keep"),
    ]


def split_by_key_order(examples: DataFrame, key: str, test_fraction_percent: int = 20):
    """Train and test sets: the test set is the last ``floor(p * n)`` rows in ascending key order.

    Keys must be unique.  The boundary key is found with a distributed rank
    search (no task sorts all examples) and comes back as one value.
    """
    n = examples.count()
    n_test = n * test_fraction_percent // 100
    if n_test == 0:
        return examples, examples.limit(0)
    target = [("boundary", lambda _n: F.lit(n - n_test))]
    boundary = values_at_ranks(examples.select(key), [], key, target).first()["_v"]
    return examples.where(F.col(key) <= F.lit(boundary)), examples.where(F.col(key) > F.lit(boundary))


# -- fast-site classifier -------------------------------------------------------------

def fast_site_examples(sources: Sources, crawl_date: str = "2019_12_01", month: str = "201912") -> DataFrame:
    """One row per origin: home-page features of ``crawl_date`` and the fast-paint label of ``month``."""
    pages = sources.summary_pages.where(
        (F.col("crawl_date") == crawl_date) & (F.col("client") == "mobile")).withColumn(
        "origin", origin_of_home_page("url")).where(F.col("origin").isNotNull())
    first = pages.groupBy("origin").agg(F.min("pageid").alias("pageid"))
    page = pages.join(first, ["origin", "pageid"])
    paint = (sources.metrics_summary.where((F.col("yyyymm") == month) & F.col("fast_fcp").isNotNull())
             .groupBy("origin").agg(F.sum("fast_fcp").alias("_fast")))
    tech = (sources.technologies.where((F.col("crawl_date") == crawl_date) & (F.col("client") == "mobile"))
            .groupBy("url").agg(F.array_distinct(F.collect_list("app")).alias("apps")))
    return (page.join(paint, "origin").join(tech, "url", "left")
            .select("origin", *_numeric_features(), F.coalesce("cdn", F.lit("none")).alias("cdn_name"),
                    F.coalesce("apps", F.array().cast("array<string>")).alias("apps"),
                    (F.col("_fast") >= 0.5).cast("double").alias("label")))


def fast_site_classifier(sources: Sources, crawl_date: str = "2019_12_01", month: str = "201912") -> DataFrame:
    """Probability that an origin's users mostly get a fast first paint, for the held-out origins."""
    # Stored once so the split, the feature fits and the training iterations reuse it.
    examples = materialize(fast_site_examples(sources, crawl_date, month), "fast-site-examples").persist()
    train, test = split_by_key_order(examples, "origin")
    apps = train.select(F.explode("apps")).distinct().count()
    assembler = VectorAssembler(inputCols=[*_feature_names(), "cdn_vec", "apps_vec"], outputCol="features")
    model = Pipeline(stages=[
        *_cdn_stages(),
        CountVectorizer(inputCol="apps", outputCol="apps_vec", binary=True, minDF=1.0, vocabSize=max(apps, 1)),
        assembler,
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]).fit(train)
    scored = model.transform(test).select("origin", vector_to_array("probability")[1].alias("probability"))
    # Store the predictions so the cached examples can be released.
    predictions = materialize(scored, "fast-site-predictions")
    examples.unpersist()
    return predictions


# -- performance regression -----------------------------------------------------------

def performance_examples(sources: Sources) -> DataFrame:
    """Mobile lab rows with a complete report and numeric performance, joined to unique page summaries."""
    p = F.col("_p")
    lh = sources.lighthouse.where(F.col("client") == "mobile").select(
        "crawl_date", "client", "url", "fetched_at",
        lab.parse_report("report", categories=lab.category_paths()).alias("_p"))
    lh = lh.select("crawl_date", "client", "url", "fetched_at", lab.complete(p).alias("complete"),
                   lab.hundredfold(lab.category_score(p, "performance")).alias("label"))
    lh = lh.where(F.col("complete") & F.col("label").isNotNull()).drop("complete")
    keys = ["crawl_date", "client", "url"]
    once = (sources.summary_pages.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == 1).select(*keys))
    pages = sources.summary_pages.join(once, keys, "left_semi").select(
        *keys, *_numeric_features(), F.coalesce("cdn", F.lit("none")).alias("cdn_name"))
    return lh.join(pages, keys)


def performance_score_regression(sources: Sources, test_crawl: str = "2019_12_01") -> DataFrame:
    """Predicted 100 x performance for the test crawl, from a model trained on earlier crawls."""
    examples = materialize(performance_examples(sources), "performance-examples").persist()
    train = examples.where(F.col("crawl_date") < test_crawl)
    test = examples.where(F.col("crawl_date") == test_crawl)
    model = Pipeline(stages=[
        *_cdn_stages(),
        VectorAssembler(inputCols=[*_feature_names(), "cdn_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ]).fit(train)
    scored = model.transform(test).select("crawl_date", "url", "fetched_at",
                                          F.col("prediction").alias("predicted"))
    predictions = materialize(scored, "performance-predictions")
    examples.unpersist()
    return predictions
