"""Rerank title search hits by click probability, estimated with logistic regression."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titlebridge.functions.text import TITLE_ANALYZER
from titlebridge.functions.titles import in_content_namespace
from titlebridge.operators.joins import prepare_for_skew_join
from titlebridge.operators.translations import SOURCE_PAGE_KEY, join_source_pages
from titlebridge.operators.usage import get_relevance_labels
from titlebridge.scratch import materialize_with_count
from titlebridge.sources.files import FileSystemClient
from titlebridge.sources.outputs import publish
from titlebridge.sources.schemas import LINK_KEY


def add_hit_features(hits: DataFrame, pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return title search hits with a ``traits`` array of match-quality and page features."""
    title_terms = TITLE_ANALYZER.terms("title")
    query_terms = TITLE_ANALYZER.terms("query_text")
    features = [
        1 / F.col("hit_rank"),
        F.col("score") - F.max("score").over(Window.partitionBy("query_id")),
        title_terms == query_terms,
        F.lower("title") == F.lower("query_text"),
        in_content_namespace(),
        F.col("namespace_id") % 2 == 1,
        F.col("is_redirect"),
        F.log1p("page_len"),
        F.log1p("links"),
        F.col("links") > 0,
        F.col("target_title").isNotNull(),
    ]
    return (
        join_source_pages(hits, pages, "namespace_id", "is_redirect", "page_len")
        .join(
            prepare_for_skew_join(
                links.groupBy(*SOURCE_PAGE_KEY).agg(F.count("*").alias("links"))
            ),
            SOURCE_PAGE_KEY,
            "left",
        )
        .join(links, LINK_KEY, "left")
        .select(
            "query_id",
            *SOURCE_PAGE_KEY,
            "hit_rank",
            F.array(
                *(
                    F.coalesce(feature.cast("double"), F.lit(0.0))
                    for feature in features
                )
            ).alias("traits"),
        )
    )


def _with_features(
    hits: DataFrame, popularity: DataFrame, own_picks: Column
) -> DataFrame:
    """Build ``features`` from ``traits`` and the page's click count, excluding ``own_picks`` to avoid label leakage."""
    other_picks = F.coalesce("picks", F.lit(0)) - own_picks
    features = array_to_vector(F.array_append("traits", F.log1p(other_picks)))
    return hits.join(popularity, SOURCE_PAGE_KEY, "left").withColumn(
        "features", features
    )


def train(hits: DataFrame, picks: DataFrame, folder: str) -> None:
    """Train on :func:`add_hit_features` rows of requests with a clicked hit, and save the model to a new folder."""
    labelled = hits.join(
        get_relevance_labels(picks).withColumn("label", F.lit(1)),
        ["query_id", *SOURCE_PAGE_KEY],
        "left",
    )
    judged = labelled.withColumn(
        "judged", F.max("label").over(Window.partitionBy("query_id"))
    )
    examples, num_examples = materialize_with_count(
        judged.dropna(subset=["judged"]).fillna(0, ["label"])
    )
    pick_counts = (
        examples.filter(F.col("label") == 1)
        .groupBy(*SOURCE_PAGE_KEY)
        .agg(F.count("*").alias("picks"))
    )
    popularity = publish(pick_counts, f"{folder}/popularity")
    if num_examples:
        regression = LogisticRegression(regParam=1e-4, maxIter=30, family="binomial")
        regression.fit(_with_features(examples, popularity, F.col("label"))).save(
            f"{folder}/regression"
        )


class Reranker:
    """Reranks hits using a model saved by :func:`train`. Keeps the search order if there was no training data."""

    def __init__(self, spark: SparkSession, folder: str):
        self._popularity = spark.read.parquet(f"{folder}/popularity")
        path = f"{folder}/regression"
        self._regression = (
            LogisticRegressionModel.load(path)
            if FileSystemClient(spark).exists(path)
            else None
        )

    def rerank(self, hits: DataFrame) -> DataFrame:
        """Rank each request's :func:`add_hit_features` rows and return the new position as ``learned_rank``."""
        order = [F.col("hit_rank")]
        if self._regression:
            hits = self._regression.transform(
                _with_features(hits, self._popularity, F.lit(0))
            )
            order.insert(0, vector_to_array("rawPrediction")[1].desc())
        learned_rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(*order)
        )
        return hits.select(
            "query_id", "page_id", "hit_rank", learned_rank.alias("learned_rank")
        )
