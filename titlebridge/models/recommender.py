"""Recommend new languages for a page based on the languages it already links to.

Most co-occurrence between two languages is explained by heavily linked pages having both. A language's baseline score
is therefore its expected frequency among pages with the same number of links. Each of the page's languages then adds
a weight for the co-occurrence that link count does not explain: the slope of a ridge regression with link count
partialled out.

All parameters are derived from co-occurrence counts. The model is a sparse Spark table with one weight per pair of
languages that share a page, and pages are scored by joining against it.
"""

from math import inf

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titlebridge.functions.keys import digest
from titlebridge.operators.coverage import compute_language_cooccurrence
from titlebridge.operators.joins import prepare_for_skew_join
from titlebridge.operators.ranking import top_k_per_group
from titlebridge.operators.translations import SOURCE_PAGE_KEY
from titlebridge.scratch import run_concurrently, materialize, materialize_with_metrics
from titlebridge.session import repartition_for_parallelism
from titlebridge.sources.outputs import write_folder

# A page's languages are correlated, so each weight is scaled down to avoid double counting.
_DAMPING = 0.3


def train(links: DataFrame, folder: str, ridge_penalty: float = 50.0) -> None:
    """Train on the key columns of all ``links`` and save the model to a new folder."""
    cooccurrence, total = materialize_with_metrics(
        compute_language_cooccurrence(links), F.sum("shared_pages")
    )
    languages = cooccurrence.groupBy(F.col("lang_a").alias("lang")).agg(
        F.max("shared_pages").alias("pages"),
        (F.sum("shared_pages") / total).alias("rate"),
    )
    pairs = cooccurrence.filter(F.col("lang_a") != F.col("lang_b"))
    for side in "ab":
        pairs = pairs.join(
            languages.toDF(*(f"{name}_{side}" for name in languages.columns)),
            f"lang_{side}",
        )
    covariance = F.col("shared_pages") - total * F.col("rate_a") * F.col("rate_b")
    variance = F.col("pages_a") - total * F.col("rate_a") ** 2
    weight = _DAMPING * covariance / (variance + ridge_penalty)
    weights = pairs.select("lang_a", "lang_b", weight).toDF("given", "lang", "weight")
    ranked = languages.withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("rate"), "lang"))
    )
    run_concurrently(
        links.sparkSession,
        lambda: write_folder(weights, f"{folder}/weights"),
        lambda: write_folder(ranked.drop("pages"), f"{folder}/languages"),
    )


class LanguageRecommender:
    """Recommends languages for pages using a model saved by :func:`train`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._weights = spark.read.parquet(f"{folder}/weights")
        self._languages = spark.read.parquet(f"{folder}/languages")

    def recommend(self, links: DataFrame, k: int = 5) -> DataFrame:
        """Return the top ``k`` languages for each page in ``links``, excluding its own and those already linked.

        Pages of the same wiki with the same linked languages share a profile, which is scored only once.
        """
        pages = links.groupBy(*SOURCE_PAGE_KEY).agg(
            F.sort_array(F.collect_set("target_lang")).alias("langs")
        )
        pages = materialize(
            pages.withColumns(
                {"profile": digest("source_lang", "langs"), "size": F.size("langs")}
            )
        )
        profiles = repartition_for_parallelism(
            pages.drop("page_id").distinct(), "profile"
        )
        profile_key = ["profile", "size"]
        pair_weights = profiles.select(
            *profile_key, F.explode("langs").alias("given")
        ).join(self._weights, "given")
        lang_weights = materialize(
            pair_weights.groupBy(*profile_key, "lang").agg(
                F.sum("weight").alias("weight")
            )
        )
        # A language with no weight can only outrank more frequent ones that are excluded or have a negative weight.
        negative_counts = lang_weights.groupBy(*profile_key).agg(
            F.count_if(F.col("weight") < 0).alias("doubted")
        )
        ranks = F.explode(
            F.sequence(F.lit(1), F.col("size") + 1 + F.col("doubted") + k)
        ).alias("place")
        candidate_ranks = (
            profiles.join(negative_counts, profile_key, "left")
            .fillna(0)
            .select(*profile_key, ranks)
        )
        frequent_langs = candidate_ranks.join(self._languages, "place")
        excluded = profiles.select(
            *profile_key,
            F.explode(F.array_append("langs", F.col("source_lang"))),
            F.lit(-inf),
        )
        all_weights = lang_weights.union(
            frequent_langs.select(*profile_key, "lang", F.lit(0.0))
        ).union(excluded)
        candidates = all_weights.groupBy(*profile_key, "lang").agg(
            F.sum("weight").alias("weight")
        )
        candidates = candidates.filter(F.col("weight") > -inf)
        score = F.round(F.col("size") * F.col("rate") + F.col("weight"), 9)
        top_langs = top_k_per_group(
            candidates.join(self._languages, "lang"),
            ["profile"],
            [score.desc(), "lang"],
            k,
            "rec_rank",
        )
        recommendations = pages.join(prepare_for_skew_join(top_langs), "profile")
        return recommendations.select(
            *SOURCE_PAGE_KEY, "rec_rank", F.col("lang").alias("recommended_lang")
        )
