"""Queries that train, save, reload and apply the models.

Queries that hold out a fifth of their examples return the predictions on that test set for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.models import (
    language_id,
    recommender,
    reranker,
    title_generator,
    title_matcher,
)
from titlebridge.models.words import get_linked_articles
from titlebridge.operators.coverage import find_untranslated_articles
from titlebridge.operators.search import search_titles
from titlebridge.operators.translations import SOURCE_PAGE_KEY
from titlebridge.queries import workspace
from titlebridge.queries.searching import get_main_language_requests
from titlebridge.scratch import materialize, new_scratch_path
from titlebridge.sources.inputs import InputTables
from titlebridge.sources.schemas import LINK_KEY

_NUM_FOLDS = 5
_MIN_LINKS_FOR_HOLDOUT = 5


def _is_held_out(split_key: Column) -> Column:
    return split_key % _NUM_FOLDS == 0


def title_language_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language identifier on link titles and predict on a test set split by title length.

    The model is intended for requests that do not specify a source language.
    """
    links = InputTables(spark, sf_dir).links().filter(F.col("target_title") != "")
    examples = links.select(
        F.col("target_lang").alias("lang"), F.col("target_title").alias("title")
    ).distinct()
    is_test = _is_held_out(F.length("title"))
    model_path = new_scratch_path(spark, "model")
    language_id.train(examples.filter(~is_test), model_path)
    predictions = language_id.LanguageIdentifier(spark, model_path).predict(
        examples.filter(is_test)
    )
    scored = examples.filter(is_test).join(predictions, "title")
    return scored.select(
        F.col("lang").alias("target_lang"),
        F.col("title").alias("target_title"),
        "predicted_lang",
    )


def learned_reranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a reranker on click data and rerank the hits of a test set split by request id.

    BM25 only uses title terms, while the model also learns which kinds of page users prefer.
    """
    inputs = InputTables(spark, sf_dir)
    model_path = new_scratch_path(spark, "model")
    hits = search_titles(
        get_main_language_requests(inputs), workspace.title_index(inputs)
    )
    features = materialize(reranker.add_hit_features(hits, *inputs.wiki()))
    is_test = _is_held_out(F.col("query_id"))
    reranker.train(
        features.filter(~is_test), inputs.picks().filter(~is_test), model_path
    )
    return reranker.Reranker(spark, model_path).rerank(features.filter(is_test))


def learned_title_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a title matcher on existing links and predict target pages for a test set split by page id.

    The model only uses titles, so it also applies to articles that have no link yet.
    """
    (pages, links), model_path = InputTables(spark, sf_dir).wiki(), new_scratch_path(
        spark, "model"
    )
    examples = materialize(get_linked_articles(pages, links))
    is_test = _is_held_out(F.col("page_id"))
    test_examples = examples.filter(is_test)
    leakage_keys = test_examples.select(*SOURCE_PAGE_KEY).toDF(
        "target_lang", "target_page_id"
    )
    title_matcher.train(
        examples.filter(~is_test).join(leakage_keys, leakage_keys.columns, "left_anti"),
        model_path,
    )
    matches = title_matcher.TitleMatcher(spark, model_path).match(test_examples, pages)
    return matches.select(
        *LINK_KEY, F.col("target_page_id").alias("true_page_id"), "predicted_page_id"
    )


def translation_recommender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five new target languages for a page based on its existing ones.

    For leave-one-out evaluation, test pages are selected by id among those with enough links. One link per test page
    is excluded from both the training data and the prediction input.
    """
    page_langs = (
        InputTables(spark, sf_dir)
        .links()
        .groupBy(*SOURCE_PAGE_KEY)
        .agg(F.sort_array(F.collect_set("target_lang")).alias("langs"))
    )
    is_test = _is_held_out(F.col("page_id")) & (
        F.size("langs") >= _MIN_LINKS_FOR_HOLDOUT
    )
    held_out_lang = F.get(
        "langs",
        F.pmod(F.expr(f"page_id DIV {_NUM_FOLDS}"), F.size("langs")).cast("int"),
    )
    train_langs = F.when(is_test, F.array_remove("langs", held_out_lang)).otherwise(
        F.col("langs")
    )
    train_links = materialize(
        page_langs.select(
            *SOURCE_PAGE_KEY,
            is_test.alias("tested"),
            F.explode(train_langs).alias("target_lang"),
        )
    )
    model_path = new_scratch_path(spark, "model")
    recommender.train(train_links, model_path)
    return recommender.LanguageRecommender(spark, model_path).recommend(
        train_links.filter(F.col("tested"))
    )


def learned_title_generation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a candidate title for each main language an article has no translation in.

    Words are translated, falling back to transliteration, using mappings learned from linked titles. ``confidence``
    tells translators how reliable each candidate is.
    """
    (pages, links), model_path = InputTables(spark, sf_dir).wiki(), new_scratch_path(
        spark, "model"
    )
    title_generator.train(get_linked_articles(pages, links), model_path)
    untranslated = find_untranslated_articles(pages, links).withColumnRenamed(
        "title", "source_title"
    )
    return title_generator.TitleGenerator(spark, model_path).propose(untranslated)
