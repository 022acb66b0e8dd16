"""Test model accuracy on held-out data."""

from collections import Counter, defaultdict
from statistics import mean

from pyspark.sql import functions as F

from tests.odd_wiki import generate_edge_case_tables
from tests.support import (
    create_df,
    rows,
    get_sample_folder,
    create_duckdb_connection,
    write_inputs,
)
from titlebridge.models import language_id, recommender, title_generator
from titlebridge.models.words import get_linked_articles
from titlebridge.queries import learning
from titlebridge.scratch import materialize
from titlebridge.sources import schemas
from titlebridge.sources.inputs import InputTables


def test_language_id_accuracy_on_held_out_titles(spark):
    predictions = rows(
        learning.title_language_model(spark, get_sample_folder("sf0.01"))
    )
    assert mean(lang == predicted for lang, _, predicted in predictions) > 0.8


def test_language_predictions_are_independent_of_block_size(spark, tmp_path):
    examples = [
        ("cs", "Řeka Ohře"),
        ("el", "Οδός"),
        ("fi", "Hyvää päivää"),
        ("ja", "東京"),
        ("ru", "Москва река"),
    ]
    language_id.train(
        create_df(spark, "lang STRING, title STRING", examples), str(tmp_path)
    )
    model = language_id.LanguageIdentifier(spark, str(tmp_path))
    titles = create_df(spark, "title STRING", [(title,) for _, title in examples])
    expected = sorted((title, lang) for lang, title in examples)
    assert (
        rows(model.predict(titles))
        == rows(model.predict(titles, langs_per_block=2))
        == expected
    )


def test_reranking_improves_mean_reciprocal_rank(spark):
    folder = get_sample_folder("sf0.01")
    connection = create_duckdb_connection(folder)
    connection.register("ranked", learning.learned_reranking(spark, folder).toArrow())
    baseline_mrr, reranked_mrr = connection.sql(
        """SELECT avg(1 / hit_rank), avg(1 / learned_rank) FROM (
            SELECT min(hit_rank) AS hit_rank, min(learned_rank) AS learned_rank
            FROM ranked JOIN lookup_picks USING (query_id, page_id) JOIN lookup_requests USING (query_id)
            WHERE lang = source_lang GROUP BY query_id
        )"""
    ).fetchall()[0]
    assert reranked_mrr > baseline_mrr + 0.03
    ranks_sql = "SELECT list_sort(list(hit_rank)), list_sort(list(learned_rank)) FROM ranked GROUP BY query_id"
    assert all(old == new for old, new in connection.sql(ranks_sql).fetchall())


def test_held_out_clicks_do_not_leak_into_reranker_training(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["lookup_picks"] = [
        click for click in tables["lookup_picks"] if click[0] % 5 == 0
    ]
    ranks = rows(
        learning.learned_reranking(spark, write_inputs(tmp_path, **tables)),
        "hit_rank",
        "learned_rank",
    )
    assert ranks and all(old == new for old, new in ranks)


def test_title_matching_accuracy_on_held_out_articles(spark):
    matches = rows(
        learning.learned_title_matching(spark, get_sample_folder("sf0.01")),
        "true_page_id",
        "predicted_page_id",
    )
    assert len(matches) > 200
    assert mean(true_id == predicted_id for true_id, predicted_id in matches) > 0.85


def test_recommender_beats_popularity_baseline_on_held_out_languages(spark):
    folder = get_sample_folder("sf0.01")
    page_langs_sql = "SELECT source_lang, page_id, list(target_lang ORDER BY target_lang) FROM wiki_links GROUP BY ALL"
    observed = {
        (lang, page_id): codes
        for lang, page_id, codes in create_duckdb_connection(folder)
        .sql(page_langs_sql)
        .fetchall()
    }
    held_out = {
        page: codes.pop(page[1] // 5 % len(codes))
        for page, codes in observed.items()
        if page[1] % 5 == 0 and len(codes) >= 5
    }
    recommended = defaultdict(list)
    for lang, page_id, _, code in rows(learning.translation_recommender(spark, folder)):
        recommended[lang, page_id].append(code)
    assert recommended.keys() == held_out.keys()
    assert all(
        len(set(codes) - {page[0], *observed[page]}) == 5
        for page, codes in recommended.items()
    )

    popular = [
        code for code, _ in Counter(sorted(sum(observed.values(), []))).most_common()
    ]
    baseline = {
        page: [code for code in popular if code not in (page[0], *observed[page])][:5]
        for page in held_out
    }
    model_hits, baseline_hits = (
        sum(held_out[page] in codes[page] for page in held_out)
        for codes in (recommended, baseline)
    )
    assert model_hits > baseline_hits


def test_rare_languages_are_recommended_until_candidates_are_exhausted(spark, tmp_path):
    codes = {1: ["de", "en"], 2: ["de", "en", "cs"], 3: ["en", "nan"], 4: ["en"]}
    links = create_df(
        spark,
        schemas.LINKS_SCHEMA,
        [("cs", page_id, code) for page_id in codes for code in codes[page_id]],
    )
    recommender.train(links, str(tmp_path / "model"))
    recommendations = recommender.LanguageRecommender(
        spark, str(tmp_path / "model")
    ).recommend(links.filter("page_id = 4"))
    assert rows(recommendations, "rec_rank", "recommended_lang") == [
        (1, "de"),
        (2, "nan"),
    ]


def test_recommender_uses_cooccurrence_of_long_tail_languages(spark, tmp_path):
    pages = (
        [["en", f"x{i}"] for i in range(2100)] * 9
        + [["rare", "kin"]] * 7
        + [["rare"], ["kin"]]
    )
    links = create_df(
        spark,
        schemas.LINKS_SCHEMA,
        [
            ("cs", page_id, code)
            for page_id, codes in enumerate(pages)
            for code in codes
        ],
    )
    recommender.train(links, str(tmp_path / "model"))
    query_links = links.filter(F.col("page_id") >= len(pages) - 2)
    recommendations = recommender.LanguageRecommender(
        spark, str(tmp_path / "model")
    ).recommend(query_links, k=2)
    assert [code for *_, code in rows(recommendations)] == ["en", "kin", "en", "rare"]


def test_title_generator_beats_copy_baseline_on_edit_distance(spark, tmp_path):
    examples = materialize(
        get_linked_articles(*InputTables(spark, get_sample_folder("sf0.1")).wiki())
    )
    is_held_out = F.col("page_id") % 5 == 0
    title_generator.train(examples.filter(~is_held_out), str(tmp_path))
    test_df = examples.filter(is_held_out).withColumnRenamed(
        "original_title", "source_title"
    )
    proposed = title_generator.TitleGenerator(spark, str(tmp_path)).propose(test_df)
    distances = rows(
        proposed.select(
            *(
                F.levenshtein("translated", title_col)
                for title_col in ("source_title", "proposed_title")
            )
        )
    )
    baseline_distances, model_distances = zip(*distances)
    assert mean(model_distances) < 0.65 * mean(baseline_distances)
    assert model_distances.count(0) > 1.5 * baseline_distances.count(0)
