"""Test multi-script search and Unicode normalization against hand-computed cases and a pure-Python reference."""

from collections import Counter, defaultdict
from itertools import pairwise
from unicodedata import normalize

import pyarrow.parquet as pq
import pytest
import regex
from pytest import approx

from tests.plain_search import ReferenceIndex, combined_idf, fold_token, title_terms
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    rows,
    get_sample_folder,
    create_duckdb_connection,
    write_inputs,
)
from titlebridge.functions.scripts import (
    ANY_SCRIPT_ANALYZER,
    BIGRAM_ANALYZER,
    PLAIN_ANALYZER,
    EXTRA_ASCII_FOLDINGS,
    UNSPACED_SCRIPTS,
)
from titlebridge.languages import MAIN_LANGS
from titlebridge.queries import searching, translating
from titlebridge.queries.sql import build_statement
from titlebridge.queries.workspace import create_scratch_store
from titlebridge.sources import schemas
from titlebridge.sources.tables import LINKS, PAGES

# Synthetic wiki data. Pages 4 and 5 are stored with a decomposed accent and a soft hyphen, respectively.
TITLES = ["Tokio", "Radnice_Tokia", "Film", "Žilina", "Kos\u030cice", "Brati\xadslava"]
TITLES += ["Þingvellir", "Hindština", "Bangkok"]
WIKI_TABLES = {
    "wiki_pages": [
        ("cs", page_id, 0, title, False, 1) for page_id, title in enumerate(TITLES)
    ],
    "wiki_links": [
        *[
            ("cs", 0, "ja", "東京"),
            ("cs", 0, "en", "Tokyo"),
            ("cs", 1, "ja", "東京都庁"),
            ("cs", 99, "ja", "京東"),
        ],
        *[
            ("fi", 7, "ja", "東京"),
            ("fi", 7, "en", "Edo"),
            ("sk", 7, "ja", "東京"),
            ("sk", 7, "en", "Tokyo"),
        ],
        *[
            ("cs", 1, "en", ""),
            ("cs", 2, "en", "Film"),
            ("cs", 2, "ja", "カラーフィルム"),
            ("cs", 3, "ja", ""),
        ],
        *[
            ("cs", 7, "hi", "हिन्दी भाषा"),
            ("cs", 6, "hi", "भाष"),
            ("cs", 8, "th", "กรุงเทพมหานคร"),
        ],
    ],
}


def ask(spark, tmp_path, query, requests, *columns):
    request_rows = [(query_id, *request) for query_id, request in enumerate(requests)]
    folder = write_inputs(tmp_path, **WIKI_TABLES, lookup_requests=request_rows * 2)
    return rows(query(spark, folder), "query_id", *columns)


@pytest.mark.parametrize(
    "analyzer, cases",
    [
        (
            ANY_SCRIPT_ANALYZER,
            {
                "東京都庁": "東 京 都 庁",
                "हिन्दी भाषा": "हिन्दी भाषा",
                "ｶﾞｽの火2": "ガス の 火 2",
                "L'E\u0301TÉ": "l'ete",
            },
        ),
        (
            BIGRAM_ANALYZER,
            {
                "東京都": "東 東京 京 京都 都",
                "A型、B": "a 型 b",
                "กรุง": "ก กรุ รุ รุง ง",
                "भाषा": "भाषा",
            },
        ),
        (PLAIN_ANALYZER, {"Z\u030cilina": "zilina", "ﬁ\u200blm the": "film"}),
        (PLAIN_ANALYZER, {"Þórður Ｘ１": "thordur x1", "q\u0307a": "qa"}),
    ],
)
def test_analyzer_produces_expected_terms(spark, analyzer, cases):
    cases = cases | {None: "", "": "", "😀": ""}
    actual = rows(
        create_df(spark, "text STRING", zip(cases)).select(
            "text", analyzer.terms("text")
        )
    )
    assert {text: " ".join(terms) for text, terms in actual} == cases


def test_translation_is_chosen_by_vote_of_linking_pages(spark, tmp_path):
    requests = [
        ("東京", "ja", "en"),
        ("都", "ja", "cs"),
        ("भाषा", "hi", "cs"),
        ("tokyo", "en", "ja"),
    ]
    no_hit_requests = [
        ("東京", "ja", "ja"),
        ("東京", "ja", None),
        ("東京", None, "en"),
        (None, "ja", "en"),
        ("Film", "cs", "en"),
    ]
    columns = "hit_rank", "source_title", "target_title"
    assert ask(
        spark,
        tmp_path,
        translating.translate_any_script,
        requests + no_hit_requests,
        *columns,
    ) == [
        (0, 1, "京東", None),
        (0, 2, "東京", "Tokyo"),
        (0, 3, "東京都庁", None),
        (1, 1, "東京都庁", "Radnice Tokia"),
        (2, 1, "हिन्दी भाषा", "Hindština"),
        (3, 1, "Tokyo", "東京"),
    ]


def test_substring_matches_titles_in_unspaced_scripts(spark, tmp_path):
    requests = [
        ("東京", "ja"),
        ("庁", "ja"),
        ("ﾌｨﾙﾑ", "ja"),
        ("เทพ", "th"),
        ("हिन्दी", "hi"),
        ("東都", "ja"),
        ("हि", "hi"),
    ]
    assert ask(
        spark,
        tmp_path,
        searching.search_title_parts,
        requests,
        "hit_rank",
        "source_title",
    ) == [
        (0, 1, "東京"),
        (0, 2, "東京都庁"),
        (1, 1, "東京都庁"),
        (2, 1, "カラーフィルム"),
        (3, 1, "กรุงเทพมหานคร"),
        (4, 1, "हिन्दी भाषा"),
    ]


UNICODE_VARIANT_QUERIES = [
    "ﬁlm",
    "Z\u030cilina",
    "Košice",
    "Bratislava",
    "ＴＯＫ\u200bＩＯ",
    "thingvellir",
    "film",
    "Brno",
    None,
]


def test_unicode_normalization_recovers_missed_requests(spark, tmp_path):
    requests = [(text, "cs", "en") for text in UNICODE_VARIANT_QUERIES] + [
        ("ﬁlm", "cs", "xx"),
        ("ﬁlm", "en", "cs"),
    ]
    columns = "hit_rank", "source_title", "target_title"
    assert ask(
        spark, tmp_path, translating.recover_unicode_misses, requests, *columns
    ) == [
        (0, 1, "Film", "Film"),
        (1, 1, "Žilina", None),
        (2, 1, TITLES[4], None),
        (3, 1, TITLES[5], None),
        (4, 1, "Tokio", "Tokyo"),
        (5, 1, "Þingvellir", None),
        (7, 0, None, None),
        (8, 0, None, None),
    ]


def test_full_titles_match_on_collation_keys(spark, tmp_path):
    requests = [
        (text, "cs", "en") for text in [*UNICODE_VARIANT_QUERIES, " radnice\xa0 tokia"]
    ] + [("FILM", "cs", None)]
    columns = "page_id", "target_title", "exact"
    assert ask(
        spark, tmp_path, translating.translate_collated_titles, requests, *columns
    ) == [
        (0, 2, "Film", False),
        (1, 3, None, False),
        (2, 4, None, False),
        (3, 5, None, False),
        (4, 0, "Tokyo", False),
        (6, 2, "Film", True),
        (9, 1, "", False),
        (10, 2, None, True),
    ]


@pytest.fixture(
    params=["odd", "sf0.001", pytest.param("sf0.01", marks=pytest.mark.exhaustive)]
)
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else get_sample_folder(request.param)


def load_reference_tables(folder):
    """Return page titles keyed by (wiki, id), link titles keyed by (wiki, id, language), and distinct requests."""

    def read_rows(table_name, *columns):
        return list(
            zip(
                *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    pages = read_rows("wiki_pages", *schemas.PAGE_KEY, "title")
    links = read_rows("wiki_links", *schemas.LINK_KEY, "target_title")
    requests = set(
        read_rows(
            "lookup_requests", "query_id", "query_text", "source_lang", "target_lang"
        )
    )
    return (
        {row[:-1]: row[-1] for row in pages},
        {row[:-1]: row[-1] for row in links},
        sorted(requests),
    )


def tokenize_with_marks(text):
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}_]+(?:[.'’][\p{L}\p{M}\p{N}_]+)*", text)
    return [fold_token(token.lower()) for token in tokens]


def test_exact_collated_hits_match_lookup_without_collation(spark, folder):
    actual = (
        translating.translate_collated_titles(spark, folder)
        .filter("exact")
        .drop("exact")
        .toArrow()
    )
    assert_same_rows(
        actual,
        create_duckdb_connection(folder)
        .sql(build_statement("translate_exact_titles"))
        .to_arrow_table(),
    )


def test_search_title_parts_matches_reference(spark, folder):
    def is_unspaced(char):
        in_script = any(
            regex.match(rf"ー|\p{{{script}}}", char) for script in UNSPACED_SCRIPTS
        )
        return in_script and regex.match(r"[\p{L}\p{Nl}]", char)

    def tokenize(text):
        chars = regex.findall(r"(?s).\p{M}*", normalize("NFKC", text or ""))
        padded_chars = [f" {char} " if is_unspaced(char) else char for char in chars]
        bigrams = [
            "".join(pair) for pair in pairwise(chars) if all(map(is_unspaced, pair))
        ]
        return tokenize_with_marks("".join(padded_chars)) + bigrams

    _, links, requests = load_reference_tables(folder)
    documents_by_lang = defaultdict(dict)
    for (*_, lang), title in links.items():
        documents_by_lang[lang] |= (
            {title: tokenize(title)} if title and lang not in MAIN_LANGS else {}
        )
    assert rows(searching.search_title_parts(spark, folder)) == [
        (query_id, rank, title, approx(score))
        for query_id, text, lang, _ in requests
        for rank, title, score in ReferenceIndex(
            documents_by_lang[lang], combined_idf
        ).best(tokenize(text), all_terms=True)
    ]


def test_translate_any_script_matches_reference(spark, folder):
    def tokenize(text):
        return tokenize_with_marks(
            regex.sub(
                r"[\p{Han}\p{Hiragana}]", r" \g<0> ", normalize("NFKC", text or "")
            )
        )

    pages, links, requests = load_reference_tables(folder)
    linking_pages = defaultdict(lambda: defaultdict(list))
    expected = []
    for (wiki, page_id, lang), title in links.items():
        linking_pages[lang][title].append((wiki, page_id))
    indexes = {
        lang: ReferenceIndex({t: tokenize(t) for t in titles if t}, combined_idf)
        for lang, titles in linking_pages.items()
    }
    for query_id, text, source, target in requests:
        is_supported = (
            source in indexes
            and source not in MAIN_LANGS
            and target not in (None, source)
        )
        for rank, title, score in (
            indexes[source].best(tokenize(text)) if is_supported else ()
        ):
            votes = Counter(
                (
                    pages.get(page, "").replace("_", " ")
                    if page[0] == target
                    else links.get((*page, target), "")
                )
                for page in linking_pages[source][title]
            )
            translation = min(
                filter(None, votes),
                key=lambda candidate: (-votes[candidate], candidate),
                default=None,
            )
            expected.append((query_id, rank, title, translation, approx(score)))
    assert rows(translating.translate_any_script(spark, folder)) == expected


def test_recover_unicode_misses_matches_reference(spark, folder):
    def normalize_text(text):
        return regex.sub(
            r"\p{M}", "", normalize("NFKC", regex.sub(r"\p{Cf}", "", text or ""))
        )

    def tokenize_and_fold(text):
        return [
            term.translate(str.maketrans(dict(EXTRA_ASCII_FOLDINGS)))
            for term in title_terms(text)
        ]

    def build_indexes(preprocess, tokenize):
        documents_by_lang = defaultdict(dict)
        for page, title in pages.items():
            documents_by_lang[page[0]][page] = tokenize(
                preprocess(title).replace("_", " ")
            )
        return {
            lang: ReferenceIndex(documents)
            for lang, documents in documents_by_lang.items()
        }

    pages, links, requests = load_reference_tables(folder)
    primary_indexes = build_indexes(str, title_terms)
    fallback_indexes = build_indexes(normalize_text, tokenize_and_fold)
    expected = []
    supported_pairs = {(wiki, lang) for wiki, _, lang in links if wiki in MAIN_LANGS}
    for query_id, text, source, target in requests:
        if (source, target) in supported_pairs and not primary_indexes[source].best(
            title_terms(text), all_terms=True
        ):
            expected += [
                (
                    query_id,
                    rank,
                    page[1],
                    pages[page].replace("_", " "),
                    links.get((*page, target)),
                    approx(score),
                )
                for rank, page, score in fallback_indexes[source].best(
                    tokenize_and_fold(normalize_text(text)), all_terms=True
                )
            ] or [(query_id, 0, None, None, None, None)]
    assert rows(translating.recover_unicode_misses(spark, folder)) == expected
