"""Check shuffle volumes when building and traversing a graph of synthetic titles."""

from tests.support import create_df, rows, get_shuffle_row_counts
from titlebridge.graph import titles
from titlebridge.graph.hops import translation_hops
from titlebridge.languages import MAIN_LANGS
from titlebridge.sources import schemas


def test_first_hop_runs_before_links_are_replicated_per_language(spark, shuffled):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    pages = [
        (lang, page_id, 0, f"Page_{page_id}")
        for lang in MAIN_LANGS
        for page_id in range(50)
    ]
    links = [(lang, page_id, "en", f"Target {page_id}") for lang, page_id, *_ in pages]
    graph = titles.build_title_graph(
        create_df(session, schemas.PAGES_SCHEMA, pages),
        create_df(session, schemas.LINKS_SCHEMA, links),
    )
    actual = translation_hops(graph)
    direct = [
        ("en", f"Target_{page_id}", lang, title, 1) for lang, page_id, _, title in pages
    ]
    indirect = [
        (lang, title, other_lang, title, 2)
        for lang, *_, title in pages
        for other_lang in MAIN_LANGS
        if other_lang != lang
    ]
    assert rows(actual) == sorted(direct + indirect)
    assert max(shuffled + get_shuffle_row_counts(actual)) == len(direct + indirect)


def test_hub_links_skip_sort_and_resolve_to_hub_node_id(spark, shuffled, monkeypatch):
    monkeypatch.setattr(titles, "HUB_LINKS", 100)
    pages = [("cs", page_id, 0, f"Page_{page_id:03d}") for page_id in range(200)] + [
        ("sk", 0, 0, "The_hub")
    ]
    links = [
        ("cs", page_id, lang, "The hub")
        for page_id in range(200)
        for lang in ("en", "sk")
    ]
    links += [("sk", 0, "cs", "Page 007"), ("cs", 999, "en", "Named by no page")]
    wiki = create_df(spark, schemas.PAGES_SCHEMA, pages), create_df(
        spark, schemas.LINKS_SCHEMA, links
    )
    titles._assign_node_ids(*wiki)
    assert max(shuffled) == len(pages) + 4

    graph = titles.build_title_graph(*wiki)
    titles_by_node = {
        node: (lang, title)
        for node, lang, title in rows(graph.nodes, "node", "lang", "title")
    }
    assert list(titles_by_node.values()) == sorted(
        [(lang, title) for lang, *_, title in pages] + [("en", "The_hub")]
    )
    expected = [
        (("cs", title), (lang, "The_hub"), 1)
        for *_, title in pages[:-1]
        for lang in ("en", "sk")
    ]
    expected.append((("sk", "The_hub"), ("cs", "Page_007"), 1))
    assert [
        (titles_by_node[src], titles_by_node[dst], count)
        for src, dst, count in rows(graph.edges)
    ] == expected
