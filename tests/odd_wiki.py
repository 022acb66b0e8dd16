"""Generate a small, densely linked wiki of edge cases. All data, including the corrupted dump lines, is synthetic.

Titles are drawn from a few dozen words, so duplicate titles, hubs, cycles, near matches and tied scores occur naturally.
"""

from random import Random

from tests.support import at

WIKI_LANGS = ["cs", "fi", "sk", "et"]
LANG_CODES = [*WIKI_LANGS, "en", "nan", "no", "NULL", "0042", "zh-min-nan", "a/b=c", ""]

WORDS = (
    "Praha praha Práha Prahy Prah Dunaj Dunajec Tatry Tatra Bora vzorec Vzorek Chemický the of Ôn a x 42 3.14 v.k. "
    "L'eau d’Arc Straße Œuvre Łódź İzmir ΟΔΟΣ Москва 東京 𐐀𐐁 cafe\u0301 Ⅳ"
).split()

EDGE_CASE_TITLES = [
    *(
        "",
        "NaN",
        "NULL",
        "0042",
        "!!!",
        "the_of",
        "C:\\",
        '"Q"',
        "a'),(b",
        "50%_&",
        "Bora_Bora_Bora",
        "(7,'en','x')",
    ),
    *(
        ":Praha",
        "Praha:",
        "Star_Wars:_IV",
        "_Praha_",
        "Two words",
        "Tab\there",
        "Lost\ufffdsign~1",
        "_".join(WORDS * 3),
    ),
]

PAGE_IDS = [*range(70), 255, 256, 70_000, 2**40, 2**63 - 1]


def _title(random: Random) -> str:
    if random.random() < 0.15:
        return random.choice(EDGE_CASE_TITLES)
    return "_".join(
        random.choices(
            WORDS, weights=range(len(WORDS), 0, -1), k=random.choice([1, 1, 2, 2, 3])
        )
    )


def _generate_pages(random: Random) -> list[tuple]:
    return [
        (
            lang,
            page_id,
            random.choice([0, 0, 0, 0, 1, 14, -1]),
            _title(random),
            random.random() < 0.1,
            random.randrange(999),
        )
        for lang in WIKI_LANGS
        for page_id in PAGE_IDS
        if random.random() < 0.9
    ]


def _random_title_variant(random: Random, title: str) -> str:
    display_title = title.replace("_", " ")
    variants = [
        title,
        f"Kategorie:{display_title}",
        f"Kat:{display_title}",
        f"{display_title} ",
        display_title[1:],
        display_title.lower(),
        "",
        "Praha",
    ]
    return display_title if random.random() < 0.7 else random.choice(variants)


def _generate_links(random: Random, pages: list[tuple]) -> list[tuple]:
    """Generate language links that usually target the same page id in the other wiki, and sometimes an adjacent id."""
    titles = {(lang, page_id): title for lang, page_id, _, title, *_ in pages}
    links = []
    for lang in WIKI_LANGS:
        for page_id in PAGE_IDS:
            for target_lang in LANG_CODES:
                if random.random() < (
                    0.05
                    if target_lang == lang
                    else 0.7 if target_lang in WIKI_LANGS else 0.3
                ):
                    target_key = (
                        target_lang if target_lang in WIKI_LANGS else "cs"
                    ), page_id + random.choice([0, 0, 0, 0, 1, -1])
                    links.append(
                        (
                            lang,
                            page_id,
                            target_lang,
                            _random_title_variant(
                                random, titles.get(target_key, "Gone")
                            ),
                        )
                    )
    return links


def _quote_sql_string(text: str) -> str:
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace('"', '\\"') + "'"
    )


def _maybe_corrupt_line(random: Random, line: bytes) -> list[bytes]:
    offset = random.randrange(len(line))
    invalid_utf8 = random.choice(
        [b"\xff", b"\xc3", b"\xe2\x82", b"\xed\xa0\x80", b"\xf0\x9f"]
    )
    return random.choice(
        [[line]] * 6
        + [
            [line, line],
            [line[:offset]],
            [line[:offset] + invalid_utf8 + line[offset:]],
            [invalid_utf8 + line],
            [line + b"\r"],
        ]
        + [
            [b"", b" " + line, b"-- " + line, line.lower()],
            [line.replace(b"),(", b")(", 1)],
            [b"INSERT INTO x);"],
        ]
    )


def _generate_dump_lines(random: Random, pages: list[tuple]) -> list[tuple]:
    pages = [
        page if random.random() < 0.8 else (*page[:3], _title(random), *page[4:])
        for page in pages
    ]
    rows_by_table = {
        "page": [
            (
                lang,
                f"({page_id},{namespace},{_quote_sql_string(title)},'',{int(is_redirect)},0,0.5,'2021',NULL,1,{length},'wikitext',NULL)",
            )
            for lang, page_id, namespace, title, is_redirect, length in pages
        ],
        "langlinks": [
            (
                lang,
                f"({page_id},{_quote_sql_string(target_lang)},{_quote_sql_string(title)})",
            )
            for lang, page_id, target_lang, title in _generate_links(random, pages)
        ],
    }
    edge_case_values = {
        "page": [
            f"({2**63},0,'Big',0)",
            f"(5,{2**31},'Big',0)",
            "(6,0,'First',0)",
            "(006,0,'Line\\nbreak',0)",
        ],
        "langlinks": [
            f"({2**63},'en','Big')",
            "(-5,'en','Minus')",
            "(6,'en','First')",
            "(6,'en','Second')",
        ],
    }
    lines = [
        ("notes.txt", 1, b"\xff"),
        ("wiki-latest-page.sql", 1, b"INSERT INTO x VALUES (1,0,'A',0);"),
    ]
    lines += [
        ("cswiki-latest-page.sql.tmp", 1, b"INSERT INTO x VALUES (1,0,'A',0);"),
        ("_a b:[c]%20+", 3, b""),
    ]
    for file_lang, data_lang, suffix in [
        ("cs", "cs", ""),
        ("cs", "sk", ".gz"),
        ("fi", "fi", ".gz"),
        ("sk", "sk", ""),
        ("lv", "et", ""),
    ]:
        for table, rows in rows_by_table.items():
            values = [text for row_lang, text in rows if row_lang == data_lang][
                : 12 if file_lang == "cs" and suffix else None
            ]
            values += random.choices(edge_case_values[table], k=8)
            random.shuffle(values)
            chunks = [
                ",".join(values[start : start + 6])
                for start in range(0, len(values), 6)
            ]
            file_lines = [
                line
                for chunk in chunks
                for line in _maybe_corrupt_line(
                    random, f"INSERT INTO `{table}` VALUES {chunk};".encode()
                )
            ]
            lines += [
                (f"{file_lang}wiki-latest-{table}.sql{suffix}", 3 * i, line)
                for i, line in enumerate(file_lines)
            ]
    return lines


def _generate_query_text(random: Random) -> str | None:
    text = _title(random).replace("_", " ")
    typos = [
        text.upper(),
        text[1:],
        text + "yz",
        text.replace(" ", "_"),
        f"{text} qqqqq {text}",
        None,
    ]
    return text if random.random() < 0.6 else random.choice(typos)


def _generate_requests(random: Random) -> list[tuple]:
    requests = []
    for query_id in range(-2, 400):
        lang_pair = random.choices(
            [*WIKI_LANGS[:3] * 3, "en", "en", "no", "nan", "CS", "xx", "", None], k=2
        )
        minute = random.randrange(200) * 15 + random.choice([0, 0, 1e-6])
        timestamps = at(minute), at(minute + random.choice([0, 1, 60, 61, 4000]))
        flags = random.choices([True, False, None], k=3)
        requests.append(
            (
                query_id,
                _generate_query_text(random),
                *lang_pair,
                *flags,
                random.choice([1, 1, 2, 3, None]),
                *timestamps,
            )
        )
    return requests


def _generate_picks(random: Random, requests: list[tuple]) -> list[tuple]:
    picks = [(9999, "cs", 1, at(), at())]
    for query_id, _, lang, *_, requested_at, _ in random.choices(requests, k=900):
        picked_at = requested_at + (at(random.choice([-1, 0, 5, 5, 30, 30.001])) - at())
        page_key = random.choice([lang, lang, lang, "fi", None]), random.choice(
            [*PAGE_IDS, None]
        )
        picks.append((query_id, *page_key, picked_at, at(random.randrange(7000))))
    return picks


def _generate_typed_searches(random: Random) -> list[dict]:
    patterns = [
        "*",
        "**",
        "??",
        "?*?",
        "pra*",
        "*aha",
        "p*a*a",
        "PRÁH?",
        "3.14",
        "3?14",
        "3_14",
        "%",
        "\\",
        "*.*",
        " *",
        "",
    ]
    patterns += [
        "stra?e",
        "straß*",
        "*ς",
        "??????*",
        "*unaje*",
        "praha",
        "(*",
        "𐐨?",
        "a*a*a*a*a*a*b",
        "$*",
        None,
    ]
    term_bounds = [
        "",
        "a",
        "pra",
        "prah",
        "Praha",
        "prahaa",
        "Dunaj",
        "dunajec",
        "v.k",
        "zzz",
        "東",
        "\uffff",
        "\U0010ffff",
        None,
    ]
    id_bounds = [-(2**63), -1, 0, 5, 69, 255, 256, 257, 2**40, 2**63 - 1, None]
    boosts = [1.0, 2.5, 0.0, -1.0, float("nan"), float("inf"), float("-inf"), None]
    searches = [
        {"kind": "wildcard", "search_text": pattern} for pattern in patterns * 3
    ]
    searches += [
        {"kind": "phrase", "search_text": text}
        for text in ["bora bora", "Bora the Bora"] * 3
    ]
    for _ in range(80):
        boosted_words = [
            {"word": _generate_query_text(random), "boost": random.choice(boosts)}
            for _ in range(random.randrange(3))
        ]
        searches += [
            {"kind": "phrase", "search_text": _generate_query_text(random)},
            {
                "kind": "term_range",
                "term_from": random.choice(term_bounds),
                "term_to": random.choice(term_bounds),
            },
            {
                "kind": "id_range",
                "id_from": random.choice(id_bounds),
                "id_to": random.choice(id_bounds),
            },
            {
                "kind": "weighted",
                "boosts": random.choice(
                    [boosted_words, boosted_words, [*boosted_words, None], None]
                ),
            },
        ]
    langs = [*WIKI_LANGS[:3] * 3, "et", None]
    return [
        search | {"search_id": search_id, "lang": random.choice(langs)}
        for search_id, search in enumerate(searches)
    ]


def _generate_change_feed(
    random: Random, count: int, key_factory, values_factory
) -> list[tuple]:
    """Generate a skewed change feed: about a third of the changes share one hot key, many with tied timestamps."""
    hot_key, changes = key_factory(), []
    for change_id in random.sample(range(10_000), count):
        operation = random.choice(["set", "set", "set", "delete", "touch"])
        timestamps = at(random.randrange(60) * 10), at(random.randrange(1000))
        changes.append(
            (
                change_id,
                *(hot_key if random.random() < 0.33 else key_factory()),
                operation,
                *values_factory(),
                *timestamps,
            )
        )
    return changes


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate all input tables in random row order, with exact duplicates in the logs and change feeds."""
    random = Random(seed)
    pages = _generate_pages(random)
    requests = _generate_requests(random)

    def random_new_title() -> str | None:
        return random.choice(
            [_title(random), _title(random), "Praha", "Praha", "", None]
        )

    def random_page_key() -> tuple:
        return random.choice([*WIKI_LANGS, "lv"]), random.choice(PAGE_IDS)

    event_tables = {
        "lookup_requests": requests,
        "lookup_picks": _generate_picks(random, requests),
        "link_changes": _generate_change_feed(
            random,
            600,
            lambda: (*random_page_key(), random.choice(LANG_CODES[:5])),
            lambda: [random_new_title()],
        ),
        "page_changes": _generate_change_feed(
            random,
            300,
            random_page_key,
            lambda: [random.choice([0, 14, None]), random_new_title()],
        ),
    }
    tables = {
        name: rows + random.choices(rows, k=40) for name, rows in event_tables.items()
    } | {
        "wiki_pages": pages,
        "wiki_links": _generate_links(random, pages),
        "dump_lines": _generate_dump_lines(random, pages),
        "typed_searches": _generate_typed_searches(random),
        "manifests": [
            (at(-9), None),
            (at(-1.000001), ["no", None, "en", "no"]),
            (at(-5), ["de"]),
        ],
    }
    return {name: random.sample(rows, len(rows)) for name, rows in tables.items()}
