"""A synthetic test wiki, small enough to compute every expected result by hand."""

import gzip
from pathlib import Path

# Page ids 10 to 12 occur in two wikis, to catch joins that omit the language from the join key.
PAGES = [
    (*page, False, 100)
    for page in [
        ("sk", 1, 0, "Hlavná_stránka"),
        ("sk", 10, 0, "Praha"),
        ("sk", 11, 14, "Praha"),
        ("sk", 12, 1, "Praha"),
        ("sk", 13, 0, "Bora_Bora"),
        ("sk", 14, 0, "Chemický_prvok"),
        ("sk", 15, 0, "Dunaj"),
        ("sk", 16, 0, "Vzorec"),
        ("sk", 17, 0, "NaN"),
        ("sk", 18, 0, "Hviezdne_vojny_IV"),
        ("sk", 19, 0, "Tatry"),
        ("sk", 20, 0, "Chemický_vzorec"),
        ("cs", 100, 0, "Chemický_vzorec"),
        ("cs", 101, 0, "Praha"),
        ("cs", 102, 14, "Praha"),
        ("cs", 103, 0, "Dunaj"),
        ("cs", 104, 0, "Chemický_prvek"),
        ("cs", 105, 0, "Tatry"),
        ("fi", 10, 0, "Kemiallinen_kaava"),
        ("fi", 11, 0, "Praha"),
        ("fi", 12, 0, "Tonava"),
    ]
]

# Includes dangling links: page 999 does not exist, and no Czech page is titled NaN.
LINKS = [
    ("sk", 20, "de", "Chemische Formel"),
    ("sk", 20, "cs", "Chemický vzorec"),
    ("sk", 20, "fi", "Kemiallinen kaava"),
    ("sk", 10, "cs", "Praha"),
    ("sk", 11, "cs", "Kategorie:Praha"),
    ("sk", 14, "cs", "Chemický prvek"),
    ("sk", 15, "cs", "Dunaj"),
    ("sk", 17, "cs", "NaN"),
    ("sk", 19, "cs", "Tatry"),
    ("sk", 999, "cs", "Dunaj"),
    ("sk", 10, "en", "Prague"),
    ("sk", 18, "en", "Star Wars: Episode IV"),
    ("cs", 100, "sk", "Chemický vzorec"),
    ("cs", 101, "sk", "Praha"),
    ("cs", 103, "sk", "Dunaj"),
    ("cs", 105, "sk", "Vysoké Tatry"),
    ("cs", 101, "fi", "Praha"),
    ("fi", 10, "sk", "Chemický vzorec"),
    ("fi", 12, "sk", "Dunaj"),
    ("fi", 11, "cs", "Praha"),
]


def write_dumps(folder: Path, pages=PAGES, links=LINKS) -> str:
    """Write pages and links as a folder of SQL dumps, with the Finnish dumps gzipped and one unrecognized file."""
    dumps = {}
    for lang, page_id, namespace, title, _, length in pages:
        row = f"({page_id},{namespace},'{title}','',0,0,0.5,'2021',NULL,1,{length},'wikitext',NULL)"
        dumps.setdefault((lang, "page"), []).append(row)
    for lang, page_id, target_lang, title in links:
        dumps.setdefault((lang, "langlinks"), []).append(
            f"({page_id},'{target_lang}','{title}')"
        )
    folder.mkdir()
    (folder / "cswiki-latest-iwlinks.sql").write_text(
        "INSERT INTO `iwlinks` VALUES (1,'xx','Stray');\n"
    )
    for (lang, table), values in dumps.items():
        content = (
            f"-- {table}\nINSERT INTO `{table}` VALUES {','.join(values)};\n".encode()
        )
        suffix, content = (
            (".gz", gzip.compress(content)) if lang == "fi" else ("", content)
        )
        (folder / f"{lang}wiki-latest-{table}.sql{suffix}").write_bytes(content)
    return str(folder)
