"""Tests for reading and parsing dumps. All dump content, including the corrupted data, is synthetic."""

import gzip
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows
from titlebridge.functions.dumps import decode_utf8_ignore_invalid
from titlebridge.operators.dumps import find_malformed_lines, parse_links, parse_pages
from titlebridge.sources import schemas
from titlebridge.sources.dump_folder import (
    list_dump_folder,
    assign_line_numbers,
    read_dump_lines,
    write_dump_folder,
)


def read_dump_folder(spark, folder):
    return read_dump_lines(spark, list_dump_folder(spark, str(folder)))


def test_decoding_drops_invalid_utf8_bytes_like_python(spark):
    random = Random(0)
    fragments = [
        bytes([byte])
        for byte in b"a~01'\x00\x80\xbf\xc0\xc3\xe0\xe2\xed\xa0\xef\xbd\xf0\xf4\x90\xff"
    ]
    fragments += ["\ufffd".encode(), "é".encode(), "𐐀".encode()]
    lines = [
        b"".join(random.choices(fragments, k=random.randrange(8)))
        for _ in range(20_000)
    ]
    lines_df = create_df(spark, "n INT, line BINARY", enumerate(lines))
    decoded = rows(lines_df.select("n", decode_utf8_ignore_invalid(F.col("line"))))
    assert [text for _, text in decoded] == [
        line.decode(errors="ignore") for line in lines
    ]


def test_parses_gzipped_links_with_escapes_and_delimiters_in_titles(spark, tmp_path):
    statement = (
        rb"INSERT INTO `langlinks` VALUES (2,'en',''),(3,'fr','L\'eau'),(5,'en','a\'),(b'),(6,'en','C:\\'),"
        rb"(7,'zh-min-nan','\"Q\"\n'),(99999999999999999999,'en','Big'),(8,'de','Ab"
        + b"\xff"
        + b"c'),(9,'de','Cut"
    )
    (tmp_path / "skwiki-latest-langlinks.sql.gz").write_bytes(
        gzip.compress(b"-- (1,'en','No')\n" + statement)
    )
    assert rows(parse_links(read_dump_folder(spark, tmp_path))) == [
        ("sk", 2, "en", ""),
        ("sk", 3, "fr", "L'eau"),
        ("sk", 5, "en", "a'),(b"),
        ("sk", 6, "en", "C:\\"),
        ("sk", 7, "zh-min-nan", '"Q"\\n'),
        ("sk", 8, "de", "Abc"),
    ]


def test_parses_redirect_flag_and_length_from_old_and_new_page_schemas(spark, tmp_path):
    (tmp_path / "a+b [c]wiki-latest-page.sql").write_text(
        r"INSERT INTO `page` VALUES (1,0,'Old','edit,move',1,0,0.5,'2021',NULL,7,70,'wikitext',NULL),"
        r"(2,14,'Rock_\'n\',_roll',0,1,0.5,'2021','2021',8,80,'wikitext',NULL),(3,-1,'Cut',"
    )
    assert rows(parse_pages(read_dump_folder(spark, tmp_path))) == [
        ("a+b [c]", 1, 0, "Old", True, 70),
        ("a+b [c]", 2, 14, "Rock_'n',_roll", False, 80),
        ("a+b [c]", 3, -1, "Cut", False, None),
    ]


def test_two_megabyte_line_is_parsed_and_passes_validation(spark):
    values = ",".join(
        f"({page_id},'en','Title \\'{page_id}\\'')" for page_id in range(80_000)
    )
    lines_df = create_df(
        spark,
        schemas.DUMP_LINES_SCHEMA,
        [("cswiki-latest-langlinks.sql", 1, f"INSERT INTO x {values};".encode())],
    )
    assert parse_links(lines_df).count() == 80_000
    assert find_malformed_lines(lines_df).count() == 0


def test_preserves_line_order_across_input_splits(spark, tmp_path):
    statements = [
        f"INSERT INTO x VALUES (1,'en','Version {version}');"
        for version in range(1, 3001)
    ]
    (tmp_path / "cswiki-latest-langlinks.sql").write_text("\n".join(statements))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    lines_df = read_dump_folder(session, tmp_path)
    assert rows(parse_links(lines_df)) == [("cs", 1, "en", "Version 3000")]
    assert rows(assign_line_numbers(lines_df), "line_no", "line_bytes") == list(
        enumerate(map(str.encode, statements), 1)
    )


def test_dump_folder_round_trip_preserves_line_order(spark, tmp_path):
    file_names = [
        "cswiki-latest-page.sql",
        "fiwiki-latest-page.sql.gz",
        "odd: name/%41",
        "",
    ]
    lines = [
        (file_name, line_no, b"\xff\r%d" % line_no if line_no % 7 else b"")
        for file_name in file_names
        for line_no in range(1, 500)
    ]
    write_dump_folder(
        create_df(
            spark, schemas.DUMP_LINES_SCHEMA, Random(0).sample(lines, len(lines))
        ),
        str(tmp_path / "dumps"),
    )
    assert rows(
        assign_line_numbers(read_dump_folder(spark, tmp_path / "dumps"))
    ) == sorted(lines)


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_dump_folder(spark, str(tmp_path / "missing"))
