"""Parse dump lines (``file_name, line_no, line_bytes``) into pages and links, and report malformed lines."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.functions import dumps
from titlebridge.operators.joins import split_by_bloom_filter, prepare_for_skew_join
from titlebridge.operators.ranking import latest
from titlebridge.scratch import materialize, materialize_with_count
from titlebridge.sources.schemas import LINK_KEY, PAGE_KEY


def _extract_tuples(lines: DataFrame, table: str, pattern: str) -> DataFrame:
    text = dumps.decode_utf8_ignore_invalid(F.col("line_bytes"))
    statements = (
        lines.filter(dumps.extract_dump_table("file_name") == table)
        .select(
            "file_name",
            "line_no",
            dumps.extract_dump_lang("file_name").alias("lang"),
            text.alias("text"),
        )
        .filter(F.col("text").startswith(dumps.INSERT_PREFIX))
    )
    exploded_tuples = F.posexplode(
        F.regexp_extract_all("text", F.lit(pattern), 0)
    ).alias("place", "tuple")
    position = F.struct("file_name", "line_no", "place").alias("dump_position")
    return statements.select("lang", "file_name", "line_no", exploded_tuples).select(
        "lang", "tuple", position
    )


def extract_page_tuples(lines: DataFrame) -> DataFrame:
    """Extract all parseable page tuples with their ``dump_position``. Shuffle-free, so suitable for streaming."""
    tuple_text = F.col("tuple")
    pages = _extract_tuples(lines, dumps.PAGE_TABLE, dumps.PAGE_TUPLE_PATTERN).select(
        "lang",
        dumps.extract_number_field(tuple_text, 1, "bigint").alias("page_id"),
        dumps.extract_number_field(tuple_text, 2, "int").alias("namespace_id"),
        dumps.extract_string_field(tuple_text, 1).alias("title"),
        (F.regexp_extract(tuple_text, dumps.REDIRECT_FIELD_PATTERN, 1) == "1").alias(
            "is_redirect"
        ),
        F.regexp_extract(tuple_text, dumps.LENGTH_FIELD_PATTERN, 1)
        .try_cast("bigint")
        .alias("page_len"),
        "dump_position",
    )
    return pages.dropna(subset=["page_id", "namespace_id"])


def extract_link_tuples(lines: DataFrame) -> DataFrame:
    """Extract all complete link tuples with their ``dump_position``. Shuffle-free, so suitable for streaming."""
    tuple_text = F.col("tuple")
    links = _extract_tuples(lines, dumps.LINK_TABLE, dumps.LINK_TUPLE_PATTERN).select(
        F.col("lang").alias("source_lang"),
        dumps.extract_number_field(tuple_text, 1, "bigint").alias("page_id"),
        dumps.extract_string_field(tuple_text, 1).alias("target_lang"),
        dumps.extract_string_field(tuple_text, 2).alias("target_title"),
        "dump_position",
    )
    return links.dropna(subset=["page_id"])


def _deduplicate_keep_last(tuples: DataFrame, key: list[str]) -> DataFrame:
    """Keep the last tuple per key. Key hashes identify the few possible duplicates, and only those are shuffled."""
    tuples = materialize(tuples).withColumn("code", F.xxhash64(*key))
    duplicate_hashes, count = materialize_with_count(
        tuples.groupBy("code").count().filter(F.col("count") > 1).select("code")
    )
    if count:
        possible_duplicates, unique_tuples = split_by_bloom_filter(
            tuples, duplicate_hashes, count
        )
        tuples = unique_tuples.unionByName(
            latest(possible_duplicates, key, ["dump_position"])
        )
    return tuples.drop("dump_position", "code")


def parse_pages(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate pages, keeping the last tuple for each page."""
    return _deduplicate_keep_last(extract_page_tuples(lines), PAGE_KEY)


def parse_links(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate links, keeping the last tuple for each link."""
    return _deduplicate_keep_last(extract_link_tuples(lines), LINK_KEY)


def _is_valid_tuple_list(
    text: Column, tuple_pattern: str, *number_types: str
) -> Column:
    """Check that a statement's values are complete tuples whose leading fields cast to ``number_types``."""

    def has_valid_numbers(tuple_text: Column) -> Column:
        numbers = (
            dumps.extract_number_field(tuple_text, position, data_type)
            for position, data_type in enumerate(number_types, 1)
        )
        return reduce(and_, (number.isNotNull() for number in numbers))

    valid_tuples = F.filter(
        F.regexp_extract_all(text, F.lit(tuple_pattern), 0), has_valid_numbers
    )
    return F.substr(text, F.instr(text, "(")) == F.concat(
        F.array_join(valid_tuples, ","), F.lit(";")
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return one row per malformed line and ``fault``, with the line's original bytes.

    The faults are ``unknown_file`` and ``bad_encoding`` and, for INSERT statements, ``cut_off``, ``bad_tuple``
    and ``repeated``. Duplicates are detected by comparing digests, so valid lines are never shuffled.
    """
    table, text = F.col("table"), F.col("text")
    decoded = lines.withColumns(
        {
            "table": dumps.extract_dump_table("file_name"),
            "text": dumps.decode_utf8_ignore_invalid(F.col("line_bytes")),
        }
    )
    is_statement = (table != "") & text.startswith(dumps.INSERT_PREFIX)
    has_valid_page_tuples = _is_valid_tuple_list(
        text, dumps.FULL_PAGE_TUPLE_PATTERN, "bigint", "int"
    )
    has_valid_tuples = F.when(
        table == dumps.PAGE_TABLE, has_valid_page_tuples
    ).otherwise(_is_valid_tuple_list(text, dumps.LINK_TUPLE_PATTERN, "bigint"))
    faults = F.array(
        F.when(table == "", "unknown_file").when(
            ~F.is_valid_utf8(F.col("line_bytes").cast("string")), "bad_encoding"
        ),
        F.when(
            is_statement,
            F.when(~text.endswith(");"), "cut_off").when(
                ~has_valid_tuples, "bad_tuple"
            ),
        ),
    )
    malformed_lines = decoded.select(
        *lines.columns, F.explode(faults).alias("fault")
    ).dropna(subset=["fault"])

    dedup_key = ["file_name", "digest"]
    statements = decoded.filter(is_statement).select(
        "file_name", "line_no", F.sha2("line_bytes", 256).alias("digest")
    )
    first_occurrences = statements.groupBy(*dedup_key).agg(
        F.min("line_no").alias("first"), F.count("*").alias("copies")
    )
    duplicate_digests = prepare_for_skew_join(
        first_occurrences.filter(F.col("copies") > 1)
    )
    duplicate_statements = statements.join(duplicate_digests, dedup_key).filter(
        F.col("line_no") > F.col("first")
    )
    duplicate_lines = lines.join(
        duplicate_statements, ["file_name", "line_no"], "left_semi"
    ).withColumn("fault", F.lit("repeated"))
    return malformed_lines.unionByName(duplicate_lines)
