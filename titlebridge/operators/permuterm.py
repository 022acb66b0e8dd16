"""Permuterm index for wildcard queries: the sorted rotations of every term (Garfield, 1976).

Each term gets a boundary marker, written here as ``$``, and is rotated: from its third letter, ``praha`` becomes
``aha$pr``. Patterns wrap around the same way, so ``pr*aha`` yields that single literal fragment and ``*raha`` yields
``raha$``. A term contains a fragment if one of its rotations starts with it, so a lookup is a single range scan
regardless of where the wildcards are.

Rotations are truncated to a short prefix, but each row stores the full term. Terms longer than the MediaWiki limit
are therefore stored once, under the empty rotation, and rotated at query time.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.operators.joins import (
    MeasuredTable,
    materialize_with_stats,
    prepare_for_skew_join,
)
from titlebridge.operators.ranking import best

# Supported lookup key lengths. Each length used by a batch requires a separate equi-join.
KEY_LENGTHS = (1, 2, 4, 6, 8)

MAX_ROTATED_TERM_LENGTH = 255

# This character never occurs in a term.
_BOUNDARY_MARKER = " "
_TERMS_PER_TASK = 100_000


def _explode_rotations(terms: DataFrame, marked_term: Column) -> DataFrame:
    prefixes = F.regexp_extract_all(
        F.repeat(marked_term, 2), F.lit(f"(?s)(?=(.{{1,{KEY_LENGTHS[-1]}}}))."), 1
    )
    rotations = F.explode_outer(
        F.array_distinct(F.slice(prefixes, 1, F.length(marked_term)))
    ).alias("rotation")
    rotated = terms.select("lang", "term", F.length("term").alias("length")).select(
        "*", rotations
    )
    return rotated.withColumn(
        "rotation", F.coalesce(F.left("rotation", F.col("length") + 1), F.lit(""))
    )


def _term_with_boundary() -> Column:
    return F.concat("term", F.lit(_BOUNDARY_MARKER))


def build_rotation_table(vocabulary: DataFrame) -> DataFrame:
    """Return ``lang, term, length, rotation`` for each distinct rotation of each vocabulary term."""
    return _explode_rotations(
        vocabulary,
        F.when(F.length("term") <= MAX_ROTATED_TERM_LENGTH, _term_with_boundary()),
    )


def _wildcard_to_regex(pattern_col: str) -> Column:
    """Convert a wildcard pattern to a regex, using atomic groups to prevent backtracking after each ``*`` matches."""
    escaped = F.regexp_replace(pattern_col, r"[\p{Punct}&&[^*?]]", r"\\$0")
    anchored = F.concat(
        F.lit(r"\A"), F.replace(escaped, F.lit("?"), F.lit(".")), F.lit(r"\z")
    )
    return F.regexp_replace(anchored, r"\*+([^*]*)", "(?>.*?$1)")


def _extract_pattern_keys(patterns: DataFrame) -> DataFrame:
    """Return one row per pattern and lookup ``key``, using the longest key length its literal fragments allow."""
    literals = F.split("pattern", r"[*?]")
    key_length = F.col("size")
    wraparound = F.concat(
        F.element_at(literals, -1),
        F.lit(_BOUNDARY_MARKER),
        F.when(F.size(literals) > 1, literals[0]).otherwise(""),
    )
    with_fragments = patterns.withColumn("pieces", F.array_append(literals, wraparound))
    max_length = F.array_max(F.transform("pieces", F.length))
    with_key_length = with_fragments.withColumn(
        "size",
        F.array_max(
            F.filter(F.lit(list(KEY_LENGTHS)), lambda length: length <= max_length)
        ),
    )
    fragments = with_key_length.withColumn("piece", F.explode("pieces")).filter(
        F.length("piece") >= key_length
    )
    windows = fragments.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.length("piece") - key_length + 1))
    )
    return windows.select(
        "lang", "pattern", F.substr("piece", F.col("start"), key_length).alias("key")
    )


def _index_rotation_prefixes(
    pattern_keys: MeasuredTable, rotations: DataFrame
) -> DataFrame:
    """Return ``lang, key, term`` for the rotation prefixes of every key length used in ``pattern_keys``."""
    candidates, long_terms = pattern_keys.skip_to_prefixes(
        rotations, "rotation", "key"
    ), rotations.filter(F.col("rotation") == "")
    if not long_terms.isEmpty():
        candidates = candidates.unionByName(
            _explode_rotations(long_terms, _term_with_boundary())
        )
    used_lengths = [
        length for length, count in zip(KEY_LENGTHS, pattern_keys.figures) if count
    ] or KEY_LENGTHS[:1]
    prefix_dfs = (
        candidates.select(
            "lang", F.left("rotation", F.lit(length)).alias("key"), "term"
        )
        for length in used_lengths
    )
    return reduce(DataFrame.union, prefix_dfs)


def match_wildcard_terms(patterns: DataFrame, rotations: DataFrame) -> DataFrame:
    """Return ``lang, pattern, term`` for the terms that match each pattern. Patterns must be distinct.

    A pattern is evaluated only against the terms of its most selective key; terms under its other keys are only
    counted. If even that key is common, it is salted to spread its terms across several tasks.
    """
    pattern_keys = materialize_with_stats(
        _extract_pattern_keys(patterns),
        *(F.count_if(F.length("key") == length) for length in KEY_LENGTHS),
    )
    prefix_index = _index_rotation_prefixes(pattern_keys, rotations)
    join_keys = ["key", "lang"]
    num_tasks = F.col("tasks")
    term_counts = prepare_for_skew_join(
        pattern_keys.narrow(prefix_index, join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("terms"))
    )
    rarest_keys = best(
        pattern_keys.rows.join(term_counts, join_keys, "left"),
        ["lang", "pattern"],
        [F.asc_nulls_first("terms"), "key"],
    )
    selected_keys = materialize_with_stats(
        rarest_keys.select(
            *join_keys,
            "pattern",
            F.ceil(F.col("terms") / _TERMS_PER_TASK).alias("tasks"),
        ).dropna()
    )

    skewed_keys = F.broadcast(
        selected_keys.rows.filter(num_tasks > 1).drop("pattern").distinct()
    )
    salt = F.pmod(F.xxhash64("term"), F.coalesce(num_tasks, F.lit(1))).alias("task")
    salted_terms = (
        selected_keys.narrow(prefix_index, join_keys)
        .join(skewed_keys, join_keys, "left")
        .select(*join_keys, "term", salt)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_tasks - 1)).alias("task")
    salted_patterns = selected_keys.rows.select(
        *join_keys, "pattern", _wildcard_to_regex("pattern").alias("regex"), all_salts
    )
    matches = salted_patterns.join(
        salted_terms.hint("merge"), [*join_keys, "task"]
    ).filter(F.regexp_like("term", F.col("regex")))
    return matches.select("lang", "pattern", "term").distinct()
