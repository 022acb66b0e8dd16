"""Detect benchmark text in a corpus with a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of shingles. A document span that contains enough of them must contain one
of the rarest few (the window's prefix), so only those are joined with the corpus. A matching shingle determines the
window's position in the document. Candidates that extend past the document bounds are dropped, and the rest are
verified word by word. Only built-in DataFrame functions are used, so no Python runs on the executors.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlebridge.llm.tables import settle
from titlebridge.llm.words import text_version, words
from titlebridge.operators.joins import materialize_with_stats, prepare_for_skew_join

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_DOC_KEY = ["doc_id", "version"]


def _words() -> Column:
    return words("text", lower=True, separators=_SEPARATORS).alias("words")


def _hash_shingle(source: str, start: Column, width: int) -> Column:
    return F.xxhash64(*(F.get(source, start + offset) for offset in range(width)))


def build_item_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id, window`` for each distinct sliding window of ``window_words`` words; a shorter item is one window."""
    items = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    exploded = items.select("item_id", "words", F.explode(starts).alias("at"))
    return exploded.select(
        "item_id", F.slice("words", F.col("at"), window_words).alias("window")
    ).distinct()


def _find_shingle_occurrences(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return ``doc_id, version, n_words, at, shingle`` for each occurrence of a benchmark shingle in a document.

    Every document also gets a sentinel row with a null shingle that carries its word count.
    """
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [1]
    lookup = materialize_with_stats(
        shingles.select("shingle").distinct().withColumn("wanted", F.lit(True))
    )
    tokenized = docs.select("doc_id", text_version(), _words()).withColumn(
        "n_words", F.size("words").cast("long")
    )
    exploded = tokenized.select(
        "*", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("at")
    )
    position = F.col("at")
    hashes = [
        F.when(
            (position >= 0) & (position + width <= F.col("n_words")),
            _hash_shingle("words", position, width),
        )
        for width in widths
    ]
    shingle = F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]
    doc_shingles = exploded.select(*_DOC_KEY, "n_words", "at", shingle.alias("shingle"))
    joined = doc_shingles.join(
        F.broadcast(lookup.rows) if lookup.fits_broadcast() else lookup.rows,
        "shingle",
        "left",
    )
    return joined.filter(F.col("wanted") | (position < 0)).drop("wanted")


def _select_prefix_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each window's prefix: its rarest shingles in the corpus, one more than the number of mismatches allowed."""
    frequencies = occurrences.groupBy("shingle").agg(F.count("*").alias("frequency"))
    with_frequency = shingles.join(
        prepare_for_skew_join(frequencies), "shingle", "left"
    ).fillna(0, ["frequency"])
    rarest_first = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle", "offset"))
    ).alias("shingles")
    ordered = with_frequency.groupBy("window_id", "length", "may_lack").agg(
        rarest_first
    )
    prefixes = ordered.select(
        "window_id", "length", F.inline(F.slice("shingles", 1, F.col("may_lack") + 1))
    )
    return prefixes.filter(F.col("frequency") > 0).drop("frequency")


def _extract_candidate_spans(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``doc_id, version, start, length, stretch`` with the document's words at each candidate span.

    Each text is joined to a single row holding all its distinct spans. Their number is bounded by the text length,
    regardless of how many windows map to each span.
    """
    doc_spans = candidates.groupBy(*_DOC_KEY).agg(
        F.collect_set(F.struct("start", "length")).alias("places")
    )
    candidate_docs = materialize_with_stats(
        candidates.select("doc_id").distinct()
    ).narrow(docs, ["doc_id"])
    tokenized = (
        candidate_docs.select("doc_id", text_version(), "text")
        .join(doc_spans, _DOC_KEY)
        .select(*_DOC_KEY, _words(), "places")
    )
    span_words = F.slice("words", F.col("start") + 1, F.col("length")).alias("stretch")
    return tokenized.select(*_DOC_KEY, "words", F.inline("places")).select(
        *_DOC_KEY, "start", "length", span_words
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return ``doc_id, version, window_id, start, stop`` for the candidates whose words match their window."""
    candidate_spans = _extract_candidate_spans(docs, candidates).join(
        candidates, [*_DOC_KEY, "start", "length"]
    )
    start = F.col("start")
    length = F.col("length")
    width = F.col("width")
    mismatches = F.filter(
        F.sequence(F.lit(1), length - width + 1),
        lambda position: F.slice("stretch", position, width)
        != F.slice("window", position, width),
    )
    is_match = (F.col("stretch") == F.col("window")) | (
        F.size(mismatches) <= F.col("may_lack")
    )
    verified = candidate_spans.join(windows.drop("length"), "window_id").filter(
        is_match
    )
    return verified.select(
        *_DOC_KEY, "window_id", "start", (start + length).alias("stop")
    )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits and return ``doc_id, version, spans``, sorted by position."""
    window_spec = Window.partitionBy(*_DOC_KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    longest_hits = hits.groupBy(*_DOC_KEY, "start").agg(F.max("stop").alias("stop"))
    flagged = longest_hits.withColumn(
        "opening",
        F.when(F.col("start") > F.coalesce(prev_max_stop, F.lit(-1)), F.col("start")),
    )
    with_span_start = flagged.select(
        *_DOC_KEY, F.max("opening").over(window_spec).alias("start"), "stop"
    )
    spans = with_span_start.groupBy(*_DOC_KEY, "start").agg(F.max("stop").alias("stop"))
    return spans.groupBy(*_DOC_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id, version, n_words, n_hit, spans, item_ids`` for each distinct ``doc_id, text`` row.

    A window of a benchmark item (``item_id, text``) matches a document span of the same length if at least the fraction
    ``containment`` of its shingles appear at the same positions; the default requires an exact match. ``spans`` are the
    word ranges covered by matches, ``n_hit`` is their total length, and ``item_ids`` is sorted and deduplicated.

    A null text has no words, and an item with no words never matches. An item with a null ID counts towards hits but is
    omitted from ``item_ids``. Different texts with the same ``doc_id`` each get a row, and documents with a null ID are
    dropped. Very long texts are searched in full, so time and memory scale with text length. Other columns are ignored.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    window_id = F.unhex(F.sha2(F.array_join("window", " "), 256))
    item_windows = settle(
        build_item_windows(benchmark, window_words).withColumn("window_id", window_id)
    )
    length = F.size("window")
    width = F.least(F.size("window"), F.lit(shingle_words))
    num_shingles = length - width + 1
    max_mismatches = (
        num_shingles - F.ceil(F.round(num_shingles * containment, 9))
    ).cast("int")
    windows = item_windows.select("window_id", "window").distinct()
    windows = settle(
        windows.withColumns(
            {"length": length, "width": width, "may_lack": max_mismatches}
        )
    )
    exploded = windows.select(
        "*", F.explode(F.sequence(F.lit(0), num_shingles - 1)).alias("offset")
    )
    shingles = exploded.withColumn(
        "shingle", _hash_shingle("window", F.col("offset"), shingle_words)
    )

    occurrences = settle(_find_shingle_occurrences(docs, shingles))
    start = F.col("at") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    candidates = occurrences.join(
        _select_prefix_shingles(shingles, occurrences), "shingle"
    ).filter(in_bounds)
    candidates = settle(
        candidates.select(
            *_DOC_KEY, "window_id", start.alias("start"), "length"
        ).distinct()
    )
    hits = settle(_verify_candidates(docs, candidates, windows))

    matched_items = (
        hits.select(*_DOC_KEY, "window_id")
        .distinct()
        .join(item_windows.drop("window"), "window_id")
    )
    matched_items = matched_items.groupBy(*_DOC_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    doc_lengths = (
        occurrences.filter(F.col("at") < 0)
        .groupBy(*_DOC_KEY)
        .agg(F.max("n_words").alias("n_words"))
    )
    report = doc_lengths.join(_merge_hit_spans(hits), _DOC_KEY, "left").join(
        matched_items, _DOC_KEY, "left"
    )
    report = report.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return report.select(
        *_DOC_KEY, "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain a benchmark window or have a null ``doc_id``, preserving all columns."""
    contaminated = materialize_with_stats(
        detect_contamination(docs, benchmark, window_words)
        .filter(F.col("n_hit") > 0)
        .select(*_DOC_KEY)
    )
    keyed_docs = docs.dropna(subset="doc_id").select(
        "doc_id", text_version(), F.struct("*").alias("row")
    )
    clean_docs = keyed_docs.join(
        (
            F.broadcast(contaminated.rows)
            if contaminated.fits_broadcast()
            else contaminated.rows
        ),
        _DOC_KEY,
        "left_anti",
    )
    return clean_docs.select("row.*")
