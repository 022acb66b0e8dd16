"""Inverted indexes represented as four tables: documents, postings, vocabulary and corpus statistics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.text import (
    ACCENT_PRESERVING_ANALYZER,
    COMBINED_ANALYZER,
    TITLE_ANALYZER,
    Analyzer,
)
from titlebridge.functions.titles import display_title
from titlebridge.languages import MAIN_LANGS, LANG_PAIR_COLUMNS, Langs
from titlebridge.operators.joins import MeasuredTable, materialize_with_stats
from titlebridge.operators.translations import translation_documents

# Each term's postings are salted across this many join keys, so that a very common term does not overload one task.
NUM_SHARDS = 32

# A join is salted only for terms that may produce more matches than this.
MAX_MATCHES_PER_KEY = 1_000_000

# Maximum number of terms that fit in MediaWiki's 255 bytes. A title with more is *long*; its postings omit ``wording``.
MAX_WORDING_TERMS = 128

# In indexes that assign their own document ids, this bit and all higher bits encode the generation.
GENERATION_BIT = 56

TITLE_SCOPE = ("lang",)
TRANSLATION_SCOPE = ("title_field", *LANG_PAIR_COLUMNS)

COMBINED_FIELDS = {"original_title": COMBINED_ANALYZER, "translated": COMBINED_ANALYZER}
ACCENTED_TRANSLATION_FIELDS = {
    "original_title": TITLE_ANALYZER,
    "translated": ACCENT_PRESERVING_ANALYZER,
}


@dataclass(frozen=True)
class Index:
    """An inverted index.

    Attributes:
        documents: the indexed titles with their terms.
        postings: one row per term and document, denormalised with the title's term count as ``length`` and, unless
            the title is long, its space-separated terms as ``wording``. This lets a search verify
            and score a match from the postings of a single term.
        vocabulary: per term, the document frequency ``df``, collection frequency ``cf`` and a bit mask of ``shards``.
        corpus: the number of ``documents`` and their ``total_terms`` and ``mean_terms``.
        scope: the columns that a search must match exactly. Statistics are grouped by the first one.
        analyzer: the analyzer that tokenises query text for a title index.
        stored: whether the tables are read from a store, which clusters them by term for data skipping.
        generations: the number of batches in which document ids were assigned. Ids break ties only within a batch.
        deletions, rotations, champions: optional tables that speed up spelling suggestions, wildcards and broad ranked
            searches; see the modules ``deletions``, ``permuterm`` and ``champions``.
        unmerged: the stored ``deletions`` and ``rotations`` without their updates merged in, keyed by table name.
    """

    documents: DataFrame
    postings: DataFrame
    vocabulary: DataFrame
    corpus: DataFrame
    scope: Sequence[str]
    analyzer: Analyzer = TITLE_ANALYZER
    stored: bool = False
    generations: int = 1
    deletions: DataFrame | None = None
    rotations: DataFrame | None = None
    champions: DataFrame | None = None
    unmerged: Mapping[str, DataFrame] | None = None

    @property
    def collection(self) -> str:
        """The column by which ``vocabulary`` and ``corpus`` are grouped."""
        return self.scope[0]

    def dictionary(self, name: str) -> DataFrame:
        """Return ``deletions`` or ``rotations`` as a plain scan, which may contain duplicates and deleted terms.

        Checking the matched terms against the vocabulary is far cheaper than merging the updates of the whole table.
        """
        return (self.unmerged or {}).get(name, getattr(self, name))

    def narrowed(self, **conditions: Column) -> "Index":
        """Return a copy of the index with the named tables filtered, to enable data skipping."""
        return replace(
            self,
            **{
                table: getattr(self, table).filter(predicate)
                for table, predicate in conditions.items()
            },
        )

    def fetch(
        self, lookups: MeasuredTable, table: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Join ``lookups`` with an index table. For a stored index, a few lookups read only their terms or pages."""
        return lookups.join(
            (
                lookups.skip_to(table, "term" if "term" in key else "page_id")
                if self.stored
                else table
            ),
            key,
        )


def document_generation() -> Column:
    """Return the batch in which a document's id was assigned, for an index with multiple ``generations``."""
    return F.shiftright("page_id", GENERATION_BIT)


def is_long_title() -> Column:
    """Return true for postings of long titles, which have no ``wording``."""
    return F.col("length") > MAX_WORDING_TERMS


def page_shard() -> Column:
    """Return the shard of a posting. Long titles use a separate range of shards."""
    return F.pmod(F.hash("page_id"), F.lit(NUM_SHARDS)) + F.when(
        is_long_title(), NUM_SHARDS
    ).otherwise(0)


def may_occur_in_long_titles(shards: str) -> Column:
    """Return whether a term may occur in a long title, based on its ``shards`` bit mask in the vocabulary."""
    return F.shiftright(shards, NUM_SHARDS) != 0


def join_postings(terms: MeasuredTable, index: Index, *extra_keys: str) -> DataFrame:
    """Join rows containing a ``term`` and its vocabulary ``df`` and ``shards`` with that term's postings.

    Small inputs are broadcast to avoid shuffling the postings; very small ones also prune the scan. Large inputs
    are shuffled along with the prefiltered postings, and rows with a skewed key are replicated to each of its shards.
    """
    key = ["term", *index.scope, *extra_keys]
    if terms.fits_broadcast():
        return index.fetch(terms, index.postings, key).drop("shards")
    lookups, postings = terms.rows, terms.screen(index.postings, key)
    match_counts = lookups.groupBy(F.xxhash64(*key).alias("crowded")).agg(
        F.sum("df").alias("matches")
    )
    skewed_keys = materialize_with_stats(
        match_counts.filter(F.col("matches") > MAX_MATCHES_PER_KEY).select("crowded")
    )
    if skewed_keys.count:
        skewed_hashes = (
            F.broadcast(skewed_keys.rows)
            if skewed_keys.fits_broadcast()
            else skewed_keys.rows
        )
        lookups, postings = (
            df.join(skewed_hashes, F.xxhash64(*key) == F.col("crowded"), "left")
            for df in (lookups, postings)
        )
        is_unsalted = F.col("crowded").isNull()
        all_shards = F.sequence(F.lit(0), F.lit(2 * NUM_SHARDS - 1))
        lookups = lookups.withColumn(
            "shard", F.explode(F.when(is_unsalted, F.lit([0])).otherwise(all_shards))
        )
        lookups = lookups.filter(
            is_unsalted | (F.getbit("shards", F.col("shard")) == 1)
        ).drop("crowded")
        postings = postings.withColumn(
            "shard", F.when(is_unsalted, 0).otherwise(page_shard())
        ).drop("crowded")
        key.append("shard")
    return lookups.hint("merge").join(postings, key).drop("shard", "shards")


def _build_postings(tokenised: DataFrame) -> DataFrame:
    """Return one row per title and distinct ``term``, with its ``tf``, ``positions``, ``length`` and ``wording``.

    Titles with repeated terms are sorted once, so that the positions of each term form a contiguous run.
    """
    terms, length, sorted_terms, run_index = map(
        F.col, ("terms", "length", "ordered", "run")
    )
    term_positions = F.arrays_zip(terms, F.sequence(F.lit(0), length - 1)).cast(
        "ARRAY<STRUCT<term: STRING, place: INT>>"
    )

    def is_run_boundary(offset: Column) -> Column:
        return ~F.get(sorted_terms, offset)["term"].eqNullSafe(
            F.get(sorted_terms, offset - 1)["term"]
        )

    titles = (
        tokenised.withColumn("length", F.size(terms))
        .withColumn(
            "ordered",
            F.when(
                F.size(F.array_distinct(terms)) < length, F.sort_array(term_positions)
            ),
        )
        .select(
            "*",
            F.when(
                sorted_terms.isNotNull(),
                F.filter(F.sequence(F.lit(0), length), is_run_boundary),
            ).alias("borders"),
            sorted_terms["place"].alias("places"),
            F.when(~is_long_title(), F.array_join(terms, " ")).alias("wording"),
        )
    )
    runs = titles.select(
        "*",
        F.posexplode(F.coalesce(F.array_distinct(sorted_terms["term"]), terms)).alias(
            "run", "term"
        ),
    )
    run_start = F.get("borders", run_index)
    tf = F.coalesce(F.get("borders", run_index + 1) - run_start, F.lit(1))
    return runs.withColumns(
        {
            "tf": tf,
            "positions": F.coalesce(
                F.slice("places", run_start + 1, tf), F.array(run_index)
            ),
        }
    )


def _build_inverted_index(
    documents: DataFrame,
    tokenised: DataFrame,
    scope: Sequence[str],
    *extra_columns: str,
) -> Index:
    """Index ``tokenised`` rows (scope columns, ``page_id`` and ``terms``), keeping ``extra_columns`` in the postings.

    Each posting is derived from a single title, so only the statistics require a shuffle.
    """
    postings = _build_postings(tokenised).select(
        *scope, "term", "page_id", "tf", "length", "wording", *extra_columns
    )
    shard_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), page_shard())
    vocabulary = postings.groupBy(scope[0], "term").agg(
        F.count("*").alias("df"),
        F.sum("tf").alias("cf"),
        F.bit_or(shard_bit).alias("shards"),
    )
    doc_lengths = tokenised.select(
        scope[0], F.lit(1).alias("documents"), F.size("terms").alias("total_terms")
    )
    return Index(
        documents,
        postings,
        vocabulary,
        aggregate_corpus_stats(doc_lengths, scope[0]),
        scope,
    )


def aggregate_corpus_stats(parts: DataFrame, collection_column: str) -> DataFrame:
    """Aggregate partial ``documents`` and ``total_terms`` counts into corpus statistics per collection."""
    totals = parts.groupBy(collection_column).agg(
        *(F.sum(name).alias(name) for name in ("documents", "total_terms"))
    )
    return totals.filter(F.col("documents") > 0).withColumn(
        "mean_terms", F.col("total_terms") / F.col("documents")
    )


def analyse_titles(pages: DataFrame, analyzer: Analyzer = TITLE_ANALYZER) -> DataFrame:
    """Return each page with its display ``title`` and the title's ``terms``."""
    titles = pages.select("lang", "page_id", display_title("title").alias("title"))
    return titles.withColumn("terms", analyzer.terms("title"))


def build_title_documents(
    pages: DataFrame,
    main_langs: Langs = MAIN_LANGS,
    analyzer: Analyzer = TITLE_ANALYZER,
) -> DataFrame:
    """Build title index documents for all pages in the main languages, including redirects and all namespaces."""
    return analyse_titles(pages.filter(F.col("lang").isin(*main_langs)), analyzer)


def index_titles(documents: DataFrame) -> Index:
    """Build the title index from the output of :func:`build_title_documents`."""
    return _build_inverted_index(documents, documents, TITLE_SCOPE, "positions")


def analyse_translations(
    translations: DataFrame, fields: Mapping[str, Analyzer] = COMBINED_FIELDS
) -> DataFrame:
    """Add ``original_title_terms`` and ``translated_terms``, using each field's own analyzer."""
    return translations.withColumns(
        {f"{field}_terms": fields[field].terms(field) for field in COMBINED_FIELDS}
    )


def build_translation_documents(
    pages: DataFrame,
    links: DataFrame,
    main_langs: Langs = MAIN_LANGS,
    fields: Mapping[str, Analyzer] = COMBINED_FIELDS,
) -> DataFrame:
    """Build all translations as :func:`analyse_translations` would, analysing titles per page rather than per link."""
    titles = analyse_titles(pages, fields["original_title"]).withColumnRenamed(
        "terms", "original_title_terms"
    )
    documents = translation_documents(
        titles, links, main_langs, page_columns=["original_title_terms"]
    )
    return documents.withColumn(
        "translated_terms", fields["translated"].terms("translated")
    )


def index_translations(documents: DataFrame) -> Index:
    """Build a single index over both titles of each analysed translation, distinguished by ``title_field``."""
    fields = [
        F.struct(
            F.lit(field).alias("title_field"), F.col(f"{field}_terms").alias("terms")
        )
        for field in COMBINED_FIELDS
    ]
    return _build_inverted_index(
        documents,
        documents.select(*LANG_PAIR_COLUMNS, "page_id", F.inline(F.array(*fields))),
        TRANSLATION_SCOPE,
    )
