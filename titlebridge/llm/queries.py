"""Queries that run each corpus operator on a directory of tables. Each takes ``(spark, sf_dir)`` and returns a DataFrame.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Models and files are written to a scratch
directory.
"""

import os
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.llm import impact_search, minhash, ngram_model, secret_scan, toxicity
from titlebridge.llm.decontamination import detect_contamination
from titlebridge.llm.digests import compute_id_digests
from titlebridge.llm.html_extraction import extract_main_text
from titlebridge.llm.mixing import mix
from titlebridge.llm.ngram_model import NgramModel
from titlebridge.llm.prefix_trie import PrefixTrie
from titlebridge.llm.secret_scan import SECRET_PATTERNS, CRF_KIND, pattern_spans
from titlebridge.llm.simhash import near_duplicates
from titlebridge.llm.substring_dedup import remove_repeated_spans
from titlebridge.llm.tables import read_table
from titlebridge.llm.token_files import TokenFiles
from titlebridge.llm.vectors import quantise_embedding
from titlebridge.llm.words import words
from titlebridge.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def source_weights(sources: list[str | None]) -> dict[str | None, int]:
    """Assign a weight to each source by cycling through ``SOURCE_WEIGHTS``."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def build_token_report(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to token files, then read them back and return ``doc_id, start, n_tokens, ids_crc32``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    files = TokenFiles.write(
        docs,
        output_dir or new_scratch_path(docs.sparkSession, "tokens"),
        tokenizer_path,
        EOS_TOKEN_ID,
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each trie node with a digest of the conversation ids that end there. One byte counts as one token."""
    non_terminal = trie.nodes.filter(F.col("end_id").isNull()).withColumn(
        "sha256", F.sha2(F.lit(""), 256)
    )
    nodes = trie.nodes.join(
        compute_id_digests(trie.ends.select("end_id", "conv_id")), "end_id"
    ).unionByName(non_terminal)
    node_cols = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
    )
    return nodes.select(
        *node_cols,
        F.col("saved_bytes").alias("saved_tokens"),
        F.col("sha256").alias("ends_sha256"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents, and return each document's removed word count and a digest of the rest."""
    kept_digest = F.sha2(F.array_join(words("text"), " "), 256).alias("kept_sha256")
    return remove_repeated_spans(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", kept_digest
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    extracted = read_table(spark, sf_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of seven folds, and with its unigram baseline."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(2, 7)
    model_dir = new_scratch_path(spark, "model")
    ngram_model.train(docs.filter(~is_held_out), model_dir)
    model = NgramModel.open(spark, model_dir)
    train_tokens = F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    metric_cols = "n_tokens", "n_known", train_tokens, "base_score", "score"
    return model.scores(docs).select(
        "doc_id", is_held_out.alias("held_out"), *metric_cols
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix weighted by :func:`source_weights`."""
    docs = read_table(spark, sf_dir, "documents")
    return (
        mix(docs, source_weights)
        .usage()
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding, excluding itself, by inner product scaled by 1024 squared."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantise_embedding("embedding", 1024).alias("vector")
    )
    query_vectors = vectors.filter(F.col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return impact_search.search(
        impact_search.build_index(vectors), query_vectors, k=10, skip_own_id=True
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's offset in the corpus token files and a checksum of the token ids read back from them."""
    return build_token_report(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on the labels of four of five folds."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = toxicity.train(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the secrets found in each document by the regex patterns and by a CRF trained on their matches."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, sf_dir, "documents")
    scanner = secret_scan.train(
        docs.select("text", pattern_spans("text").alias("spans"))
    )
    digest = F.sha2(
        format_spans(F.filter("spans", lambda span: span.kind != CRF_KIND)), 256
    ).alias("base_sha256")
    scanned = docs.select(
        "doc_id", scanner.spans("text", whole_matches=True).alias("spans")
    )
    return scanned.select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        digest,
        format_spans("spans").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matching item ids."""
    overlap = detect_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return near_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", fingerprint, "component_id"
    )


def minhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near duplicates at 0.85 Jaccard similarity on three-word shingles, and flag one to keep per cluster."""
    clusters = minhash.find_near_duplicates(
        read_table(spark, sf_dir, "documents"), 3, Fraction(85, 100)
    )
    return clusters.drop("version").withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )
