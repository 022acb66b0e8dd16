"""Audits of the stored links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.languages import MAIN_LANGS, is_language_pair_in
from titlebridge.operators import backlinks, link_quality
from titlebridge.operators.dumps import parse_links, parse_pages
from titlebridge.plans.reports import publish_audit
from titlebridge.scratch import run_concurrently, materialize, new_scratch_path
from titlebridge.sources.inputs import InputTables
from titlebridge.sources.outputs import publish


def backlink_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the links between the main wikis, write the results, and return the counts per ordered language pair.

    A translation without a backlink usually indicates a missing or incorrect link.
    See :mod:`titlebridge.operators.backlinks` for the definitions of working, masked and dead.
    """
    return publish_audit(
        *InputTables(spark, sf_dir).wiki(), new_scratch_path(spark, "audit")
    )


def dead_backlinks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the source titles with no backlink from any of their target pages, with the pages on both sides."""
    return backlinks.dead_titles(
        backlinks.compute_title_outcomes(*InputTables(spark, sf_dir).wiki())
    )


def backlink_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the detailed audit: one row per link and matching target page, with the title of any backlink.

    The ``state`` column explains why a title was or was not reported as dead.
    """
    return backlinks.trace_backlink_paths(*InputTables(spark, sf_dir).wiki())


def round_trip_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find links whose target links back to a different title.

    The backlink audit accepts any backlink, so it does not detect two wikis disagreeing about which pages correspond.
    """
    return backlinks.round_trip_mismatches(*InputTables(spark, sf_dir).wiki())


def namespaced_backlink_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count all links, those that resolve to a page and those that round-trip, per language pair and namespace.

    Namespace prefixes are resolved, so category and template links are audited too.
    """
    return backlinks.audit_by_namespace(*InputTables(spark, sf_dir).wiki())


def audit_review_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample ten dead titles per language pair for manual review.

    The sample is deterministic, and ``weight`` extrapolates the findings to the whole pair.
    """
    return backlinks.sample_for_review(dead_backlinks(spark, sf_dir))


def audit_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the dead titles in the dumps with those in the stored tables.

    Shows which faults are fixed, unchanged or new before the dumps are loaded.
    """
    lines = InputTables(spark, sf_dir).dump_lines()
    dump_tables = run_concurrently(
        spark,
        lambda: materialize(parse_pages(lines).filter(F.col("lang").isin(*MAIN_LANGS))),
        lambda: materialize(parse_links(lines).filter(is_language_pair_in(MAIN_LANGS))),
    )
    dump_dead_titles = backlinks.dead_titles(
        backlinks.compute_title_outcomes(*dump_tables)
    )
    comparison = backlinks.compare_dead_titles(
        dead_backlinks(spark, sf_dir), dump_dead_titles
    )
    drift = (
        F.when(~F.col("dead_before"), "newly_dead")
        .when(F.col("dead_now"), "still_dead")
        .otherwise("no_longer_dead")
    )
    return comparison.select(*backlinks.AUDITED_TITLE_KEY, drift.alias("drift"))


def link_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the invalid links, partitioned by fault, and return them.

    A link is invalid if it is orphaned, points to its own wiki, is empty, or is dangling (has no target page).
    """
    faults = link_quality.link_faults(*InputTables(spark, sf_dir).wiki())
    return publish(faults, new_scratch_path(spark, "faults"), partition_by=["fault"])


def namespace_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each language's namespace prefixes, such as ``Luokka`` for Finnish categories.

    The dumps do not include them, so this returns the most frequent prefix in the links, along with its support.
    """
    return link_quality.infer_namespace_prefixes(*InputTables(spark, sf_dir).wiki())


def translation_disagreements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of pages that link to each other but to different titles in a third language.

    Both pages cover the same concept, so one of the two links is probably incorrect or stale.
    """
    return link_quality.find_translation_conflicts(*InputTables(spark, sf_dir).wiki())


def shared_link_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find target titles that are linked from more than one page of the same wiki.

    Translations should be one-to-one, so these indicate duplicate pages or links that are too general.
    """
    return link_quality.find_shared_link_targets(InputTables(spark, sf_dir).links())


def missing_link_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest links for a page's missing languages by voting among its counterparts in other wikis.

    The ratio of ``votes`` to ``all_votes`` measures their agreement.
    """
    return link_quality.suggest_missing_links(*InputTables(spark, sf_dir).wiki())


def dangling_link_repairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match dangling links to the closest existing title within an edit distance of two.

    Such links are mostly typos, so the match is the likely correction.
    """
    return link_quality.dangling_link_repairs(*InputTables(spark, sf_dir).wiki())
