"""Statistics and coverage reports."""

from pyspark.sql import DataFrame, SparkSession

from titlebridge.operators import coverage, statistics
from titlebridge.plans.reports import publish_reports, unpivot_report_metrics
from titlebridge.queries import workspace
from titlebridge.scratch import new_scratch_path
from titlebridge.sources.inputs import InputTables


def stats_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary statistics with one row per main wiki.

    Includes the page count, duplicate titles, number of target languages, link density and link counts to each of
    the other main wikis.
    """
    return statistics.build_stats_report(*InputTables(spark, sf_dir).wiki())


def top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent title terms per main wiki, read from the stored title index.

    These reveal naming conventions and bulk-generated pages.
    """
    return statistics.get_top_terms(
        workspace.create_stored_title_index(InputTables(spark, sf_dir)).vocabulary
    )


def repeated_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return terms that repeat within a single title, such as ``bora``, read from the stored title index.

    These are the only terms whose collection frequency differs from their document frequency.
    """
    return statistics.find_repeated_terms(
        workspace.create_stored_title_index(InputTables(spark, sf_dir)).vocabulary
    )


def all_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the audit, the statistics and both term reports in one run, each to its own directory.

    Returns all their metrics in one long-format table, suitable for a metrics store.
    """
    inputs = InputTables(spark, sf_dir)
    vocabulary = workspace.create_stored_title_index(inputs).vocabulary
    return unpivot_report_metrics(
        publish_reports(*inputs.wiki(), vocabulary, new_scratch_path(spark, "reports"))
    )


def language_pair_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the links from each main wiki to each language that any wiki links to.

    A null means the pair has no translations.
    """
    return statistics.build_language_pair_matrix(InputTables(spark, sf_dir).links())


def duplicate_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return titles shared by multiple pages of a main wiki, with the namespaces they appear in.

    Links reference their target by title only, so these titles are ambiguous in the audit and in lookups.
    """
    return statistics.find_duplicate_titles(InputTables(spark, sf_dir).pages())


def translation_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of pages with a translation, by wiki, namespace and target language.

    This indicates how likely a lookup is to succeed. Redirects are excluded.
    """
    return coverage.compute_translation_coverage(*InputTables(spark, sf_dir).wiki())


def most_wanted_translations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 untranslated articles per pair of main languages, as a backlog for translators.

    Articles are ranked by the number of other languages they link to.
    """
    return coverage.rank_missing_translations(*InputTables(spark, sf_dir).wiki())


def language_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the shared page count and Jaccard similarity for each pair of target languages.

    A high overlap means the pair can be translated well using the stored pages as pivots.
    """
    return coverage.compute_language_overlap(InputTables(spark, sf_dir).links())
