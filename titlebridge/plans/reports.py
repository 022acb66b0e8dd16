"""Publish the audit, statistics and term reports, each to its own folder."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from titlebridge.languages import MAIN_LANGS, LANG_PAIR_COLUMNS, Langs
from titlebridge.operators import backlinks, statistics
from titlebridge.scratch import run_concurrently, materialize
from titlebridge.sources.outputs import publish

REPORT_NAMES = ("backlinks", "stats", "term_frequency", "multiple_occurrences")


def publish_audit(
    pages: DataFrame, links: DataFrame, folder: str, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Write the backlink audit to ``folder/counts`` and ``folder/dead_titles``, and return the counts."""
    outcomes = materialize(backlinks.compute_title_outcomes(pages, links, main_langs))
    counts, _ = run_concurrently(
        pages.sparkSession,
        lambda: publish(
            backlinks.summarise_audit(outcomes, main_langs), f"{folder}/counts"
        ),
        lambda: publish(
            backlinks.dead_titles(outcomes),
            f"{folder}/dead_titles",
            partition_by=LANG_PAIR_COLUMNS,
        ),
    )
    return counts


def publish_reports(
    pages: DataFrame,
    links: DataFrame,
    vocabulary: DataFrame,
    folder: str,
    selected: Sequence[str] = (),
    main_langs: Langs = MAIN_LANGS,
) -> dict[str, DataFrame]:
    """Write the ``selected`` reports (by default all :data:`REPORT_NAMES`) to ``folder/<report>`` and return them."""
    if unknown := sorted(set(selected) - set(REPORT_NAMES)):
        raise ValueError(f"unknown reports {unknown}; choose among {REPORT_NAMES}")
    writers = {
        "backlinks": lambda path: publish_audit(pages, links, path, main_langs),
        "stats": lambda path: publish(
            statistics.build_stats_report(pages, links, main_langs), path
        ),
        "term_frequency": lambda path: publish(
            statistics.get_top_terms(vocabulary), path
        ),
        "multiple_occurrences": lambda path: publish(
            statistics.find_repeated_terms(vocabulary), path
        ),
    }
    names = [name for name in REPORT_NAMES if name in selected or not selected]
    reports = run_concurrently(
        pages.sparkSession,
        *(partial(writers[name], f"{folder}/{name}") for name in names),
    )
    return dict(zip(names, reports))


def unpivot_report_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the metrics of published reports into one long-format table of ``report, lang, item, figure``."""

    def unpivot_report(name: str, report: DataFrame) -> DataFrame:
        if name == "backlinks":
            unpivoted = report.unpivot(
                LANG_PAIR_COLUMNS, ["dead_titles", "masked_paths"], "item", "figure"
            )
            unpivoted = unpivoted.select(
                "source_lang", F.concat_ws(":", "item", "target_lang"), "figure"
            )
        elif name == "stats":
            numeric_columns = [
                field.name
                for field in report.schema
                if isinstance(field.dataType, NumericType)
            ]
            unpivoted = report.unpivot("lang", numeric_columns, "item", "figure")
        else:
            unpivoted = report.select("lang", "term", "cf")
        metrics = unpivoted.toDF("lang", "item", "figure")
        return metrics.select(
            F.lit(name).alias("report"), "lang", "item", F.col("figure").cast("double")
        )

    return reduce(
        DataFrame.unionByName,
        (unpivot_report(name, report) for name, report in reports.items()),
    )
