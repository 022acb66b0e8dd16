"""Edit feeds, and differences between two states of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.titles import display_title, in_content_namespace, title_key
from titlebridge.operators.joins import measure
from titlebridge.operators.ranking import latest
from titlebridge.scratch import materialize
from titlebridge.sources.schemas import LINK_KEY, PAGE_KEY

EDIT_ORDER = ["changed_at", "last_change_id"]


def _is_valid(title: str) -> Column:
    return (F.col("op") == "delete") | (
        (F.col("op") == "set") & F.col(title).isNotNull()
    )


def _edits(
    changes: DataFrame, kept: Sequence[str], title: str, *others: str
) -> DataFrame:
    values = (
        F.when(F.col("op") == "set", F.col(name)).alias(name)
        for name in (title, *others)
    )
    return changes.filter(_is_valid(title)).select(
        *kept, *values, "changed_at", F.col("change_id").alias("last_change_id")
    )


def link_edits(changes: DataFrame, *columns: str) -> DataFrame:
    """The valid link changes as the rows they leave behind, plus ``columns``; a deleted link has a null title."""
    return _edits(changes, [*LINK_KEY, *columns], "target_title")


def invalid_link_changes(changes: DataFrame) -> DataFrame:
    """The link changes that are neither a delete nor a set with a title."""
    return changes.filter(~_is_valid("target_title").eqNullSafe(True))


def invalid_page_changes(changes: DataFrame) -> DataFrame:
    """The page changes that are neither a delete nor a set with a title."""
    return changes.filter(~_is_valid("title").eqNullSafe(True))


def deciding_link_edits(changes: DataFrame) -> DataFrame:
    """The last valid edit of each link."""
    return latest(link_edits(changes), LINK_KEY, EDIT_ORDER)


def deciding_page_edits(changes: DataFrame) -> DataFrame:
    """The last valid edit of each page; a deleted page has a null title."""
    return latest(
        _edits(changes, PAGE_KEY, "title", "namespace_id"), PAGE_KEY, EDIT_ORDER
    )


def links_broken_by_moves(
    pages: DataFrame, links: DataFrame, page_changes: DataFrame
) -> DataFrame:
    """The links that name a page of namespace 0 before the changes, but none after them.

    Each comes with the first page that it named, the change that decided that page's fate, and a ``remedy``: to
    ``retarget`` it to the page's ``new_title``, or to ``remove`` it if the page has left the namespace or is gone.
    """
    edits = materialize(deciding_page_edits(page_changes))
    title = ["lang", "title"]
    old = pages.filter(in_content_namespace()).select(*PAGE_KEY, "title")
    fates = edits.select(
        *PAGE_KEY,
        "last_change_id",
        F.when(in_content_namespace(), display_title("title")),
    )
    first = F.min(
        F.struct(F.col("page_id").alias("target_page_id"), "change_id", "new_title")
    ).alias("first")
    left = (
        old.join(fates.toDF(*PAGE_KEY, "change_id", "new_title"), PAGE_KEY)
        .groupBy(*title)
        .agg(first)
    )
    untouched = old.join(edits, PAGE_KEY, "left_anti")
    held = untouched.select(*title).union(
        edits.filter(in_content_namespace()).select(*title)
    )
    vacant = measure(
        left.join(held, title, "left_anti").toDF("target_lang", "target_key", "first")
    )
    broken = vacant.join(
        links.withColumn("target_key", title_key("target_title")),
        ["target_lang", "target_key"],
    )
    remedy = (
        F.when(F.col("first.new_title").isNull(), "remove")
        .otherwise("retarget")
        .alias("remedy")
    )
    cause = "first.target_page_id", "first.change_id"
    return broken.select(*LINK_KEY, "target_title", *cause, remedy, "first.new_title")


def differences(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    kinds: tuple[str, str, str],
) -> DataFrame:
    """The keys whose ``values`` differ, with ``old_<value>`` and ``new_<value>`` columns.

    ``kinds`` are the words for ``change_kind`` where a key is only new, only old, or in both.
    """
    only_new, only_old, changed = kinds
    sides = {"old": old, "new": new}
    before, after = (
        rows.select(*key, F.struct(*values).alias(name)) for name, rows in sides.items()
    )
    kind = (
        F.when(F.col("old").isNull(), only_new)
        .when(F.col("new").isNull(), only_old)
        .otherwise(changed)
    )
    columns = (
        F.col(side)[value].alias(f"{side}_{value}")
        for side in sides
        for value in values
    )
    differing = before.join(after, list(key), "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return differing.select(*key, kind.alias("change_kind"), *columns)


def _dump_differences(
    stored: DataFrame,
    dumped: DataFrame,
    key: list[str],
    values: list[str],
    changed: str,
) -> DataFrame:
    wiki = key[0]
    dumped = materialize(dumped.select(*key, *values))
    comparable = stored.join(
        materialize(dumped.select(wiki).distinct()), wiki, "left_semi"
    )
    return differences(comparable, dumped, key, values, ("added", "removed", changed))


def page_differences(stored: DataFrame, dumped: DataFrame) -> DataFrame:
    """Pages that were added, removed or moved, in the wikis that were dumped."""
    return _dump_differences(
        stored, dumped, PAGE_KEY, ["namespace_id", "title"], "moved"
    )


def link_differences(stored: DataFrame, dumped: DataFrame) -> DataFrame:
    """Links that were added, removed or retitled, in the wikis that were dumped."""
    stored, dumped = (
        links.withColumnRenamed("target_title", "title") for links in (stored, dumped)
    )
    return _dump_differences(stored, dumped, LINK_KEY, ["title"], "retitled")
