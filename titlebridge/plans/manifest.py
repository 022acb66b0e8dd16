"""Store metadata: the language pairs, the time of the last load and the languages in that load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.sources.store import Store
from titlebridge.sources.tables import LANGUAGE_PAIRS, LINKS, MANIFEST


def get_latest_manifest(manifests: DataFrame) -> DataFrame:
    """Return the latest manifest as exactly one row, with its languages sorted, deduplicated and free of nulls.

    If no manifest is readable, the row has a null timestamp and an empty language list.
    """
    langs = F.array_sort(
        F.array_distinct(F.array_compact(F.max_by("all_langs", "last_parse")))
    )
    return manifests.agg(
        F.max("last_parse").alias("last_parse"),
        F.coalesce(langs, F.array()).alias("all_langs"),
    )


def update_manifest(store: Store, loaded_links: DataFrame | None) -> DataFrame:
    """Record the current time and the target languages of ``loaded_links``; ``None`` keeps the previous languages."""
    manifest = get_latest_manifest(store.read(MANIFEST)).withColumnRenamed(
        "last_parse", "previous_parse"
    )
    if loaded_links is not None:
        langs = (
            loaded_links.select("target_lang")
            .distinct()
            .agg(F.sort_array(F.collect_list("target_lang")))
        )
        manifest = manifest.withColumn("all_langs", langs.scalar())
    with store.transaction():
        return store.replace(
            MANIFEST, manifest.withColumn("last_parse", F.current_timestamp())
        )


def write_language_pairs(
    store: Store, known_pairs: DataFrame | None = None
) -> DataFrame:
    """Write and return the language pairs that have links, so that lookups can avoid scanning the links table.

    If given, ``known_pairs`` must hold every pair of the source wikis it covers. Only the other wikis are scanned.
    """
    with store.transaction():
        pairs = store.read(LINKS).select(*LANGUAGE_PAIRS.columns)
        if known_pairs is not None:
            known_langs = [
                lang for lang, in known_pairs.select("source_lang").distinct().collect()
            ]
            pairs = pairs.filter(~F.col("source_lang").isin(known_langs)).unionByName(
                known_pairs
            )
        store.marks[LANGUAGE_PAIRS.name] = store.revision(LINKS)
        return store.replace(LANGUAGE_PAIRS, pairs.distinct())


def read_language_pairs(store: Store) -> DataFrame | None:
    """Return the pairs stored by :func:`write_language_pairs`, or ``None`` if the links have been written since."""
    return (
        store.read(LANGUAGE_PAIRS)
        if store.marks.get(LANGUAGE_PAIRS.name) == store.revision(LINKS)
        else None
    )
