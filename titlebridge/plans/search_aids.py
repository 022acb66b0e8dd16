"""Search aids: optional auxiliary tables that speed up some title index searches without changing their results.

Once an aid exists in a store, every rebuild and refresh of the title index keeps it up to date.
"""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.operators.champions import build_champion_lists, depends_on_mean_length
from titlebridge.operators.deletions import deletion_table
from titlebridge.operators.indexing import Index
from titlebridge.operators.joins import materialize_with_stats
from titlebridge.operators.permuterm import build_rotation_table
from titlebridge.scratch import run_concurrently, materialize_with_count
from titlebridge.session import repartition_for_parallelism
from titlebridge.sources.store import Store, Table
from titlebridge.sources.tables import CHAMPION_LISTS, DELETIONS, ROTATIONS

_TERM_KEY = ["term", "lang"]

# Each term expands to dozens of dictionary rows. Sized so that a task can sort them without spilling to disk.
_TERMS_PER_FILE = 50_000


def _build_rotation_table(vocabulary: DataFrame, tasks: int | None) -> DataFrame:
    return build_rotation_table(
        repartition_for_parallelism(vocabulary, "term", tasks=tasks)
    )


# Builders for the aids whose rows depend only on each term's spelling.
_DICTIONARY_BUILDERS = {DELETIONS: deletion_table, ROTATIONS: _build_rotation_table}


def _get_batch_count(term_count: int) -> int | None:
    """Return the number of dictionary files needed for ``term_count`` terms, or ``None`` if one is enough."""
    return ceil(term_count / _TERMS_PER_FILE) if term_count > _TERMS_PER_FILE else None


def build_search_aids(store: Store, index: Index, aids: Iterable[Table]) -> None:
    """Write the given ``SEARCH_AIDS`` tables for an index, within the caller's transaction.

    The dictionaries are many times larger than the vocabulary, so for a large vocabulary only the terms are shuffled,
    and each batch of terms is written to its own sorted file.
    """

    def build_aid(aid: Table) -> None:
        if aid == CHAMPION_LISTS:
            store.replace(aid, build_champion_lists(index))
        else:
            batch_count = _get_batch_count(index.vocabulary.count())
            store.replace(
                replace(aid, overlapping=bool(batch_count)),
                _DICTIONARY_BUILDERS[aid](index.vocabulary, batch_count),
            )

    run_concurrently(store.spark, *(partial(build_aid, aid) for aid in aids))


def refresh_search_aids(
    store: Store, index: Index, vocabulary_delta: DataFrame
) -> None:
    """Incrementally update the stored aids, given the refreshed ``index`` and the delta applied to its vocabulary.

    New terms are inserted into the dictionaries and removed terms are deleted. Champion lists are recomputed for the
    terms of the changed titles, and for terms whose ranking depends on the mean title length.
    """
    doc_freq_deltas = vocabulary_delta.groupBy(*_TERM_KEY).agg(
        F.sum("df").alias("gain")
    )
    changed_terms, changed_term_count = materialize_with_count(
        doc_freq_deltas.join(index.vocabulary, _TERM_KEY, "left")
    )
    new_terms = changed_terms.filter(F.col("df") == F.col("gain"))
    removed_terms = changed_terms.filter(F.col("df").isNull())

    def update_dictionary(aid: Table) -> None:
        build_rows = partial(
            _DICTIONARY_BUILDERS[aid], tasks=_get_batch_count(changed_term_count)
        )
        store.add(
            aid,
            build_rows(new_terms).unionByName(
                build_rows(removed_terms).select(*aid.key), allowMissingColumns=True
            ),
        )

    def update_champion_lists() -> None:
        length_dependent_terms = index.vocabulary.filter(depends_on_mean_length())
        terms = materialize_with_stats(
            changed_terms.dropna(subset="df")
            .drop("gain")
            .unionByName(length_dependent_terms)
            .distinct()
        )
        postings = terms.narrow(terms.skip_to(index.postings, "term"), _TERM_KEY)
        filtered_index = replace(index, vocabulary=terms.rows, postings=postings)
        store.add(
            CHAMPION_LISTS,
            build_champion_lists(filtered_index).unionByName(
                removed_terms.select(*_TERM_KEY), allowMissingColumns=True
            ),
        )

    updaters = {
        aid: partial(update_dictionary, aid) for aid in _DICTIONARY_BUILDERS
    } | {CHAMPION_LISTS: update_champion_lists}
    run_concurrently(
        store.spark, *(updater for aid, updater in updaters.items() if store.holds(aid))
    )
