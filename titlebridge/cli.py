"""The command line: load dumps into a store, then translate, report and update from it.

Run it as ``python -m titlebridge``, or pass ``titlebridge/__main__.py`` to ``spark-submit``.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from titlebridge.languages import MAIN_LANGS
from titlebridge.operators.lookup import (
    translate_compound_searches,
    translate_typed_searches,
)
from titlebridge.operators.proximity import MAX_GAP, search_proximity
from titlebridge.plans import alerts, colocation, indexes, ingest, maintenance, reports
from titlebridge.plans.lookup import Translator, recover_misses, translate_foreign
from titlebridge.plans.manifest import get_latest_manifest
from titlebridge.session import configure_session
from titlebridge.sources import schemas
from titlebridge.sources.dump_folder import (
    list_dump_folder,
    assign_line_numbers,
    read_dump_lines,
)
from titlebridge.sources.outputs import write_folder
from titlebridge.sources.store import Store, Table
from titlebridge.sources.tables import LINKS, MANIFEST, PAGES, SEARCH_AIDS
from titlebridge.sources.tsv import LINK_TSV_LAYOUT, PAGE_TSV_LAYOUT, write_tsv


def _get_search_aid_tables(args: Namespace) -> list[Table]:
    return [] if args.no_aids else list(SEARCH_AIDS.values())


def _check(spark: SparkSession, args: Namespace) -> None:
    """Copy the malformed lines of a dump folder to a quarantine folder."""
    lines = assign_line_numbers(
        read_dump_lines(spark, list_dump_folder(spark, args.dumps))
    )
    for fault, count in sorted(
        ingest.quarantine_dumps(lines, args.output).groupBy("fault").count().collect()
    ):
        print(f"{fault}: {count}")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a dump folder into a store and index it."""
    flags = {
        name: getattr(args, name)
        for name in ("pages_only", "links_only", "combined_index", "replace_index")
    }
    ingest.load_dumps(
        Store(spark, args.store),
        args.dumps,
        main_langs=args.main_langs,
        aids=_get_search_aid_tables(args),
        **flags,
    )


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Load a store's remaining dumps, a small batch per commit, and incrementally update any existing indexes."""
    ingest.resume_load(Store(spark, args.store), args.dumps, main_langs=args.main_langs)


def _index(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a store's title index, combined index or plain title index."""
    store = Store(spark, args.store)
    if args.combined_index or args.target_langs:
        indexes.build_combined_index(store, args.main_langs, args.target_langs)
    elif args.plain_index:
        indexes.build_plain_title_index(store, store.read(PAGES), args.main_langs)
    else:
        indexes.build_title_index(
            store, store.read(PAGES), args.main_langs, _get_search_aid_tables(args)
        )


def _colocate(spark: SparkSession, args: Namespace) -> None:
    """Bucket a store's pages and links identically, so that reports and index builds join them without a shuffle."""
    colocation.colocate(Store(spark, args.store))


def _translate(spark: SparkSession, args: Namespace) -> None:
    """Translate one full or partial title."""
    flags = {
        name: getattr(args, name)
        for name in ("use_combined", "keep_namespaces", "show_not_found")
    }
    translator = Translator.open(Store(spark, args.store), args.main_langs)
    answers = translator.answer_one(
        args.text, args.source_lang, args.target_lang, **flags
    )
    for hit in answers.translations.orderBy("hit_rank").collect():
        print(f"{hit.source_title}\t{hit.target_title}")
    for hit in answers.untranslated.orderBy("hit_rank").collect():
        print(f"{hit.source_title}\t(no translation)")
    for failure in answers.failures.collect():
        print(
            f"{failure.status}; try: {failure.suggestion}"
            if failure.suggestion
            else failure.status
        )


def _answer(spark: SparkSession, args: Namespace) -> None:
    """Translate a Parquet table of requests and write the results to an output folder."""
    requests = spark.read.schema(schemas.REQUESTS_SCHEMA).parquet(args.requests)
    Translator.open(Store(spark, args.store), args.main_langs).answer(requests).publish(
        args.output
    )


def _answer_foreign(spark: SparkSession, args: Namespace) -> None:
    """Translate requests from non-main languages, in any script, by matching link target titles."""
    store = Store(spark, args.store)
    requests = spark.read.schema(schemas.REQUESTS_SCHEMA).parquet(args.requests)
    write_folder(
        translate_foreign(
            store, requests, args.main_langs, partial_words=args.partial_words
        ),
        args.output,
    )


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Fall back to the plain title index for requests that have no hit in the title index."""
    requests = spark.read.schema(schemas.REQUESTS_SCHEMA).parquet(args.requests)
    write_folder(
        recover_misses(Store(spark, args.store), requests, args.main_langs), args.output
    )


def _near(spark: SparkSession, args: Namespace) -> None:
    """Run the phrase searches in a Parquet table as proximity searches, allowing gaps between words."""
    phrases = (
        spark.read.schema(schemas.TYPED_SEARCHES_SCHEMA)
        .parquet(args.searches)
        .filter("kind = 'phrase'")
    )
    index = indexes.open_title_index(Store(spark, args.store))
    write_folder(
        search_proximity(
            phrases.select("search_id", "lang", "search_text"), index, args.gap
        ),
        args.output,
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Merge a page change feed, and write an alert for each saved search or request whose result changes."""
    paths = {
        schemas.TYPED_SEARCHES_SCHEMA: args.searches,
        schemas.REQUESTS_SCHEMA: args.requests,
        schemas.PAGE_CHANGES_SCHEMA: args.feed,
    }
    tables = [spark.read.schema(schema).parquet(path) for schema, path in paths.items()]
    alerts.merge_changes_and_alert(
        Store(spark, args.store), *tables, args.output, args.main_langs
    )


def _search(spark: SparkSession, args: Namespace) -> None:
    """Run a Parquet table of phrase, wildcard, range and weighted searches, and translate the hits."""
    store = Store(spark, args.store)
    searches = spark.read.schema(schemas.TYPED_SEARCHES_SCHEMA).parquet(args.searches)
    translate = (
        translate_compound_searches if args.compound else translate_typed_searches
    )
    results = translate(
        searches, indexes.open_title_index(store), store.read(LINKS), [args.target_lang]
    )
    write_folder(results, args.output)


def _answer_searches(spark: SparkSession, args: Namespace) -> None:
    """Write cleaned translations of each typed search's top ten pages, or a status and a spelling suggestion."""
    searches = spark.read.schema(schemas.TYPED_SEARCHES_SCHEMA).parquet(args.searches)
    translator = Translator.open(Store(spark, args.store), args.main_langs)
    write_folder(
        translator.answer_searches(searches, [args.target_lang], args.keep_namespaces),
        args.output,
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish the selected reports, or all of them, to an output folder."""
    store = Store(spark, args.store)
    selected = [name for name in reports.REPORT_NAMES if getattr(args, name)]
    vocabulary = indexes.open_title_index(store).vocabulary
    reports.publish_reports(
        *colocation.read_pages_and_links(store),
        vocabulary,
        args.output,
        selected,
        args.main_langs,
    )


def _merge_pages(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet feed of page changes into a store's pages and indexes."""
    feed = spark.read.schema(schemas.PAGE_CHANGES_SCHEMA).parquet(args.feed)
    maintenance.merge_page_changes(Store(spark, args.store), feed, args.main_langs)


def _merge_links(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet feed of link changes into a store's links and combined index."""
    feed = spark.read.schema(schemas.LINK_CHANGES_SCHEMA).parquet(args.feed)
    maintenance.merge_link_changes(Store(spark, args.store), feed, args.main_langs)


def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Repair one-way links, merge both change feeds, audit the store, and write the run's metrics."""
    page_feed = spark.read.schema(schemas.PAGE_CHANGES_SCHEMA).parquet(args.page_feed)
    link_feed = spark.read.schema(schemas.LINK_CHANGES_SCHEMA).parquet(args.link_feed)
    metrics = maintenance.maintain_store(
        Store(spark, args.store), page_feed, link_feed, args.main_langs
    )
    write_folder(metrics, args.output)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a store's pages and links as tab-separated files."""
    store = Store(spark, args.store)
    write_tsv(store.read(PAGES), PAGE_TSV_LAYOUT, f"{args.output}/pages")
    write_tsv(store.read(LINKS), LINK_TSV_LAYOUT, f"{args.output}/links")


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show a store's last load time, its target languages, and the size of each wiki."""
    store = Store(spark, args.store)
    manifest = get_latest_manifest(store.read(MANIFEST)).first()
    print(f"last load: {manifest.last_parse or 'never'}")
    print(f"target languages: {' '.join(manifest.all_langs)}")
    for wiki in ingest.build_load_summary(store).orderBy("lang").collect():
        print(
            f"{wiki.lang}: {wiki.pages} pages, {wiki.links} links, {wiki.index_terms} indexed terms"
        )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact merged changes into a store's tables, and list the folders that can then be deleted."""
    for folder in maintenance.compact_store(Store(spark, args.store)):
        print(folder)


_ARGUMENT_HELP = {
    "dumps": "folder of <lang>wiki-latest-page.sql and <lang>wiki-latest-langlinks.sql files, plain or gzipped",
    "store": "folder of the stored tables and indexes",
    "output": "folder to write to; earlier results in it are an error",
    "requests": "Parquet table of requests",
    "searches": "Parquet table of typed searches",
    "feed": "Parquet table of edits",
    "page_feed": "Parquet table of page edits",
    "link_feed": "Parquet table of link edits",
    "text": "a title or some of its words",
    "source_lang": "language code of the text",
    "target_lang": "language code to translate into",
    "--pages-only": "leave the stored links as they are",
    "--links-only": "leave the stored pages and the title index as they are",
    "--combined-index": "build the two-way index of all translations in place of the title index",
    "--plain-index": "build the index of titles made plain, which recovers requests in odd Unicode forms",
    "--no-aids": "build the title index without its tables for spelling, wildcards and broad searches",
    "--partial-words": "ask for all words of a request, and take any part of a word in scripts without spaces",
    "--gap": "the most other words that may stand between two of a phrase",
    "--target-langs": "confine the combined index to these languages, also when it is refreshed",
    "--replace-index": "allow an existing index to be rebuilt",
    "--use-combined": "search the combined index, which also translates into a main language",
    "--keep-namespaces": "leave prefixes such as Category: on the translations",
    "--show-not-found": "also list the matching titles that have no translation",
    "--compound": "take rows with one search_id as clauses of one search, and keep its ten best pages",
    "--backlinks": "titles that translate one way but not back",
    "--stats": "pages, duplicate titles and translation counts",
    "--term-frequency": "the ten most frequent title terms",
    "--multiple-occurrences": "terms that occur more than once within a title",
}


def _parse_lang_codes(listed: str) -> list[str]:
    return listed.split(",")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="titlebridge", description=__doc__.splitlines()[0])
    parser.add_argument(
        "--main-langs",
        type=_parse_lang_codes,
        default=MAIN_LANGS,
        metavar=",".join(MAIN_LANGS),
        help="the wikis to index and audit",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            if argument.endswith("-langs"):
                subparser.add_argument(
                    argument,
                    type=_parse_lang_codes,
                    metavar="de,en",
                    help=_ARGUMENT_HELP[argument],
                )
            elif argument == "--gap":
                subparser.add_argument(
                    argument, type=int, default=MAX_GAP, help=_ARGUMENT_HELP[argument]
                )
            else:
                action = "store_true" if argument.startswith("--") else "store"
                subparser.add_argument(
                    argument, action=action, help=_ARGUMENT_HELP[argument]
                )

    add_command("check", _check, "dumps output")
    add_command(
        "load",
        _load,
        "dumps store --pages-only --links-only --combined-index --replace-index --no-aids",
    )
    add_command("resume", _resume, "dumps store")
    add_command(
        "index", _index, "store --combined-index --target-langs --plain-index --no-aids"
    )
    add_command("colocate", _colocate, "store")
    add_command(
        "translate",
        _translate,
        "store text source_lang target_lang --use-combined --keep-namespaces --show-not-found",
    )
    add_command("answer", _answer, "store requests output")
    add_command(
        "answer-foreign", _answer_foreign, "store requests output --partial-words"
    )
    add_command("recover", _recover, "store requests output")
    add_command("near", _near, "store searches output --gap")
    add_command("watch", _watch, "store searches requests feed output")
    add_command("search", _search, "store searches target_lang output --compound")
    add_command(
        "answer-searches",
        _answer_searches,
        "store searches target_lang output --keep-namespaces",
    )
    add_command(
        "report",
        _report,
        "store output --backlinks --stats --term-frequency --multiple-occurrences",
    )
    add_command("merge-pages", _merge_pages, "store feed")
    add_command("merge-links", _merge_links, "store feed")
    add_command("maintain", _maintain, "store page_feed link_feed output")
    add_command("export", _export, "store output")
    add_command("status", _status, "store")
    add_command("compact", _compact, "store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.run(
        configure_session(SparkSession.builder.appName("titlebridge").getOrCreate()),
        args,
    )
