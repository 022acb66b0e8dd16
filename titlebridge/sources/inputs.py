"""Readers for a folder of input tables, each stored as a Parquet file or folder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from titlebridge.session import configure_session, get_total_cores
from titlebridge.sources import schemas
from titlebridge.sources.files import FileSystemClient

_BYTES_WORTH_A_SHUFFLE = 2 * 1024 * 1024
_MIN_BYTES_PER_CORE = 32 * 1024 * 1024


class InputTables:
    """Reads the input tables with their fixed schemas.

    ``spread`` is for jobs with a high per-row cost. It repartitions a table across all cores if it is too small for
    the scan to use them all, but large enough to justify a shuffle; other tables are not repartitioned.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self._folder = folder

    def _read(self, name: str, schema: str, spread: bool = False) -> DataFrame:
        path = f"{self._folder}/{name}.parquet"
        df = self.spark.read.schema(schema).parquet(path)
        num_cores = get_total_cores(self.spark)
        if (
            spread
            and _BYTES_WORTH_A_SHUFFLE
            <= FileSystemClient(self.spark).size(path)
            < num_cores * _MIN_BYTES_PER_CORE
        ):
            return df.repartition(num_cores)
        return df

    def dump_lines(self, spread: bool = True) -> DataFrame:
        return self._read("dump_lines", schemas.DUMP_LINES_SCHEMA, spread)

    def pages(self, spread: bool = False) -> DataFrame:
        return self._read("wiki_pages", schemas.PAGES_SCHEMA, spread)

    def links(self, spread: bool = False) -> DataFrame:
        return self._read("wiki_links", schemas.LINKS_SCHEMA, spread)

    def wiki(self) -> tuple[DataFrame, DataFrame]:
        """Return ``(pages, links)``, the argument order that most operators expect."""
        return self.pages(), self.links()

    def manifests(self) -> DataFrame:
        return self._read("manifests", schemas.MANIFESTS_SCHEMA)

    def requests(self) -> DataFrame:
        return self._read("lookup_requests", schemas.REQUESTS_SCHEMA)

    def picks(self) -> DataFrame:
        return self._read("lookup_picks", schemas.PICKS_SCHEMA)

    def typed_searches(self) -> DataFrame:
        return self._read("typed_searches", schemas.TYPED_SEARCHES_SCHEMA)

    def link_changes(self) -> DataFrame:
        return self._read("link_changes", schemas.LINK_CHANGES_SCHEMA)

    def page_changes(self) -> DataFrame:
        return self._read("page_changes", schemas.PAGE_CHANGES_SCHEMA)
