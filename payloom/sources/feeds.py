"""Read the input feeds and validate each against its declared schema."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from payloom.sources.layouts import validate_file_schemas, conform_to_schema
from payloom.sources.schemas import FEED_SCHEMAS

# Append a feed name to get the session config key for that feed's catalog table.
TABLE_SETTING_PREFIX = "spark.payloom.table."


@dataclass(frozen=True)
class FeedStream:
    """A feed's streaming ``rows`` and a ``check`` callback that validates newly landed files."""

    rows: DataFrame
    check: Callable[[], object]


@dataclass
class Feeds:
    """The input feeds for a single run.

    A feed is read from ``<folder>/<name>.parquet``, a single file or a directory, unless
    ``tables`` or the config key ``spark.payloom.table.<name>`` maps it to a catalog table such as
    ``staging.reports``. A missing field or type mismatch in any file raises ``LayoutError``.
    """

    spark: SparkSession
    folder: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    _checked: set[str] = field(default_factory=set, init=False, repr=False)

    def path(self, name: str) -> str:
        """Return the path to a feed's files."""
        if self.folder is None:
            raise LookupError(f"neither a folder nor a table is given for {name}")
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> str | None:
        """Return a feed's catalog table name, or None if none is configured."""
        return self.tables.get(name) or self.spark.conf.get(
            TABLE_SETTING_PREFIX + name, None
        )

    def read(self, name: str) -> DataFrame:
        """Read the feed's current contents, validating any files not yet seen in this run."""
        if table := self.table(name):
            self.spark.catalog.refreshTable(table)
            df = conform_to_schema(self.spark.table(table), FEED_SCHEMAS[name])
            # Skip file validation for views and other formats, which manage their own files.
            is_physical_table = self.spark.catalog.getTable(table).tableType in (
                "MANAGED",
                "EXTERNAL",
            )
            uris = {
                uri
                for uri in df.inputFiles()
                if is_physical_table and uri.endswith(".parquet")
            }
        else:
            df = self.spark.read.schema(FEED_SCHEMAS[name]).parquet(self.path(name))
            df, uris = conform_to_schema(df, FEED_SCHEMAS[name]), set(df.inputFiles())
        validate_file_schemas(
            self.spark, sorted(uris - self._checked), FEED_SCHEMAS[name]
        )
        self._checked |= uris
        return df

    def stream(self, name: str, batch_bytes: int = 64 << 30) -> FeedStream:
        """Stream the feed's files as they land, reading about ``batch_bytes`` per micro-batch."""
        self.read(name)
        # With the default maxFileAge, Spark skips files more than a week older than the newest one.
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        )
        if table := self.table(name):
            df = reader.table(table)
        else:
            # The file source accepts only directories and globs; a glob also matches a single file.
            path = self.path(name)
            df = reader.schema(FEED_SCHEMAS[name]).parquet(f"{path[:-1]}[{path[-1]}]")
        return FeedStream(
            conform_to_schema(df, FEED_SCHEMAS[name]), lambda: self.read(name)
        )

    @cached_property
    def reports(self) -> DataFrame:
        """Staged payment reports, including replays and corrections."""
        return self.read("payment_reports")

    @cached_property
    def ledger(self) -> DataFrame:
        """Booked transactions."""
        return self.read("ledger_txns")

    @cached_property
    def codes(self) -> DataFrame:
        """Effective-dated reference codes."""
        return self.read("ref_codes")

    @cached_property
    def parties(self) -> DataFrame:
        """The bank's account holders."""
        return self.read("party_products")

    @cached_property
    def openings(self) -> DataFrame:
        """The account-opening register."""
        return self.read("opened_accounts")

    @cached_property
    def messages(self) -> DataFrame:
        """Raw broker messages."""
        return self.read("report_messages")
