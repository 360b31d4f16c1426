"""Schemas and readers for the Parquet tables of a site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linklex.operators.tokens import TitleRules
from linklex.sizing import repartition_if_few_row_groups
from linklex.sources.leagues import parse_league
from linklex.sources.link_dump import parse_adjacency, parse_named_adjacency
from linklex.sources.text import collect_delimiters

# Tables are stored at ``<site folder>/<name>.parquet``. ``line`` is one raw line of a text file.
SCHEMAS = {
    "page_titles": "page_id BIGINT, line STRING, created_at TIMESTAMP",
    "prose_lines": "page_id BIGINT, line_no BIGINT, line STRING",
    "stop_words": "word STRING",
    "delimiter_lines": "line STRING",
    "link_lines": "file_name STRING, line STRING",
    "named_link_lines": "file_name STRING, line STRING",
    "league_lines": "league STRING, line STRING",
    "named_league_lines": "line STRING",
    "saved_count_lines": "run_name STRING, key_kind STRING, line STRING",
    "link_edits": (
        "edit_id BIGINT, src BIGINT, dst BIGINT, edit_kind STRING, "
        "edited_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "page_topics": "page_id BIGINT, topic STRING",
    "documents": "doc_id BIGINT, text STRING, source STRING",
}

# The league used by single-league reports, and the league it should be kept separate from.
FEATURED_LEAGUE = "featured"
DISPUTED_LEAGUE = "disputed"


class Site:
    """Typed access to a site's tables. Malformed dump lines are dropped on read."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def titles(self) -> DataFrame:
        """Return one row per existing page, with its title in ``line``."""
        return self.table("page_titles")

    def prose(self) -> DataFrame:
        """Return one row per line of page text."""
        return repartition_if_few_row_groups(self.table("prose_lines"))

    def page_lines(self) -> DataFrame:
        """Return the union of page titles and page text as ``page_id, line``."""
        return (
            self.titles()
            .select("page_id", "line")
            .union(self.prose().select("page_id", "line"))
        )

    def documents(self) -> DataFrame:
        """Return one row per multiline document, with its ``source``."""
        return repartition_if_few_row_groups(self.table("documents"))

    def topics(self) -> DataFrame:
        """Return the editor-assigned topic labels, at most one row per page."""
        return self.table("page_topics")

    def edits(self) -> DataFrame:
        """Return the raw change feed of links added and removed since the dump."""
        return self.table("link_edits")

    def title_rules(self) -> TitleRules:
        """Return the site's delimiters and stop words."""
        return TitleRules(
            collect_delimiters(self.table("delimiter_lines")), self.table("stop_words")
        )

    def adjacency(self) -> DataFrame:
        """Return the link dump with integer ids, as ``src, dsts``."""
        return parse_adjacency(self.table("link_lines"), on_error="drop")

    def named_adjacency(self) -> DataFrame:
        """Return the link dump that uses names as ids, as ``src, dsts``."""
        return parse_named_adjacency(self.table("named_link_lines"), on_error="drop")

    def leagues(self) -> DataFrame:
        """Return the entries of all leagues, as ``league, page``."""
        return parse_league(self.table("league_lines"))

    def league_lines(self, name: str = FEATURED_LEAGUE) -> DataFrame:
        """Return the raw lines of one league's file."""
        return self.table("league_lines").filter(col("league") == name).select("line")

    def league(self, name: str = FEATURED_LEAGUE) -> DataFrame:
        """Return the entries of one league, as ``page``."""
        return parse_league(self.league_lines(name))
