"""Data quality checks for link dumps, stop lists and leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, when, zeroifnull

from linklex.functions.text import normalize
from linklex.operators.link_profile import link_totals
from linklex.operators.tokens import TitleRules, normalize_tokens, tokenize
from linklex.operators.word_counts import count_words
from linklex.scratch import materialize


def dump_fault_report(classified_lines: DataFrame) -> DataFrame:
    """Count classified dump lines and their links by ``file_name`` and ``status``."""
    return classified_lines.groupBy("file_name", "status").agg(
        count("*").alias("line_count"), F.sum("links").alias("link_count")
    )


def stop_list_audit(titles: DataFrame, rules: TitleRules) -> DataFrame:
    """Count each stop list ``entry``'s ``copies`` and the title words it ``removed`` and ``missed``.

    ``missed`` counts occurrences of the entry's normalized (trimmed, lowercase) form, unless that
    form is also on the list. Entries with misses should be corrected.
    """
    entries = (
        rules.stop_words.filter(col("word").isNotNull())
        .groupBy(col("word").alias("entry"))
        .agg(count("*").alias("copies"))
        .withColumn("form", normalize(col("entry")))
    )
    audited_words = entries.select(explode(array("entry", "form")).alias("word"))
    words = normalize_tokens(tokenize(titles, rules.delimiters))
    counts = materialize(count_words(words).join(audited_words, "word", "left_semi"))
    unlisted_counts = counts.join(rules.stop_words, "word", "left_anti")
    return (
        entries.join(counts.toDF("entry", "removed"), "entry", "left")
        .join(unlisted_counts.toDF("form", "missed"), "form", "left")
        .select("entry", "copies", "removed", "missed")
        .fillna(0)
    )


def league_audit(tokens: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Validate each league's listed ``member`` against the dump.

    ``tokens`` has ``league``, ``token`` and the parsed ``page`` id (null if invalid). The status is
    ``not_integer``, ``unknown`` (page not in the dump), ``no_links`` or ``ok``.
    """
    member = coalesce(col("page").cast("string"), "token")
    members = tokens.groupBy("league", member.alias("member"), "page").agg(
        count("*").alias("copies")
    )
    # Join on the string form so that unparseable tokens do not cause skew on a null join key.
    pages = link_totals(adjacency).select(
        col("page").cast("string").alias("member"), "out_links"
    )
    status = (
        when(col("page").isNull(), "not_integer")
        .when(col("out_links").isNull(), "unknown")
        .when(col("out_links") == 0, "no_links")
        .otherwise("ok")
    )
    return members.join(pages, "member", "left").select(
        "league",
        "member",
        "copies",
        zeroifnull("out_links").alias("out_links"),
        status.alias("status"),
    )
