"""Unsupervised topic modeling of page text.

The model is a mixture of word distributions, fitted by collapsed variational updates (Asuncion,
Welling, Smyth and Teh, UAI 2009). Pages are initialized to random themes. Each iteration moves a
page toward the themes in which *other* pages use its words; excluding its own contribution avoids
a bias toward its initial theme. Pages and words are both partitioned into blocks, so neither has a
size limit. Page-word edges are co-located with their page, and each iteration shuffles one row per
word and block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, posexplode, struct, xxhash64

from linklex.functions.vectors import component_names
from linklex.graph.blocks import Blocks, Heard, Rule
from linklex.graph.structure import reverse_edges
from linklex.operators.ranking import DEFAULT_TOP_N, top_per_group
from linklex.operators.word_counts import prose_count
from linklex.scratch import IterationCheckpointer, materialize

DEFAULT_NUM_THEMES = 8
DEFAULT_ITERATIONS = 5

# Smoothing prior: the pseudo-count of pages for each word, summed over all themes.
_PRIOR_PAGES = 8.0


@dataclass(frozen=True)
class ThemeModel:
    """A fitted model with ``pages`` (``page_id, theme, weight``) and ``words`` (``word, theme, weight``).

    A page's weights are the fractions of its words assigned to each theme, and sum to 1. A
    theme's weights are its distribution over words.
    """

    pages: DataFrame
    words: DataFrame

    def heaviest_words(self, n: int = DEFAULT_TOP_N) -> DataFrame:
        """Return each theme's top ``n`` words by weight, with their rank in ``place``."""
        return top_per_group(self.words, ["theme"], ["weight", "word"], n)

    def purity_report(self, topics: DataFrame) -> DataFrame:
        """Return one row comparing each page's dominant theme with its editor-assigned ``topic``.

        ``purity`` is the fraction of ``labelled_pages`` that have the majority label of their
        theme, and ``baseline`` is the fraction that have the overall majority label.
        """
        dominant_theme = F.min(struct(-col("weight"), "theme"))["theme"].alias("theme")
        labelled = (
            self.pages.groupBy("page_id")
            .agg(dominant_theme)
            .join(topics.dropna(), "page_id")
        )
        contingency = materialize(labelled.groupBy("theme", "topic").count())
        by_theme = contingency.groupBy("theme").agg(F.max("count").alias("agreeing"))
        by_topic = contingency.groupBy("topic").agg(F.sum("count").alias("pages"))
        totals = by_topic.agg(
            F.sum("pages").alias("labelled_pages"), F.max("pages").alias("most")
        )
        return totals.select(
            "labelled_pages",
            (by_theme.agg(F.sum("agreeing")).scalar() / col("labelled_pages")).alias(
                "purity"
            ),
            (col("most") / col("labelled_pages")).alias("baseline"),
        )


def fit_themes(
    prose: DataFrame,
    num_themes: int = DEFAULT_NUM_THEMES,
    iterations: int = DEFAULT_ITERATIONS,
) -> ThemeModel:
    """Fit a model with ``num_themes`` themes to the lines that have a ``page_id``."""
    page_lines = prose.filter(col("page_id").isNotNull())
    counts = prose_count(page_lines, by=["page_id"]).select("word", "page_id", "cnt")
    word_page_edges = materialize(counts.toDF("src", "dst", "weight"))
    words, pages = (
        materialize(word_page_edges.select(endpoint).distinct().toDF("page"))
        for endpoint in ("src", "dst")
    )
    theme_cols = component_names("theme", num_themes)
    initial_theme = pmod(xxhash64("page"), lit(num_themes))
    initial_weights = [
        (initial_theme == k).cast("double").alias(name)
        for k, name in enumerate(theme_cols)
    ]
    count_rule = Rule(lambda state, messages, _: messages.sums(len(state)))
    membership_rule = Rule(
        _update_page_memberships, part=lambda usage: usage.sum(axis=0)
    )
    page_checkpointer = IterationCheckpointer()
    word_checkpointer = IterationCheckpointer()
    page_word_edges = reverse_edges(word_page_edges).withColumn("weight", lit(1))
    with (
        Blocks(word_page_edges, pages, words, is_hub=lit(False)) as page_blocks,
        Blocks(page_word_edges, words, pages, is_hub=lit(True)) as word_blocks,
    ):
        # Track each page's theme memberships and, per theme, how many pages use each word.
        memberships = page_checkpointer.save(
            page_blocks.pack(pages.select("page", *initial_weights))
        )
        empty_usage = materialize(
            word_blocks.pack(words.withColumn("usage", lit(False)))
        )
        usage = word_checkpointer.save(
            word_blocks.step(count_rule, empty_usage, memberships)
        )
        for _ in range(iterations):
            memberships = page_checkpointer.save(
                page_blocks.step(membership_rule, memberships, usage)
            )
            usage = word_checkpointer.save(
                word_blocks.step(count_rule, empty_usage, memberships)
            )
        mixtures = page_blocks.step(
            membership_rule._replace(update=_compute_theme_mixtures), memberships, usage
        )
        mixtures = materialize(page_blocks.unpack(mixtures, theme_cols))
        usage = materialize(word_blocks.unpack(usage, theme_cols))
    theme_sizes = usage.agg(*map(F.sum, theme_cols)).first()
    word_weights = [
        col(name) / max(size or 0.0, 1.0) for name, size in zip(theme_cols, theme_sizes)
    ]
    return ThemeModel(
        mixtures.select("page", posexplode(array(*theme_cols))).toDF(
            "page_id", "theme", "weight"
        ),
        usage.select("page", posexplode(array(*word_weights))).toDF(
            "word", "theme", "weight"
        ),
    )


def _update_page_memberships(
    belonging: np.ndarray, uses: Heard, sizes: np.ndarray
) -> np.ndarray:
    """Recompute each page's theme memberships from the likelihood of its words under each theme."""
    log_likelihoods = np.column_stack(
        [
            np.bincount(
                uses.receivers,
                np.log(_PRIOR_PAGES + (usage - membership) / theme_share),
            )
            for usage, membership, theme_share in _iter_theme_terms(
                belonging, uses, sizes
            )
        ]
    )
    return _normalize_rows(
        np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    )


def _compute_theme_mixtures(
    belonging: np.ndarray, uses: Heard, sizes: np.ndarray
) -> np.ndarray:
    """Allocate each word occurrence to themes by word usage, weighted toward the page's theme."""
    theme_scores = [
        usage * (membership + 1 / len(sizes)) / theme_share
        for usage, membership, theme_share in _iter_theme_terms(belonging, uses, sizes)
    ]
    scale = uses.weights / sum(theme_scores)
    theme_totals = [
        np.bincount(uses.receivers, score * scale) for score in theme_scores
    ]
    return _normalize_rows(np.column_stack(theme_totals))


def _iter_theme_terms(
    belonging: np.ndarray, uses: Heard, sizes: np.ndarray
) -> Iterator[tuple]:
    """For each theme, yield per-edge word usage, per-edge page membership and the theme's share."""
    sizes = np.maximum(sizes, 1.0)
    for usage, membership, theme_share in zip(
        uses.values.T, belonging.T, sizes / sizes.sum()
    ):
        yield usage.copy()[uses.slots], membership.copy()[uses.receivers], theme_share


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
