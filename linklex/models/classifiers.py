"""Page topic classification, trained on pages labelled by editors.

Labelled pages are split by creation time: older pages for training and newer pages for testing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    log,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from linklex.graph.iteration import PartitionedEdges, iterate
from linklex.graph.structure import (
    HUB_DEGREE_THRESHOLD,
    LinkGraph,
    hub_damping_weight,
    remove_incident_edges,
)
from linklex.operators.ranking import number_rows
from linklex.operators.skew import salted_join
from linklex.operators.tokens import TitleRules, distinct_title_words
from linklex.scratch import materialize
from linklex.sources.sinks import write_table

TEST_PAGES_FROM = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Additive smoothing: the prior count of each word, summed over all topics.
PRIOR_PSEUDOCOUNT = 2.0

# Maximum number of hops over which a labelled page can influence a prediction.
DIFFUSION_STEPS = 3

# Number of topic scores packed into one row (a *band*) for each page.
TOPICS_PER_BAND = 8

# Log-odds are stored as fixed-point integers. Integer sums are order-independent, so identical
# titles always get the same topic.
_WEIGHT_SCALE = 1_000_000


def split_pages(
    titles: DataFrame, topics: DataFrame, test_from: datetime = TEST_PAGES_FROM
) -> DataFrame:
    """Add each page's ``topic`` and its ``split``: ``train``, ``test`` or ``unlabelled``."""
    split = (
        when(col("topic").isNull(), "unlabelled")
        .when(col("created_at") >= lit(test_from), "test")
        .otherwise("train")
    )
    return titles.join(topics, "page_id", "left").withColumn("split", split)


def training_pages(pages: DataFrame) -> DataFrame:
    """Return the training rows of ``split_pages``, the only ones whose labels a model may use."""
    return pages.filter(col("split") == "train")


def accuracy_report(pages: DataFrame) -> DataFrame:
    """Return one row with the number of ``test_pages`` and the ``accuracy`` of ``predicted`` on them.

    ``baseline`` is the accuracy of always predicting the most frequent training topic.
    """
    with_baseline = pages.withColumn(
        "guess", _most_frequent_topic(training_pages(pages))
    )
    return with_baseline.filter(col("split") == "test").agg(
        count("*").alias("test_pages"),
        avg((col("predicted") == col("topic")).cast("double")).alias("accuracy"),
        avg((col("guess") == col("topic")).cast("double")).alias("baseline"),
    )


@dataclass(frozen=True)
class TitleClassifier:
    """Naive Bayes over title words, stored as DataFrames so that vocabulary size is unbounded.

    A title's score for a topic is the topic's weight in ``priors`` (``topic, weight``) plus the
    weights of its words in ``evidence`` (``word, topic, weight``).
    """

    priors: DataFrame
    evidence: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame, rules: TitleRules) -> TitleClassifier:
        """Fit the model on rows with a title in ``line`` and a ``topic``."""
        prior = col("pages") / labelled.agg(count("*")).scalar()
        topic_counts = labelled.groupBy("topic").agg(count("*").alias("pages"))
        topic_priors = materialize(topic_counts.select("topic", prior.alias("share")))
        word_counts = (
            distinct_title_words(labelled, rules).groupBy("word", "topic").count()
        )
        # Odds are relative to a topic in which the word never occurs, so zero counts need no row.
        odds = 1 + col("count") / (PRIOR_PSEUDOCOUNT * col("share"))
        return cls(
            priors=topic_priors.select("topic", _scaled_log_weight(col("share"))),
            evidence=word_counts.join(topic_priors, "topic").select(
                "word", "topic", _scaled_log_weight(odds)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TitleClassifier:
        """Load a model written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/priors"), spark.read.parquet(f"{path}/evidence")
        )

    def save(self, path: str) -> None:
        """Write the model as two Parquet tables under ``path``."""
        write_table(self.priors, f"{path}/priors")
        write_table(self.evidence, f"{path}/evidence")

    def predict(self, titles: DataFrame, rules: TitleRules) -> DataFrame:
        """Add ``predicted``: the top-scoring topic among those seen with any word of the title.

        Titles with no known words fall back to the most frequent topic.
        """
        words = distinct_title_words(titles.select("page_id", "line"), rules)
        scores = (
            salted_join(words, self.evidence, "word")
            .groupBy("page_id", "topic")
            .agg(F.sum("weight").alias("evidence"))
            .join(self.priors, "topic")
            .withColumn("score", col("evidence") + col("weight"))
        )
        fallback_topic = self.priors.agg(_best_topic("weight")).scalar()
        return _with_predictions(titles, scores, fallback_topic)


def predict_from_links(
    graph: LinkGraph,
    pages: DataFrame,
    labelled: DataFrame,
    steps: int = DIFFUSION_STEPS,
) -> DataFrame:
    """Add ``predicted`` to ``pages`` by label propagation from the ``labelled`` pages.

    Each step sets a page's topic distribution to the weighted average of its neighbours', while
    labelled pages stay clamped. High-degree neighbours are down-weighted because each of their
    links is less informative. Pages that no label reaches fall back to the most frequent topic.

    Labelled pages receive no messages, and their own messages are constant, so are sent only once.
    """
    topics = number_rows(labelled.select("topic").distinct(), "number", ["topic"])
    seeds = labelled.select(col("page_id").alias("page"), col("topic").alias("label"))
    seeds = seeds.join(topics, col("label").eqNullSafe(col("topic")))
    scores = _propagate_labels(
        graph, materialize(seeds.select("page", "number")), steps
    )
    best = scores.groupBy("page").agg(F.max(struct("score", "number")).alias("best"))
    scores = best.select(col("page").alias("page_id"), "best.*").join(topics, "number")
    return _with_predictions(pages, scores, _most_frequent_topic(labelled))


def _propagate_labels(graph: LinkGraph, seeds: DataFrame, steps: int) -> DataFrame:
    """Return each ``page``'s ``score`` for every topic ``number`` that reaches it from ``seeds``."""
    seed_scores = seeds.withColumn("score", lit(1.0))
    if steps < 1:
        return seed_scores
    topic_index = col("number")
    score_cols = [f"score_{i}" for i in range(TOPICS_PER_BAND)]
    one_hot = (
        when(topic_index % TOPICS_PER_BAND == i, 1.0).alias(name)
        for i, name in enumerate(score_cols)
    )
    labels = seeds.select(
        "page", floor(topic_index / TOPICS_PER_BAND).alias("band"), *one_hot
    )
    hubs = graph.degrees.filter(col("neighbours") > HUB_DEGREE_THRESHOLD)
    hubs = materialize(
        hubs.select("page", hub_damping_weight(col("neighbours")).alias("weight"))
    )
    weighted = {name: col(name) * coalesce("weight", lit(1.0)) for name in score_cols}
    total = F.sum(sum(map(zeroifnull, score_cols))).over(Window.partitionBy("page"))
    normalized = {name: col(name) / total for name in score_cols}

    def sum_messages(messages: DataFrame) -> DataFrame:
        return messages.groupBy("page", "band").agg(
            *(F.sum(name).alias(name) for name in score_cols)
        )

    with PartitionedEdges(remove_incident_edges(graph.neighbours, dst=seeds)) as edges:

        def send_messages(distributions: DataFrame) -> DataFrame:
            messages = (
                distributions.join(hubs, "page", "left")
                .withColumns(weighted)
                .drop("weight")
            )
            return edges.send(messages).drop("src")

        def step(sums: DataFrame) -> DataFrame:
            return sum_messages(
                send_messages(sums.withColumns(normalized)).unionByName(seed_messages)
            )

        seed_messages = materialize(sum_messages(send_messages(labels)))
        sums = iterate(step, seed_messages, steps - 1)
    scores = sums.select(
        "page", "band", posexplode(array(*score_cols)).alias("place", "score")
    )
    topic_scores = scores.select(
        "page", col("band") * TOPICS_PER_BAND + col("place"), "score"
    )
    return seed_scores.union(topic_scores.dropna(subset="score"))


def _scaled_log_weight(odds: Column) -> Column:
    return F.round(log(odds) * _WEIGHT_SCALE).cast("bigint").alias("weight")


def _best_topic(score_col: str) -> Column:
    return F.max(struct(score_col, "topic"))["topic"]


def _most_frequent_topic(labelled: DataFrame) -> Column:
    return labelled.groupBy("topic").count().agg(_best_topic("count")).scalar()


def _with_predictions(
    pages: DataFrame, scores: DataFrame, fallback: Column
) -> DataFrame:
    best = scores.groupBy("page_id").agg(_best_topic("score").alias("predicted"))
    joined = pages.join(best, "page_id", "left")
    return joined.withColumn("predicted", coalesce("predicted", fallback))
