"""Helpers that build small corpora and embedding tables for the corpus operator tests."""

from random import Random

import numpy as np

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

_SYLLABLES = "ba ke li mo nu pa re si to vu än ço".split()


def prose(seed, words=120, line_words=15):
    """Generate synthetic sentences. Different seeds share no lines and almost no shingles."""
    rng = Random(seed)

    def random_word():
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(["the", "of", word, word, word, word])

    sizes = [line_words] * (words // line_words) + [words % line_words]
    lines = (
        " ".join(random_word() for _ in range(size)).capitalize() + "."
        for size in sizes
        if size
    )
    return "\n".join(lines)


def replace_random_words(text, num_edits, seed):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark, texts):
    """Build a DataFrame from ``(doc_id, text)`` rows, or from texts with their indexes as ids."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def make_embeddings_df(spark, vectors, element_type="FLOAT"):
    """Build a DataFrame from ``(vec_id, vector)`` rows, or vectors with their indexes as ids."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(vectors)
    ]
    data = [
        (vec_id, v.tolist() if isinstance(v, np.ndarray) else v) for vec_id, v in rows
    ]
    return spark.createDataFrame(
        data, f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    ).coalesce(3)


def reference_component_ids(ids, edges):
    """Map each id to the smallest id in its connected component, using depth-first search."""
    neighbours = {node: set() for node in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack += neighbours[node]
    return components


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
