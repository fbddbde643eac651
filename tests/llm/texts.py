"""Documents made up for the tests: odd rows among ordinary ones, with columns
whose names the operators use themselves."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, row string, id int, whole string, kept boolean, name string"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, f"s{n % 3}" if n % 5 else None, "r", 1, "w", None, "n") for n, (i, t) in enumerate(texts)],
                                 SCHEMA)


def odd_texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Ids NULL and repeated; texts NULL, empty, blank, repeated, and one very long."""
    r = random.Random(seed)
    words = ["the", "of", "Été", "naïve", "x1", "a,b", "End.", "ß", "日本", "run"]
    some = [" ".join(r.choices(words, k=r.randrange(1, 90))) for _ in range(30)]
    long = "\n".join(" ".join(r.choices(words, k=50)) for _ in range(400))
    return [(None, None), (None, ""), (5, ""), (5, ""), (6, " \t\n"), (7, "a"), (8, long), (9, long), (10, long + "."),
            (None, some[0]), *((20 + i, t) for i, t in enumerate(some)), (20, some[0]), (70, some[0]), (71, "the " * 120)]
