"""Select the most frequent words in a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.llm.frames import materialize
from fibrescout.storage import drop_scratch_tables


def select_top_words(counts: DataFrame, size: int) -> DataFrame:
    """Materialize the ``size`` most frequent words that occur more than once, breaking ties lexicographically.

    ``counts`` holds partial counts ``n`` for each ``word``. A plain top-k would fetch ``size`` words from every
    partition, so words are pre-filtered by a minimum count taken from a histogram of the counts. For a corpus of
    T words, the histogram has fewer than sqrt(2 T) rows.
    """
    totals = materialize(
        counts.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1"), "word-counts"
    )
    histogram = totals.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    thresholds = histogram["n"].to_numpy()[
        histogram["count"].to_numpy().cumsum() >= size
    ]
    candidates = totals.filter(F.col("n") >= int(thresholds.max(initial=0)))
    words = materialize(
        candidates.orderBy(F.desc("n"), "word").limit(size).select("word"),
        "frequent-words",
    )
    drop_scratch_tables(totals)
    return words
