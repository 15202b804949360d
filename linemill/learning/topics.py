"""Topics of text files, by variational latent Dirichlet allocation (Hoffman et al., 2010)."""

import math
from dataclasses import dataclass

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from linemill.functions.hashing import hash_bucket
from linemill.learning.classifier import word_tokens
from linemill.operators.joins import lookup_join
from linemill.operators.ordering import top_rows
from linemill.session import get_shuffle_partitions
from linemill.sources.scratch import checkpoint, checkpoint_with_metrics
from linemill.sources.tables import overwrite_table

_MIN_FILES_PER_TASK = 25
_MIN_WORD_WEIGHT = 0.05


@dataclass(frozen=True)
class Topics:
    """`words` is (topic, pos, word, weight); `files` is (file_path, topic, share)."""

    words: DataFrame
    files: DataFrame

    def overview(self) -> DataFrame:
        """(file_path, topic, share, top_words): each file's mix, with each topic's main words."""
        ranked = F.sort_array(F.collect_list(F.struct("pos", "word")))
        one_per_topic = self.words.groupBy("topic").agg(
            ranked["word"].alias("top_words")
        )
        labelled = self.files.join(F.broadcast(one_per_topic), "topic")
        return labelled.select(*self.files.columns, "top_words")


def discover_topics(
    lines: DataFrame,
    folder: str,
    *,
    n_topics: int = 8,
    n_words: int = 10,
    n_features: int = 1 << 13,
    steps: int = 20,
    seed: int = 0,
) -> Topics:
    """Fit topics to the word counts of each file, and store both result tables under `folder`.

    Every file takes part in every step, and every word does, hashed into `n_features` features.
    A topic's main words are found afterwards, by sharing each file's words out by its mix.
    Fitting starts at random and can merge two themes; another `seed` may part them.
    """
    tokens = lines.select("file_path", F.explode(word_tokens("line")).alias("word"))
    counts = checkpoint(
        tokens.groupBy("file_path", "word").agg(F.count("*").alias("cnt"))
    )
    n_files = counts.agg(F.count_distinct("file_path")).first()[0]
    amounts = checkpoint(_compute_word_weights(counts, n_files))

    mixes = lines.sparkSession.createDataFrame(
        [], "file_path string, shares array<double>"
    )
    if n_files:
        files = _repartition_vectors(_build_file_vectors(amounts, n_features), n_files)
        model = LDA(
            k=n_topics,
            maxIter=steps,
            subsamplingRate=1.0,
            learningOffset=1.0,
            # With a flat prior no file settles on a topic early, so fewer themes end up merged.
            docConcentration=[1.0],
            optimizeDocConcentration=False,
            seed=seed,
        ).fit(files)
        shares = vector_to_array("topicDistribution").alias("shares")
        mixes = checkpoint(model.transform(files).select("file_path", shares))

    each_share = F.posexplode("shares").alias("topic", "share")
    weights = (
        lookup_join(amounts, mixes, "file_path")
        .select("word", "amount", each_share)
        .groupBy("topic", "word")
        .agg(F.sum(F.col("amount") * F.col("share")).alias("weight"))
    )
    words = top_rows(weights, [F.desc("weight"), "word"], n_words, keys=["topic"])
    return Topics(
        overwrite_table(
            words.select("topic", "pos", "word", "weight"), f"{folder}/words"
        ),
        overwrite_table(mixes.select("file_path", each_share), f"{folder}/files"),
    )


def _compute_word_weights(counts: DataFrame, all_files: int) -> DataFrame:
    """(file_path, word, amount): how much each word counts in each file.

    A word that is spread at random says little about topics. So it is weighed by how many fewer
    files hold it than chance would have it (residual IDF; Church and Gale, 1995). Counts enter by
    their logarithm, which keeps one huge file from deciding all topics.
    """
    totals = counts.groupBy("word").agg(
        F.sum("cnt").alias("cnt"), F.count("*").alias("n_files")
    )
    by_chance = all_files * -F.expm1(-F.col("cnt") / max(all_files, 1))
    weight = F.greatest(F.log2(by_chance / F.col("n_files")), F.lit(_MIN_WORD_WEIGHT))
    weighed = lookup_join(counts, totals.select("word", weight.alias("weight")), "word")
    amount = (1 + F.log2("cnt")) * F.col("weight")
    return weighed.select("file_path", "word", amount.alias("amount"))


def _build_file_vectors(amounts: DataFrame, n_features: int) -> DataFrame:
    """One sparse vector per file. SQL can make one only from its JSON form.

    Hash values that no word has get no feature: their prior would let large topics swallow others.
    """
    hashed = amounts.withColumn("slot", hash_bucket(n_features, "word"))
    number = F.row_number().over(Window.orderBy("slot")) - 1
    numbered = hashed.select("slot").distinct().withColumn("feature", number)
    slots, seen = checkpoint_with_metrics(numbered, n_used=F.count("*"))

    entries = F.sort_array(F.collect_list(F.struct("feature", "amount"))).alias(
        "entries"
    )
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(seen["n_used"]).alias("size"),
        F.col("entries.feature").alias("indices"),
        F.col("entries.amount").alias("values"),
    )
    row_type = StructType([StructField("features", VectorUDT())])
    features = F.from_json(F.to_json(F.struct(vector.alias("features"))), row_type)[
        "features"
    ]
    return (
        hashed.join(F.broadcast(slots), "slot")
        .groupBy("file_path", "feature")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("file_path")
        .agg(entries)
        .select("file_path", features.alias("features"))
    )


def _repartition_vectors(files: DataFrame, n_files: int) -> DataFrame:
    """Store the vectors in many tasks, as fitting is slow, and in an order that a rerun repeats."""
    wanted = math.ceil(n_files / _MIN_FILES_PER_TASK)
    n_tasks = min(wanted, get_shuffle_partitions(files.sparkSession))
    return checkpoint(
        files.repartition(n_tasks, "file_path").sortWithinPartitions("file_path")
    )
