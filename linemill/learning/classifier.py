"""Naive Bayes classifiers that use only the text of a line as features.

A model is a table with one row per observed (token, label) pair and is applied with a join,
so neither the labels nor the vocabulary need to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.columns import as_column
from linemill.functions.fields import split_all
from linemill.functions.words import alphanumeric_tokens
from linemill.operators.joins import Lookup, lookup_join, salted_join
from linemill.session import get_broadcast_limit, get_sample_fraction
from linemill.sources.scratch import checkpoint
from linemill.sources.tables import overwrite_table

_LABELS_SCHEMA = "label string, log_prior double, log_unseen double"
_WEIGHTS_SCHEMA = "token string, label string, gain double"
# Conservative estimate. The actual size is still measured before broadcasting.
_BYTES_PER_WEIGHT = 128


def word_tokens(line: Column | str) -> Column:
    """Tokenize a line into lowercase words, dropping punctuation."""
    return alphanumeric_tokens(F.lower(line))


def line_shape(line: Column | str) -> Column:
    """Return a line's shape: each run of letters becomes `a` and each run of digits `9`."""
    return F.regexp_replace(
        F.regexp_replace(line, r"[\p{L}\p{M}]+", "a"), r"\p{Nd}+", "9"
    )


def shape_tokens(shape: Column | str) -> Column:
    """Tokenize a `line_shape` into index-prefixed fields plus the full shape."""
    fields = F.transform(split_all(shape), lambda field, i: F.concat_ws(":", i, field))
    return F.array_append(fields, as_column(shape))


def train_classifier(
    examples: DataFrame,
    model_dir: str,
    *,
    weight: str | None = None,
    smoothing: float = 1.0,
) -> None:
    """Fit a model to (tokens, label) rows and write its two tables under `model_dir`.

    `weight` names a sample weight column: the number of identical examples each row represents.
    """
    n = F.col("n")
    weighted_df = examples.select(
        "tokens", "label", (F.col(weight) if weight else F.lit(1)).alias("n")
    )
    exploded_df = weighted_df.withColumn("token", F.explode("tokens"))
    counts = checkpoint(exploded_df.groupBy("token", "label").agg(F.sum(n).alias("n")))
    token_weights = counts.select(
        "token", "label", F.log1p(n / smoothing).alias("gain")
    )
    overwrite_table(token_weights, f"{model_dir}/weights")

    vocab_size = counts.agg(F.count_distinct("token") + 1).first()[0]
    unseen_prob = smoothing / (F.sum(n * F.size("tokens")) + smoothing * vocab_size)
    labels = weighted_df.groupBy("label").agg(
        F.log(F.sum(n)).alias("log_prior"), F.log(unseen_prob).alias("log_unseen")
    )
    overwrite_table(labels, f"{model_dir}/labels")


def classify(df: DataFrame, model_dir: str, output_col: str = "predicted") -> DataFrame:
    """Replace `tokens` with the most likely label among those seen with any of the row's tokens.

    Rows with no known tokens get the majority label, or null if the model has no labels. Identical
    token arrays are scored only once.
    """
    reader = df.sparkSession.read
    labels = reader.schema(_LABELS_SCHEMA).parquet(f"{model_dir}/labels")
    weights = reader.schema(_WEIGHTS_SCHEMA).parquet(f"{model_dir}/weights")
    keyed_df = df.withColumn("_bag", F.xxhash64("tokens"))

    token_bags = keyed_df.select("_bag", "tokens").distinct()
    sample_df = keyed_df.sample(get_sample_fraction(df.sparkSession), seed=0)
    label_gains = (
        _join_weights(token_bags, sample_df, weights, labels.count())
        .groupBy("_bag", "n_tokens", "label")
        .agg(F.sum("gain").alias("gain"))
    )
    score = F.col("log_prior") + F.col("gain") + F.col("n_tokens") * F.col("log_unseen")
    predictions = (
        lookup_join(label_gains, labels, "label")
        .groupBy("_bag")
        .agg(F.max(F.struct(score, "label"))["label"].alias(output_col))
    )
    majority_label = labels.agg(F.max(F.struct("log_prior", "label"))["label"]).scalar()
    predicted_df = lookup_join(keyed_df.drop("tokens"), predictions, "_bag", "left")
    return predicted_df.select(
        *df.drop("tokens").columns,
        F.coalesce(output_col, majority_label).alias(output_col),
    )


def _join_weights(
    token_bags: DataFrame, sample_df: DataFrame, weights: DataFrame, n_labels: int
) -> DataFrame:
    """Join each bag's tokens to their weights, returning (token, _bag, n_tokens, label, gain).

    Shuffling by token spreads a bag across partitions, so each gain must be shuffled again to be
    summed. To avoid this, broadcast weights for the most frequent tokens in `sample_df`, up to the
    broadcast limit, and sum those gains map-side. Only rare tokens, with few labels, are shuffled.
    """
    spark = token_bags.sparkSession
    token = F.explode("tokens").alias("token")
    exploded_df = token_bags.select("_bag", F.size("tokens").alias("n_tokens"), token)
    sampled_tokens = checkpoint(sample_df.select(token))
    n_frequent = max(
        get_broadcast_limit(spark) // (_BYTES_PER_WEIGHT * max(n_labels, 1)), 1
    )
    token_counts = (
        sampled_tokens.groupBy("token").count().orderBy(F.desc("count"), "token")
    )
    frequent_tokens = Lookup(token_counts.limit(n_frequent), "token")

    def keep_rare(tokens: DataFrame) -> DataFrame:
        return (
            frequent_tokens.join(tokens, "left").where(F.isnull("count")).drop("count")
        )

    frequent_df = lookup_join(
        exploded_df, frequent_tokens.join(weights).drop("count"), "token"
    )
    samples = keep_rare(sampled_tokens), weights.sample(
        get_sample_fraction(spark), seed=0
    )
    rare_df = salted_join(
        keep_rare(exploded_df), weights.hint("merge"), "token", samples=samples
    )
    return frequent_df.unionByName(rare_df)
