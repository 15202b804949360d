"""Predict marks as the global mean plus subject, student and interaction effects.

The model grows with the number of students, so it is stored as tables and applied with joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.joins import lookup_join
from linemill.sources.scratch import checkpoint
from linemill.sources.tables import overwrite_table

MIN_MARK = 0.0
MAX_MARK = 100.0

# Grouping keys for each effect, in fitting order.
_EFFECT_KEYS = {
    "subject": ["subject"],
    "student": ["key"],
    "aptitude": ["key", "subject"],
}


def train_forecast(marks: DataFrame, model_dir: str, *, shrinkage: float = 1.0) -> None:
    """Fit the model to (key, subject, mark) rows and write it under `model_dir`.

    Each effect is the mean residual after the previous effects, regularized with `shrinkage`
    pseudo-observations of zero residual so that a single mark cannot dominate it.
    """
    n, residual = F.col("n"), F.col("rest")
    pair_stats = checkpoint(
        marks.groupBy("key", "subject").agg(
            F.count("*").alias("n"), F.sum("mark").alias("rest")
        )
    )
    mean = F.coalesce(F.sum(residual) / F.sum(n), F.lit((MIN_MARK + MAX_MARK) / 2))
    global_mean_df = overwrite_table(
        pair_stats.agg(mean.alias("mean")), f"{model_dir}/overall"
    )

    pair_effects = pair_stats.withColumn("effect", global_mean_df.scalar())
    for step, (name, keys) in enumerate(_EFFECT_KEYS.items(), start=1):
        pair_stats = pair_effects.withColumn(
            "rest", residual - n * F.col("effect")
        ).drop("effect")
        fitted = pair_stats.groupBy(keys).agg(
            (F.sum(residual) / (F.sum(n) + shrinkage)).alias("effect")
        )
        effects = overwrite_table(fitted, f"{model_dir}/{name}")
        if step < len(_EFFECT_KEYS):
            pair_effects = lookup_join(pair_stats, effects, keys)


def forecast(pairs: DataFrame, model_dir: str) -> DataFrame:
    """Return (key, subject, predicted_mark) for each distinct pair, using the saved model.

    Effects default to zero for unseen students and subjects.
    """
    spark = pairs.sparkSession
    global_mean_df = spark.read.schema("mean double").parquet(f"{model_dir}/overall")
    df = checkpoint(pairs.select("key", "subject").distinct()).withColumn(
        "sum", F.lit(0.0)
    )
    for name, keys in _EFFECT_KEYS.items():
        schema = ", ".join(f"{key} string" for key in keys) + ", effect double"
        effects = spark.read.schema(schema).parquet(f"{model_dir}/{name}")
        df = lookup_join(df, effects, keys, "left")
        df = df.withColumn("sum", F.col("sum") + F.zeroifnull("effect")).drop("effect")
    mark = global_mean_df.scalar() + F.col("sum")
    clamped_mark = F.least(F.greatest(mark, F.lit(MIN_MARK)), F.lit(MAX_MARK))
    return df.select("key", "subject", clamped_mark.alias("predicted_mark"))
