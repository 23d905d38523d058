"""Logistic regression training and scoring on named feature columns."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, zeroifnull

from playlake.scratch import materialize_with_metrics


def fit_and_score(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    numbers: Sequence[str],
    categories: Sequence[str] = (),
    penalty: float = 1e-3,
    max_train_rows: int = 20_000_000,
) -> DataFrame:
    """Fit a model for the boolean `label_col` on `train_df` and add a `probability` column to `scoring_df`.

    The solver makes many passes, so training data above `max_train_rows` is downsampled to about that size with a
    fixed seed. `categories` are one-hot encoded, and the numeric features in `numbers` must not be null. If the
    training data does not contain both classes, every row is scored with the smoothed base rate.
    """
    train_df, metrics = materialize_with_metrics(
        train_df.select(
            col(label_col).cast("int").alias("label"), *numbers, *categories
        ),
        rows=count("*"),
        positives=zeroifnull(F.sum("label")),
    )
    if metrics["positives"] in (0, metrics["rows"]):
        return scoring_df.withColumn(
            "probability", lit((metrics["positives"] + 1) / (metrics["rows"] + 2))
        )

    string_cols = {f"{name}_text": col(name).cast("string") for name in categories}
    train_df = train_df.sample(
        min(1.0, max_train_rows / metrics["rows"]), seed=0
    ).withColumns(string_cols)
    encoder = _build_feature_pipeline(numbers, list(string_cols)).fit(train_df)
    model = LogisticRegression(regParam=penalty, tol=1e-4).fit(
        encoder.transform(train_df)
    )
    # Score with a column expression to stay in whole-stage codegen. This also avoids serializing the fitted model,
    # which references the session and is not serializable once the session has observed any metrics.
    terms = (
        col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray())
        if weight
    )
    log_odds = sum(terms, lit(model.intercept))
    return (
        encoder.transform(scoring_df.withColumns(string_cols))
        .withColumn("features", vector_to_array("features"))
        .select(*scoring_df.columns, (1 / (1 + exp(-log_odds))).alias("probability"))
    )


def _build_feature_pipeline(numbers: Sequence[str], categories: list[str]) -> Pipeline:
    """Build the feature encoding pipeline. Null and unseen values share one index per categorical column."""
    index_cols, onehot_cols = (
        [f"{name}_{suffix}" for name in categories] for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=categories,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(
            inputCols=index_cols,
            outputCols=onehot_cols,
            handleInvalid="keep",
            dropLast=False,
        ),
    ]
    assembler = VectorAssembler(
        inputCols=[*numbers, *onehot_cols], outputCol="features"
    )
    return Pipeline(stages=[*stages, assembler] if categories else [assembler])
