"""Linear baseline: ridge regression with an unpenalized intercept and one weight per feature, solved to convergence."""

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators.examples import Examples
from hireloom.operators.joins import skew_aware_join
from hireloom.runtime import is_broadcastable, materialize_with_metrics

# The conjugate gradient solver stops once the squared residual falls to this fraction of its initial value.
_CONVERGENCE_TOLERANCE = 1e-16
_INTERCEPT_FEATURE = -1


def _fit_predict_broadcast(examples: Examples, penalty: float) -> DataFrame:
    # MLlib builds sparse vectors only from terms, so the feature indices are cast to string terms.
    terms_df = examples.frame.withColumn(
        "terms", F.expr("array_append(CAST(active AS array<string>), 'any')")
    )
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=examples.inputs + 1
    )
    features_df = vectorizer.fit(terms_df).transform(terms_df)
    # Rescale the penalty: MLlib applies regParam to the mean error and divides it by the label standard deviation.
    label_stddev = (
        examples.frame.filter("part = 0").agg(F.stddev("label")).first()[0] or 0.0
    )
    reg_param = penalty * label_stddev / examples.part_rows[0]
    regression = LinearRegression(
        solver="l-bfgs",
        regParam=reg_param,
        standardization=False,
        maxIter=10**6,
        tol=1e-12,
    )
    return regression.fit(features_df.filter("part = 0")).transform(features_df)


def _fit_predict_distributed(examples: Examples, penalty: float) -> DataFrame:
    """Solve the normal equations by preconditioned conjugate gradient, storing every vector as a DataFrame."""
    with_intercept = examples.frame.withColumn(
        "active", F.array_append("active", _INTERCEPT_FEATURE)
    )
    design_matrix = with_intercept.select(
        "candidate_id", "part", "label", F.explode("active").alias("feature")
    )

    def multiply_by_vector(
        matrix: DataFrame, vector: DataFrame, value_col: str
    ) -> DataFrame:
        joined = skew_aware_join(
            matrix, vector.select("feature", value_col), ["feature"]
        )
        return joined.groupBy("candidate_id").agg(F.sum(value_col).alias("total"))

    def materialize_and_sum(df: DataFrame, metric_sql: str) -> tuple[DataFrame, float]:
        materialized, metrics = materialize_with_metrics(
            df, value=F.sum(F.expr(metric_sql))
        )
        return materialized, metrics["value"]

    initial_state = (
        design_matrix.filter("part = 0")
        .groupBy("feature")
        .agg(F.count("*").alias("uses"), F.sum("label").alias("residual"))
    )
    initial_state = initial_state.withColumn(
        "ridge", F.when(F.col("feature") == _INTERCEPT_FEATURE, 0.0).otherwise(penalty)
    )
    sq_residual_sql = "residual * residual / (uses + ridge)"
    state, sq_residual = materialize_and_sum(
        initial_state.selectExpr("*", "0D AS weight", "0D AS direction"),
        sq_residual_sql,
    )
    threshold = sq_residual * _CONVERGENCE_TOLERANCE
    beta = 0.0
    while sq_residual > threshold:
        state = state.withColumn(
            "direction", F.expr("residual / (uses + ridge)") + beta * F.col("direction")
        )
        gram_product = (
            with_intercept.join(
                multiply_by_vector(
                    design_matrix.filter("part = 0"), state, "direction"
                ),
                "candidate_id",
            )
            .select(F.explode("active").alias("feature"), "total")
            .groupBy("feature")
            .agg(F.sum("total").alias("image"))
        )
        state = state.join(gram_product, "feature").withColumn(
            "image", F.expr("image + ridge * direction")
        )
        state, curvature = materialize_and_sum(state, "direction * image")
        step_size = sq_residual / curvature
        updates = {
            "weight": state.weight + step_size * state.direction,
            "residual": state.residual - step_size * state.image,
        }
        state, next_sq_residual = materialize_and_sum(
            state.withColumns(updates).drop("image"), sq_residual_sql
        )
        sq_residual, beta = next_sq_residual, next_sq_residual / sq_residual
    # Decimal sums are order-independent, so identical feature sets get identical predictions.
    predictions = multiply_by_vector(
        design_matrix,
        state.withColumn("weight", state.weight.cast("decimal(28, 15)")),
        "weight",
    )
    return with_intercept.join(predictions, "candidate_id").withColumn(
        "prediction", F.col("total").cast("double")
    )


def fit_predict_ridge(examples: Examples, penalty: float = 10.0) -> DataFrame:
    """Fit a ridge regression on the training split and return a prediction for every example.

    The fit minimizes the sum of squared errors plus ``penalty`` times the squared weights, which noticeably
    shrinks only the weights of rare skills.
    """
    if not examples.part_rows[0]:
        raise ValueError("Training needs résumés with a finite matched_score.")
    fit_predict = (
        _fit_predict_broadcast
        if is_broadcastable(examples.inputs, 8 * examples.inputs)
        else _fit_predict_distributed
    )
    return fit_predict(examples, penalty).selectExpr(
        "candidate_id",
        "IF(part = 0, 'train', 'test') AS split",
        "label AS matched_score",
        "prediction",
    )
