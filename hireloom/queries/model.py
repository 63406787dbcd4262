"""Feature engineering, training and evaluation for the model that predicts a resume's match score from skills."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import features, inference, suggestions
from hireloom.plans import model, workflows
from hireloom.runtime import scratch_path, spread
from hireloom.sources.tables import read_table


def _read_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "resumes")


def skill_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the held and required skill vocabularies, each indexed by first occurrence."""
    return features.index_terms_by_side(
        features.build_vocabulary(_read_resumes(spark, data_dir))
    )


def skill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each resume as a sparse multi-hot vector of held and required skills, with its label."""
    resumes = _read_resumes(spark, data_dir)
    return features.multi_hot_encode(resumes, features.build_vocabulary(resumes))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each resume to a reproducible random 75/25 train/test split."""
    return _read_resumes(spark, data_dir).select(
        "candidate_id", features.assign_split().alias("split")
    )


def train_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a regressor, then return each labeled resume with its prediction."""
    return model.train(_read_resumes(spark, data_dir), scratch_path(spark, "model"))


def convert_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw resume cells to JSON, train a regressor on the result and score each labeled record."""
    cells = spread(read_table(spark, data_dir, "resume_cells"))
    return workflows.convert_and_train(cells, scratch_path(spark, "workflow"))


def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regressor's train and test loss before training and after each epoch."""
    return model.fit(
        _read_resumes(spark, data_dir), scratch_path(spark, "progress")
    ).history


def tune_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error for three learning rates, flagging the best one."""
    return model.tune_learning_rate(_read_resumes(spark, data_dir))


def linear_match_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear baseline on the same features and return each labeled resume with its prediction."""
    return model.fit_linear_baseline(_read_resumes(spark, data_dir))


def predict_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each resume's match score using the network in ``model_weights``."""
    weights = read_table(spark, data_dir, "model_weights")
    return inference.with_predictions(_read_resumes(spark, data_dir), weights).select(
        "candidate_id", "prediction"
    )


def suggest_target_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 known target positions for each resume, as scored by the network in ``model_weights``."""
    return suggestions.suggest_positions(
        _read_resumes(spark, data_dir), read_table(spark, data_dir, "model_weights")
    )


def match_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error of the network in ``model_weights`` per target position."""
    return inference.compute_mse_by_position(
        _read_resumes(spark, data_dir), read_table(spark, data_dir, "model_weights")
    )
