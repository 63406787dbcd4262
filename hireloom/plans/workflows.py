"""End-to-end pipelines. Each step reads the previous step's JSON output and can be run independently."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators.candidates import MIN_SCORE
from hireloom.operators.examples import TrainingSettings
from hireloom.operators.matching import Matcher
from hireloom.plans import exports, ingest, model, recommend
from hireloom.runtime import run_concurrently
from hireloom.sources.pages import PageSource
from hireloom.sources.tables import read_resumes, open_table

log = logging.getLogger(__name__)


def recommend_from_outputs(
    spark: SparkSession, folder: str, matcher: Matcher, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return recommendations by ``row_no`` from the ``hits`` and ``resumes`` written by ``crawl_and_recommend``."""
    hits, resumes = (
        open_table(spark, f"{folder}/{name}") for name in ("hits", "resumes")
    )
    return recommend.recommend(hits, resumes, matcher, min_score, keys=("row_no",))


def crawl_and_recommend(
    source: PageSource,
    locations: DataFrame,
    cells: DataFrame,
    matcher: Matcher,
    folder: str,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Crawl postings and convert raw résumé rows (keyed by ``row_no``) concurrently, then recommend from both."""
    spark = cells.sparkSession
    hits, resumes = run_concurrently(
        spark,
        lambda: ingest.crawl(
            source, locations, ingest.hand_off(spark, f"{folder}/hits")
        ),
        lambda: exports.convert_resumes(cells, f"{folder}/resumes"),
    )
    log.info(
        "Recommending from %d hits and %d converted résumés.", hits.rows, resumes.rows
    )
    return recommend_from_outputs(spark, folder, matcher, min_score)


def train_from_output(
    spark: SparkSession, folder: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train on the converted ``resumes`` in ``folder``, save the ``model`` there, and score the labelled records."""
    resumes = read_resumes(spark, f"{folder}/resumes")
    return model.train_with_feature_counts(
        resumes, f"{folder}/model", settings
    ).withColumnRenamed("candidate_id", "row_no")


def convert_and_train(
    cells: DataFrame, folder: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Convert raw résumé rows (keyed by ``row_no``), then train the match regressor on the JSON output."""
    exports.convert_resumes(cells, f"{folder}/resumes")
    return train_from_output(cells.sparkSession, folder, settings)
