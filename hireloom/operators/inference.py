"""Store a match network as a weights table and use it to score resumes.

The table has one row per input of each ``layer``, holding the ``weights`` from that input to the layer's
units. In layer 1, ``kind`` is 'held' or 'required' and ``name`` is a skill, so the table includes both
vocabularies. Inputs to later layers have kind 'unit', and each layer has one row of kind 'bias'.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hireloom.functions.arrays import to_matrix
from hireloom.functions.network import Layers, finish
from hireloom.functions.resumes import (
    has_finite_score,
    distinct_resume_skills,
    required_skills,
)
from hireloom.operators.lookup import VectorLookup
from hireloom.runtime import run_concurrently
from hireloom.schemas import DOUBLE, MODEL_WEIGHTS_SCHEMA

# Layers after the first are sized by the architecture, not the data, so they are always serialized with the tasks.
MAX_UNITS = 4096


def build_weights_table(
    first_layer: DataFrame, layers: Layers, vocabulary: DataFrame
) -> DataFrame:
    """Combine first-layer (feature, weights) rows, the remaining layers and the vocabulary into one weights table."""
    skill_weights = vocabulary.join(first_layer, "feature").selectExpr(
        "1 AS layer", "side AS kind", "term AS name", "weights"
    )
    rows = [
        (layer, "bias", "bias", bias) for layer, bias in enumerate(layers.biases, 1)
    ]
    for layer, matrix in enumerate(layers.matrices[1:], 2):
        rows += [
            (layer, "unit", str(unit), weights) for unit, weights in enumerate(matrix)
        ]
    dense_weights = pa.table(
        [list(column) for column in zip(*rows)],
        schema=to_arrow_schema(MODEL_WEIGHTS_SCHEMA),
    )
    return skill_weights.unionByName(
        first_layer.sparkSession.createDataFrame(dense_weights)
    )


def _collect_dense_layers(
    weights: DataFrame,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Collect the weight matrices after the first layer, and all biases, to the driver."""
    dense_weights = (
        weights.where("kind IN ('unit', 'bias')").limit(MAX_UNITS + 1).toArrow()
    )
    if not 0 < len(dense_weights) <= MAX_UNITS:
        raise ValueError(
            f"A match network must have between 1 and {MAX_UNITS} unit and bias rows."
        )
    weights_by_key = {
        (row["layer"], row["name"]): row["weights"] for row in dense_weights.to_pylist()
    }
    biases = [
        np.array(weights_by_key[layer, "bias"])
        for layer in range(1, max(weights_by_key)[0] + 1)
    ]
    matrices = [
        np.array([weights_by_key[layer, str(unit)] for unit in range(len(prev_bias))])
        for layer, prev_bias in enumerate(biases[:-1], 2)
    ]
    return matrices, biases


def load_network(
    weights: DataFrame,
) -> tuple[VectorLookup, list[np.ndarray], list[np.ndarray]]:
    """Load the first-layer lookup (keyed as in ``build_input_names``), the remaining matrices and all biases."""
    named_vectors = weights.where("layer = 1").selectExpr(
        "concat(kind, ':', name) AS name", "weights AS vector"
    )
    first_layer, dense_layers = run_concurrently(
        weights.sparkSession,
        lambda: VectorLookup(named_vectors),
        lambda: _collect_dense_layers(weights),
    )
    return first_layer, *dense_layers


def build_input_names(side: str, skills: Column) -> Column:
    """Build first-layer lookup keys by prefixing each skill with its ``side`` ('held' or 'required')."""
    return F.transform(skills, lambda skill: F.concat(F.lit(f"{side}:"), skill))


def with_predictions(resumes: DataFrame, weights: DataFrame) -> DataFrame:
    """Add the network's unclamped ``prediction`` to each resume. Out-of-vocabulary skills are ignored."""
    first_layer, matrices, biases = load_network(weights)
    input_names = F.concat(
        build_input_names("held", distinct_resume_skills()),
        build_input_names("required", required_skills()),
    )
    sum_vectors = first_layer.in_tasks()

    @F.arrow_udf(DOUBLE)
    def predict_scores(batch: pa.Array) -> pa.Array:
        return pa.array(finish((sum_vectors or to_matrix)(batch), matrices, biases))

    if sum_vectors is None:
        summed_df = first_layer.joined(resumes, input_names, "_first_layer")
        return summed_df.withColumn("prediction", predict_scores("_first_layer")).drop(
            "_first_layer"
        )
    return resumes.withColumn("prediction", predict_scores(F.sort_array(input_names)))


def compute_mse_by_position(resumes: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the network's mean squared error on labelled resumes for each job position."""
    return (
        with_predictions(resumes.where(has_finite_score()), weights)
        .groupBy("job_position_name")
        .agg(
            F.expr("count(1) AS n"),
            F.expr("avg(pow(prediction - matched_score, 2)) AS mse"),
        )
    )
