"""Linear discriminant analysis (LDA) with shrinkage, scalable in both samples and classes.

Each class is represented by its sample mean, and all classes in a ``scenario`` share a pooled
covariance matrix. Both are computed from sums, so training takes a single pass, and a class can be
learned from a few examples. Only the covariance is collected; per-class data stays distributed.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playlens.functions.vectors import from_matrix, to_matrix
from playlens.storage.scratch import materialize

SHRINKAGE = 0.3
# Approximate number of classes (per block) and samples (per lane) scored in one task.
BLOCK_CLASSES, _LANE_SAMPLES = 2048, 32_768
_ROW_BATCH_SIZE = 1024
# Each row holds either a class's sample count and feature sums, or one row of a square matrix.
_MOMENTS_SCHEMA = pa.schema(
    {
        "scenario": pa.string(),
        "is_class": pa.bool_(),
        "index": pa.int32(),
        "size": pa.int64(),
        "sums": pa.list_(pa.float64()),
    }
)


class DiscriminantModel(NamedTuple):
    """Fitted LDA model.

    ``table`` holds ``(scenario, class, weights, offset)`` rows, and ``most`` is the maximum number
    of classes in any scenario.
    """

    table: DataFrame
    most: int


def fit_classifiers(
    samples: DataFrame, shrinkage: float = SHRINKAGE
) -> DiscriminantModel:
    """Fit one LDA classifier per scenario from ``(scenario, target, features)`` rows.

    A class's score is ``features @ weights + offset``. ``shrinkage`` regularises the covariance
    towards a scaled identity matrix; without it, fitting needs many more samples than features.
    """
    labelled = samples.where(F.col("target").isNotNull()).select(
        "scenario", "target", "features"
    )
    moments = materialize(_aggregate_moments(labelled, _compute_partial_moments))
    scatters = _aggregate_moments(moments, _compute_partial_scatter).toArrow()
    precisions, max_classes = {}, 0
    for scenario, rows in _group_by_scenario(scatters):
        [[sample_count, class_count]] = rows.filter(rows["is_class"])[
            "sums"
        ].to_pylist()
        scatter = to_matrix(
            rows.filter(pc.invert(rows["is_class"])).sort_by("index")["sums"]
        )
        precisions[scenario] = _compute_precision_matrix(
            scatter / max(sample_count - class_count, 1), shrinkage
        )
        max_classes = max(max_classes, int(class_count))

    def compute_coefficients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for scenario, rows in (
            group for batch in batches for group in _group_by_scenario(batch)
        ):
            sizes = rows["size"].to_numpy()
            means = to_matrix(rows["sums"]) / sizes[:, None]
            weights = means @ precisions[scenario]
            offsets = np.log(sizes) - 0.5 * (means * weights).sum(axis=1)
            columns = [rows["scenario"], rows["index"], from_matrix(weights), offsets]
            yield pa.record_batch(columns, ["scenario", "class", "weights", "offset"])

    schema = "scenario string, class int, weights array<double>, offset double"
    return DiscriminantModel(
        moments.where("is_class").mapInArrow(compute_coefficients, schema), max_classes
    )


def apply_classifiers(
    model: DiscriminantModel, samples: DataFrame, block_classes: int = BLOCK_CLASSES
) -> DataFrame:
    """Replace ``features`` with the ``predicted`` class and its ``confidence``.

    Both are null if the scenario has no classes. The remaining columns must uniquely identify each
    sample. Samples are hashed into lanes and classes into blocks; every lane is scored against
    every block, and the best class across blocks is selected. Ties go to the smaller class id.
    """
    key_columns = samples.drop("features").columns
    num_blocks = max(math.ceil(model.most / block_classes), 1)
    num_lanes = max(math.ceil(samples.count() / _LANE_SAMPLES), 1)

    def bucket_and_replicate(
        df: DataFrame,
        key: list[str],
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        df = df.withColumn(bucket_col, F.pmod(F.hash(*key), F.lit(num_buckets)))
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return df.groupBy("scenario", "lane", "block")

    def score_block(lane: pa.Table, block: pa.Table) -> pa.Table:
        return pa.table(
            [*lane.select(key_columns).columns, *_predict_block_classes(lane, block)],
            schema.names,
        )

    schema = samples.selectExpr(
        *key_columns,
        "int(NULL) AS predicted",
        "double(NULL) AS score",
        "double(NULL) AS odds",
    ).schema
    block_predictions = (
        bucket_and_replicate(
            samples, key_columns, "lane", num_lanes, "block", num_blocks
        )
        .cogroup(
            bucket_and_replicate(
                model.table, ["class"], "block", num_blocks, "lane", num_lanes
            )
        )
        .applyInArrow(score_block, schema)
    )
    candidate = F.struct(-F.round("score", 6), "predicted", "score", "odds")
    ranked = block_predictions.groupBy(*key_columns).agg(
        F.sort_array(F.collect_list(candidate)).alias("contenders")
    )
    best = F.col("contenders")[0]
    odds = F.aggregate(
        "contenders",
        F.lit(0.0),
        lambda acc, x: acc + x.odds * F.exp(x.score - best.score),
    )
    return ranked.select(
        *key_columns, best.predicted.alias("predicted"), (1 / odds).alias("confidence")
    )


def _aggregate_moments(df: DataFrame, partial_sums_fn: Callable) -> DataFrame:
    moments = df.mapInArrow(partial_sums_fn, from_arrow_schema(_MOMENTS_SCHEMA))
    return moments.groupBy("scenario", "is_class", "index").agg(
        F.sum("size").alias("size"),
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"),
    )


def _group_by_scenario(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    for scenario in rows["scenario"].unique():
        yield scenario.as_py(), rows.filter(pc.equal(rows["scenario"], scenario))


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-class feature sums and Gram matrix rows for each scenario."""
    gram_matrices = defaultdict(float)
    for batch in batches:
        for scenario, rows in _group_by_scenario(batch):
            rows = rows.sort_by("target")
            features = to_matrix(rows["features"])
            gram_matrices[scenario] += features.T @ features
            classes, starts, sizes = np.unique(
                rows["target"], return_index=True, return_counts=True
            )
            yield _build_moments_batch(
                scenario, True, classes, sizes, np.add.reduceat(features, starts)
            )
    for scenario, gram in gram_matrices.items():
        yield _build_moments_batch(
            scenario, False, np.arange(len(gram)), np.zeros(len(gram), int), gram
        )


def _compute_partial_scatter(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the within-class scatter matrix, plus sample and class counts."""
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_class"])).cast(_MOMENTS_SCHEMA)
        for scenario, rows in _group_by_scenario(batch.filter(batch["is_class"])):
            sums = to_matrix(rows["sums"])
            sizes = rows["size"].to_numpy()
            yield _matrix_to_batch(scenario, -(sums.T / sizes) @ sums)
            counts = np.array([[sizes.sum(), len(sizes)]], float)
            yield _build_moments_batch(scenario, True, [0], [0], counts)


def _matrix_to_batch(scenario: str, matrix: np.ndarray) -> pa.RecordBatch:
    return _build_moments_batch(
        scenario, False, range(len(matrix)), [0] * len(matrix), matrix
    )


def _build_moments_batch(
    scenario: str, is_class: bool, index, sizes, sums: np.ndarray
) -> pa.RecordBatch:
    columns = [
        [scenario] * len(sums),
        [is_class] * len(sums),
        index,
        sizes,
        from_matrix(sums),
    ]
    return pa.record_batch(columns, schema=_MOMENTS_SCHEMA)


def _compute_precision_matrix(covariance: np.ndarray, shrinkage: float) -> np.ndarray:
    # Floor the variance, which would be zero if every class had only one sample.
    variance = max(covariance.diagonal().mean(), 1.0)
    identity = np.eye(len(covariance))
    return np.linalg.inv((1 - shrinkage) * covariance + shrinkage * variance * identity)


def _predict_block_classes(samples: pa.Table, block: pa.Table) -> list:
    """Return each sample's best class in the block, its score, and ``sum(exp(scores - max))``."""
    if not len(samples) or not len(block):
        return [
            pa.nulls(len(samples), dtype) for dtype in ("int32", "float64", "float64")
        ]
    block, batch_results = block.sort_by("class"), []
    weights = to_matrix(block["weights"])
    offsets = block["offset"].to_numpy()
    for batch in samples.to_batches(_ROW_BATCH_SIZE):
        scores = to_matrix(batch["features"]) @ weights.T + offsets
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        # Take the first class close to the maximum so floating-point error never breaks a tie.
        best_index = np.isclose(odds, 1).argmax(axis=1)
        batch_results.append(
            (
                block["class"].to_numpy()[best_index],
                scores.max(axis=1),
                odds.sum(axis=1),
            )
        )
    return [np.concatenate(column) for column in zip(*batch_results)]
