"""Gradient-boosted tree classifier for PII candidates, with calibrated thresholds.

The trees are trained with MLlib and exported to NumPy arrays, so each task can score a text's
candidates locally without a shuffle.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, pmod, xxhash64

from clickstrata.llm.pii_candidates import find_candidates, extract_features
from clickstrata.llm.pii_examples import generate_synthetic_examples
from clickstrata.llm.spans import Span
from clickstrata.llm.tasks import Columns, map_slices, staged
from clickstrata.sources import files
from clickstrata.sources.scratch import temporary_folder, working_tables

MAX_CANDIDATES = 200_000
NUM_SYNTHETIC_EXAMPLES = 8000

_TRAINING_TASKS = 4
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays. Both children of a leaf point to that leaf."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def of(cls, spark: SparkSession, model: GBTClassificationModel) -> "Forest":
        """Convert an MLlib model by saving it and reading back its Parquet node data."""
        with temporary_folder(spark, "trees") as temp_dir:
            model.save(files.join(temp_dir, "model"))
            df = spark.read.parquet(files.join(temp_dir, "model", "data"))
            nodes = sorted(
                df.select("treeID", "nodeData.*").collect(), key=lambda row: row[:2]
            )
        roots = np.flatnonzero([node.id == 0 for node in nodes])
        tree_ids = np.array([node.treeID for node in nodes])
        children = [
            (
                (node.leftChild, node.rightChild)
                if node.leftChild >= 0
                else (node.id, node.id)
            )
            for node in nodes
        ]
        return cls(
            roots,
            np.array([node.split.featureIndex for node in nodes]),
            np.array([sum(node.split.leftCategoriesOrThreshold) for node in nodes]),
            roots[tree_ids, None] + np.array(children),
            np.array(model.treeWeights)[tree_ids] * [node.prediction for node in nodes],
            model.getMaxDepth(),
        )

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the raw margin (sum of weighted leaf values) for each feature row."""
        node_idx = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(rows, self.feature[node_idx], 1)
                > self.threshold[node_idx]
            )
            node_idx = self.children[node_idx, goes_right.astype(int)]
        return self.value[node_idx].sum(1)


@dataclass(frozen=True)
class Detector:
    """A tree ensemble with a calibration curve and a probability threshold per PII kind.

    Kinds that never reached the target precision have no threshold and are not reported.
    """

    forest: Forest
    curve: tuple[np.ndarray, np.ndarray]
    thresholds: dict[str, float]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the PII probability for each feature row, calibrated on the holdout set."""
        return np.interp(self.forest.margins(rows), *self.curve)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the detector to a new JSON file so redaction is reproducible across runs."""
        content = json.dumps(asdict(self), default=np.ndarray.tolist)
        files.write_text(spark, path, content, overwrite=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        """Load a detector written by ``save``."""
        payload = json.loads(files.read_text(spark, path))
        depth = payload["forest"].pop("depth")
        node_arrays = {
            name: np.array(values) for name, values in payload["forest"].items()
        }
        curve = tuple(map(np.array, payload["curve"]))
        return cls(Forest(**node_arrays, depth=depth), curve, payload["thresholds"])


def _label_candidates(rows: pa.RecordBatch) -> Columns:
    columns = {"text_hash": [], "number": [], "kind": [], "features": [], "label": []}
    for row in rows.to_pylist():
        true_spans = {Span(**span) for span in row["spans"] or [] if span}
        for candidate_idx, span in enumerate(find_candidates(row["text"])):
            features = list(map(float, extract_features(row["text"], span)))
            values = (
                row["text_hash"],
                candidate_idx,
                span.kind,
                features,
                float(span in true_spans),
            )
            for column, value in zip(columns.values(), values):
                column.append(value)
    return columns


def _calibrate_thresholds(
    predictions_df: DataFrame, precision: float
) -> dict[str, float]:
    """Find each kind's lowest probability threshold (at least 0.5) that meets ``precision``."""
    window = Window.partitionBy("kind").orderBy(desc("chance"))
    agg_exprs = F.sum("label").alias("hits"), count("*").alias("n")
    counts_df = predictions_df.groupBy("kind", "chance").agg(*agg_exprs)
    meets_target = F.sum("hits").over(window) >= precision * F.sum("n").over(window)
    eligible_df = counts_df.withColumn("reached", meets_target).filter(
        "reached AND chance >= 0.5"
    )
    return dict(eligible_df.groupBy("kind").agg(F.min("chance") - 1e-9).collect())


def fit_detector(
    labelled_df: DataFrame,
    precision: float = 0.97,
    num_trees: int = 30,
    max_depth: int = 5,
    max_candidates: int = MAX_CANDIDATES,
) -> Detector:
    """Train a detector on rows of ``text`` and ``spans``, which must label all PII in the text.

    Up to ``max_candidates`` candidates are sampled by hash. Candidates from about a quarter of the
    texts are held out to calibrate the margins and select thresholds for the target ``precision``.
    """
    spark = labelled_df.sparkSession
    texts_df = labelled_df.select("text", "spans", xxhash64("text").alias("text_hash"))
    schema = (
        "text_hash long, number int, kind string, features array<double>, label double"
    )
    candidates_df = map_slices(texts_df.fillna("", ["text"]), _label_candidates, schema)
    candidate_hash = xxhash64("text_hash", "number")
    is_holdout = pmod("text_hash", lit(_HOLDOUT_MODULUS)) == 0
    with working_tables(spark):
        sample_df = staged(candidates_df.orderBy(candidate_hash).limit(max_candidates))
        features_df = sample_df.withColumn("features", array_to_vector("features"))
        if features_df.select(is_holdout, "label").distinct().count() < 4:
            raise ValueError(
                "too few examples: true and false candidates must be left to hold out"
            )
        # MLlib samples split points per partition, so pin the partitioning for reproducible trees.
        partition_id = pmod(candidate_hash, lit(_TRAINING_TASKS)).cast("int")
        train_df = features_df.filter(~is_holdout).repartitionById(
            _TRAINING_TASKS, partition_id
        )
        classifier = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=0
        )
        model = classifier.fit(train_df.sortWithinPartitions(candidate_hash))

        margin = vector_to_array("rawPrediction")[1].alias("margin")
        scored_df = staged(
            model.transform(features_df.filter(is_holdout)).select(
                "kind", "label", margin
            )
        )
        calibrator = IsotonicRegression(
            featuresCol="margin", predictionCol="chance"
        ).fit(scored_df)
        curve = calibrator.boundaries.toArray(), calibrator.predictions.toArray()
        thresholds = _calibrate_thresholds(calibrator.transform(scored_df), precision)
    return Detector(Forest.of(spark, model), curve, thresholds)


_default_detector_cache: list[Detector] = []


def get_default_detector(spark: SparkSession) -> Detector:
    """Return a detector trained on synthetic examples on first use and cached per process."""
    if not _default_detector_cache:
        _default_detector_cache.append(
            fit_detector(generate_synthetic_examples(spark, NUM_SYNTHETIC_EXAMPLES))
        )
    return _default_detector_cache[0]
