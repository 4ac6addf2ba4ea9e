"""Labelled datasets, prepared once and reused by every model fit in a study."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit, sequence, struct

from quern.learning.features import FeatureSpec, assemble_features
from quern.learning.splits import POSITION, assign_fold, with_positions
from quern.operators.bounded import collect_bounded
from quern.sources import files
from quern.workspace import materialize

MAX_CLASSES = 1000
BINARY = (0, 1)
_SIGNATURE_FILE = "signature.json"

# Small datasets use up to FEW_TASKS tasks, sized by MIN_TASK_ROWS. Large ones target at most MAX_TASK_ROWS per task.
MIN_TASK_ROWS = 2_000
MAX_TASK_ROWS = 500_000
FEW_TASKS = 8
# Per-task memory budget for the trainer's cached copy of the rows.
TASK_BYTES = 96 << 20


@dataclass(frozen=True)
class TrialSplits:
    """Indexed train/test splits, defined by a single expression regardless of the number of trials.

    Given a zero-based trial index and an `Examples.row`, ``is_test`` returns false for training rows,
    true for test rows and null for rows excluded from the trial.
    """

    count: int
    is_test: Callable[[Column, Column], Column]

    def numbers(self) -> Column:
        return sequence(lit(0), lit(self.count - 1))


def make_cv_trials(num_folds: int) -> TrialSplits:
    """Create k-fold cross-validation splits, with one trial per fold."""
    return TrialSplits(
        num_folds, lambda fold, row: assign_fold(num_folds, row[POSITION]) == fold
    )


def repartition_for_training(
    df: DataFrame, num_rows: int, min_task_rows: int = MIN_TASK_ROWS, row_bytes: int = 0
) -> DataFrame:
    """Repartition and sort by ``row_id``, then checkpoint. ``row_bytes`` is the trainer's memory use per row.

    Spark ML's bootstrap sampling depends on partitioning and row order, so a deterministic layout makes
    seeded runs reproducible, even when tasks are retried after an executor is lost.
    """
    num_partitions = max(
        1,
        min(ceil(num_rows / min_task_rows), FEW_TASKS),
        ceil(num_rows / MAX_TASK_ROWS),
    )
    num_partitions = max(num_partitions, ceil(num_rows * row_bytes / TASK_BYTES))
    return materialize(
        df.repartition(num_partitions, "row_id").sortWithinPartitions("row_id")
    )


@dataclass(frozen=True)
class Signature:
    """A model's ordered feature specs and the classes that its label indices map to."""

    inputs: Sequence[FeatureSpec]
    classes: Sequence

    def save(self, spark: SparkSession, model_path: str, **metadata: object) -> None:
        """Save the signature and any model-specific ``metadata`` in the model directory."""
        files.write_text(
            spark,
            f"{model_path}/{_SIGNATURE_FILE}",
            json.dumps(asdict(self) | metadata),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> tuple["Signature", dict]:
        """Load the signature and metadata of a saved model."""
        [text] = files.iter_lines(
            spark,
            files.require_path(spark, f"{model_path}/{_SIGNATURE_FILE}", "Saved model"),
        )
        metadata = json.loads(text)
        return (
            cls(
                [FeatureSpec(**fields) for fields in metadata.pop("inputs")],
                metadata.pop("classes"),
            ),
            metadata,
        )


@dataclass(frozen=True)
class Examples:
    """A labelled dataset with ``row_id``, ``label`` (an index into ``classes``) and ``point`` (the feature array)."""

    rows: DataFrame
    inputs: Sequence[FeatureSpec]
    classes: Sequence
    class_sizes: Sequence[int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_column: str,
        label: Column,
        inputs: Sequence[FeatureSpec],
        classes: Sequence | None = None,
        seed: int | None = None,
        stratified: bool = True,
    ) -> "Examples":
        """Build a dataset from rows with no missing values. ``classes`` defaults to the sorted distinct labels.

        If ``seed`` is given, also add the random ``position`` column used for splitting.
        """
        class_counts = dict(
            collect_bounded(df.groupBy(label).count(), MAX_CLASSES, "classes")
        )
        classes = sorted(class_counts) if classes is None else list(classes)
        if unexpected := set(class_counts) - set(classes):
            raise ValueError(
                f"Labels must be among {classes}, but found {sorted(unexpected)}."
            )
        label_index = array_position(lit(classes), label) - 1 if classes else lit(None)
        examples_df = df.select(
            col(id_column).cast("bigint").alias("row_id"),
            label_index.cast("int").alias("label"),
            assemble_features(inputs).alias("point"),
        )
        if seed is not None:
            examples_df = with_positions(
                examples_df, "row_id", seed, ["label"] if stratified else []
            )
        return cls(
            repartition_for_training(examples_df, sum(class_counts.values())),
            list(inputs),
            classes,
            [class_counts.get(name, 0) for name in classes],
        )

    @property
    def size(self) -> int:
        return sum(self.class_sizes)

    @property
    def features(self) -> list[str]:
        return [spec.name for spec in self.inputs]

    @property
    def signature(self) -> Signature:
        return Signature(self.inputs, self.classes)

    @property
    def row(self) -> Column:
        """A struct of all columns except ``point``, used by `TrialSplits` to assign rows to splits."""
        return struct(*self.rows.drop("point").columns)

    @cached_property
    def vectors(self) -> DataFrame:
        """The dataset in Spark ML format. Label metadata avoids an extra scan per fit to infer the classes."""
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(self.classes), 2)}
        }
        return self.rows.withColumn("features", array_to_vector("point")).withMetadata(
            "label", label_metadata
        )

    @cached_property
    def term_scales(self) -> dict[tuple[str, ...], list[float]]:
        """A cache of standardisation factors per list of terms, populated by the first fit that computes them."""
        return {}

    def where(self, condition: Column) -> "Examples":
        """Filter the examples by a condition, for example to select a training set."""
        filtered_df = self.rows.where(condition)
        class_counts = dict(filtered_df.groupBy("label").count().collect())
        return replace(
            self,
            rows=filtered_df,
            class_sizes=[
                class_counts.get(label, 0) for label in range(len(self.classes))
            ],
        )

    def with_room_for(self, row_bytes: int) -> "Examples":
        """Increase the partition count if caching ``row_bytes`` per row would exceed the per-task memory budget."""
        min_partitions = ceil(self.size * row_bytes / TASK_BYTES)
        if min_partitions <= 1 or min_partitions <= self.rows.rdd.getNumPartitions():
            return self
        return replace(
            self,
            rows=repartition_for_training(self.rows, self.size, row_bytes=row_bytes),
        )

    def reshuffled(self, seed: int) -> "Examples":
        """Return a copy with new stratified positions, so that a subset can be split again."""
        shuffled_df = with_positions(
            self.rows.select("row_id", "label", "point"), "row_id", seed, ["label"]
        )
        return replace(self, rows=repartition_for_training(shuffled_df, self.size))

    def class_name(self, label: Column | str) -> Column:
        """Map a label index to its class."""
        return get(
            lit(list(self.classes) or [""]),
            col(label) if isinstance(label, str) else label,
        )
