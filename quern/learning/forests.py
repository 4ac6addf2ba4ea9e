"""Random forests that are too large to fit in driver memory.

Spark ML keeps the entire forest on the driver and serializes it with every prediction task. Large forests are
therefore trained as subforests of a few trees, each saved immediately, and then used as a DataFrame of nodes.
Trees only see binned features, so rows with the same bin vector (a cell) are processed together.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from math import ceil
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from quern.learning.examples import Examples, Signature, repartition_for_training
from quern.learning.settings import ForestSetting
from quern.operators.arrays import to_list_array, to_matrix, pickle_module_by_value
from quern.operators.bounded import array_literal, create_local_dataframe
from quern.operators.relational import union_all
from quern.operators.running import (
    RunningAggregate,
    next_non_null,
    with_running_aggregates,
)
from quern.session import map_concurrently
from quern.sources import files
from quern.workspace import cached, materialize, create_scratch_folder

# Bins per feature, matching Spark ML's default maxBins.
BINS = 32
# Node limit for a single Spark ML model, and the target nodes per subforest for forests above that limit.
WHOLE_FOREST_NODES, GROVE_NODES = 700_000, 100_000
_BYTES_PER_NODE = 700
# Spark's reserved heap memory, which the thousands of jobs for a large forest do use up.
_RESERVED_BYTES = 300 << 20
# Training a subforest needs as much memory again for in-flight tasks and results.
_IN_FLIGHT_FACTOR = 2
# Each training task sends one histogram per node, so use a few large tasks.
_SUBFOREST_TASK_ROWS = 125_000
_WAVE_TREES = 64
_MAX_REPLICAS = 3
_BOOTSTRAP_SCHEMA = "label int, point array<tinyint>, draws array<bigint>"
# Approximate number of nodes and cells per prediction task.
TASK_NODES, TASK_CELLS = 400_000, 250_000
# Votes are fixed-point integers so that scores do not depend on summation order.
_VOTE_SCALE = 2**40
# Train one forest at a time, since its subforests use the entire training memory budget.
_training_lock = Lock()


def common_tree_params(setting: ForestSetting, seed: int) -> dict[str, object]:
    """Return the parameters shared by Spark ML's decision tree and random forest estimators."""
    return {
        "impurity": "gini",
        "maxDepth": setting.max_depth,
        "minInstancesPerNode": setting.min_leaf,
        "seed": seed,
        "cacheNodeIds": True,
        # Each level's tasks carry the lineage of all previous levels until a checkpoint truncates it.
        "checkpointInterval": 2 if setting.max_depth > 5 else -1,
    }


def forest_estimator(setting: ForestSetting, seed: int) -> RandomForestClassifier:
    """Build the Spark ML random forest estimator for a setting."""
    sampling_params = {
        "featureSubsetStrategy": setting.max_features,
        "bootstrap": setting.trees > 1,
    }
    return RandomForestClassifier(
        numTrees=setting.trees, **sampling_params, **common_tree_params(setting, seed)
    )


def estimate_nodes_per_tree(setting: ForestSetting, rows: int) -> int:
    """Return an upper estimate of the node count of a tree trained on noisy data."""
    return max(1, min(2 ** (setting.max_depth + 1), rows // 3 // setting.min_leaf))


def needs_subforests(setting: ForestSetting, rows: int) -> bool:
    """Return whether the forest is large enough that it must be trained as subforests."""
    return (
        setting.trees > 1
        and setting.trees * estimate_nodes_per_tree(setting, rows) > WHOLE_FOREST_NODES
    )


def _heap_bytes(spark: SparkSession) -> int:
    return spark._jvm.Runtime.getRuntime().maxMemory()


def models_in_memory(spark: SparkSession, nodes: int) -> int:
    """Return how many models of ``nodes`` nodes fit in half of the driver's unreserved heap (at least one)."""
    return max(
        1, (_heap_bytes(spark) - _RESERVED_BYTES) // (2 * _BYTES_PER_NODE * nodes)
    )


def ranked_importances(
    spark: SparkSession, shares: Iterable[tuple[str, float]]
) -> DataFrame:
    """Rank features by their share of the model's impurity decrease, in descending order."""
    rank = row_number().over(Window.orderBy(desc("importance"), "feature"))
    return create_local_dataframe(
        spark, shares, "feature string, importance double"
    ).withColumn("importance_rank", rank)


def bin_edges(examples: Examples) -> list[list[float]]:
    """Compute each feature's split thresholds: between all distinct values, or between `BINS` quantile bins."""
    value, frequency, cumulative_count, next_entry = map(
        col, ("value", "count", "up_to", "above")
    )
    values_df = examples.rows.select(posexplode("point").alias("input", "value"))
    aggregates = {
        "up_to": RunningAggregate(frequency),
        "above": next_non_null(struct(value, frequency)),
        "place": RunningAggregate(lit(1)),
        "remaining": RunningAggregate(lit(1), backward=True),
    }
    ranked_df = with_running_aggregates(
        materialize(values_df.groupBy("input", "value").count()),
        ["input"],
        ["value"],
        aggregates,
    )
    midranks = (
        cumulative_count - frequency / 2,
        cumulative_count + next_entry["count"] / 2,
    )
    current_bin, next_bin = (
        floor(midrank * BINS / examples.size) for midrank in midranks
    )
    is_edge = next_entry.isNotNull() & (
        (col("place") + col("remaining") - 1 <= BINS) | (current_bin < next_bin)
    )
    midpoint = value / 2 + next_entry["value"] / 2
    edge = when(midpoint < next_entry["value"], midpoint).otherwise(value)
    edges = dict(
        ranked_df.where(is_edge)
        .groupBy("input")
        .agg(sort_array(collect_list(edge)))
        .collect()
    )
    return [edges.get(feature_idx, []) for feature_idx in range(len(examples.inputs))]


def _cell(edges: Sequence[Sequence[float]]) -> Column:
    """Map each value of ``point`` to its bin. Bins are 1-based because Spark ML only estimates the count of zeros."""

    def to_bin(value: Column, feature_edges: Column) -> Column:
        return (size(F.filter(feature_edges, lambda edge: edge < value)) + 1).cast(
            "tinyint"
        )

    return zip_with("point", array_literal(edges, "array<array<double>>"), to_bin)


def _sum_leaf_votes(cells: pa.Table, nodes: pa.Table) -> pa.Table:
    """Traverse every tree for each cell and sum the votes of the resulting leaves."""
    if not (len(cells) and len(nodes)):
        return pa.table({})
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    node_id, feature_idx, threshold, right_child = (
        nodes[name].to_numpy() for name in ("node", "input", "last_low_bin", "high")
    )
    bins = to_matrix(cells["_cell"], np.int8)
    leaf_votes = to_matrix(nodes["votes"], np.int64)
    votes = np.zeros((len(bins), leaf_votes.shape[1]), np.int64)
    for root in np.flatnonzero(node_id == 0):
        node_idx = np.full(len(bins), root)
        active = np.arange(len(bins))
        while len(active := active[feature_idx[node_idx[active]] >= 0]):
            current = node_idx[active]
            node_idx[active] = np.where(
                bins[active, feature_idx[current]] <= threshold[current],
                current + 1,
                root + right_child[current],
            )
        votes += leaf_votes[node_idx]
    return pa.table({"_cell": cells["_cell"], "votes": to_list_array(votes)})


@dataclass(frozen=True)
class StoredForest:
    """A forest stored as one row per ``tree`` and ``node``, with the bin ``edges`` used in training.

    Nodes are numbered depth-first. A split routes to the next node (its left child) if the bin of feature
    ``input`` is at most ``last_low_bin``, and to node ``high`` otherwise. Leaves have ``input`` set to -1.
    """

    nodes: DataFrame
    signature: Signature
    edges: Sequence[Sequence[float]]

    def _scores(self, cells: DataFrame) -> DataFrame:
        """Score cells by evaluating each pair of cell block and tree group as a separate cogroup."""
        num_blocks = max(1, ceil(cells.count() / TASK_CELLS))
        num_groups = ceil(self.nodes.count() / TASK_NODES)

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0), lit(count - 1)))

        queries_df = cells.select(
            "_cell",
            pmod(F.hash("_cell"), num_blocks).alias("block"),
            explode_range(num_groups).alias("group"),
        )
        trees = self.nodes.drop("decrease").withColumns(
            {"block": explode_range(num_blocks), "group": col("tree") % num_groups}
        )
        cogrouped = queries_df.groupBy("block", "group").cogroup(
            trees.groupBy("block", "group")
        )
        votes = col("votes")
        labels = range(max(len(self.signature.classes), 2))
        score = votes[1] / sum(votes[label] for label in labels)
        predicted = array_position(votes, array_max(votes)) - 1
        return (
            cogrouped.applyInArrow(
                _sum_leaf_votes, "_cell array<tinyint>, votes array<bigint>"
            )
            .groupBy("_cell")
            .agg(array(*[F.sum(votes[label]) for label in labels]).alias("votes"))
            .select(
                "_cell", score.alias("score"), predicted.cast("int").alias("predicted")
            )
        )

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and ``score`` (the probability of label 1) to rows with a ``point``."""
        binned_df = rows.withColumn("_cell", _cell(self.edges))
        scores_df = materialize(
            self._scores(materialize(binned_df.select("_cell").distinct()))
        )
        return binned_df.join(scores_df.hint("merge"), "_cell", "left").select(
            *rows.columns, "score", "predicted"
        )

    def predict(self, examples: Examples) -> DataFrame:
        """Classify the examples and drop the ``point`` column."""
        return self.classify(examples.rows).drop("point")

    def importances(self) -> DataFrame:
        """Rank features by their share of the impurity decrease, weighting all trees that have a split equally."""
        decrease = col("decrease")
        decimal_type = "decimal(30,15)"
        per_tree_df = (
            self.nodes.where(col("input") >= 0)
            .groupBy("tree", "input")
            .agg(F.sum(decrease.cast(decimal_type)).cast("double").alias("decrease"))
            .withColumn(
                "share",
                try_divide(
                    decrease,
                    F.sum(decrease.cast(decimal_type)).over(Window.partitionBy("tree")),
                ),
            )
        )
        sums = dict(
            per_tree_df.dropna()
            .groupBy("input")
            .agg(F.sum(col("share").cast(decimal_type)))
            .collect()
        )
        total = sum(sums.values()) or 1
        features = enumerate(self.signature.inputs)
        shares = [
            (feature.name, float(sums.get(feature_idx, 0) / total))
            for feature_idx, feature in features
        ]
        return ranked_importances(self.nodes.sparkSession, shares)

    def save(self, path: str) -> None:
        """Write the nodes to ``model`` with the signature alongside, overwriting any existing forest."""
        spark = self.nodes.sparkSession
        self.nodes.write.parquet(
            files.require_safe_to_overwrite(
                spark, f"{path}/model", files.MODEL_FILES_GLOB
            ),
            mode="overwrite",
        )
        self.signature.save(spark, path, edges=self.edges)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoredForest":
        signature, metadata = Signature.load(spark, path)
        return cls(spark.read.parquet(f"{path}/model"), signature, metadata["edges"])


def _read_subforests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the nodes of saved Spark ML subforests, each in a subfolder named after its first tree's index."""
    node = col("nodeData")
    class_counts = col("nodeData.impurityStats")
    first_tree = regexp_extract("_metadata.file_path", r"(\d+)/data/[^/]+$", 1).cast(
        "int"
    )
    weight = aggregate(class_counts, lit(0.0), lambda total, count: total + count)
    return spark.read.parquet(f"{folder}/*/data").select(
        (first_tree + col("treeID")).alias("tree"),
        node["id"].alias("node"),
        node["split"]["featureIndex"].alias("input"),
        zeroifnull(get(node["split"]["leftCategoriesOrThreshold"], 0))
        .cast("tinyint")
        .alias("last_low_bin"),
        node["rightChild"].alias("high"),
        transform(
            class_counts,
            lambda count: (count / weight * _VOTE_SCALE + 0.5).cast("bigint"),
        ).alias("votes"),
        (node["gain"] * weight).alias("decrease"),
    )


def _fit_and_save_subforests(
    spark: SparkSession,
    folder: str,
    grow: Callable[[int], RandomForestClassificationModel],
    first_trees: Sequence[int],
    nodes: int,
) -> None:
    """Fit subforests concurrently but save them one at a time, as Spark ML copies the nodes several times on write."""
    save_lock = Lock()

    def fit_and_save(first_tree: int) -> int:
        subforest = grow(first_tree)
        with save_lock:
            subforest.write().session(spark).save(f"{folder}/{first_tree}")
            # Spark only releases a finished fit's broadcasts (several per level) after garbage collection.
            spark._jvm.System.gc()
        return subforest.totalNumNodes

    with _training_lock:
        # Use the first subforest's actual size. It is measured after pruning, so keep part of the estimate as a floor.
        nodes = max(fit_and_save(first_trees[0]), nodes // 8)
        concurrency = min(
            spark.sparkContext.defaultParallelism,
            models_in_memory(spark, _IN_FLIGHT_FACTOR * nodes),
        )
        map_concurrently(spark, fit_and_save, first_trees[1:], concurrency)


def _cache_for_subforests(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache the rows, replicating them if there are few partitions, since tasks run where their data is cached."""
    cores_per_partition = (
        rows.sparkSession.sparkContext.defaultParallelism
        // rows.select().rdd.getNumPartitions()
    )
    return cached(rows, min(max(cores_per_partition, 1), _MAX_REPLICAS))


def _subforest_estimator(
    setting: ForestSetting, seed: int, first_tree: int, trees: int
) -> RandomForestClassifier:
    subforest_seed = int(
        np.random.default_rng([seed % 2**64, first_tree]).integers(2**62)
    )
    # Subforest levels are small, so a longer lineage is cheaper than frequent checkpoints.
    return forest_estimator(setting, subforest_seed).setParams(
        numTrees=trees, maxBins=BINS + 1, checkpointInterval=10
    )


def _trees_per_subforest(setting: ForestSetting, rows: int) -> int:
    return min(
        max(1, GROVE_NODES // estimate_nodes_per_tree(setting, rows)), _WAVE_TREES
    )


def _fit_on_rows(
    binned: Examples, setting: ForestSetting, start: int, seed: int, folder: str
) -> None:
    """Fit subforests from tree index ``start`` onward, using Spark ML's built-in bootstrap sampling."""
    nodes = estimate_nodes_per_tree(setting, binned.size)
    trees = _trees_per_subforest(setting, binned.size)

    def fit_subforest(first_tree: int) -> RandomForestClassificationModel:
        return _subforest_estimator(
            setting, seed, first_tree, min(trees, setting.trees - first_tree)
        ).fit(binned.vectors)

    with _cache_for_subforests(binned.vectors):
        _fit_and_save_subforests(
            binned.rows.sparkSession,
            folder,
            fit_subforest,
            range(start, setting.trees, trees),
            trees * nodes,
        )


def _with_bootstrap_counts(
    seed: int, trees: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each cell's bootstrap count per tree. Spark ML draws Poisson(1) per row, so n rows sum to Poisson(n)."""
    rng = np.random.default_rng(
        [seed % 2**64, trees[0], TaskContext.get().partitionId() + 1]
    )
    for cells in batches:
        bootstrap_counts = rng.poisson(
            cells["copies"].to_numpy()[:, None], (len(cells), len(trees))
        )
        yield cells.select(["label", "point"]).append_column(
            "draws", to_list_array(bootstrap_counts)
        )


def _fit_on_weighted_cells(
    cells: Examples,
    rows: int,
    setting: ForestSetting,
    start: int,
    seed: int,
    folder: str,
) -> None:
    """Fit each tree separately on a bootstrap sample with one weighted row per cell and label."""
    spark = cells.rows.sparkSession
    nodes = min(estimate_nodes_per_tree(setting, rows), cells.size)

    def fit_tree(cached_df: DataFrame, tree: int) -> RandomForestClassificationModel:
        weight = col("draws")[tree % _WAVE_TREES]
        sample_df = cached_df.where(weight > 0).select(
            "label", "features", weight.alias("weight")
        )
        estimator = (
            _subforest_estimator(setting, seed, tree, 1)
            .setBootstrap(False)
            .setWeightCol("weight")
        )
        if setting.min_leaf > 1:
            min_fraction = (setting.min_leaf - 0.5) / sample_df.agg(
                F.sum("weight")
            ).first()[0]
            stopping_params = (
                {"minWeightFractionPerNode": min_fraction}
                if min_fraction < 0.5
                else {"maxDepth": 0}
            )
            estimator.setParams(minInstancesPerNode=1, **stopping_params)
        return estimator.fit(sample_df)

    for tree_batch in batched(range(start, setting.trees), _WAVE_TREES):
        bootstrap_df = cells.rows.mapInArrow(
            partial(_with_bootstrap_counts, seed, tree_batch), _BOOTSTRAP_SCHEMA
        )
        with _cache_for_subforests(
            replace(cells, rows=materialize(bootstrap_df)).vectors
        ) as cached_df:
            _fit_and_save_subforests(
                spark, folder, partial(fit_tree, cached_df), tree_batch, nodes
            )


def fit_stored_forests(
    examples: Examples, settings: Iterable[ForestSetting], seed: int
) -> Iterator[StoredForest]:
    """Fit one forest per setting, with the same results as fitting each independently.

    The rows are binned once, and forests that differ only in tree count reuse their leading subforests.
    """
    spark = examples.rows.sparkSession
    edges = bin_edges(examples)
    binned = replace(
        examples,
        rows=examples.rows.select("row_id", "label", _cell(edges).alias("point")),
    )
    deduplicated_df = binned.rows.groupBy("label", "point").agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("copies")
    )
    cells = replace(examples, rows=materialize(deduplicated_df)).where(lit(True))
    # Weighted cells require one fit per tree, which only pays off if deduplication greatly reduces the row count.
    use_cells = 2 * cells.size <= examples.size
    training = cells if use_cells else binned
    training = replace(
        training,
        rows=repartition_for_training(
            training.rows, training.size, _SUBFOREST_TASK_ROWS
        ),
    )
    largest_forests = {}
    for setting in settings:
        cache_key = replace(setting, trees=1, min_split=2)
        num_cached, cached_nodes = largest_forests.get(cache_key, (0, None))
        # A tree's bootstrap sample depends on its batch size, so only full subforests and batches can be reused.
        batch_size = (
            _WAVE_TREES if use_cells else _trees_per_subforest(setting, examples.size)
        )
        num_reused = min(num_cached, setting.trees) // batch_size * batch_size
        node_dfs = [cached_nodes.where(col("tree") < num_reused)] if num_reused else []
        if num_reused < setting.trees:
            folder = create_scratch_folder(spark, "groves")
            if use_cells:
                _fit_on_weighted_cells(
                    training, examples.size, setting, num_reused, seed, folder
                )
            else:
                _fit_on_rows(training, setting, num_reused, seed, folder)
            _read_subforests(spark, folder).write.parquet(f"{folder}/nodes")
            node_dfs.append(spark.read.parquet(f"{folder}/nodes"))
        nodes = union_all(node_dfs)
        if setting.trees > num_cached:
            largest_forests[cache_key] = setting.trees, nodes
        yield StoredForest(nodes, examples.signature, edges)


def fit_stored_forest(
    examples: Examples, setting: ForestSetting, seed: int
) -> StoredForest:
    """Fit a random forest while holding only a few trees in driver memory at a time."""
    [forest] = fit_stored_forests(examples, [setting], seed)
    return forest


pickle_module_by_value(__name__)
