"""k-nearest-neighbour (k-NN) classification by majority vote."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    getbit,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sort_array,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quern.learning.examples import Examples, Signature, TrialSplits
from quern.learning.settings import NeighbourSetting
from quern.operators.arrays import (
    to_list_array,
    to_struct_lists,
    to_matrix,
    pickle_module_by_value,
)
from quern.operators.bounded import broadcast_if_small
from quern.operators.cells import Split
from quern.operators.neighbours import (
    CELL_ROWS,
    cogroup_by_cell,
    find_nearest_in_subsets,
    nearest_neighbours,
    find_other_cells_in_range,
    plan_spatial_partitions,
    with_cell_id,
)
from quern.operators.relational import top_k_per_group
from quern.sources import files
from quern.workspace import materialize

# Trials share one neighbour list per row, capped at this multiple of k or sized for an average trial plus a margin.
SHARED_LIST_FACTOR, _LIST_MARGIN = 6, 2.5
# A point is a hot key if its row count exceeds this multiple of k.
HOT_POINT_FACTOR = 20
_NEIGHBOUR_FIELDS = "distance: double, row_id: bigint, label: int"
_NEIGHBOURS_SCHEMA = f"row_id bigint, label int, is_test boolean, neighbours array<struct<{_NEIGHBOUR_FIELDS}>>"
_LABEL_COUNTS_SCHEMA = "label int, is_test boolean, labels array<int>, n bigint"
_CANDIDATES_TYPE = f"array<struct<{_NEIGHBOUR_FIELDS}, trains_in: array<bigint>>>"
_UNRESOLVED_SCHEMA = (
    "_row bigint, row_id bigint, label int, point array<double>, asks_in array<bigint>, trains_in array<bigint>, "
    f"candidates {_CANDIDATES_TYPE}, reach double, onward array<struct<_cell: int>>"
)


def majority_label(neighbours: Column) -> Column:
    """Return the most frequent neighbour label (the smallest on a tie), or null if there are no neighbours."""

    def most_frequent(labels: Column) -> Column:
        votes_against = transform(
            labels, lambda label: size(array_remove(labels, label))
        )
        return array_min(
            arrays_zip(votes_against.alias("against"), labels.alias("label"))
        )["label"]

    # Wrap the labels in a one-element array so they are extracted once instead of at every use.
    return transform(array(neighbours["label"]), most_frequent)[0]


def classify_leave_one_out(rows: DataFrame, k: int) -> DataFrame:
    """Add each row's k nearest labelled ``neighbours``, excluding itself, and their majority vote as ``predicted``."""
    other_neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour["row_id"] != col("row_id")
    )
    return (
        nearest_neighbours(rows, rows.where(isnotnull("label")), k + 1)
        .withColumn("neighbours", F.slice(other_neighbours, 1, k))
        .withColumn("predicted", majority_label(col("neighbours")))
    )


def _trial_bitmasks(trials: TrialSplits, row: Column, test_only: bool) -> Column:
    """Encode the trials that use a row for training (``trains_in``) or as a query (``asks_in``) in 64-bit words."""

    @arrow_udf("struct<trains_in: array<bigint>, asks_in: array<bigint>>")
    def pack_bitmasks(split_codes: pa.Array) -> pa.Array:
        is_test = to_matrix(split_codes, np.int8)
        is_test = np.pad(
            is_test, [(0, 0), (0, -is_test.shape[1] % 64)], constant_values=-1
        )
        flags = {
            "trains_in": is_test == 0,
            "asks_in": is_test == 1 if test_only else is_test >= 0,
        }
        words = [
            to_list_array(np.packbits(flag, axis=1, bitorder="little").view("<i8"))
            for flag in flags.values()
        ]
        return pa.StructArray.from_arrays(words, list(flags))

    def encode_split(trial: Column) -> Column:
        return coalesce(trials.is_test(trial, row).cast("int"), lit(-1)).cast("tinyint")

    return pack_bitmasks(transform(trials.numbers(), encode_split))


def _has_bit(words: np.ndarray, trial: int) -> np.ndarray:
    return (words[..., trial // 64] >> trial % 64 & 1).astype(bool)


def _prune_duplicate_points(rows: DataFrame, trials: TrialSplits, k: int) -> DataFrame:
    """For each hot point, keep only the rows that are among its k lowest training row ids in at least one trial."""
    hashed_df = rows.withColumn("_hash", xxhash64("point"))
    trial = col("trial")
    hot_keys_df = materialize(
        hashed_df.groupBy("_hash")
        .count()
        .where(col("count") > HOT_POINT_FACTOR * k)
        .select("_hash")
    )
    if hot_keys_df.isEmpty():
        return rows
    hot_keys_df = broadcast_if_small(hot_keys_df)
    duplicates_df = hashed_df.join(hot_keys_df, "_hash", "semi").withColumn(
        "trial", explode(trials.numbers())
    )
    training_df = duplicates_df.where(
        getbit(col("trains_in")[shiftright(trial, 6)], trial % 64) == 1
    )
    top_k_df = top_k_per_group(
        training_df, ["_hash", "trial", "point"], ["row_id"], k, "_nth"
    ).select(*rows.columns)
    return materialize(
        hashed_df.join(hot_keys_df, "_hash", "anti")
        .drop("_hash")
        .unionByName(top_k_df.distinct())
    )


def _to_neighbours_table(
    rows: pa.RecordBatch,
    is_test: np.ndarray,
    counts: np.ndarray,
    nearest: pa.RecordBatch,
) -> pa.Table:
    neighbours = to_struct_lists(
        counts, **dict(zip(nearest.column_names, nearest.columns))
    )
    return pa.table(
        {
            "row_id": rows["row_id"],
            "label": rows["label"],
            "is_test": is_test,
            "neighbours": neighbours,
        }
    )


def _count_neighbour_labels(
    rows: pa.RecordBatch,
    is_test: np.ndarray,
    counts: np.ndarray,
    nearest: pa.RecordBatch,
) -> pa.Table:
    """Count rows by label, train/test split and list of neighbour labels, padding short lists with -1."""
    labels = np.full((len(rows), counts.max(initial=1)), -1, np.int32)
    labels[np.arange(labels.shape[1]) < counts[:, None]] = nearest["label"]
    labels_by_rank = {str(rank): column for rank, column in enumerate(labels.T)}
    votes = pa.table({"label": rows["label"], "is_test": is_test, **labels_by_rank})
    vote_counts = votes.group_by(votes.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    label_lists = to_list_array(
        np.column_stack([vote_counts[rank] for rank in labels_by_rank])
    )
    return (
        vote_counts.select(["label", "is_test"])
        .append_column("labels", label_lists)
        .append_column("n", vote_counts["count_all"])
    )


@dataclass(frozen=True)
class _TrialSearch:
    """Executor-side neighbour search over the query rows and reference rows of one spatial cell.

    A query's ``candidates`` in a cell are the union of its k nearest neighbours there across all trials. If no
    other cell is within the distance of the farthest candidate, the query is passed to ``report`` in the same
    task. Only unresolved queries carry their candidate lists to the next stage.
    """

    trials: int
    k: int
    report: Callable[[pa.RecordBatch, np.ndarray, np.ndarray, pa.RecordBatch], pa.Table]
    reported: str

    def _words(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.asarray(pc.list_flatten(column), np.int64).reshape(
            len(column), ceil(self.trials / 64)
        )

    def _candidates(
        self, queries: pa.Table, references: pa.Table, radius: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each query's candidates within ``radius``, and the distance bound for any better candidate."""
        references = references.sort_by("row_id")
        query_bits = self._words(queries["asks_in"])
        train_bits = self._words(references["trains_in"])
        subsets = [
            (_has_bit(query_bits, trial), _has_bit(train_bits, trial))
            for trial in range(self.trials)
        ]
        train_sizes = np.array([is_train.sum() for _, is_train in subsets])
        query_idx, reference_idx, distance = (
            np.empty(0, int),
            np.empty(0, int),
            np.empty(0),
        )
        if train_sizes.any():
            shared_list_size = ceil(
                self.k
                * min(
                    SHARED_LIST_FACTOR,
                    _LIST_MARGIN * len(references) / train_sizes.mean(),
                )
            )
            points = to_matrix(queries["point"]), to_matrix(references["point"])
            query_idx, reference_idx, distance = find_nearest_in_subsets(
                *points, subsets, self.k, shared_list_size, radius
            )
        max_distance = np.zeros(len(queries))
        np.maximum.at(max_distance, query_idx, distance)
        for trial in np.flatnonzero(train_sizes < self.k):
            max_distance[_has_bit(query_bits, trial)] = np.inf
        fields = {
            name: references[name].take(reference_idx).combine_chunks()
            for name in ("row_id", "label", "trains_in")
        }
        return (
            to_struct_lists(
                np.bincount(query_idx, minlength=len(queries)),
                distance=distance,
                **fields,
            ),
            max_distance,
        )

    def per_trial(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``report`` results per trial, using each query's first k candidates in that trial's training set."""
        for rows in batches:
            candidates = pa.RecordBatch.from_struct_array(rows["candidates"].flatten())
            lengths = pc.list_value_length(rows["candidates"]).to_numpy()
            query_idx = np.repeat(np.arange(len(rows)), lengths)
            offsets = lengths.cumsum() - lengths
            query_bits, train_bits, candidate_train_bits = map(
                self._words,
                (rows["asks_in"], rows["trains_in"], candidates["trains_in"]),
            )
            queries = rows.select(["row_id", "label"])
            neighbours = candidates.drop_columns("trains_in")
            for trial in range(self.trials):
                is_query = _has_bit(query_bits, trial)
                eligible = np.flatnonzero(
                    _has_bit(candidate_train_bits, trial) & is_query[query_idx]
                )
                selected = eligible[
                    np.arange(len(eligible))
                    - np.searchsorted(eligible, offsets)[query_idx[eligible]]
                    < self.k
                ]
                is_test = ~_has_bit(train_bits, trial)
                counts = np.bincount(query_idx[selected], minlength=len(rows))
                result = self.report(
                    queries.filter(is_query),
                    is_test[is_query],
                    counts[is_query],
                    neighbours.take(selected),
                )
                yield from result.add_column(
                    0, "trial", [np.full(len(result), trial, np.int32)]
                ).to_batches()

    def at_home(
        self,
        partition_tree: Split | int,
        schema: pa.Schema,
        queries: pa.Table,
        references: pa.Table,
    ) -> pa.Table:
        """Search the queries' own cell, returning resolved results plus unresolved queries with a null ``trial``."""
        if not len(queries):
            return schema.empty_table()
        candidates, radius = self._candidates(
            queries, references, np.full(len(queries), np.inf)
        )
        other_cells = find_other_cells_in_range(
            partition_tree,
            queries["_cell"][0].as_py(),
            to_matrix(queries["point"]),
            radius,
        )
        is_resolved = pc.list_value_length(other_cells).to_numpy() == 0
        rows = queries.drop_columns(["_cell", "_copy"]).append_column(
            "candidates", candidates
        )
        results = [
            pa.table(batch)
            for batch in self.per_trial(
                rows.filter(is_resolved).combine_chunks().to_batches()
            )
        ]
        unresolved = (
            rows.append_column("reach", [radius])
            .append_column("onward", other_cells)
            .filter(~is_resolved)
        )
        return pa.concat_tables(
            [schema.empty_table(), *results, unresolved], promote_options="default"
        ).combine_chunks()

    def abroad(self, queries: pa.Table, references: pa.Table) -> pa.Table:
        """Find candidates in this cell for queries from other cells."""
        if not len(queries):
            return pa.table({})
        candidates, _ = self._candidates(
            queries, references, queries["reach"].to_numpy()
        )
        return pa.table({"_row": queries["_row"], "rivals": candidates})


def _search_trials(
    examples: Examples, trials: TrialSplits, search: _TrialSearch, test_only: bool
) -> DataFrame:
    """Run one k-NN join for all trials, using one bit per trial instead of shuffling a copy of each row per trial."""
    partition_tree = plan_spatial_partitions(examples.rows, [], CELL_ROWS)
    bitmasks = _trial_bitmasks(trials, examples.row, test_only)
    queries_df = with_cell_id(
        examples.rows.select("row_id", "label", "point", bitmasks.alias("bits")),
        partition_tree,
    )
    queries_df = materialize(
        queries_df.select(
            "*", "bits.*", monotonically_increasing_id().alias("_row")
        ).drop("bits")
    )
    references_df = _prune_duplicate_points(
        queries_df.drop("asks_in"), trials, search.k
    )

    result_schema = StructType.fromDDL(f"trial int, {search.reported}")
    unresolved_fields = [
        field
        for field in StructType.fromDDL(_UNRESOLVED_SCHEMA)
        if field.name not in result_schema.names
    ]
    schema = StructType([*result_schema, *unresolved_fields])
    search_own_cell = partial(search.at_home, partition_tree, to_arrow_schema(schema))
    # Wrap in lambdas: Spark counts parameters to decide whether to pass the grouping key, and would count self.
    cogrouped = cogroup_by_cell(queries_df, references_df, [], CELL_ROWS)
    first_pass_df = cogrouped.applyInArrow(
        lambda queries, references: search_own_cell(queries, references), schema
    )
    if isinstance(partition_tree, int):
        return first_pass_df.select(*result_schema.names)

    first_pass_df = materialize(first_pass_df)
    is_resolved = isnotnull("trial")
    cross_cell_queries_df = first_pass_df.select(
        "_row", "row_id", "point", "asks_in", "reach", inline("onward")
    )
    cross_cell_candidates_df = (
        cogroup_by_cell(cross_cell_queries_df, references_df, [], CELL_ROWS)
        .applyInArrow(
            lambda queries, references: search.abroad(queries, references),
            f"_row bigint, rivals {_CANDIDATES_TYPE}",
        )
        .groupBy("_row")
        .agg(flatten(collect_list("rivals")).alias("rivals"))
    )
    candidates = sort_array(concat("candidates", "rivals")).alias("candidates")
    second_pass_df = (
        first_pass_df.where(~is_resolved)
        .join(cross_cell_candidates_df.hint("merge"), "_row")
        .select("row_id", "label", "asks_in", "trains_in", candidates)
        .mapInArrow(search.per_trial, result_schema)
    )
    return (
        first_pass_df.where(is_resolved)
        .select(*result_schema.names)
        .unionByName(second_pass_df)
    )


def find_trial_neighbours(
    examples: Examples, trials: TrialSplits, k: int, test_only: bool = False
) -> DataFrame:
    """Find each row's k nearest training rows in every ``trial``. Training rows also match themselves."""
    neighbours_df = _search_trials(
        examples,
        trials,
        _TrialSearch(trials.count, k, _to_neighbours_table, _NEIGHBOURS_SCHEMA),
        test_only,
    )
    return neighbours_df.select("row_id", "label", "trial", "is_test", "neighbours")


def count_knn_outcomes(
    examples: Examples,
    settings: Sequence[NeighbourSetting],
    trials: TrialSplits,
    test_only: bool = False,
) -> DataFrame:
    """Compute confusion matrix counts for every setting and trial from a single k-NN join."""
    # There are few distinct label lists, so pre-aggregate them in each task and compute each majority vote once.
    search = _TrialSearch(
        trials.count,
        max(setting.k for setting in settings),
        _count_neighbour_labels,
        _LABEL_COUNTS_SCHEMA,
    )
    label_counts_df = (
        _search_trials(examples, trials, search, test_only)
        .groupBy(
            "trial",
            "is_test",
            col("label").alias("actual"),
            array_remove("labels", -1).alias("label"),
        )
        .agg(F.sum("n").alias("count"))
    )
    votes = array(
        *[
            majority_label(F.slice(arrays_zip("label"), 1, setting.k))
            for setting in settings
        ]
    )
    predictions_df = label_counts_df.select(
        "*", posexplode(votes).alias("setting", "predicted")
    )
    return predictions_df.groupBy(
        "setting", "trial", "is_test", "actual", "predicted"
    ).agg(F.sum("count").alias("n"))


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted k-NN classifier. The model consists of its training rows, so it is kept as a DataFrame."""

    known: DataFrame
    signature: Signature
    k: int

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add the ``predicted`` label to rows with a ``row_id`` and a ``point``."""
        neighbours_df = nearest_neighbours(rows, self.known, self.k)
        return neighbours_df.withColumn(
            "predicted", majority_label(col("neighbours"))
        ).drop("neighbours")

    def predict(self, examples: Examples) -> DataFrame:
        """Classify the examples and drop the ``point`` column."""
        return self.classify(examples.rows).drop("point")

    def save(self, path: str) -> None:
        """Write the training rows to ``model`` with the signature alongside, overwriting any existing model."""
        folder = files.require_safe_to_overwrite(
            self.known.sparkSession, f"{path}/model"
        )
        self.known.select("row_id", "label", "point").write.parquet(
            folder, mode="overwrite"
        )
        self.signature.save(self.known.sparkSession, path, k=self.k)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourModel":
        signature, metadata = Signature.load(spark, path)
        return cls(spark.read.parquet(f"{path}/model"), signature, metadata["k"])


pickle_module_by_value(__name__)
