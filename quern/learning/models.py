"""Model training and persistence. All models except large forests are Spark ML pipelines over a ``features`` vector."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import sqrt

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import (
    ElementwiseProduct,
    PolynomialExpansion,
    StandardScaler,
    VectorSlicer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, exp, lit, row_number, when

from quern.learning import forests
from quern.learning.examples import Examples, Signature
from quern.learning.features import polynomial_term_indices, polynomial_term_names
from quern.learning.settings import ForestSetting, LogisticSetting
from quern.operators.bounded import create_local_dataframe
from quern.sources import files

INTERCEPT = "(intercept)"
CHART_TERMS = 15
MAX_ITERATIONS = 20_000
# Convergence tolerance on the relative improvement in logistic loss. Tuning only needs predictions, so it is looser.
TOLERANCE, TUNING_TOLERANCE = 1e-6, 1e-4


@dataclass(frozen=True)
class Fitted:
    """A fitted pipeline with its signature (inputs and classes) and the term names used by its final stage."""

    spark: SparkSession
    model: PipelineModel
    signature: Signature
    terms: Sequence[str]

    def classify(self, df: DataFrame) -> DataFrame:
        """Classify each row's ``point``, adding the ``predicted`` label and ``score``, the probability of label 1."""
        score = vector_to_array(col("probability"))[1]
        predicted = (
            col("score") > 0.5
            if len(self.signature.classes) == 2
            else col("prediction")
        )
        scored_df = self.model.transform(
            df.withColumn("features", array_to_vector("point"))
        ).withColumn("score", score)
        return scored_df.select(
            *df.columns, "score", predicted.cast("int").alias("predicted")
        )

    def predict(self, examples: Examples) -> DataFrame:
        """Classify the examples and drop the ``point`` column."""
        return self.classify(examples.rows).drop("point")

    def save(self, path: str) -> None:
        """Save the pipeline to ``<path>/model`` and the signature alongside it, overwriting existing ones."""
        model_dir = files.require_safe_to_overwrite(
            self.spark, f"{path}/model", files.MODEL_FILES_GLOB
        )
        self.model.write().session(self.spark).overwrite().save(model_dir)
        self.signature.save(self.spark, path, terms=self.terms)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Fitted":
        signature, metadata = Signature.load(spark, path)
        return cls(
            spark, PipelineModel.load(f"{path}/model"), signature, metadata["terms"]
        )

    def coefficients(self) -> DataFrame:
        """Return a logistic model's coefficients by descending absolute value, with the intercept last."""
        lr_model = self.model.stages[-1]
        coefficients = [
            *zip(self.terms, lr_model.coefficients.toArray().tolist()),
            (INTERCEPT, lr_model.intercept),
        ]
        return ranked_coefficients(self.spark, coefficients)

    def importances(self) -> DataFrame:
        """Return a tree model's impurity-based feature importances in descending order."""
        importances = zip(
            self.terms, self.model.stages[-1].featureImportances.toArray().tolist()
        )
        return forests.ranked_importances(self.spark, importances)


Model = Fitted | forests.StoredForest


def ranked_coefficients(
    spark: SparkSession, coefficients: Sequence[tuple[str, float]]
) -> DataFrame:
    """Return each term's coefficient, odds ratio and two ranks. Both ranks are null for the intercept.

    ``abs_rank`` ranks by absolute value. ``chart_rank`` is the bar chart order of the top non-zero
    terms: positive coefficients first, then negative ones, each by descending magnitude.
    """
    coefficient = col("coefficient")
    is_term = col("term") != INTERCEPT
    abs_rank = row_number().over(
        Window.orderBy(is_term.desc(), F.abs(coefficient).desc(), "term")
    )
    is_charted = is_term & (col("abs_rank") <= CHART_TERMS) & (coefficient != 0)
    chart_rank = row_number().over(
        Window.orderBy(is_charted.desc(), coefficient < 0, "abs_rank")
    )
    return (
        create_local_dataframe(spark, coefficients, "term string, coefficient double")
        .withColumns(
            {"odds_ratio": exp(coefficient), "abs_rank": when(is_term, abs_rank)}
        )
        .withColumn("chart_rank", when(is_charted, chart_rank))
        .orderBy(asc_nulls_last("abs_rank"))
    )


def bytes_per_row(examples: Examples, setting: LogisticSetting | ForestSetting) -> int:
    """Estimate the bytes Spark ML caches per training row: all terms, or all bins plus a count and node id per tree."""
    if isinstance(setting, LogisticSetting):
        return 8 * len(
            polynomial_term_indices(
                len(examples.inputs), setting.degree, setting.interaction_only
            )
        )
    return 4 * len(examples.inputs) + 8 * setting.trees


def _fit(
    stages: list, examples: Examples, train_df: DataFrame, terms: Sequence[str]
) -> Fitted:
    if not examples.size:
        raise ValueError("There are no rows to fit a model on.")
    return Fitted(
        train_df.sparkSession,
        Pipeline(stages=stages).fit(train_df),
        examples.signature,
        terms,
    )


def _polynomial_stages(
    num_features: int, setting: LogisticSetting
) -> list[Transformer]:
    # PolynomialExpansion outputs, for each input j in order, x_j followed by its products with x_0 to x_j.
    indices = [
        term[-1] * (term[-1] + 3) // 2 + (1 + term[0] if len(term) == 2 else 0)
        for term in polynomial_term_indices(
            num_features, setting.degree, setting.interaction_only
        )
    ]
    return [
        PolynomialExpansion(degree=2, inputCol="features", outputCol="expanded"),
        VectorSlicer(indices=indices, inputCol="expanded", outputCol="terms"),
    ]


def _term_scales(
    examples: Examples, terms: Sequence[str], expansion: list[Transformer], column: str
) -> list[float]:
    """Return 1 / population stddev per term, or 0 if constant. Cached on ``examples`` so all fits share one scan."""
    if tuple(terms) not in examples.term_scales:
        expanded_df = PipelineModel(expansion).transform(examples.vectors)
        variances = (
            expanded_df.agg(Summarizer.variance(col(column))).first()[0].toArray()
        )
        stddevs = [sqrt(variance * (1 - 1 / examples.size)) for variance in variances]
        examples.term_scales[tuple(terms)] = [
            1 / stddev if stddev else 0.0 for stddev in stddevs
        ]
    return examples.term_scales[tuple(terms)]


def fit_logistic(
    examples: Examples,
    setting: LogisticSetting,
    standardize: bool = True,
    tolerance: float = TOLERANCE,
    centre: bool = True,
) -> Fitted:
    """Fit a binary logistic regression, by default on terms standardized to zero mean and unit population variance.

    With ``centre=False`` the intercept absorbs the means. This is faster and changes no other coefficient or score.
    """
    examples = examples.with_room_for(bytes_per_row(examples, setting))
    terms = polynomial_term_names(
        examples.features, setting.degree, setting.interaction_only
    )
    num_rows = max(examples.size, 1)
    stages = (
        _polynomial_stages(len(examples.features), setting)
        if setting.degree == 2
        else []
    )

    def last_output_col() -> str:
        return stages[-1].getOutputCol() if stages else "features"

    if standardize and not centre and examples.size:
        scales = _term_scales(examples, terms, stages, last_output_col())
        stages.append(
            ElementwiseProduct(
                scalingVec=scales, inputCol=last_output_col(), outputCol="standardized"
            )
        )
    elif standardize:
        # StandardScaler divides by the sample stddev; these factors correct that to the population stddev.
        correction_factors = [sqrt(num_rows / max(num_rows - 1, 1))] * len(terms)
        stages.append(
            StandardScaler(
                withMean=True, inputCol=last_output_col(), outputCol="scaled"
            )
        )
        stages.append(
            ElementwiseProduct(
                scalingVec=correction_factors,
                inputCol="scaled",
                outputCol="standardized",
            )
        )
    estimator = LogisticRegression(
        featuresCol=last_output_col(),
        weightCol="weight",
        family="binomial",
        standardization=False,
        regParam=1 / (setting.c * num_rows),
        elasticNetParam=setting.l1_share,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
    )
    class_weights = [
        num_rows / (2 * max(count, 1)) if setting.balanced else 1.0
        for count in examples.class_sizes
    ]
    weighted_df = examples.vectors.withColumn(
        "weight", lit(class_weights)[col("label")]
    )
    fitted = _fit([*stages, estimator], examples, weighted_df, terms)
    if fitted.model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"{setting} did not converge in {MAX_ITERATIONS:,} iterations."
        )
    return fitted


def fit_forest(examples: Examples, setting: ForestSetting, seed: int) -> Model:
    """Fit a random forest, or a single decision tree if the setting describes one."""
    if forests.needs_subforests(setting, examples.size):
        return forests.fit_stored_forest(examples, setting, seed)
    examples = examples.with_room_for(bytes_per_row(examples, setting))
    if setting.trees == 1 and setting.max_features == "all":
        # Traversing a small tree again is cheaper than caching each row's node id at every level.
        tree_params = forests.common_tree_params(setting, seed) | {
            "cacheNodeIds": not setting.is_small_tree
        }
        estimator = DecisionTreeClassifier(**tree_params)
    else:
        estimator = forests.forest_estimator(setting, seed)
    return _fit([estimator], examples, examples.vectors, examples.features)


def fit(
    examples: Examples,
    setting: LogisticSetting | ForestSetting,
    seed: int,
    centre: bool = True,
) -> Model:
    """Fit the model type for ``setting``. Hyperparameter searches use this to score candidates and refit the best."""
    if isinstance(setting, LogisticSetting):
        return fit_logistic(
            examples, setting, tolerance=TUNING_TOLERANCE, centre=centre
        )
    return fit_forest(examples, setting, seed)
