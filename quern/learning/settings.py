"""Hyperparameters for each model family."""

from dataclasses import dataclass
from math import ceil

PENALTIES = ("l1", "l2", "elasticnet")
# Maximum tree depth supported by Spark ML.
FULL_DEPTH = 30
SMALL_TREE_DEPTH = 5


@dataclass(frozen=True)
class LogisticSetting:
    """Hyperparameters for logistic regression on polynomial terms, minimising ``c`` * total log loss + penalty.

    With ``balanced``, rows are weighted so that both classes contribute equally. The intercept is not regularised.
    """

    c: float = 1.0
    penalty: str = "l2"
    l1_ratio: float | None = None
    balanced: bool = False
    degree: int = 1
    interaction_only: bool = True

    SCHEMA = "c double, penalty string, l1_ratio double, balanced boolean, degree int, interaction_only boolean"

    def __post_init__(self) -> None:
        if self.c <= 0 or self.penalty not in PENALTIES:
            raise ValueError(f"c must be positive and the penalty one of {PENALTIES}.")
        if (self.penalty == "elasticnet") != (self.l1_ratio is not None):
            raise ValueError(
                "An l1_ratio goes with the 'elasticnet' penalty and with no other."
            )

    @property
    def l1_share(self) -> float:
        """The elastic net mixing parameter ``a`` in the penalty ``a * sum(|w|) + (1 - a) * sum(w**2) / 2``."""
        return {"l1": 1.0, "l2": 0.0}.get(self.penalty, self.l1_ratio)


@dataclass(frozen=True)
class ForestSetting:
    """Hyperparameters for a random forest using Gini impurity. Trees are bootstrapped unless there is only one.

    Spark ML has no minimum split size, so ``min_split`` is enforced by raising ``min_leaf`` to half of it.
    """

    trees: int = 200
    max_depth: int = FULL_DEPTH
    min_split: int = 2
    min_leaf: int = 1
    max_features: str = "sqrt"

    SCHEMA = (
        "trees int, max_depth int, min_split int, min_leaf int, max_features string"
    )

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "min_leaf", max(self.min_leaf, ceil(self.min_split / 2))
        )

    @property
    def is_small_tree(self) -> bool:
        """Whether this is a single decision tree small enough to serialise with each task or inline as an expression."""
        return (
            self.trees == 1
            and self.max_features == "all"
            and self.max_depth <= SMALL_TREE_DEPTH
        )


@dataclass(frozen=True)
class NeighbourSetting:
    """Hyperparameters for k-nearest neighbours classification by majority vote."""

    k: int = 5


Setting = LogisticSetting | ForestSetting | NeighbourSetting


def single_tree_setting(max_depth: int) -> ForestSetting:
    """Return the setting for a single decision tree trained on all rows and all features."""
    return ForestSetting(trees=1, max_depth=max_depth, max_features="all")
