"""Settings of one training run.

The defaults are the shipped configuration of the classification job: boosted
trees on the first 16 channels, 10 boosting iterations, trees of depth 12 with
32 bins, seed 12345, a 75/25 train/test split and label 1 counted as positive.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Model codes of the job: 0 naive Bayes, 1 linear SVM, 2 decision tree,
# 3 random forest, 4 logistic regression, 5 boosted trees, 11 SVM scored by margin.
MODEL_CODES = {
    0: "naive_bayes",
    1: "linear_svm",
    2: "decision_tree",
    3: "random_forest",
    4: "logistic",
    5: "gbt",
    11: "svm_margin",
}
MODEL_KINDS = {name: code for code, name in MODEL_CODES.items()}

IMPURITIES = ("gini", "entropy")
FEATURE_SUBSETS = ("auto", "all", "sqrt", "log2", "onethird")

# The raw labels 3 (healthy) and 4 (diseased) decode to 0 and 1.
LABEL_OFFSET = 3.0


@dataclass(frozen=True)
class JobSettings:
    """Parameters of the balanced hold-out job."""

    model: str = "gbt"
    num_cols: int = 16
    num_classes: int = 2
    num_trees: int = 10
    feature_subset: str = "auto"
    impurity: str = "gini"
    max_depth: int = 12
    max_bins: int = 32
    seed: int = 12345
    num_iteration: int = 10
    train_share: float = 0.75
    positive_label: float = 1.0
    linear_iterations: int = 100
    svm_reg: float = 0.01
    step_size: float = 0.1

    def with_(self, **changes) -> "JobSettings":
        return replace(self, **changes)

    @property
    def model_code(self) -> int:
        return MODEL_KINDS[self.model]

    @staticmethod
    def kind_of(code: int) -> str:
        if code not in MODEL_CODES:
            raise ValueError(f"unknown model code {code}; expected one of {sorted(MODEL_CODES)}")
        return MODEL_CODES[code]
