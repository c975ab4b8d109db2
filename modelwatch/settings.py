"""Business settings for train/test splits, model training, promotion gates and alert thresholds."""

from __future__ import annotations

from dataclasses import dataclass, field

from modelwatch.columns import CORE_METRICS

# The maximum depth supported by node IDs and MLlib. "Unlimited depth" maps to this value.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class SplitSettings:
    """Train/test split settings. Holds out ``ceil(test_share * n)`` rows, selected using ``seed``."""

    test_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {self.test_share}"
            )


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for a random forest (``forest``) or gradient-boosted trees (``boosted``).

    Deep trees grow with the size of the training set. A positive ``sample_rows`` limits model size
    by training on a reproducible sample of about that many rows. Use 0 to train on all rows.
    """

    algorithm: str = "forest"
    trees: int = 100
    max_depth: int = 10
    max_bins: int = 32
    seed: int = 42
    sample_rows: int = 0

    def __post_init__(self) -> None:
        if self.algorithm not in ("forest", "boosted"):
            raise ValueError(
                f"algorithm must be 'forest' or 'boosted', not {self.algorithm!r}"
            )
        if self.trees < 1:
            raise ValueError(f"trees must be positive, not {self.trees}")
        if self.max_bins < 2:
            raise ValueError(f"max_bins must be at least 2, not {self.max_bins}")
        if not 0 <= self.max_depth <= MAX_TREE_DEPTH:
            raise ValueError(
                f"max_depth must be 0 to {MAX_TREE_DEPTH}, not {self.max_depth}"
            )

    def require_forest(self) -> None:
        """Reject boosted trees in jobs that serve their models, since the forest table cannot store them."""
        if self.algorithm != "forest":
            raise ValueError("this job can serve only random forests")


@dataclass(frozen=True)
class GatePolicy:
    """Requirements a candidate model must meet to be promoted to champion."""

    minimums: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(CORE_METRICS, 0.6)
    )
    min_tracked_features: int = 10
    require_metrics: bool = True
    require_explainability: bool = True
    require_approval: bool = True
    approval_timeout_hours: int = 24


@dataclass(frozen=True)
class DriftRules:
    """Test selection rules and thresholds for feature drift detection.

    Significance tests flag any difference on large samples, so they are only used for baselines of
    up to ``small_baseline`` values; larger baselines use distance metrics. A feature with at most
    ``max_levels`` distinct values is treated as categorical.
    """

    significance: float = 0.05
    min_distance: float = 0.1
    small_baseline: int = 1000
    max_levels: int = 5
    dataset_share: float = 0.5
    allowed_drifted_features: int = 3
    allowed_shift: float = 0.15


@dataclass(frozen=True)
class DegradationRules:
    """Rules that flag a model as degraded when it scores ``drop_percent`` below its last ``lookback`` records.

    Metrics computed from small counts can fall exactly on the threshold. Set ``decimals`` to round
    changes before the comparison, so that floating-point error does not determine the outcome.
    """

    lookback: int = 5
    drop_percent: float = 5.0
    primary_metric: str = "f1_score"
    decimals: int | None = None

    def __post_init__(self) -> None:
        if self.lookback < 1:
            raise ValueError(f"lookback must be positive, not {self.lookback}")


# Monitoring runs frequently and should detect degradation sooner than the retraining job.
MONITORING_DEGRADATION = DegradationRules(lookback=3)
