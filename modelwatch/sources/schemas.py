"""Schema definitions for every table the library reads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from modelwatch.columns import FEATURES, LABEL, MODEL, PREDICTION, PROBABILITY, VERSION
from modelwatch.functions.values import as_ddl


@dataclass(frozen=True)
class Table:
    """A table definition: its name, column types, optional columns and upsert key."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    hot_keys: bool = False

    @property
    def ddl(self) -> str:
        return as_ddl(self.columns)

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def relaxed(self, *names: str) -> Table:
        """Return a copy with the given columns marked as optional."""
        return replace(self, optional=(*self.optional, *names))

    def with_features(self, features: Sequence[str]) -> Table:
        """Return a copy with the default feature columns replaced by ``features``."""
        retained_cols = {
            name: dtype
            for name, dtype in self.columns.items()
            if name in features or name not in FEATURES
        }
        return replace(self, columns=retained_cols | dict.fromkeys(features, "double"))

    def requiring(self, *names: str) -> Table:
        """Return a copy with the given optional columns marked as required."""
        return replace(self, optional=tuple(n for n in self.optional if n not in names))


_FEATURES_AND_LABEL = {**dict.fromkeys(FEATURES, "double"), LABEL: "int"}
METRICS_TYPE = "map<string,double>"
TAGS_TYPE = "map<string,string>"

# Labelled training data.
TRAIN = Table(
    "train_txns",
    {"txn_id": "bigint", "time_s": "bigint", **_FEATURES_AND_LABEL},
    optional=("txn_id", "time_s"),
)

# Each serving model's test set, also used as its drift baseline.
HOLDOUT = Table(
    "holdout_txns",
    {"txn_id": "bigint", MODEL: "string", **_FEATURES_AND_LABEL},
    optional=("txn_id",),
    key=(MODEL,),
    hot_keys=True,
)

# Incoming transactions to be scored.
BATCHES = Table(
    "batch_txns",
    {
        "txn_id": "bigint",
        "batch_id": "bigint",
        MODEL: "string",
        "merchant_id": "bigint",
        "txn_ts": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **_FEATURES_AND_LABEL,
    },
    optional=("txn_id", "merchant_id", "txn_ts", "received_at", LABEL),
)

# Scored transactions, as logged at serving time.
SCORED = Table(
    "scored_txns",
    {
        "txn_id": "bigint",
        "batch_id": "bigint",
        MODEL: "string",
        "merchant_id": "bigint",
        "txn_ts": "timestamp_ntz",
        "scored_at": "timestamp_ntz",
        **_FEATURES_AND_LABEL,
        VERSION: "string",
        PREDICTION: "int",
        PROBABILITY: "double",
        "shadow_version": "string",
        "shadow_prediction": "int",
    },
    optional=(
        "txn_id",
        "batch_id",
        "merchant_id",
        "txn_ts",
        "scored_at",
        LABEL,
        VERSION,
        PROBABILITY,
        "shadow_version",
        "shadow_prediction",
    ),
)

# Uploaded CSV files, one row per raw line. Line 1 is the header.
UPLOAD_LINES = Table(
    "upload_lines",
    {
        "file_id": "bigint",
        "store": "string",
        "file_name": "string",
        MODEL: "string",
        "line_no": "bigint",
        "line_text": "string",
    },
)

# The model registry. Jobs record the run that produced each version and the decision that last updated it.
REGISTRY = Table(
    "model_versions",
    {
        MODEL: "string",
        "version_no": "bigint",
        "registered_at": "timestamp_ntz",
        "tags": TAGS_TYPE,
        "description": "string",
        "run_id": "bigint",
        "last_decision_id": "bigint",
    },
    optional=("description", "run_id", "last_decision_id"),
    key=(MODEL, "version_no"),
)

# Stored random forests, one row per tree node. Split columns are null for leaf nodes. The root of tree 0
# may list the features that its forest was fitted on.
FORESTS = Table(
    "forest_nodes",
    {
        MODEL: "string",
        VERSION: "string",
        "tree_no": "bigint",
        "node_no": "bigint",
        "feature": "string",
        "threshold": "double",
        "left_node": "bigint",
        "right_node": "bigint",
        "n_samples": "bigint",
        "n_fraud": "bigint",
        "features": "array<string>",
    },
    optional=("features",),
    key=(MODEL, VERSION),
)

# Forests of candidate models, which have not been assigned a version yet.
TRAINED_FORESTS = Table(
    "trained_forests",
    {**FORESTS.columns, "run_id": "bigint"},
    optional=(VERSION, *FORESTS.optional),
)

# Completed training runs whose candidate models are not registered yet.
RUNS = Table(
    "training_runs",
    {
        "run_id": "bigint",
        MODEL: "string",
        "finished_at": "timestamp_ntz",
        "metrics": METRICS_TYPE,
        "importances": "array<struct<feature:string,importance:double>>",
        "custom_tags": TAGS_TYPE,
    },
    optional=("importances", "custom_tags"),
    key=("run_id",),
)

# Metric history, ordered by record_id. Jobs set record_key to identify what they measured.
HISTORY = Table(
    "metric_history",
    {
        "record_id": "bigint",
        "recorded_at": "timestamp_ntz",
        MODEL: "string",
        VERSION: "string",
        "environment": "string",
        "metrics": METRICS_TYPE,
        "record_key": "string",
    },
    optional=("record_key",),
    key=("record_id",),
)

# Requests to promote a challenger. Only rows with status 'pending' are considered; the others are drafts.
REQUESTS = Table(
    "approval_requests",
    {
        "approval_id": "string",
        MODEL: "string",
        "challenger_version": "bigint",
        "champion_version": "bigint",
        "status": "string",
        "requester_email": "string",
        "comment_text": "string",
        "created_at": "timestamp_ntz",
    },
    optional=("requester_email", "comment_text"),
    key=("approval_id", "status"),
)

# Raw approval decisions, which may include duplicate deliveries.
DECISIONS = Table(
    "approval_decisions",
    {
        "decision_id": "bigint",
        "approval_id": "string",
        "decision": "string",
        "approver_email": "string",
        "comment_text": "string",
        "decided_at": "timestamp_ntz",
    },
    optional=("approver_email", "comment_text"),
    key=("decision_id",),
)

# Named promotion policies. A null minimum or flag is unspecified.
POLICIES = Table(
    "gate_policies",
    {
        "policy_name": "string",
        "minimums": METRICS_TYPE,
        "require_metrics": "boolean",
        "require_explainability": "boolean",
        "require_approval": "boolean",
    },
)
