"""Advice derived from the column statistics of a table.

Every rule is an entry of a table below: a name, a test on one column record
(see :attr:`TableProfile.columns`) and, where people read it, a sentence.  The
tables are walked by :func:`matches`; nothing here touches rows of data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from tabscope.operators.profile import TableProfile

NUMERIC = ("integer", "float")
CATEGORICAL = ("string", "categorical")
LOW_CARDINALITY = 20
SUPPORTED_TASKS = ("binary_classification", "multiclass_classification", "regression")
UNBALANCED = ("moderate", "severe")


class Rule(NamedTuple):
    """``test`` takes a column record and the row count of its table."""

    name: str
    test: Callable[[dict, int], bool]
    text: str = ""
    priority: str = ""
    action: str = ""


def matches(rules: list[Rule], columns: list[dict], rows: int) -> Iterator[tuple[Rule, dict]]:
    """Per column, in schema order, the first of the alternative rules that it meets."""
    for column in columns:
        met = [rule for rule in rules if rule.test(column, rows)]
        if met:
            yield met[0], column


def numbered(records) -> list[dict]:
    return [{"seq": i, **record} for i, record in enumerate(records, 1)]


def skew(column: dict) -> float:
    """Absolute skewness; 0 where a column has none."""
    return abs(column.get("skewness") or 0.0)


def is_constant(column: dict, rows: int = 0) -> bool:
    return column["unique_count"] == 1


def many_texts(column: dict, rows: int = 0) -> bool:
    return column["type"] == "string" and column["unique_count"] > LOW_CARDINALITY


def feature_columns(p: TableProfile, target: str | None) -> list[dict]:
    return [c for c in p.columns if c["name"] != target]


# --- warnings and score -----------------------------------------------------------------------

# Alternatives stand in one inner list.
WARNINGS = [
    [Rule("missing_over_50", lambda c, n: c["missing_pct"] > 50, "has >50% missing values"),
     Rule("missing_over_20", lambda c, n: c["missing_pct"] > 20, "has >20% missing values")],
    [Rule("constant", is_constant, "has only 1 unique value (constant)")],
    [Rule("high_cardinality", lambda c, n: c["type"] == "string" and c["unique_count"] > max(100, 0.9 * n),
          "has very high cardinality (possible ID column)")],
    [Rule("skewed", lambda c, n: skew(c) > 2, "is highly skewed (skewness={skewness:.2f})")],
    [Rule("zero_variance", lambda c, n: c["type"] in NUMERIC and c.get("std") == 0.0 and c["unique_count"] > 1,
          "has zero variance")],
]


def warned_columns(columns: list[dict], rows: int) -> list[tuple[Rule, dict]]:
    """Warning rules with the columns that they fit, rule by rule, columns in schema order inside a rule."""
    return [found for group in WARNINGS for found in matches(group, columns, rows)]


def warnings(p: TableProfile) -> list[dict]:
    """Data-quality warnings with their messages."""
    return numbered({"column_name": c["name"], "rule": rule.name,
                     "message": f"Column '{c['name']}' " + rule.text.format(**c)}
                    for rule, c in warned_columns(p.columns, p.num_rows))


SCORE_WEIGHTS = {"completeness": 0.30, "uniqueness": 0.20, "consistency": 0.25, "validity": 0.25}
GRADES = [(90, "A"), (75, "B"), (60, "C"), (0, "D")]


def quality_parts(columns: list[dict], rows: int, missing_pct: float, duplicate_pct: float, warned: int) -> dict:
    """The four parts of the score, unrounded; all 0 for an empty table."""
    if not rows or not columns:
        return dict.fromkeys(SCORE_WEIGHTS, 0.0)
    faults = sum(is_constant(c) + (c["missing_pct"] > 50) for c in columns)
    losses = {"completeness": missing_pct, "uniqueness": duplicate_pct,
              "consistency": 100.0 * faults / len(columns), "validity": 30.0 * warned / len(columns)}
    return {part: max(0.0, 100.0 - loss) for part, loss in losses.items()}


def weighted_score(parts: dict) -> float:
    return sum(weight * parts[part] for part, weight in SCORE_WEIGHTS.items())


def grade(overall: float) -> str:
    """Grade of a score rounded to one decimal."""
    return next(letter for least, letter in GRADES if overall >= least)


def quality_score(p: TableProfile) -> dict:
    """0-100 score, its four parts and a grade; an empty table scores 0."""
    parts = quality_parts(p.columns, p.num_rows, p.shape["missing_cells_pct"], p.duplicates["duplicate_pct"], len(warnings(p)))
    overall = round(weighted_score(parts), 1)
    return {"overall": overall, "grade": grade(overall), **{part: round(value, 1) for part, value in parts.items()}}


# --- recommendations --------------------------------------------------------------------------

GAPS = [
    Rule("missing_data", lambda c, n: c["missing_pct"] > 50, "{name} is empty in {missing_pct:.1f} % of the rows.",
         "high", "Leave it out unless the gaps themselves carry meaning."),
    Rule("missing_data", lambda c, n: c["missing_pct"] > 5, "{name} is empty in {missing_pct:.1f} % of the rows.",
         "medium", "Fill the gaps from the training rows."),
]
CONSTANTS = [Rule("constant", is_constant, "{name} holds one value only.", "medium", "Leave it out.")]
TEXTS = [
    Rule("encoding", many_texts, "{name} holds {unique_count} different texts.", "medium",
         "Use codes or frequencies; a slot per text makes wide rows."),
    Rule("encoding", lambda c, n: c["type"] in CATEGORICAL, "{name} holds {unique_count} different texts.", "low",
         "Give every text a slot of its own."),
]


def _advice(priority: str, category: str, column: str | None, message: str, action: str) -> dict:
    return {"priority": priority, "category": category, "column_name": column, "message": message, "action": action}


def _target_advice(target: dict) -> Iterator[dict]:
    name = target["target_column"]
    if target["imbalance_severity"] in UNBALANCED:
        yield _advice("high", "imbalance", name,
                      f"The largest class of {name} is {target['imbalance_ratio']} times the smallest.",
                      f"Train with {target['recommended_strategy']}.")
    for feature in target["leakage_candidates"]:
        yield _advice("high", "leakage", feature, f"{feature} nearly repeats {name}.",
                      "Keep it only if it is known before the outcome.")
    if target["log_transform_recommended"]:
        yield _advice("medium", "feature_engineering", name,
                      f"{name} has a long tail (skewness {target['target_skewness']}).", "Model its logarithm.")


def recommendations(p: TableProfile) -> list[dict]:
    """What to do before modelling, most urgent first."""
    def per_column(rules: list[Rule]) -> list[dict]:
        return [_advice(r.priority, r.name, c["name"], r.text.format(**c), r.action)
                for r, c in matches(rules, p.columns, p.num_rows)]

    share = p.duplicates["duplicate_pct"]
    repeats = [_advice("medium", "duplicates", None, f"{share:.1f} % of the rows repeat an earlier one.",
                       "Keep one row of each.")] if share > 1 else []
    found = [*per_column(GAPS), *per_column(CONSTANTS), *repeats, *per_column(TEXTS),
             *(_target_advice(p.target_analysis) if p.target_analysis else [])]
    return numbered(sorted(found, key=lambda r: ("high", "medium", "low").index(r["priority"])))


# --- preparation --------------------------------------------------------------------------------

# Why a feature is left out.
DROPS = [
    Rule("missing", lambda c, n: c["missing_pct"] > 50),
    Rule("constant", lambda c, n: c["unique_count"] <= 1 and c["missing_pct"] < 100),
    Rule("key", lambda c, n: c["unique_count"] == n and c["type"] in ("integer", "string")),
]


def _uneven_scales(numeric: list[dict]) -> bool:
    sizes = [abs(c["mean"]) for c in numeric if c.get("mean")]
    return bool(sizes) and max(sizes) > 10 * min(sizes)


def _has_far_values(column: dict) -> bool:
    top, upper = column.get("max"), column.get("p75")
    return top is not None and upper is not None and top > 3 * upper + 1


def prep_advice(p: TableProfile, target: str | None = None, task_type: str | None = None) -> list[dict]:
    """Suggested preparation operations in catalogue order (target excluded).

    For a regression target, tails and outliers are urgent and scaling is left out."""
    features = feature_columns(p, p.target if target is None else target)
    numeric = [c for c in features if c["type"] in NUMERIC]
    texts = [c for c in features if c["type"] in CATEGORICAL]
    regression = task_type == "regression"
    tails = "high" if regression else "medium"
    dropped = list(matches(DROPS, features, p.num_rows))
    table = [
        ("drop_duplicates", p.duplicates["duplicate_rows"] > 0,
         "high" if p.duplicates["duplicate_pct"] > 5 else "medium"),
        ("drop_missing_rows", p.shape["missing_cells_pct"] > 30, "medium"),
        ("impute_median", any(c["missing_count"] for c in numeric), "high"),
        ("impute_mode", any(c["missing_count"] for c in texts), "high"),
        ("one_hot_encode", any(c["unique_count"] <= LOW_CARDINALITY for c in texts), "medium"),
        ("label_encode", any(c["unique_count"] > LOW_CARDINALITY for c in texts), "medium"),
        ("log_transform", any(skew(c) > 1 for c in numeric), tails),
        ("clip_outliers", any(map(_has_far_values, numeric)), tails),
        ("standard_scale", bool(numeric) and not regression, "high" if _uneven_scales(numeric) else "medium"),
        ("drop_columns", bool(dropped), "high" if any(r.name == "missing" for r, _ in dropped) else "low"),
    ]
    return numbered({"op": op, "priority": priority,
                     "columns": [c["name"] for _, c in dropped] if op == "drop_columns" else None}
                    for op, wanted, priority in table if wanted)


STEP_TEXTS = {
    "drop_duplicates": "Keep one of each group of equal rows.",
    "drop_missing_rows": "Remove rows with gaps.",
    "impute_median": "Fill gaps in numbers with the median.",
    "impute_mode": "Fill gaps in texts with the most frequent value.",
    "one_hot_encode": "Give each value of texts with few values a column.",
    "label_encode": "Replace texts with many values by codes.",
    "log_transform": "Take logarithms of numbers with a long tail.",
    "clip_outliers": "Clip far values.",
    "standard_scale": "Bring numbers to one scale.",
    "drop_columns": "Leave out columns that cannot help.",
}


def preparation_steps(p: TableProfile, task_type: str | None) -> list[str]:
    """The advised preparation as sentences, in the order to apply it."""
    return [STEP_TEXTS[a["op"]] + (f" ({', '.join(a['columns'])})" if a["columns"] else "")
            for a in prep_advice(p, task_type=task_type)]


# --- model choice -------------------------------------------------------------------------------

def data_assessment(p: TableProfile) -> dict:
    """Traits of a table that steer model choice."""
    features = feature_columns(p, p.target)
    return {
        "num_rows": p.num_rows, "num_columns": p.num_columns,
        "is_small": p.num_rows < 1000, "is_high_dimensional": p.num_columns > 50,
        "high_cardinality_cols": sum(map(many_texts, features)),
        "skewed_features": sum(c["type"] in NUMERIC and skew(c) > 2 for c in features),
        "missing_cols": sum(c["missing_pct"] > 10 for c in p.columns),
        "max_abs_correlation": max((round(abs(r["correlation"]), 4) for r in p.top_correlations), default=None),
    }


# Model families in fixed order: (name, complexity, speed).
CLASSIFICATION_MODELS = [
    ("XGBoost", "medium", "fast"), ("LightGBM", "medium", "fast"), ("Random Forest", "medium", "medium"),
    ("Logistic Regression", "low", "fast"), ("Decision Tree", "low", "fast"), ("SVM", "medium", "slow"),
]
REGRESSION_MODELS = [
    ("XGBoost", "medium", "fast"), ("LightGBM", "medium", "fast"), ("Random Forest", "medium", "medium"),
    ("Decision Tree", "low", "fast"), ("SVR", "medium", "slow"), ("Ridge", "low", "fast"),
]
SHOWN_MODELS = 5


def model_ranking(task_type: str | None, num_rows: int) -> list[dict]:
    """Rule-based ranking; empty when the task is missing or unsupported."""
    if task_type not in SUPPORTED_TASKS:
        return []
    regression = task_type == "regression"
    boosted = 500 if regression and num_rows >= 1000 else 200
    trees = {"XGBoost": boosted, "LightGBM": boosted, "Random Forest": 300 if regression else 200}
    families = REGRESSION_MODELS if regression else CLASSIFICATION_MODELS
    return [{"rank": i, "algorithm": name, "complexity": complexity, "speed": speed, "n_estimators": trees.get(name),
             "task_type": task_type} for i, (name, complexity, speed) in enumerate(families[:SHOWN_MODELS], 1)]


def concerns(p: TableProfile) -> list[dict]:
    """What may spoil a model, each concern at most once."""
    target = p.target_analysis or {}
    constants = [c["name"] for c in p.columns if is_constant(c)]
    raised = {
        "small_dataset": p.num_rows < 1000,
        "high_dimensional": p.num_columns > 50,
        "class_imbalance": target.get("imbalance_severity") in UNBALANCED,
        "missing_values": p.shape["missing_cells_pct"] > 10,
        "leakage": bool(target.get("leakage_candidates")),
        "high_cardinality": any(map(many_texts, feature_columns(p, p.target))),
        "constant_column": bool(constants),
        "skewed_target": bool(target.get("log_transform_recommended")),
    }
    return [{"concern": name, "column_name": constants[0] if name == "constant_column" else None}
            for name, holds in raised.items() if holds]


def problem_summary(target: str | None, task_type: str | None, rows: int, columns: int) -> str:
    task = (task_type or "no usable task").replace("_", " ")
    return f"{task}: {target} from {columns} columns and {rows} rows"


# Evaluation metrics reported for each task.
TASK_METRICS = {
    "binary_classification": ["Accuracy", "Precision", "Recall", "F1-Score", "ROC-AUC"],
    "multiclass_classification": ["Accuracy", "Macro F1-Score", "Weighted F1-Score", "Confusion Matrix"],
    "regression": ["RMSE", "MAE", "R2"],
}
