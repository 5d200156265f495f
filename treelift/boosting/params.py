"""Boosting parameters and their validation."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from typing import Any

SQUARED_ERROR = "reg:linear"
LOGISTIC = "binary:logistic"
# Objective names accepted by the trainer; the squared-error one has a second name.
OBJECTIVES = {SQUARED_ERROR: SQUARED_ERROR, "reg:squarederror": SQUARED_ERROR, LOGISTIC: LOGISTIC}

# Named settings a parameter set may carry besides its columns.
EXTRA_SETTINGS = ("lambda", "gamma", "min_child_weight", "max_bin", "seed")


@dataclass(frozen=True)
class BoostParams:
    """Settings of one boosted-tree model.

    ``eta`` shrinks every tree; ``max_depth`` bounds the splits between root and
    leaf; ``subsample`` is the share of training rows drawn afresh per tree;
    ``reg_lambda`` and ``gamma`` regularise leaf weights and split gains;
    ``min_child_weight`` is the least hessian sum per child; ``max_bin`` bounds
    the candidate thresholds per feature (0 means every distinct value);
    ``base_score`` is the starting margin (None: label mean for squared error,
    0 for logistic); ``tree_limit`` caps the trees used in scoring.
    """

    objective: str = SQUARED_ERROR
    eta: float = 0.3
    max_depth: int = 6
    num_round: int = 100
    subsample: float = 1.0
    reg_lambda: float = 1.0
    gamma: float = 0.0
    min_child_weight: float = 1.0
    max_bin: int = 256
    seed: int = 0
    base_score: float | None = None
    tree_limit: int | None = None
    silent: int = 1

    def __post_init__(self):
        if self.objective not in OBJECTIVES:
            raise ValueError(f"unsupported objective: {self.objective!r}")
        object.__setattr__(self, "objective", OBJECTIVES[self.objective])
        if self.num_round < 0:
            raise ValueError("num_round must not be negative")
        if not self.eta > 0:
            raise ValueError("eta must be above 0")
        if not 0 < self.subsample <= 1:
            raise ValueError("subsample must lie in (0, 1]")
        if self.max_depth < 1:
            raise ValueError("max_depth must be at least 1")
        if self.max_bin < 0 or self.max_bin == 1:
            raise ValueError("max_bin must be 0 (exact) or at least 2")

    @property
    def is_logistic(self) -> bool:
        return self.objective == LOGISTIC

    def with_(self, **kw) -> "BoostParams":
        return replace(self, **kw)

    def tree_shape(self) -> tuple:
        """Every setting that changes the trees grown, apart from their number."""
        return (self.objective, self.eta, self.max_depth, self.subsample, self.reg_lambda,
                self.gamma, self.min_child_weight, self.max_bin, self.seed, self.base_score)

    @classmethod
    def from_dict(cls, values: dict[str, Any]) -> "BoostParams":
        """Build from a plain dict; unknown keys raise. The dict is not modified."""
        aliases = {"lambda": "reg_lambda", "ntreelimit": "tree_limit"}
        names = {f.name for f in fields(cls)}
        kw: dict[str, Any] = {}
        for key, value in dict(values).items():
            name = aliases.get(key, key)
            if name not in names:
                raise ValueError(f"unknown boosting parameter: {key!r}")
            kw[name] = value
        return cls(**kw)


def settings_values(settings: list[tuple[str, str]] | None) -> dict[str, Any]:
    """Parse validated settings into BoostParams keyword arguments."""
    out: dict[str, Any] = {}
    for name, value in settings or []:
        num = float(value)
        if name == "lambda":
            out["reg_lambda"] = num
        elif name in ("max_bin", "seed"):
            out[name] = int(num)
        else:
            out[name] = num
    return out
