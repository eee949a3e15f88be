"""Settings for a walk-and-match run, and the defaults shared by all jobs."""

import math
from dataclasses import dataclass

DEFAULT_THRESHOLD = 0.999
DEFAULT_WALKERS = 100
DEFAULT_VISIT_MULTIPLE = 2
DEFAULT_SEED = 42
SHORT_WALK_STEPS = 8


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a walk-and-match run.

    Attributes:
        threshold: Two machines match if their similarity score is strictly above this value.
        walkers: Number of walkers started on the observed graph.
        visit_multiple: Walks end at step ``visit_multiple`` times the number of vertices.
        seed: Seed for all random choices, so runs with the same settings are reproducible.
    """

    threshold: float = DEFAULT_THRESHOLD
    walkers: int = DEFAULT_WALKERS
    visit_multiple: int = DEFAULT_VISIT_MULTIPLE
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if math.isnan(self.threshold):
            raise ValueError("threshold must be a number")
        for name in ("walkers", "visit_multiple"):
            value = getattr(self, name)
            if not isinstance(value, int) or value < 0:
                raise ValueError(
                    f"{name} must be a whole number of at least 0, not {value!r}"
                )
