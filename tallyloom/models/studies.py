"""Default random forest settings shared by all jobs and queries."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from tallyloom.models.elimination import EliminationSettings
from tallyloom.models.forest import ForestSettings
from tallyloom.models.tuning import build_settings_grid
from tallyloom.plans.concurrency import MAX_CONCURRENT_ACTIONS


@dataclass(frozen=True)
class ForestStudy:
    """Settings for single-forest training, feature elimination and grid search.

    Forests are assembled in the driver JVM, so the concurrency limit ``fits_at_once`` bounds driver memory usage.
    """

    forest: ForestSettings = ForestSettings(trees=50, max_depth=8)
    elimination: EliminationSettings = EliminationSettings()
    grid: Sequence[ForestSettings] = tuple(build_settings_grid(ForestSettings(trees=5)))
    fits_at_once: int = MAX_CONCURRENT_ACTIONS

    def with_trees(self, num_trees: int) -> Self:
        """Return a copy of this config with ``num_trees`` trees in every forest."""
        return replace(
            self,
            forest=replace(self.forest, trees=num_trees),
            elimination=replace(
                self.elimination,
                forest=replace(self.elimination.forest, trees=num_trees),
            ),
            grid=tuple(replace(settings, trees=num_trees) for settings in self.grid),
        )
