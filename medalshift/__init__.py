"""Analysis of medals and participation at multi-sport games before, during and after a pivot year."""

from medalshift.config import StudyConfig, Weights, editions_of
from medalshift.plans.full_run import reopen_study
from medalshift.plans.study import Study
from medalshift.plans.upkeep import CurrentStudy
from medalshift.sources.warehouse import Warehouse

__all__ = [
    "CurrentStudy",
    "Study",
    "StudyConfig",
    "Warehouse",
    "Weights",
    "editions_of",
    "reopen_study",
]
