"""The plans by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sheettrail.plans import (
    audit,
    business,
    comparisons,
    estimates,
    history,
    intake,
    streams,
    syncs,
    upkeep,
)

Plan = Callable[..., DataFrame]

_MODULES = (
    syncs,
    intake,
    comparisons,
    history,
    upkeep,
    audit,
    business,
    estimates,
    streams,
)


def parameters(plan: Plan) -> dict[str, object]:
    """A plan's parameters after the session and the location, with their defaults."""
    return {
        each.name: each.default
        for each in list(inspect.signature(plan).parameters.values())[2:]
    }


# Every public function of the modules that needs nothing but a session and a location.
PLANS: dict[str, Plan] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.Parameter.empty not in parameters(member).values()
}
