"""Independent Spark jobs side by side."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

Item, Result = TypeVar("Item"), TypeVar("Result")


def for_each(step: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """The results of a step for items that do not depend on each other, in their order.

    The jobs run at the same time, so that executors are not idle while one
    table's last tasks end.  An error is raised once all of them have ended.
    """
    with ThreadPoolExecutor() as pool:
        return list(pool.map(step, items))
