"""What a Python worker remembers between tasks.

Workers are used again by later operators of a session. Each keeps one thing
only, such as a tokenizer with the words it has met, so that memory does not
add up over the operators of a job.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

KEPT: dict[Hashable, Any] = {}


def remembered(name: Hashable, make: Callable[[], Any]) -> Any:
    """The worker's object called ``name``; made anew, and all else forgotten, if it has none."""
    if name not in KEPT:
        KEPT.clear()
        KEPT[name] = make()
    return KEPT[name]
