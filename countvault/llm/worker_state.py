"""Objects that are costly to build, kept by each Python worker between batches and tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

_KEPT: dict[str, tuple[str, Any]] = {}


def new_key() -> str:
    return uuid.uuid4().hex


def kept(kind: str, key: str, build: Callable[[], Any]) -> Any:
    """The object of this kind and key; one of the same kind and another key is let go."""
    if _KEPT.get(kind, ("",))[0] != key:
        _KEPT.pop(kind, None)
        _KEPT[kind] = (key, build())
    return _KEPT[kind][1]
