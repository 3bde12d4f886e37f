"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest


@contextmanager
def stopped_at(target: object, attribute: str, call: int = 1) -> Iterator[None]:
    """Raise in place of the `call`-th call to `target.attribute` and assert that the block fails."""
    original = getattr(target, attribute)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(target, attribute, fail_on_nth_call), pytest.raises(
        Exception, match="stopped by"
    ):
        yield


@contextmanager
def just_before(
    target: object, attribute: str, callback: Callable[[], None]
) -> Iterator[None]:
    """Run `callback` before each call to `target.attribute` within the block."""
    original = getattr(target, attribute)

    def wrapper(*args, **kwargs):
        callback()
        return original(*args, **kwargs)

    with patch.object(target, attribute, wrapper):
        yield
