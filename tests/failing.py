"""Fault injection for table writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillhouse.sources.store import TableStore
from tillhouse.tables import Table


@contextmanager
def stopping_at(table: Table, after_writing: bool = False) -> Iterator[None]:
    """Make appends to ``table`` fail, and assert that the block raises the injected error."""
    original_append = TableStore.append

    def failing_append(store, target, df, batch=None) -> None:
        if target is not table or after_writing:
            original_append(store, target, df, batch)
        if target is table:
            raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(TableStore, "append", failing_append)
        yield
