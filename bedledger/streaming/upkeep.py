"""Compaction and cleanup that bound the number of segments in a streaming job's tables."""

from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from bedledger.schemas import Table
from bedledger.sources.filesystem import FileSystem
from bedledger.sources.store import Store

MAX_FOLDERS = 8
# Retain a replaced segment for this many batches, so in-flight reads can finish.
RETENTION_BATCHES = 3


class TableMaintenance:
    """Compaction and cleanup for one run of a query that appends to the `growing` tables."""

    def __init__(self, store: Store, growing: Sequence[Table]):
        self._store, self._growing = store, growing
        self._files = FileSystem(store.spark, store.root)
        self._written: set[str] = set()
        self._recently_used: deque[set[str]] = deque(maxlen=RETENTION_BATCHES + 1)

    @contextmanager
    def batch(self) -> Iterator[None]:
        """After the block, compact small segments and delete expired ones written by this run."""
        initial_count = len(self._store.written_folders)
        yield
        self._merge_small_folders()
        while len(self._store.written_folders) > initial_count:
            self._written.add(self._store.written_folders.pop())
        self._recently_used.append(self._store.snapshot().folders())
        for expired_dir in self._written.difference(*self._recently_used):
            self._files.remove_folder(expired_dir)
            self._written.remove(expired_dir)

    def _merge_small_folders(self) -> None:
        """Compact the latest segments, stopping at one that exceeds twice their combined size.

        Each row is thus rewritten a logarithmic number of times, and a large base segment rarely.
        """
        with self._store.update() as update:
            for table in self._growing:
                *older_segments, latest_segment = update.segments.get(table.name) or [
                    None
                ]
                if len(older_segments) >= MAX_FOLDERS:
                    merged_size = self._files.size(update.locate(table, latest_segment))
                    while older_segments and not older_segments[-1].attached:
                        segment_size = self._files.size(
                            update.locate(table, older_segments[-1])
                        )
                        if (
                            segment_size > 2 * merged_size
                            and len(older_segments) < MAX_FOLDERS
                        ):
                            break
                        merged_size += segment_size
                        older_segments.pop()
                    update.compact(table, keep=len(older_segments))
