"""Feed rows to a running streaming query, one micro-batch at a time."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from timebraid.sources.folder import Folder, Schema


class Inbox:
    """A source folder for a single query. Consumed parts are removed to keep file listing cheap."""

    # How often an idle query polls for new parts.
    SETTINGS = {"spark.sql.streaming.pollingDelay": "50ms"}

    def __init__(self, folder: Folder, schema: Schema):
        self.folder, self.schema = folder, schema
        self._consumed: list[Folder] = []

    def stream(self) -> DataFrame:
        """Read the inbox as a stream."""
        return self.folder.read_stream(self.schema)

    def hand_over(
        self, part_folder: Folder, query: StreamingQuery, is_owned: bool = True
    ) -> None:
        """Move a fully written folder into the inbox and block until the query has committed it.

        ``is_owned`` marks a part written by this run; only those parts are later removed by ``sweep``.
        """
        target = self.folder / uuid.uuid4().hex
        part_folder.move_to(target)
        drain(query)
        if is_owned:
            self._consumed.append(target)

    def sweep(self) -> None:
        """Remove the committed parts. The query must be inside a micro-batch or stopped, not listing the folder."""
        while self._consumed:
            self._consumed.pop().remove()


def drain(query: StreamingQuery) -> None:
    """Block until a running query has committed all available input."""
    query.processAllAvailable()
    if not query.isActive:
        raise RuntimeError(f"{query.name} was stopped before it had read its input")
