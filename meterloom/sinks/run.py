"""Logging and record delivery for a single run of an import job."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, format_string, inline, lit

from meterloom.functions.records import row_key, build_struct
from meterloom.operators.columns import conform_to_schema
from meterloom.operators.ordering import Order
from meterloom.sinks.envelopes import build_keyed_header, batch_into_messages
from meterloom.sinks.layout import RecordLayout
from meterloom.sinks.topics import BOTH_TOPICS, fan_out
from meterloom.sinks.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Delivery routes: write directly to the raw store, or publish messages for consumers.
TO_RAW_STORE = "h"
TO_TOPICS = "k"

# Log lines sort by time, then by landed file (if any), then by line number.
LOG_SCHEMA = """
    log_id string, time string, log_type string, message string, device string, frequency string,
    file_id bigint, line_no int, user_id string, account string, started_at timestamp"""

HEADER = "header"


@dataclass(frozen=True)
class Destination:
    """The delivery route and owner of a set of records.

    If ``user`` or ``namespace`` is unset, each row's ``user_id`` or ``namespace`` column is used.
    """

    route: str
    user: str | None = None
    namespace: str | None = None
    topics: Sequence[str] = BOTH_TOPICS

    def address(self, df: DataFrame) -> DataFrame:
        """Set the ``user_id`` and ``namespace`` columns from this destination, where specified."""
        overrides = {"user_id": self.user, "namespace": self.namespace}
        return df.withColumns(
            {k: lit(v) for k, v in overrides.items() if v is not None}
        )


class Run:
    """Context manager that buffers log lines and flushes them to the run log on exit or error."""

    def __init__(self, warehouse: Warehouse, source: str, run_id: str | None = None):
        self.warehouse = warehouse
        self.source = source
        self.id = run_id or f"{source}-{uuid.uuid4().hex}"
        self.started_at = datetime.now(UTC)
        self._line_numbers = count()
        self._notes: list[Column] = []
        self._details: list[DataFrame] = []

    def __enter__(self) -> Run:
        self.log("start")
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.flush("finish")
            return
        # Discard lazily evaluated log lines, since computing them could raise the same error.
        self._details.clear()
        try:
            self.flush(f"failed: {error!r}")
        except Exception:
            logger.exception("%s: the run log could not be written", self.id)

    def flush(self, message: str, once: bool = False) -> None:
        """Log ``message`` and flush to the run log; if ``once``, a restart does not write again."""
        self.log(message)
        run_lines = self.warehouse.spark.range(0, 1, 1, 1).select(
            inline(array(*self._notes))
        )
        lines = reduce(
            DataFrame.union, self._details, conform_to_schema(run_lines, LOG_SCHEMA)
        )
        self.warehouse.run_log.append(lines, self.id if once else None)
        self._notes, self._details = [], []

    def log(self, message: str, log_type: str = "gather") -> None:
        """Add a line to the run-level log."""
        logger.info("%s: %s", self.id, message)
        self._notes.append(
            build_struct({**self._stamp((), log_type), "message": lit(message)})
        )

    def log_each(
        self, lines: DataFrame, *key_cols: str, log_type: str = "gather"
    ) -> None:
        """Add one log line per row, with a separate log for each distinct value of ``key_cols``.

        ``lines`` must have a ``message`` column and may have any other column of the log schema.
        """
        input_cols = {name: col(name) for name in lines.columns}
        with_metadata = lines.withColumns(self._stamp(key_cols, log_type) | input_cols)
        self._details.append(conform_to_schema(with_metadata, LOG_SCHEMA))

    def log_counts(
        self, df: DataFrame, template: str, *key_cols: str, log_type: str = "gather"
    ) -> None:
        """Log row counts grouped by ``key_cols``; ``template`` contains ``%d`` for the count."""
        message = format_string(template, F.count("*")).alias("message")
        self.log_each(df.groupBy(*key_cols).agg(message), *key_cols, log_type=log_type)

    def log_headers(self, keys_df: DataFrame) -> None:
        """Log a header for each distinct ``user_id`` and optional ``account`` and ``frequency``."""
        headers = keys_df.distinct().withColumn("message", lit(self.source))
        self.log_each(headers, *keys_df.drop("frequency").columns, log_type=HEADER)

    def log_id(self, *key_cols: str) -> Column:
        """Build the log id from the run id and ``key_cols``, such as a file or an account."""
        return row_key(lit(self.id), *map(col, key_cols))

    def accepts(self, route: str) -> bool:
        """Return whether the route is supported. An unsupported route is logged without raising."""
        if route not in (TO_RAW_STORE, TO_TOPICS):
            logger.warning("%s: route %r is not supported", self.id, route)
            self.log(f"route {route} is not supported", "store")
            return False
        return True

    def deliver(
        self,
        df: DataFrame,
        layout: RecordLayout,
        destination: Destination,
        *,
        per: Sequence[str] = (),
        order: Order | None = None,
    ) -> DataFrame | None:
        """Store or publish rows as records of their ``collection``; return the messages, if any.

        Messages are numbered per user, collection and value of the ``per`` columns. Their records
        are sorted by ``order``, which defaults to the layout's write order.
        """
        if not self.accepts(destination.route):
            return None
        if destination.route == TO_RAW_STORE:
            self.warehouse.raw.upsert(df, self.source, layout, destination.user)
            self.log("records saved to the raw store", "store")
            return None
        header = build_keyed_header(
            lit(self.source), list(layout.keys), self.log_id("user_id", *per)
        )
        group_cols = ["user_id", *per, "collection", "namespace"]
        order = order or layout.order
        record = layout.record(df)
        messages = batch_into_messages(
            destination.address(df),
            group_cols,
            order,
            record,
            header,
            write_order=layout.order,
        )
        sent_messages = self.warehouse.topics.send(
            fan_out(messages, destination.topics)
        )
        self.log(f"records sent to {' and '.join(destination.topics)}", "store")
        return sent_messages

    def _stamp(self, key_cols: Sequence[str], log_type: str) -> dict[str, Column]:
        return {
            "log_id": self.log_id(*key_cols),
            "time": lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}"),
            "log_type": lit(log_type),
            "line_no": lit(next(self._line_numbers)),
            "started_at": lit(self.started_at),
        }
