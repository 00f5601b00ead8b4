"""The streaming job: cold and hot queries started on one source definition."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from fleetlens.streaming.cold import stream_to_lake, stream_to_table
from fleetlens.streaming.hot import STATE_PARTITIONS, hot_session, live_store_sink, start_live_health
from fleetlens.streaming.live_log import compacting_sink
from fleetlens.streaming.source import COLD_TRIGGER, HOT_TRIGGER, TOPIC_PATTERN, read_event_stream, read_record_files


class InputRowCounter(StreamingQueryListener):
    """Counts the records that queries consume, however many micro-batches they run.

    A query's own progress history keeps its last batches only.
    """

    def __init__(self) -> None:
        self._rows: dict[str, dict[int, int]] = defaultdict(dict)
        self._ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._rows[str(event.progress.runId)][event.progress.batchId] = event.progress.numInputRows

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def total(self, query: StreamingQuery, timeout: float = 60) -> int:
        """Records that an ended query consumed; waits until all its progress has arrived."""
        if not self._ended[str(query.runId)].wait(timeout):
            raise TimeoutError(f"the end of query {query.name} was not reported")
        return sum(self._rows[str(query.runId)].values())


#: Where the cold query can put the events, and the setting that names the place.
COLD_SINKS = {"folder": "lake_path", "table": "lake_table"}


def start_from_config(spark: SparkSession, config: dict) -> list[StreamingQuery]:
    """Start the production pipeline from configuration alone.

    ``source`` holds the arguments of ``read_event_stream`` (a broker) or of ``read_record_files``
    (a folder of record files, given as ``folder``). ``cold_sink`` is 'folder', the default if there is a
    ``lake_path``, or 'table'. Everything else is passed to ``start_pipeline``. A configuration with an unknown
    kind of sink, or without its place, is refused before anything is read.
    """
    rest = dict(config)
    source = dict(rest.pop("source"))
    kind = rest.pop("cold_sink", "table" if "lake_table" in rest and "lake_path" not in rest else "folder")
    if kind not in COLD_SINKS:
        raise ValueError(f"unknown cold_sink {kind!r}; known are {', '.join(COLD_SINKS)}")
    places = {name: rest.pop(name, None) for name in COLD_SINKS.values()}
    if not places[COLD_SINKS[kind]]:
        raise ValueError(f"a cold sink of kind {kind!r} needs {COLD_SINKS[kind]}")
    chosen = {"lake_path": None, COLD_SINKS[kind]: places[COLD_SINKS[kind]]}
    if "folder" in source:
        reader, source = read_record_files, {"pattern": TOPIC_PATTERN, **source}
    else:
        reader = read_event_stream
    return start_pipeline(spark, lambda session: reader(session, **source), **chosen, **rest)


def start_pipeline(
    spark: SparkSession,
    source: Callable[[SparkSession], DataFrame],
    lake_path: str | None,
    changelog_path: str,
    checkpoint_root: str,
    cold_trigger: dict | None = None,
    hot_trigger: dict | None = None,
    extra_sinks: list | None = None,
    state_partitions: int = STATE_PARTITIONS,
    lake_table: str | None = None,
    table_format: str | None = None,
    live_store: str | None = None,
    counter: InputRowCounter | None = None,
    compact_every: int | None = None,
) -> list[StreamingQuery]:
    """Start 'cold' (records -> lake) and 'hot' (window totals -> changelog and live store).

    The lake is the folder ``lake_path`` or, if given, the catalog table ``lake_table`` (of
    ``table_format``, such as 'iceberg'). ``live_store`` names the catalog table that holds each
    pair's newest window. ``counter`` counts the records that each query consumes. With ``compact_every``, the
    changelog is folded into a base beside it after so many batches; read it with ``live_log.read_live_log``.

    ``source`` builds the record stream once; both queries run from that one
    definition with separate checkpoints, so they fail and recover
    independently.
    """
    session = hot_session(spark, state_partitions)
    records = source(session)
    root = checkpoint_root.rstrip("/")
    if counter:
        session.streams.addListener(counter)
    sinks = list(extra_sinks or [])
    if live_store:
        sinks.append(live_store_sink(spark, f"{changelog_path.rstrip('/')}_store", live_store))
    if compact_every:
        sinks.append(compacting_sink(changelog_path, f"{changelog_path.rstrip('/')}_base", compact_every))
    trigger = cold_trigger or COLD_TRIGGER
    if lake_table:
        cold = stream_to_table(records, lake_table, f"{root}/cold", trigger, table_format, query_name="cold")
    else:
        cold = stream_to_lake(records, lake_path, f"{root}/cold", trigger, query_name="cold")
    hot = start_live_health(
        records,
        changelog_path,
        f"{root}/hot",
        hot_trigger or HOT_TRIGGER,
        extra_sinks=sinks,
        query_name="hot",
    )
    return [cold, hot]


def await_pipeline(queries: list[StreamingQuery], until_all: bool = False) -> None:
    """Block until one query stops (or all, for run-to-completion triggers).

    When a query fails, the others are stopped and its error is raised.
    """
    pending = list(queries)
    while pending:
        for query in list(pending):
            if not query.isActive:
                pending.remove(query)
                error = query.exception()
                if error is not None:
                    for other in pending:
                        other.stop()
                    raise error
                if not until_all:
                    for other in pending:
                        other.stop()
                    return
        if pending:
            pending[0].awaitTermination(1)
