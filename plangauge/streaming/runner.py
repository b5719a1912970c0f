"""Write a stream to a store with exactly-once semantics.

Each micro-batch goes through the same functions as a batch run, so it gets the same pre-aggregation
and hot key handling. Its output and batch id are committed atomically, so a batch that Spark
replays after a failure can be detected. No watermark is set, so late data is never dropped.

The static tables are filtered and joined into one narrow lookup table once per run and are not
reread for each batch. For a small batch, ``prefilter_by_keys`` restricts that table and the stored
result to the batch's keys, so they are scanned but not shuffled. Intermediate data is deleted when
the batch or run that wrote it ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from plangauge.operators.joins import prefilter_by_keys
from plangauge.params import Params
from plangauge.runtime.filesystem import FileSystem
from plangauge.runtime.workspace import cached, scratch_folder, temporary_stages
from plangauge.sources.schemas import SCHEMAS
from plangauge.sources.store import Draft, Store
from plangauge.sources.tables import Tables, table_path

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a Parquet file stream.

    The schema of any existing files is validated as in a batch run.
    """
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, name)
    fs = FileSystem(spark, path)
    if fs.exists(path) and not spark.read.schema(SCHEMAS[name]).parquet(path).isEmpty():
        Tables.read(spark, folder, check=[name])
    if fs.is_file(path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = table_path(folder, f"{{{name}}}")
    return reader.parquet(path)


@dataclass(frozen=True)
class LiveTable:
    """A stored table defined by an input stream and a function that applies each micro-batch.

    Attributes:
        fixed: static lookup data that batches need from the other tables. Its first column is a
            unique join key, which has the same name in the stream.
        apply: called with a micro-batch, the static rows it references (possibly a superset), and
            the draft of the next version.
        params: the parameters used to compute the table, if any.
    """

    name: str
    stream: DataFrame
    fixed: DataFrame
    apply: Callable[[DataFrame, DataFrame, Draft], None]
    params: Params | None = None

    @contextmanager
    def running(
        self, store: Store, every: str | None = None
    ) -> Iterator[StreamingQuery]:
        """Start or resume the streaming query, and stop it when the block exits.

        ``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the query processes
        all available data and stops. The checkpoint is kept in the store, so a store supports only
        one live table, always with the same parameters.
        """
        checkpoint = f"{store.root}/_checkpoint"
        table_signature = f"{self.name} {self.params or ''}".strip()
        if stored_signature := store.latest().notes.get("live_table"):
            if stored_signature != table_signature:
                raise ValueError(
                    f"{store.root} holds {stored_signature}; use another output for {table_signature}"
                )
            if not FileSystem(store.spark, checkpoint).exists(checkpoint):
                raise ValueError(
                    f"{checkpoint} is gone, so rows would count twice; start anew"
                )

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.stream.writeStream.outputMode("update").trigger(**trigger)
        with scratch_folder(store.spark, "fixed") as folder:
            writer = writer.foreachBatch(
                self._batch_handler(store, table_signature, f"{folder}/rows")
            )
            with _use_rocksdb_state_store(self.stream.sparkSession):
                query = writer.start(checkpointLocation=checkpoint)
            try:
                yield query
            finally:
                query.stop()

    def catch_up(self, store: Store) -> DataFrame:
        """Process all data added since the last run and return the stored table."""
        with self.running(store) as query:
            query.awaitTermination()
        if self.name not in store.latest().names:
            empty_df = store.spark.createDataFrame([], self.stream.schema)
            with temporary_stages(store.spark), store.change() as draft:
                self.apply(empty_df, self.fixed.limit(0), draft)
        return store.latest().read(self.name)

    def _batch_handler(
        self, store: Store, table_signature: str, static_path: str
    ) -> Callable:
        """Build a run's ``foreachBatch`` callback. Static data is materialized on first use."""

        @cache
        def get_static_df() -> DataFrame:
            self.fixed.write.parquet(static_path)
            return store.spark.read.schema(self.fixed.schema).parquet(static_path)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= store.latest().notes.get("batch", -1):
                # Already committed, but the batch must run for Spark to rebuild streaming state.
                batch_df.write.format("noop").mode("append").save()
                return
            with temporary_stages(store.spark), cached(
                batch_df
            ), store.change() as draft:
                lookup_df = prefilter_by_keys(
                    get_static_df(), batch_df.select(self.fixed.columns[0])
                )
                self.apply(batch_df, lookup_df, draft)
                draft.notes.update(batch=batch_id, live_table=table_signature)

        return process_batch


def build_running_totals_table(
    name: str,
    stream_df: DataFrame,
    static_df: DataFrame,
    aggregate_batch: Callable[[DataFrame, DataFrame], DataFrame],
    key: Sequence[str],
    figures: Mapping[str, Column] | None = None,
    params: Params | None = None,
) -> LiveTable:
    """Build a live table of running totals per ``key``, plus the derived metrics in ``figures``.

    ``aggregate_batch`` reduces a micro-batch and its static rows to one row per key. All non-key
    columns must be additive. Only the keys affected by a batch are upserted.
    """

    def apply_batch(batch_df: DataFrame, lookup_df: DataFrame, draft: Draft) -> None:
        totals_df = aggregate_batch(batch_df, lookup_df)
        if name in draft.names:
            measures = [column for column in totals_df.columns if column not in key]
            stored_df = draft.read(name).select(*key, struct(*measures).alias("antes"))
            stored_df = prefilter_by_keys(stored_df, totals_df.select(*key))
            sums = (
                col(measure) + zeroifnull(f"antes.{measure}") for measure in measures
            )
            totals_df = totals_df.join(stored_df, list(key), "left").withColumns(
                dict(zip(measures, sums))
            )
        draft.upsert(
            name, totals_df.drop("antes").withColumns(dict(figures or {})), key
        )

    return LiveTable(name, stream_df, static_df, apply_batch, params)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless a provider is set."""
    if spark.conf.get(_STATE_PROVIDER, None):
        yield
        return
    spark.conf.set(_STATE_PROVIDER, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_PROVIDER)
