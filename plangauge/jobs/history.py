"""History table of completion rates, partitioned by planning cycle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plangauge.analyses.execution import completion_by_cycle
from plangauge.operators.reshape import union_by_name
from plangauge.params import Params, Period
from plangauge.runtime.workspace import cached
from plangauge.sources.schemas import SourceError
from plangauge.sources.store import Store
from plangauge.sources.tables import Tables

HISTORY_TABLE = "completion_history"


def overwrite_cycles(
    store: Store, tables: Tables, params: Params, cycles: Sequence[Period]
) -> None:
    """Compute the given cycles in a single pass and overwrite only their partitions.

    A unit acronym that no longer has deliveries is removed from the partition. With a unit filter,
    only rows for the selected acronyms are replaced.
    """
    with cached(
        completion_by_cycle(tables, params, cycles)
    ) as rates, store.change() as transaction:
        partitions = {}
        for cycle in cycles:
            name, df = f"{HISTORY_TABLE}/{cycle.label}", rates.filter(
                col("ciclo") == cycle.label
            )
            if params.siglas and name in transaction.names:
                is_selected = col("unidade_sigla").isin(*params.siglas).eqNullSafe(True)
                df = union_by_name([df, transaction.read(name).filter(~is_selected)])
            partitions[name] = df
        transaction.replace_all(partitions)


def read_history(store: Store) -> DataFrame:
    """Read all cycle partitions of the history table."""
    version = store.latest()
    partitions = [
        name for name in version.names if name.startswith(f"{HISTORY_TABLE}/")
    ]
    if not partitions:
        raise SourceError(f"no cycle has been recorded in {store.root}")
    return union_by_name(map(version.read, partitions))
