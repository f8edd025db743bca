"""Stateful operator shared by the dispatch streams that tracks the latest version of each reading in a group."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from gridmarket.functions.clock import MICROSECOND, step_of
from gridmarket.operators.packing import (
    VERSION_DTYPE,
    pack_versions,
    get_latest_version_indices,
)

_STATE_SCHEMA = "revision long, versions binary"

OutputBuilder = Callable[[np.ndarray, np.ndarray], Mapping[str, np.ndarray]]


def publication_order() -> Column:
    """Convert ``lastchanged`` to the numeric ``published`` column that ``track_versions`` expects. Nulls sort oldest."""
    return F.coalesce(step_of("lastchanged", MICROSECOND), F.lit(-1))


def track_versions(
    versions: DataFrame,
    keys: Sequence[str],
    build_output: OutputBuilder,
    output_schema: str,
    keep_newest: int | None = None,
) -> DataFrame:
    """Track the latest version of each reading and emit rows for each group that a micro-batch changes.

    ``versions`` must contain the key columns, ``step``, ``source``, ``published`` and ``reading``. A group's state
    holds its latest versions, so it must be bounded either by the keys (such as region and day) or by ``keep_newest``.
    ``build_output`` receives those versions in step order and a mask of the ones that changed, and returns columns
    matching ``output_schema``. They are emitted with the keys and a ``revision`` that counts the group's changes.
    Duplicate and stale versions produce no output.

    Spark does no partial aggregation for custom state, so each task first deduplicates its own rows and packs them
    into one value per group. This keeps a group with very many versions from skewing the stateful stage.
    """
    retention_slice = slice(-keep_newest if keep_newest else None, None)

    def update_state(
        key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        revision, state_bytes = state.getOption or (0, b"")
        current = np.frombuffer(state_bytes, VERSION_DTYPE)
        is_changed = np.zeros(len(current), bool)
        for packed in (value for batch in batches for value in batch["versions"]):
            incoming = np.frombuffer(packed, VERSION_DTYPE)
            combined = np.concatenate([incoming, current])
            latest_indices = get_latest_version_indices(combined)[retention_slice]
            current = combined[latest_indices]
            is_changed = np.append(np.ones(len(incoming), bool), is_changed)[
                latest_indices
            ]
        if is_changed.any():
            state.update((revision + 1, current.tobytes()))
            yield pd.DataFrame(
                [
                    {
                        **dict(zip(keys, key)),
                        "revision": revision + 1,
                        **build_output(current, is_changed),
                    }
                ]
            )

    # Stateful functions have a high per-row output cost, so each group returns one row of arrays to explode afterwards.
    output_struct = StructType.fromDDL(output_schema)
    key_schema = versions.select(*keys).schema.toDDL()
    array_schema = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>"
        for field in output_struct
    )
    return (
        pack_versions(versions, keys, retention_slice)
        .groupBy(*keys)
        .applyInPandasWithState(
            update_state,
            f"{key_schema}, revision long, {array_schema}",
            _STATE_SCHEMA,
            "append",
            "NoTimeout",
        )
        .select(*keys, "revision", F.inline(F.arrays_zip(*output_struct.names)))
    )


def get_latest_revision(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of each group's latest revision, for jobs that emit a full group snapshot on every change."""
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("revision"))
    # Spark applies the rank limit within each task before the shuffle, which avoids shuffling most stale rows.
    return (
        changelog.withColumn("revision", F.rank().over(newest_first))
        .where("revision = 1")
        .drop("revision")
    )
