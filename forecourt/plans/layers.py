"""Silver and gold jobs: a declarative list of actions, planned as a single query and written once.

An action is a plain mapping such as ``{"action": "rename", "column": "cliente", "new_name": "nome"}``,
so that a scheduler or a JSON file can supply it. :data:`ACTIONS` maps action names to functions, and
each function's parameters are the action's arguments.
"""

import inspect
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forecourt.functions.columns import parse_name_list
from forecourt.lake import Lake
from forecourt.operators import reshape
from forecourt.operators.aggregate import aggregate
from forecourt.operators.conform import conform_types
from forecourt.operators.dedup import deduplicate
from forecourt.operators.joins import join_tables
from forecourt.operators.protect import mask_columns

type Action = Mapping[str, object]

_PREVIOUS_PLACEHOLDER = "{previous}"


def _join(
    df: DataFrame,
    table: str,
    keys: Sequence[str],
    how: str = "inner",
    suffix: str = "_b",
    *,
    lake: Lake,
) -> DataFrame:
    """Join ``df`` to ``table``. Unqualified table names default to the silver layer."""
    return join_tables(
        df, lake.read(_qualify_table_name(table, "silver")), keys, how, suffix
    )


def _query(
    df: DataFrame | None,
    query: str,
    args: Mapping[str, object] | None = None,
    *,
    lake: Lake,
) -> DataFrame:
    """Run a Spark SQL query against the lake, with ``{previous}`` referring to ``df``.

    If the result has duplicate column names, the first occurrence is kept.
    """
    if _PREVIOUS_PLACEHOLDER not in query:
        return reshape.drop_duplicate_columns(lake.sql(query, args))
    view_name = f"previous_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        return reshape.drop_duplicate_columns(
            lake.sql(query.replace(_PREVIOUS_PLACEHOLDER, view_name), args)
        )
    finally:
        lake.spark.catalog.dropTempView(view_name)


ACTIONS = {
    "filter": reshape.filter_equals,
    "select": reshape.select_columns,
    "rename": reshape.rename_column,
    "add_col": reshape.add_constant,
    "flag_present": reshape.flag_present,
    "conform": conform_types,
    "deduplicate": deduplicate,
    "mask": mask_columns,
    "aggregate": aggregate,
    "agregar": aggregate,
    "join": _join,
    "query": _query,
}
_COLUMN_LIST_ARGS = ("columns", "keys", "group_by", "order_by")


@dataclass(frozen=True)
class _Step:
    name: str
    arguments: dict[str, object]

    @property
    def reads_previous(self) -> bool:
        return self.name != "query" or _PREVIOUS_PLACEHOLDER in self.arguments["query"]


def run_silver(
    lake: Lake,
    table: str,
    actions: Action | Sequence[Action],
    *,
    mode: str = "overwrite",
    partition_by: str | Sequence[str] = (),
    external: bool = False,
) -> DataFrame:
    """Apply ``actions`` to ``bronze.<table>``, write the result to ``silver.<table>`` and return it.

    An unknown action, a missing argument or a missing column fails before anything is written.
    """
    result_df = apply_actions(lake, f"bronze.{table}", actions)
    return lake.write(
        result_df,
        f"silver.{table}",
        mode=mode,
        partition_by=parse_name_list(partition_by),
        external=external,
    )


def run_gold(
    lake: Lake,
    table: str,
    actions: Action | Sequence[Action],
    *,
    source: str | None = None,
    keep: str | Sequence[str] = (),
    partition_by: str | Sequence[str] = (),
) -> DataFrame:
    """Apply ``actions`` to the silver table ``source``, overwrite ``gold.<table>`` with the result and return it.

    ``source`` is optional if the first action is a SQL query that does not use ``{previous}``.
    If given, ``keep`` selects the output columns.
    """
    result_df = apply_actions(
        lake, _qualify_table_name(source, "silver") if source else None, actions
    )
    if keep:
        result_df = reshape.select_columns(result_df, parse_name_list(keep))
    return publish(lake, result_df, table, parse_name_list(partition_by))


def publish(
    lake: Lake, mart_df: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the managed table ``gold.<table>`` with ``mart_df`` and return it."""
    if partition_by:
        # Rebalance so Spark writes one file per small partition and splits large partitions across tasks.
        mart_df = mart_df.hint("rebalance", *partition_by)
    return lake.write(mart_df, f"gold.{table}", partition_by=partition_by)


def apply_actions(
    lake: Lake, source: str | None, actions: Action | Sequence[Action]
) -> DataFrame:
    """Apply ``actions`` to the ``source`` table in order and return the result."""
    steps = [
        _parse_step(lake, action)
        for action in ([actions] if isinstance(actions, Mapping) else actions)
    ]
    if not steps:
        raise ValueError("A job needs at least one action")
    if steps[0].reads_previous and source is None:
        raise ValueError(f"The {steps[0].name} action needs a source table")
    df = lake.read(source) if steps[0].reads_previous else None
    for step in steps:
        df = ACTIONS[step.name](df, **step.arguments)
    return df


def _parse_step(lake: Lake, action: Action) -> _Step:
    name = str(action.get("action")).lower()
    if name not in ACTIONS:
        raise ValueError(
            f"Unknown action {action.get('action')!r}; use one of {', '.join(ACTIONS)}"
        )
    # Schedulers pass an empty string for unset parameters.
    arguments = {
        key: value
        for key, value in action.items()
        if key != "action" and value not in (None, "")
    }
    arguments |= {
        key: parse_name_list(arguments[key])
        for key in _COLUMN_LIST_ARGS
        if key in arguments
    }
    signature = inspect.signature(ACTIONS[name])
    if "lake" in signature.parameters:
        arguments["lake"] = lake
    try:
        signature.bind(None, **arguments)
    except TypeError as exc:
        raise ValueError(f"The {name} action cannot run: {exc}") from None
    return _Step(name, arguments)


def _qualify_table_name(table: str, default_layer: str) -> str:
    return table if "." in table else f"{default_layer}.{table}"
