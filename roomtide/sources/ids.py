"""Surrogate ids for rows that jobs insert into the collector's tables.

The collector increments its ids from 1 and is unaware of rows inserted by jobs, so jobs use a reserved id range. At a
million rows per second, the collector would need two centuries to reach it. The ids are still exactly representable
as doubles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, raise_error, when

from roomtide.operators.keyed import assign_surrogate_ids
from roomtide.schemas import HOTELS, Table
from roomtide.sources.removals import REMOVED_HOTELS
from roomtide.sources.store import TableStore

JOB_ID_RANGE = range(6 * 10**15, 9 * 10**15)


def id_column(table: Table) -> str:
    return next(iter(table.columns))


def job_id_condition(table: Table) -> str:
    """Return a SQL predicate matching rows whose id is in the range reserved for jobs."""
    return f"{id_column(table)} BETWEEN {JOB_ID_RANGE[0]} AND {JOB_ID_RANGE[-1]}"


def with_job_ids(
    store: TableStore,
    table: Table,
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Assign the next ids in the reserved range to a table's new rows. Ids of removed hotels are never reused."""
    id_col = id_column(table)
    id_tables = [table, REMOVED_HOTELS] if table == HOTELS else [table]
    max_id = greatest(
        lit(JOB_ID_RANGE.start - 1),
        *(store.greatest(t, id_col, job_id_condition(table)) for t in id_tables),
    )
    checked_id = when(col(id_col) < JOB_ID_RANGE.stop, col(id_col)).otherwise(
        raise_error(f"{table.name} is out of ids")
    )
    return assign_surrogate_ids(df, id_col, max_id, key, order).withColumn(
        id_col, checked_id
    )
