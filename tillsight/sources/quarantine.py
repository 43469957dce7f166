"""Quarantine invalid input rows."""

from pyspark.sql import DataFrame

from tillsight.sources.outputs import JobRun


class RejectedInputError(ValueError):
    """Raised in strict mode when a job encounters input that it would otherwise only quarantine."""


def quarantine_rows(
    run: JobRun, name: str, rejected_df: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Write the rejected rows to dataset ``name`` and report their count.

    ``rejected_df`` must have a ``line_id`` column. In strict mode, any rejected row fails the job,
    and the error message includes the first one.
    """
    quarantined_df = run.write_table(name, rejected_df)
    count = quarantined_df.count()
    run.report(**{name: count})
    if strict and count:
        first_row = quarantined_df.orderBy("line_id", *quarantined_df.columns).first()
        details = ", ".join(
            f"{column}={value!r}" for column, value in first_row.asDict().items()
        )
        raise RejectedInputError(
            f"{count} rows in {run.path(name)}; the first has {details}"
        )
    return quarantined_df
