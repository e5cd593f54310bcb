"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keycube.session import new_run_dir

# Whole texts are large rows: so many go to Python at once.
TEXTS_PER_BATCH = 1000


def send_few_texts(df: DataFrame) -> None:
    """Let the session of ``df`` send texts to Python in small batches, which
    bounds the memory of every task that reads them."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back: later steps start from the
    files, also after executors are lost."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, lengthened where ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
        taken.add(name.lower())
    return free
