"""What the text operators share: input columns, intermediate tables, word splitting and
hash-based splits of the corpus."""

from __future__ import annotations

import os
import sys
import uuid
from contextvars import ContextVar
from typing import Callable, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.session import work_dir

T = TypeVar("T")

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"


def ship(module) -> None:
    """Send a module's code with the tasks, so executors need not have the package installed."""
    cloudpickle.register_pickle_by_value(module)


# Where `stored` puts tables while `stored_alone` runs.
STEPS: ContextVar[str | None] = ContextVar("steps", default=None)
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as a new table in the shared work folder and return it read back.

    This cuts the lineage: what follows survives the loss of any executor without
    recomputing what came before. So the shuffle files of the write go at once.
    """
    spark = df.sparkSession
    path = f"{STEPS.get() or f'{work_dir(spark)}/opsledger/llm'}/{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], list[DataFrame]], label: str) -> list[DataFrame]:
    """Store the tables that `make` returns, and remove those that were stored on the way there."""
    folder = f"{STEPS.get() or f'{work_dir(spark)}/opsledger/llm'}/{label}-steps-{uuid.uuid4().hex}"
    outer = STEPS.set(folder)
    try:
        made = make()
    finally:
        STEPS.reset(outer)
    results = [stored(table, label) for table in made]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return results


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Full path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, parts: int) -> Column:
    """A stable split of documents: CRC-32 of the id's text modulo `parts` (no id: part 1)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(1))


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; a missing text counts as an empty one."""
    return F.coalesce(text, F.lit("")).cast("binary")


def bounded_sample(rows: DataFrame, by: str, at_most: int) -> DataFrame:
    """About `at_most` rows for each value of `by`, chosen by a hash of doc_id and text; all, if there are fewer."""
    sizes = rows.groupBy(F.col(by).alias("_value")).agg(F.count("*").alias("_size"))
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) * F.col("_size") < F.lit(at_most * float(1 << 40))
    return rows.join(F.broadcast(sizes), F.col(by).eqNullSafe(F.col("_value"))).filter(chosen).select(*rows.columns)


def worker_state(key: str, make: Callable[[], T]) -> T:
    """An object that a Python worker keeps between tasks.

    Spark reuses worker processes, while code shipped with a task starts afresh, so the
    object hangs on the interpreter. Only for what can be rebuilt at any time, such as memos.
    """
    kept = vars(sys).setdefault("opsledger_worker_state", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]


ship(sys.modules[__name__])
