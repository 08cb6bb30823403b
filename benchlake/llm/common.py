"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_workspace

#: White space as every operator here understands it: the ASCII blanks.
BLANKS = r"[\x20\x09-\x0D]+"
#: What stands between blanks.
WORDS = r"[^\x20\x09-\x0D]+"

_made: dict[int, str] = {}


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table of a dataset folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back; ``release`` removes it again."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    _made[id(back)] = path
    return back


def release(df: DataFrame) -> None:
    """Remove a table that ``store`` wrote, once nothing reads it any more."""
    path = _made.pop(id(df), None)
    if path:
        jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(conf).delete(target, True)


def once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed one time a row, however often later expressions use it.

    The optimizer would otherwise copy the expression into every use, also into
    the lambda functions of array functions, which run it for each element.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def training_part(doc_id: Column, folds: int, held_out: int) -> Column:
    """Whether a document may be learnt from: its id's checksum falls outside the held-out fold."""
    return ~held_out_part(doc_id, folds, held_out)


def held_out_part(doc_id: Column, folds: int, held_out: int) -> Column:
    """Whether a document belongs to the held-out fold; a null id does not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == held_out, F.lit(False))
