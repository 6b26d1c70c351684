"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.session import ensure_checkpoint_dir, run_folder

# ASCII white space, the separators between words.
SPACE = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Just the id and the text (null as empty), under the names ``id`` and ``text``, so that
    other columns of ``docs`` can't clash with those an operator makes."""
    return docs.select(docs[id_col].alias("id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))


def words_of(text: Column) -> Column:
    """The words of a non-null text; a text without words gives an empty array."""
    bare = F.btrim(text, F.lit(SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_RUN))


def held(column: Column, name: str) -> Column:
    """``column`` as a generator of one row. The optimizer doesn't merge projections across a
    generator, so an array that later lambdas read is computed once and not per element."""
    return F.explode(F.array(column)).alias(name)


def kept_on_disk(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table to a new folder below the shared checkpoint folder, and read from
    there. Loops need this: a checkpoint keeps what the optimizer has inferred about its columns,
    and with each turn that grows until planning takes longer than the work."""
    path = f"{run_folder(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_by_key(many: DataFrame, one: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Give each row of ``many`` the columns of the row of ``one`` that has its ``keys``, null
    keys included.

    The keys are joined as a struct that is made after ``one`` was aggregated. Both sides are
    therefore shuffled anew, which lets adaptive execution split a key that many rows share; a
    join on the keys of an aggregation would leave them in the tasks where they are.
    """
    right = one.select(F.struct(*keys).alias("join_key"), *[c for c in one.columns if c not in keys])
    return (many.withColumn("join_key", F.struct(*keys)).join(right, "join_key", how)
            .drop("join_key"))
