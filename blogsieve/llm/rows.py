"""Helpers for passing input columns through an operator and joining results back to input rows."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.functions.columns import ColumnOrName
from blogsieve.operators.ranking import top_per_group


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


class AliasedColumns:
    """Input columns under temporary aliases, to avoid name collisions with intermediate columns."""

    def __init__(self, docs: DataFrame, without: Collection[str] = ()):
        column_names = [name for name in docs.columns if name not in without]
        self._names = {f"_input{i}": name for i, name in enumerate(column_names)}
        self.hidden = [
            _quoted_column(name).alias(alias) for alias, name in self._names.items()
        ]

    def restore(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Select the original input columns plus ``added_cols``, replacing any of the same name."""
        restored_cols = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in added_cols
        ]
        return df.select(*restored_cols, *added_cols)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def text_digest(text: ColumnOrName) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join key."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def row_key(*extra_cols: str) -> Column:
    """Build a key from ``doc_id`` and a content hash, which distinguishes rows with duplicate ids.

    Unlike a generated sequence number, it is deterministic across reads of the input.
    """
    # Match the key's type in stored tables, so joins with them preserve partitioning.
    stored_type = "struct<doc_id: bigint, content: bigint>"
    return F.struct("doc_id", F.xxhash64("text", *extra_cols)).cast(stored_type)


def id_sort_key(key: str = "row_key") -> Column:
    """Return a sort key that orders row keys by id, nulls last."""
    return F.struct(F.col(key)["doc_id"].isNull().alias("no_id"), key)


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns, evaluating it once per row.

    The optimizer inlines plain projections into later filters and lambdas, but not generators.
    """
    return F.inline(F.array(struct))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return df.select("*", expand_struct_once(F.struct(*aliased_cols)))


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct to ``docs`` as columns, replacing any of the same name."""
    input_cols = AliasedColumns(docs)
    expanded = docs.select(*input_cols.hidden, expand_struct_once(struct))
    return input_cols.restore(expanded, *expanded.columns[len(docs.columns) :])


def fetch_rows(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``row_key`` in ``keys_df``, with that table's other columns."""
    input_cols = AliasedColumns(docs)
    non_text_cols = [_quoted_column(name) for name in docs.columns if name != "text"]
    keyed_docs = docs.select(
        *input_cols.hidden,
        key.alias("row_key"),
        F.struct(*non_text_cols).cast("string").alias("others"),
    )
    deduped_docs = top_per_group(keyed_docs, ["row_key"], ["others"], 1, "_copy")
    return input_cols.restore(
        deduped_docs.join(keys_df, "row_key"), *keys_df.drop("row_key").columns
    )
