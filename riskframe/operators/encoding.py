"""Ordinal encoding: replace each value with its rank among the column's distinct values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.cluster import materialize
from riskframe.functions.literals import literal_array
from riskframe.operators.joins import SizedTable, lookup_join, compute_table_size
from riskframe.operators.ranking import with_rank
from riskframe.sources.folders import read_json, write_json

UNSEEN = -1

# Vocabularies up to this size are inlined as literals; larger ones use a lookup join.
MAX_INLINE_VALUES = 128

# Storage column for each data type. bigint has its own because a double would lose precision.
_VALUE_FIELDS = {"string": "text", "double": "number", "bigint": "whole"}


class _Vocabulary(NamedTuple):
    """Literal arrays of the ``known`` values and their ``codes``, which start with ``UNSEEN``."""

    known: Column
    codes: Column
    is_gapless: bool

    def code_of(self, value: Column) -> Column:
        # Keep this expression small: Spark generates one Java method for all columns, and the
        # JVM does not JIT-compile large methods.
        position = F.array_position(self.known, value)
        return (
            position + UNSEEN
            if self.is_gapless
            else F.get(self.codes, position.cast("int"))
        )


@dataclass(frozen=True)
class OrdinalEncoder:
    """Encode columns as 0-based codes, ordering numbers by value and strings by code point.

    ``entries`` has one row per column and value, with column_name, the value, code, n_codes and,
    after ``fit``, n_rows. Strings are stored in ``text``, bigints in ``whole`` and other types in
    ``number``. It remains a DataFrame because columns such as income have unbounded cardinality.
    Null and NaN are not assigned a code.
    """

    entries: DataFrame
    types: Mapping[str, str]
    _lookups: dict[str, SizedTable] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Learn all vocabularies in one pass over ``df``."""
        all_types = dict(df.dtypes)
        types = {name: all_types[name] for name in columns}
        stack_args = ", ".join(
            f"'{name}', "
            + ", ".join(
                (
                    _storage_value_sql(name, dtype)
                    if field_type == _storage_type(dtype)
                    else f"{field_type}(NULL)"
                )
                for field_type in _VALUE_FIELDS
            )
            for name, dtype in types.items()
        )
        value_cols = list(_VALUE_FIELDS.values())
        counts = (
            df.selectExpr(
                f"stack({len(types)}, {stack_args}) AS (column_name, {', '.join(value_cols)})"
            )
            .dropna(how="all", subset=value_cols)
            .groupBy("column_name", *value_cols)
            .agg(F.count("*").alias("n_rows"))
        )
        entries = with_rank(counts, ["column_name"], value_cols, "code", "n_codes")
        return cls(materialize(entries), types)

    def save(self, spark: SparkSession, path: str) -> None:
        self.entries.write.parquet(f"{path}/entries")
        write_json(spark, f"{path}/types.json", dict(self.types))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark.read.parquet(f"{path}/entries"),
            read_json(spark, f"{path}/types.json"),
        )

    def encode(
        self, df: DataFrame, columns: Sequence[str] | None = None, prefix: str = ""
    ) -> DataFrame:
        """Encode each column into ``prefix + column``; nulls stay null, new values get ``UNSEEN``."""
        codes = {}
        for name in self.types if columns is None else columns:
            value = F.expr(_storage_value_sql(name, self.types[name]))
            if name in self._vocabularies:
                codes[prefix + name] = self._vocabularies[name].code_of(value)
            else:
                code = F.expr(
                    f"CASE WHEN _value IS NOT NULL THEN coalesce(_code, {UNSEEN}) END"
                )
                df = self._join(df.withColumn("_value", value), name, "_value")
                df = df.withColumn(prefix + name, code).drop("_value", "_code")
        return df.withColumns(codes)

    def encode_strictly(self, df: DataFrame) -> DataFrame:
        """Like ``encode``, but fail the job on an unseen value and report it in the error."""

        def code_or_raise(name: str) -> Column:
            error_sql = f"raise_error(concat('{name} has the unseen value ', `{name}`))"
            return F.expr(f"if(`_code_{name}` = {UNSEEN}, {error_sql}, `_code_{name}`)")

        encoded = self.encode(df, prefix="_code_")
        return encoded.withColumns(
            {name: code_or_raise(name) for name in self.types}
        ).select(df.columns)

    def decode(
        self, df: DataFrame, column: str, code: Column, output_col: str
    ) -> DataFrame:
        """Decode ``code`` into ``output_col`` using the vocabulary of ``column``; null if unknown."""
        if column in self._vocabularies:
            known_values, known_codes, _ = self._vocabularies[column]
            position = F.array_position(known_codes, code.try_cast("bigint")).cast(
                "int"
            )
            value = F.get(known_values, position - 2)
            return df.withColumn(output_col, value.cast(self.types[column]))
        df = self._join(df.withColumn("_code", code.cast("bigint")), column, "_code")
        value = F.col("_value").cast(self.types[column])
        return df.withColumn(output_col, value).drop("_value", "_code")

    def flag_unseen(
        self, df: DataFrame, columns: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a boolean column that is true if any of ``columns`` has an unseen value."""
        unseen_sql = (
            " OR ".join(f"`_code_{name}` <=> {UNSEEN}" for name in columns) or "false"
        )
        flagged = self.encode(df, columns, "_code_").withColumn(
            output_col, F.expr(unseen_sql)
        )
        return flagged.drop(*(f"_code_{name}" for name in columns))

    def unseen_values(
        self, df: DataFrame, columns: Sequence[str], key: str
    ) -> DataFrame:
        """Return ``key``, column_name and category for each occurrence of an unseen value."""
        stack_args = ", ".join(
            f"'{name}', string(`{name}`), `_code_{name}`" for name in columns
        )
        return (
            self.encode(df, columns, "_code_")
            .selectExpr(
                key,
                f"stack({len(columns)}, {stack_args}) AS (column_name, category, code)",
            )
            .filter(F.col("code") == UNSEEN)
            .drop("code")
        )

    @cached_property
    def _vocabularies(self) -> dict[str, _Vocabulary]:
        """Inlined vocabularies of the low-cardinality columns, each ordered by code."""
        inline_entry = F.when(F.col("n_codes") <= MAX_INLINE_VALUES, F.struct("*"))
        inline_values = {name: {} for name in self.types}
        for name, entry in (
            self.entries.select("column_name", inline_entry).distinct().collect()
        ):
            if entry is None:
                del inline_values[name]
            else:
                inline_values[name][entry.code] = entry[self._value_field(name)]
        return {
            name: _Vocabulary(
                literal_array(
                    map(code_to_value.get, sorted(code_to_value)),
                    _storage_type(self.types[name]),
                ),
                literal_array([UNSEEN, *sorted(code_to_value)], "bigint"),
                is_gapless=sorted(code_to_value) == list(range(len(code_to_value))),
            )
            for name, code_to_value in inline_values.items()
        }

    def _value_field(self, column: str) -> str:
        return _VALUE_FIELDS[_storage_type(self.types[column])]

    def _join(self, df: DataFrame, column: str, join_key: str) -> DataFrame:
        if column not in self._lookups:
            entries = self.entries.filter(F.col("column_name") == column)
            self._lookups[column] = compute_table_size(
                entries.selectExpr(
                    f"{self._value_field(column)} AS _value", "code AS _code"
                )
            )
        return lookup_join(df, self._lookups[column], [join_key], "left")


def _storage_type(dtype: str) -> str:
    return dtype if dtype in _VALUE_FIELDS else "double"


def _storage_value_sql(column: str, dtype: str) -> str:
    return (
        f"nanvl(double(`{column}`), NULL)"
        if _storage_type(dtype) == "double"
        else f"`{column}`"
    )
