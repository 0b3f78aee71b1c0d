"""Define a star schema and derive its dimension and fact tables from one denormalized table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotstar.operators.joins import join_on, lookup_join
from ballotstar.operators.ordering import add_row_number
from ballotstar.operators.relational import (
    drop_null_keys,
    max_per_key,
    has_column,
    exclude_names,
    columns_except,
    rename,
    has_duplicate_names,
    union_all,
    cast_to_bigint,
)
from ballotstar.sources.scratch import checkpoint

ID = "id"
PREVIOUS_ID = "previous_id"


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table.

    Attributes:
        name: the table name.
        columns: the source columns that make up a member, in stored order after ``id``.
        foreign_key: the fact table column that references this dimension's ``id``.
        key: the natural key used to join source rows to members: one or more column names,
            defaulting to the first column. It does not have to be unique.
        nullable: the columns that allow nulls. Members with a null in any other column are dropped.
        consolidated: keep one member per key, with the maximum value of every other column,
            instead of one member per distinct combination of all columns.
        is_grain: whether the source is guaranteed to have at most one row per member, which
            skips the deduplication shuffle. This is not validated.
    """

    name: str
    columns: Sequence[str]
    foreign_key: str
    key: Sequence[str] | str = ()
    nullable: Sequence[str] = ()
    consolidated: bool = False
    is_grain: bool = False

    def __post_init__(self):
        key = [self.key] if isinstance(self.key, str) else self.key or self.columns[:1]
        for name, value in (
            ("columns", self.columns),
            ("key", key),
            ("nullable", self.nullable),
        ):
            object.__setattr__(self, name, tuple(value))
        if not self.columns or has_duplicate_names([ID, PREVIOUS_ID, *self.columns]):
            raise ValueError(
                f"{self.name} needs distinct columns besides {ID} and {PREVIOUS_ID}"
            )
        if unknown_columns := exclude_names([*self.key, *self.nullable], self.columns):
            raise ValueError(f"{unknown_columns} are not columns of {self.name}")

    @property
    def order(self) -> tuple[str, ...]:
        """The total sort order for assigning surrogate keys: the natural key, then the rest."""
        return (*self.key, *exclude_names(self.columns, self.key))

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that uniquely identify a member, used as the deduplication key."""
        return self.key if self.consolidated else self.order


@dataclass(frozen=True)
class Star:
    """Definition of a star schema: a fact table, its dimensions and its pass-through measures."""

    fact: str
    dimensions: Sequence[Dimension]
    measures: Sequence[str] = ()

    def __post_init__(self):
        object.__setattr__(self, "dimensions", tuple(self.dimensions))
        object.__setattr__(self, "measures", tuple(self.measures))
        for names in (self.tables, self.fact_columns):
            if has_duplicate_names(names):
                raise ValueError(f"a name is used twice in {names}")

    @property
    def tables(self) -> tuple[str, ...]:
        """The dimension table names, followed by the fact table name."""
        return (*(dimension.name for dimension in self.dimensions), self.fact)

    @property
    def fact_columns(self) -> tuple[str, ...]:
        """The foreign keys in dimension order, followed by the measures."""
        return (
            *(dimension.foreign_key for dimension in self.dimensions),
            *self.measures,
        )

    @property
    def fact_inputs(self) -> tuple[str, ...]:
        """The source columns needed to build the fact table: all natural keys and the measures."""
        keys = (column for dimension in self.dimensions for column in dimension.key)
        return _deduplicate_names([*keys, *self.measures])

    @property
    def source_columns(self) -> tuple[str, ...]:
        """The source columns needed to build all tables in the schema."""
        columns = (
            column for dimension in self.dimensions for column in dimension.columns
        )
        return _deduplicate_names([*columns, *self.measures])


def _deduplicate_names(names: Sequence[str]) -> tuple[str, ...]:
    return tuple({name.lower(): name for name in names}.values())


def extract_members(source: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct dimension members in ``source``, without surrogate keys."""
    members = source.select(*dimension.columns)
    if dimension.is_grain:
        return drop_null_keys(members, dimension.columns, dimension.nullable)
    return _deduplicate_members(members, dimension)


def assign_surrogate_keys(
    members: DataFrame, dimension: Dimension, start: int = 1
) -> DataFrame:
    """Assign consecutive ids in the dimension's sort order, replacing any existing ids."""
    return add_row_number(members, dimension.order, ID, start)


def build_dimension(source: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the dimension table from ``source``. Ids depend only on the set of members."""
    return assign_surrogate_keys(extract_members(source, dimension), dimension)


def merge_members(
    existing: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge the members of ``source`` into the ``existing`` dimension and reassign all ids.

    Appends a ``previous_id`` column with the member's maximum existing id, or null if it is new.
    Merging is idempotent, and the order and size of the batches do not affect the ids.
    """
    existing_members = _cast_ids_to_numeric(existing).select(
        *dimension.columns, F.col(ID).alias(PREVIOUS_ID)
    )
    combined = union_all([existing_members, source.select(*dimension.columns)])
    return assign_surrogate_keys(_deduplicate_members(combined, dimension), dimension)


def replace_members(
    existing: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Like ``merge_members``, but a full refresh: ``existing`` only supplies ``previous_id``."""
    existing_ids = _cast_ids_to_numeric(existing).select(
        *dimension.identity, F.col(ID).alias(PREVIOUS_ID)
    )
    combined = union_all(
        [source.select(*dimension.columns, F.lit(True).alias("_current")), existing_ids]
    )
    members = (
        _deduplicate_members(combined, dimension).filter("_current").drop("_current")
    )
    return assign_surrogate_keys(members, dimension)


def upsert_members(
    existing: DataFrame, source: DataFrame, dimension: Dimension, next_id: int
) -> DataFrame:
    """Like ``merge_members``, but preserve existing ids and number new members from ``next_id``.

    Appends an ``action`` column marking each member as inserted, updated or unchanged.
    ``existing`` must not contain duplicate members.
    """
    values = F.struct(*dimension.columns)
    existing_members = _cast_ids_to_numeric(existing).select(
        ID, *dimension.columns, values.alias("_stored")
    )
    combined = union_all([existing_members, source.select(*dimension.columns)])
    action = (
        F.when(F.isnull(ID), "inserted")
        .when(values == F.col("_stored"), "unchanged")
        .otherwise("updated")
    )
    members = (
        _deduplicate_members(combined, dimension)
        .withColumn("action", action)
        .drop("_stored")
    )
    members = checkpoint(members)
    inserted = assign_surrogate_keys(members.filter(F.isnull(ID)), dimension, next_id)
    return members.filter(F.isnotnull(ID)).unionByName(inserted)


def _cast_ids_to_numeric(dimension_df: DataFrame) -> DataFrame:
    """Cast ``id`` to bigint, since the table may have been read from a text format."""
    return cast_to_bigint(dimension_df, [ID])


def _deduplicate_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    dedup_key = dimension.identity
    members = max_per_key(drop_null_keys(df, dedup_key, dimension.nullable), dedup_key)
    return drop_null_keys(
        members, dimension.order[len(dedup_key) :], dimension.nullable
    )


def build_key_lookup(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per natural key with the maximum id and attributes, to avoid join fan-out."""
    members = drop_null_keys(
        _cast_ids_to_numeric(dimension_df), dimension.key, dimension.nullable
    )
    return max_per_key(members, dimension.key)


def attach_foreign_key(
    df: DataFrame, dimension_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the foreign key and any dimension attributes that ``df`` does not already have.

    The row count is preserved; rows with no matching member get nulls.
    """
    df = df.drop(dimension.foreign_key)
    dimension_df = rename(
        _cast_ids_to_numeric(dimension_df), {ID: dimension.foreign_key}
    )
    attributes = dimension_df.select(
        *dimension.key, *columns_except(dimension_df, df.columns)
    )
    return lookup_join(df, build_key_lookup(attributes, dimension), dimension.key)


def derive_fact(
    source: DataFrame, star: Star, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one fact per source row, resolving each natural key to its maximum surrogate key.

    Dimensions with the same natural key share one lookup, which saves a shuffle of the facts.
    """
    lookups_by_key = defaultdict(list)
    for index, dimension in enumerate(star.dimensions):
        dimension_df = _cast_ids_to_numeric(tables[dimension.name])
        ids = dimension_df.select(*dimension.key, F.col(ID).alias(f"_id_{index}"))
        lookups_by_key[dimension.key].append(
            drop_null_keys(ids, dimension.key, dimension.nullable)
        )
    facts = source.select(*star.fact_inputs)
    for key, ids in lookups_by_key.items():
        facts = lookup_join(
            facts, max_per_key(union_all(ids), key), key, keys_of=source
        )
    id_columns = [f"_id_{index}" for index in range(len(star.dimensions))]
    return facts.select(*id_columns, *star.measures).toDF(*star.fact_columns)


def join_dimension_attributes(
    facts: DataFrame,
    dimension_df: DataFrame,
    dimension: Dimension,
    columns: Sequence[str],
) -> DataFrame:
    """Left-join the dimension's ``columns`` to ``facts`` on the foreign key."""
    members = dimension_df.select(F.col(ID).alias(dimension.foreign_key), *columns)
    return join_on(facts, members, [dimension.foreign_key])


def recover_fact_inputs(star: Star, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the stored facts' measures and natural keys, where the dimensions can resolve them."""
    facts = tables[star.fact]
    for dimension in star.dimensions:
        key_aliases = {column: f"_key_{column}" for column in dimension.key}
        dimension_df = rename(tables[dimension.name], key_aliases)
        # A fact with no match in one dimension may still get a shared key column from another.
        resolved_keys = {
            column: (
                F.coalesce(column, alias) if has_column(facts, column) else F.col(alias)
            )
            for column, alias in key_aliases.items()
        }
        facts = join_dimension_attributes(
            facts, dimension_df, dimension, list(key_aliases.values())
        )
        facts = facts.withColumns(resolved_keys).drop(*key_aliases.values())
    return facts.select(*star.fact_inputs)
