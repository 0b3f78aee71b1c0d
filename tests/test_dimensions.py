"""Test star schema definitions and building, merging and storing dimension and fact tables."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ballotstar import Dimension, Star, Store, merge_into_star, store_star
from ballotstar.operators.dimensions import (
    attach_foreign_key,
    build_dimension,
    derive_fact,
    build_key_lookup,
    merge_members,
    assign_surrogate_keys,
    upsert_members,
)
from ballotstar.operators.joins import join_on
from ballotstar.operators.relational import sum_by_other_columns
from ballotstar.plans.warehouse import (
    KEY_CHANGES_TABLE,
    audit_star,
    read_star,
    refresh_dimension,
)
from tests.builders import make_df
from tests.checks import collect_sorted

SAMPLE_DIMENSION = Dimension("things", ["key", "label"], "thing_id")
SOURCE_SCHEMA = "key string, label string"
STORED_SCHEMA = f"id bigint, {SOURCE_SCHEMA}"


def test_key_accepts_name_or_list_and_defaults_to_first_column():
    assert Dimension("d", ["a", "b"], "fk").key == ("a",)
    assert Dimension("d", ["a", "b"], "fk", key="b").order == ("b", "a")
    assert Dimension("d", ["a", "b"], "fk", key=["b", "a"]).key == ("b", "a")


@pytest.mark.parametrize(
    "declare",
    [
        lambda: Dimension("d", [], "fk"),
        lambda: Dimension("d", ["a", "a"], "fk"),
        lambda: Dimension("d", ["id"], "fk"),
        lambda: Dimension("d", ["a", "A"], "fk"),
        lambda: Dimension("d", ["a"], "fk", key="b"),
        lambda: Star("f", [SAMPLE_DIMENSION, replace(SAMPLE_DIMENSION, name="other")]),
        lambda: Star("things", [SAMPLE_DIMENSION]),
    ],
)
def test_invalid_definitions_raise_value_error(declare):
    with pytest.raises(ValueError):
        declare()


def test_build_dimension_deduplicates_and_drops_disallowed_nulls(spark):
    source_df = make_df(
        spark,
        SOURCE_SCHEMA,
        [("k", "b"), ("k", "a"), ("k", "a"), ("k", None), (None, "c")],
    )
    assert collect_sorted(build_dimension(source_df, SAMPLE_DIMENSION)) == [
        (1, "k", "a"),
        (2, "k", "b"),
    ]
    assert collect_sorted(
        build_dimension(source_df, replace(SAMPLE_DIMENSION, consolidated=True))
    ) == [(1, "k", "b")]
    assert collect_sorted(
        build_dimension(source_df, replace(SAMPLE_DIMENSION, nullable=["label"]))
    ) == [
        (1, "k", None),
        (2, "k", "a"),
        (3, "k", "b"),
    ]


def test_lookup_uses_max_numeric_id_and_preserves_all_rows(spark):
    stored_df = make_df(
        spark, STORED_SCHEMA, [(9, "k", "z"), (10, "k", "a"), (11, None, "n")]
    )
    source_df = make_df(
        spark, "id string, key string", [("own", "k"), ("own", "x"), ("own", None)]
    )
    joined_df = attach_foreign_key(source_df, stored_df, SAMPLE_DIMENSION)
    assert joined_df.columns == ["id", "key", "thing_id", "label"]
    assert collect_sorted(joined_df) == [
        ("own", None, None, None),
        ("own", "k", 10, "z"),
        ("own", "x", None, None),
    ]


def test_dimensions_with_same_key_apply_their_own_nullability(spark):
    nullable_dimension = replace(
        SAMPLE_DIMENSION,
        name="lenient",
        foreign_key="lenient_id",
        nullable=SAMPLE_DIMENSION.columns,
    )
    star = Star("facts", [SAMPLE_DIMENSION, nullable_dimension], measures=["label"])
    source_df = make_df(spark, SOURCE_SCHEMA, [(None, "a"), ("j", None), ("k", "b")])
    dimension_dfs = {
        dimension.name: build_dimension(source_df, dimension)
        for dimension in star.dimensions
    }
    fact_df = derive_fact(source_df, star, dimension_dfs)
    assert collect_sorted(fact_df) == [(None, 1, "a"), (None, 2, None), (1, 3, "b")]


def test_merge_reassigns_surrogate_keys_and_upsert_preserves_them(spark):
    stored_df = make_df(spark, STORED_SCHEMA, [(1, "b", "x"), (5, "c", "x")])
    source_df = make_df(spark, SOURCE_SCHEMA, [("a", "x"), ("b", "y"), ("c", "w")])
    consolidated = replace(SAMPLE_DIMENSION, consolidated=True)
    assert collect_sorted(merge_members(stored_df, source_df, consolidated)) == [
        (1, "a", "x", None),
        (2, "b", "y", 1),
        (3, "c", "x", 5),
    ]
    assert collect_sorted(
        upsert_members(stored_df, source_df, consolidated, next_id=6)
    ) == [
        (1, "b", "y", "updated"),
        (5, "c", "x", "unchanged"),
        (6, "a", "x", "inserted"),
    ]


VALUE_STRATEGY = st.sampled_from([None, "", "9", "10", "Á"])


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.tuples(VALUE_STRATEGY, VALUE_STRATEGY), max_size=8),
        min_size=2,
        max_size=3,
    )
)
def test_incremental_refresh_matches_full_load(spark, batches):
    store = Store(spark)
    for batch in [*batches, batches[0]]:
        refresh_dimension(store, SAMPLE_DIMENSION, make_df(spark, SOURCE_SCHEMA, batch))
    members = sorted({row for batch in batches for row in batch if None not in row})
    assert collect_sorted(store.read("things")) == [
        (i, *row) for i, row in enumerate(members, 1)
    ]


def test_refresh_supports_overwrite_and_is_atomic_on_failure(spark):
    store = Store(spark)
    refresh_dimension(
        store, SAMPLE_DIMENSION, make_df(spark, SOURCE_SCHEMA, [("a", "x")])
    )
    refresh_dimension(
        store,
        SAMPLE_DIMENSION,
        make_df(spark, SOURCE_SCHEMA, [("b", "y")]),
        overwrite=True,
    )
    failing_df = spark.range(1).select(
        F.lit("c").alias("key"),
        F.raise_error("source lost").cast("string").alias("label"),
    )
    with pytest.raises(Exception, match="source lost"):
        refresh_dimension(store, SAMPLE_DIMENSION, failing_df)
    assert collect_sorted(store.read("things")) == [(1, "b", "y")]


def test_merge_into_star_matches_full_rebuild(spark):
    star = Star(
        "sales",
        [SAMPLE_DIMENSION, Dimension("days", ["day"], "day_id")],
        measures=["amount"],
    )
    schema = f"{SOURCE_SCHEMA}, day int, amount int"
    old_df = make_df(
        spark, schema, [("b", "x", 2, 10), ("b", "x", 2, 10), (None, "x", 2, 20)]
    )
    new_df = make_df(spark, schema, [("a", "x", 1, 30), ("b", "y", 1, 40)])
    store = Store(spark)
    store_star(store, star, old_df)

    merged = merge_into_star(store, star, new_df)
    rebuilt_tables = read_star(
        store_star(Store(spark), star, old_df.union(new_df)), star
    )
    for name, expected_df in rebuilt_tables.items():
        assert collect_sorted(merged.read(name)) == collect_sorted(expected_df)
    assert collect_sorted(merged.read(KEY_CHANGES_TABLE).dropna()) == [
        ("days", 2, 1),
        ("things", 2, 1),
    ]
    assert KEY_CHANGES_TABLE not in store_star(store, star, old_df)


def test_merge_resolves_late_arriving_members_and_is_idempotent(spark):
    star = Star("sales", [SAMPLE_DIMENSION], measures=["day"])
    schema = f"{SOURCE_SCHEMA}, day int"
    old_df = make_df(spark, schema, [("a", None, 1), ("b", "x", 1)])
    new_df = make_df(spark, schema, [("a", "x", 2), ("c", None, 2)])
    store = Store(spark)
    assert collect_sorted(store_star(store, star, old_df).read("sales")) == [
        (None, 1),
        (1, 1),
    ]
    for _ in range(2):
        merged = merge_into_star(store, star, new_df, replacing=F.col("day") == 2)
        assert collect_sorted(merged.read("things")) == [(1, "a", "x"), (2, "b", "x")]
        assert collect_sorted(merged.read("sales")) == [
            (None, 2),
            (1, 1),
            (1, 2),
            (2, 1),
        ]
        assert collect_sorted(merged.read(KEY_CHANGES_TABLE)) == [
            ("things", 1, None),
            ("things", 2, 1),
        ]


def test_column_names_are_case_insensitive_and_ids_can_be_strings(spark):
    stored_df = make_df(
        spark,
        "ID string, KEY string, LABEL string",
        [("9", "k", "z"), ("10", "k", "a")],
    )
    source_df = make_df(spark, "Key string, label string", [("k", "a"), ("j", "b")])
    assert collect_sorted(assign_surrogate_keys(stored_df, SAMPLE_DIMENSION)) == [
        (1, "k", "a"),
        (2, "k", "z"),
    ]
    assert collect_sorted(build_key_lookup(stored_df, SAMPLE_DIMENSION)) == [
        (10, "k", "z")
    ]
    assert collect_sorted(
        attach_foreign_key(source_df, stored_df, SAMPLE_DIMENSION)
    ) == [("j", "b", None), ("k", "a", 10)]
    assert collect_sorted(merge_members(stored_df, source_df, SAMPLE_DIMENSION)) == [
        (1, "j", "b", None),
        (2, "k", "a", 10),
        (3, "k", "z", 9),
    ]
    assert join_on(source_df, stored_df, ["key"]).columns == ["Key", "label", "ID"]
    assert join_on(source_df, stored_df, ["key"], prefer="right").columns == [
        "Key",
        "ID",
        "LABEL",
    ]
    counts_df = make_df(spark, "UF string, QTDE_VOTOS bigint", [("SP", 1), ("SP", 2)])
    assert collect_sorted(sum_by_other_columns(counts_df, "qtde_votos")) == [("SP", 3)]


def test_non_numeric_id_raises(spark):
    stored_df = make_df(spark, f"id string, {SOURCE_SCHEMA}", [("x7", "k", "z")])
    with pytest.raises(Exception, match="not a whole number: x7"):
        build_key_lookup(stored_df, SAMPLE_DIMENSION).collect()


@pytest.mark.parametrize(
    ("ids", "findings"),
    [
        ([1, 2, 3], (True, 3, 1, 1, 0)),
        ([1, 3], (False, 2, 1, 1, 2)),
        ([1, 1, 3], (False, 3, 1, 1, 2)),
    ],
)
def test_audit_detects_id_gaps_duplicates_and_orphaned_keys(spark, ids, findings):
    with Store(spark).commit() as transaction:
        transaction.replace(
            "things", make_df(spark, STORED_SCHEMA, [(n, "k", "x") for n in ids])
        )
        transaction.replace(
            "facts", make_df(spark, "thing_id bigint", [(1,), (2,), (2,), (None,)])
        )
    assert collect_sorted(
        audit_star(transaction, Star("facts", [SAMPLE_DIMENSION]))
    ) == [("things", *findings)]
