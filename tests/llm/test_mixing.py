"""Tests for token budget allocation against hand-computed values, and for document selection."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.compare import as_tuples, assert_rows_equal
from tests.llm.corpus import with_conflicting_columns
from tests.made_up import create_df
from tillwatch.llm import queries
from tillwatch.llm.mixing import Level, Mixture

SCHEMA = "doc_id bigint, domain string, lang string, source string, n_tokens bigint"
LEAF_GROUPS = [
    ("web", "en", "small", 50),
    ("web", "en", "large", 1000),
    ("web", "de", "only", 100),
    ("books", "en", "shelf", 2000),
    ("spam", "en", "bulk", 5000),
]
NESTED_MIXTURE = Mixture(
    (Level("domain", {"web": 3, "spam": 0}), Level("lang", {"en": 2}), Level("source"))
)


@pytest.mark.parametrize(
    ("total", "epochs", "budgets"),
    [
        (120, 1, [30, 30, 30, 30, 0]),
        (360, 1, [50, 130, 90, 90, 0]),
        (1200, 1, [50, 750, 100, 300, 0]),
        (2400, 1, [50, 1000, 100, 1250, 0]),
        (99_999, 1.5, [75, 1500, 150, 3000, 0]),
    ],
    ids=[
        "no shortage",
        "sibling source helps",
        "sibling language helps",
        "other domain helps",
        "all short",
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, total, epochs, budgets
):
    docs = create_df(
        spark, SCHEMA, [(doc_id, *leaf) for doc_id, leaf in enumerate(LEAF_GROUPS)]
    )
    actual_df = (
        replace(NESTED_MIXTURE, total_tokens=total, max_epochs=epochs)
        .budgets(docs)
        .select("source", "budget")
    )
    assert_rows_equal(
        actual_df, [(leaf[2], budget) for leaf, budget in zip(LEAF_GROUPS, budgets)]
    )


def test_each_leaf_fills_its_exact_budget_in_epoch_order(spark, strained):
    rng = random.Random(0)
    rows = [(doc_id, "web", "en", "hot", rng.randint(1, 90)) for doc_id in range(600)]
    rows += [
        (doc_id, rng.choice(["books", None]), rng.choice(["de", None]), None, 40)
        for doc_id in range(600, 700)
    ]
    rows += [(700, "web", "de", "copies", 10)] * 5 + [
        (None, "web", "de", "no id", 10**6)
    ]
    rows += [(701, "web", "en", "hot", 0), (702, "web", "en", "hot", None)]
    mixture = replace(NESTED_MIXTURE, total_tokens=30_001, max_epochs=3, seed=5)
    docs = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    leaf_stats = {leaf[:3]: leaf[3:] for leaf in as_tuples(mixture.budgets(docs))}
    assert sum(budget for *_, budget in leaf_stats.values()) == 30_001

    selected = mixture.select(docs).toArrow()
    rows_by_leaf = defaultdict(list)
    for row in selected.sort_by(
        [("epoch", "ascending"), ("epoch_order", "ascending")]
    ).to_pylist():
        rows_by_leaf[row["domain"], row["lang"], row["source"]].append(row)
        assert row["path"] == "mine"
    for leaf, (num_docs, num_tokens, budget) in leaf_stats.items():
        leaf_rows = rows_by_leaf[leaf]
        assert sum(row["tokens_taken"] for row in leaf_rows) == budget
        assert all(row["tokens_taken"] == row["n_tokens"] for row in leaf_rows[:-1])
        assert all(
            Counter(row["epoch"] for row in leaf_rows)[epoch] == num_docs
            for epoch in range(budget // num_tokens)
        )

    larger_df = replace(mixture, total_tokens=40_000).select(
        create_df(strained, SCHEMA, rows[::-1]).repartition(5)
    )
    extended_ids = [
        doc_id
        for _, doc_id in sorted(
            as_tuples(larger_df.where("source = 'hot'").select("epoch_order", "doc_id"))
        )
    ]
    original_ids = [row["doc_id"] for row in rows_by_leaf["web", "en", "hot"]]
    assert extended_ids[: len(original_ids)] == original_ids != sorted(original_ids)


def test_sample_mixture_matches_domain_weights(spark, sample_dir):
    mixed = queries.mix_sources(spark, sample_dir).toArrow().to_pandas()
    domain_fractions = (
        mixed.groupby("domain").tokens_taken.sum() / mixed.tokens_taken.sum()
    )
    assert domain_fractions.to_dict() == pytest.approx(
        queries.MIXTURE.levels[0].weights, abs=1e-5
    )
    assert (
        set(mixed.epoch) == {0, 1} and not mixed.duplicated(["doc_id", "epoch"]).any()
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights of lang"):
        Level("lang", {"en": -1})
