"""Property-based tests for scoring, cleaning and upserts."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import at, make_df, make_shop, collect_sorted_rows
from tillwatch.operators.versions import keep_latest_version, select_upserts
from tillwatch.risk.cleaning import clean_orders
from tillwatch.risk.scoring import score
from tillwatch.rules import REASON_CODES, MAX_SCORE, SIGNALS, RuleSet

spark_hypothesis_settings = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)

signal_strength_vectors = st.lists(
    st.floats(-1, 2), min_size=len(SIGNALS), max_size=len(SIGNALS)
)
weights = st.fixed_dictionaries(
    {code: st.integers(0, MAX_SCORE) for code in REASON_CODES}
)
order_versions = st.lists(
    st.fixed_dictionaries(
        {
            "order_id": st.integers(1, 4),
            "ingested_at": st.builds(at, hours=st.integers(0, 9)),
            "order_ts": st.none() | st.builds(at, days=st.integers(0, 2)),
            "coupon_id": st.none() | st.text(max_size=4),
            "gross_amount": st.none() | st.integers(-5, 5),
        }
    ),
    min_size=6,
    unique_by=lambda row: (row["order_id"], row["ingested_at"]),
)


@spark_hypothesis_settings
@given(
    weights,
    st.lists(
        st.tuples(signal_strength_vectors, signal_strength_vectors),
        min_size=5,
        max_size=10,
    ),
)
def test_score_is_monotonic_in_signal_strength(spark, weights, pairs):
    rows = [
        (
            pair_id,
            raised,
            *(map(max, base_values, other_values) if raised else base_values),
        )
        for pair_id, (base_values, other_values) in enumerate(pairs)
        for raised in (False, True)
    ]
    schema = "pair int, raised boolean, " + ", ".join(
        f"{signal.column} double" for signal in SIGNALS
    )
    scored = score(make_df(spark, schema, rows), RuleSet(weights))
    scores = [
        risk_score
        for *_, risk_score in collect_sorted_rows(
            scored.select("pair", "raised", "risk_score")
        )
    ]
    assert all(
        0 <= low <= high <= MAX_SCORE for low, high in zip(scores[::2], scores[1::2])
    )


@spark_hypothesis_settings
@given(order_versions)
def test_cleaning_ignores_row_order_and_duplicates_and_is_idempotent(spark, rows):
    cleaned = clean_orders(make_shop(spark, shop_orders=rows).orders)
    expected = collect_sorted_rows(cleaned)
    assert [order_id for order_id, *_ in expected] == sorted(
        {row["order_id"] for row in rows}
    )
    assert (
        collect_sorted_rows(
            clean_orders(make_shop(spark, shop_orders=rows[::-1] + rows[:3]).orders)
        )
        == expected
    )
    assert collect_sorted_rows(clean_orders(cleaned)) == expected


@spark_hypothesis_settings
@given(order_versions, st.integers(0, 6))
def test_upsert_matches_deduplicating_combined_batches(spark, rows, split_index):
    existing, incoming, combined = (
        keep_latest_version(
            make_shop(spark, shop_orders=batch).orders, "order_id", "order_ts"
        )
        for batch in (rows[:split_index], rows[split_index:], rows)
    )
    upserts = select_upserts(incoming, existing, "order_id", "order_ts")
    merged = {
        row[0]: row
        for row in collect_sorted_rows(existing) + collect_sorted_rows(upserts)
    }
    assert sorted(merged.values()) == collect_sorted_rows(combined)
