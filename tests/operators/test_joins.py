from stagewright.operators.joins import (
    RoutedRows,
    enrich,
    lookup_first_match,
    flag_bridge_membership,
    lookup_overwrite,
    flag_in_values,
    matched_value,
    reconcile_snapshots,
)
from tests.support import assert_rows


def test_enrich_fans_out_and_never_matches_null_keys(frame):
    dimension_df = frame("key INT, label STRING", (1, "a"), (1, "b"), (None, "c"))
    enriched_df = enrich(frame("key INT", (1,), (2,), (None,)), dimension_df, ["key"])
    assert_rows(enriched_df, (1, "a"), (1, "b"), (2, None), (None, None))


def test_routing_splits_input_into_new_and_existing_rows(frame):
    incoming_df = frame("key INT", (1,), (2,), (2,), (None,))
    routed = RoutedRows(incoming_df, frame("key INT", (1,), (1,), (None,)), ["key"])
    assert_rows(routed.new(), (2,), (2,), (None,))
    assert_rows(routed.existing(), (1,))


def test_flag_in_values_supports_self_join(frame):
    df = frame("id INT, parent INT", (1, None), (2, 1), (3, 1), (None, 3))
    flagged_df = flag_in_values(df, "id", df.select("parent"), "is_parent").drop(
        "parent"
    )
    assert_rows(flagged_df, (1, True), (2, False), (3, True), (None, False))


def test_bridge_membership_is_true_if_any_bridge_row_matches(frame):
    bridge_df = frame(
        "id INT, code STRING",
        (1, "x"),
        (1, "y"),
        (1, "x"),
        (2, "y"),
        (3, None),
        (None, "x"),
    )
    members_df = frame("code STRING", ("x",), ("x",), (None,))
    ids_df = frame("id INT", (1,), (2,), (3,), (4,), (None,))
    flagged_df = flag_bridge_membership(
        ids_df, bridge_df, members_df, "id", "code", "member"
    )
    assert_rows(
        flagged_df, (1, True), (2, False), (3, False), (4, False), (None, False)
    )


def test_lookup_first_match_does_not_fan_out(frame):
    lookup_df = frame("key INT, at INT", (1, None), (1, 5), (1, 3))
    result_df = lookup_first_match(
        frame("key INT", (1,), (2,)), lookup_df, ["key"], ["at"]
    )
    assert_rows(result_df.select("key", matched_value("at")), (1, 3), (2, None))


def test_lookup_overwrites_only_on_unambiguous_match(frame):
    df = frame("key INT, label STRING", *[(key, "old") for key in (1, 2, 3, 4, None)])
    lookup_df = frame(
        "key INT, label STRING",
        (1, "new"),
        (1, "new"),
        (2, None),
        (3, "a"),
        (3, None),
        (None, "b"),
    )
    assert_rows(
        lookup_overwrite(df, lookup_df, ["key"], ["label"], "outcome"),
        (1, "new", "hit"),
        (2, None, "hit"),
        (3, "old", "ambiguous"),
        (4, "old", "miss"),
        (None, "old", "miss"),
    )


def test_reconcile_snapshots_prefers_current_values_and_keeps_unmatched_rows(frame):
    current_df = frame(
        "id INT, kind STRING", (1, None), (1, "t"), (2, "new"), (None, "x")
    )
    previous_df = frame(
        "id INT, kind STRING, role STRING",
        (1, "p", "R"),
        (3, "gone", "S"),
        (None, "y", "T"),
    )
    assert_rows(
        reconcile_snapshots(
            current_df, previous_df, ["id"], ["kind"], {"role": "previous_role"}
        ),
        (1, "p", "R"),
        (1, "t", "R"),
        (2, "new", None),
        (3, "gone", "S"),
        (None, "x", None),
        (None, "y", "T"),
    )
