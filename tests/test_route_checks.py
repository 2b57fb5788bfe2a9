"""Lookups and route checks on the worked example, computed by hand.

Orders O1 and O3 run over CUT and WELD, O2 over CUT and PAINT; O4 has no known
route. O1 and O2 need the component S, which runs on CUT and WELD.
"""

from promiseflow.operators import routes
from promiseflow.operators.load import item_ccr_touch_times, order_load_bom
from test_worked_example import example


def test_touch_times_of_every_item_and_resource(spark):
    maps = [dict(item_type_id=10, ccr_id=1, touch_time_in_mins=0.5), dict(item_type_id=10, ccr_id=1, touch_time_in_mins=0.75),
            dict(item_type_id=20, ccr_id=3, touch_time_in_mins=None), dict(item_type_id=20, ccr_id=99, touch_time_in_mins=1.0)]
    t = example(spark, ccr_item_type_map=maps,
                item_master=[dict(item_code=" A", item_type_id=10), dict(item_code="B", item_type_id=20), dict(item_code="C")])
    found = item_ccr_touch_times(t["item_master"], t["ccr_item_type_map"], t["ccr_master"])
    # A repeated pair gives two rows, an unknown resource and an item without type none.
    assert sorted((r.item_code, r.ccr_code, r.touch_time_in_mins, r.residual_buffer) for r in found.collect()) == [
        ("A", "CUT", 0.5, 0.25), ("A", "CUT", 0.75, 0.25), ("B", "PAINT", None, 0.75)]


def test_sets_of_resources_and_containment(spark):
    t = example(spark)
    parents = routes.parent_ccr_sets(order_load_bom(t))
    assert {(r.order_id, r.item_code): r.parent_ccrs for r in parents.collect()} == {
        ("O1", "A"): ["CUT", "WELD"], ("O2", "B"): ["CUT", "PAINT"], ("O3", "A"): ["CUT", "WELD"]}
    components = routes.component_ccr_sets(t)
    assert {r.order_id: r.sfg_ccrs for r in components.collect()} == {"O1": ["CUT", "WELD"], "O2": ["CUT", "WELD"]}
    checked = routes.route_containment(parents, components)
    assert {r.order_id: (r.sfg_ccrs, r.is_valid) for r in checked.collect()} == {
        "O1": (["CUT", "WELD"], True), "O2": (["CUT", "WELD"], False), "O3": (None, False)}


def test_an_order_can_be_both_valid_and_mismatched(spark):
    t = example(spark)
    load = order_load_bom(t)
    checked = routes.route_containment(routes.parent_ccr_sets(load), routes.component_ccr_sets(t))
    valid, mismatched = routes.route_valid_orders(load, checked), routes.route_mismatches(load, checked)
    assert sorted((r.order_id, r.ccr_code) for r in valid.collect()) == [("O1", "CUT"), ("O1", "WELD")]
    assert sorted((r.order_id, r.ccr_code, r.remarks) for r in mismatched.collect()) == [
        (order, ccr, "Parent Child route mismatch") for order, ccr in
        [("O2", "CUT"), ("O2", "PAINT"), ("O3", "CUT"), ("O3", "WELD")]]
    # With a second line that fits where the first doesn't, and the other way round, every order is both.
    both = checked.unionByName(checked.selectExpr("order_id", "'B' AS item_code", "parent_ccrs", "sfg_ccrs", "NOT is_valid AS is_valid"))
    assert routes.route_valid_orders(load, both).count() == routes.route_mismatches(load, both).count() == load.count() == 6


def test_lines_without_touch_times(spark):
    lines = [dict(order_id=o, item_id=i, cr_duedate="1-2-2026", seq=n, plant_id=1)
             for n, (o, i) in enumerate([("O1", "A"), ("O2", " B\t"), ("O3", "a"), ("O4", None), ("O5", "T"), ("O5", "T"), ("O6", "nan")])]
    t = example(spark, sequenced_orders=lines,
                item_master=[dict(item_code="A", item_type_id=10), dict(item_code="B", item_type_id=20), dict(item_code="T", item_type_id=77)])
    assert sorted(r.order_id for r in routes.unmapped_item_lines(t).collect()) == ["O3", "O4", "O5", "O5", "O6"]
