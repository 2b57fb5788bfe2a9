"""The audit trail holds every stage, whole and countable, and ends in the plan's own dates."""

import datetime as dt

from compare import bag_diff
from promiseflow.plans import jobs

DAY = dt.date(2026, 10, 1)


def test_stages_follow_a_run(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    for bom in (True, False):
        stages = {r.stage: r for r in jobs.stage_audit_exports(spark, folder, DAY, f"file://{tmp_path}/{bom}", bom).collect()}
        tables = {name: spark.read.parquet(r.path) for name, r in stages.items()}
        assert {name: df.count() for name, df in tables.items()} == {name: r.rows for name, r in stages.items()}
        enriched = ["line_item_types", "line_plants", "line_routes", "line_resources", "line_touch_times"]
        assert [name for name in stages if name in enriched] == enriched
        # Lines whose order has no route are still in the stages before they are dropped.
        lost = tables["line_plants"].join(tables["line_routes"], "order_id", "left_anti").select("order_id").distinct()
        undated = jobs.undated_lines(spark, folder).select("order_id").where("order_id is not null").distinct()
        assert lost.where("order_id is not null").count() == undated.count() > 0
        plain = jobs.due_dates_bom if bom else jobs.due_dates_direct
        assert bag_diff(tables["due_dates"].collect(), plain(spark, folder, DAY).collect()) is None
