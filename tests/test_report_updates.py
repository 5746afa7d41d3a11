"""Reports after an update against a full rebuild of all nine."""

from pyspark.sql import functions as F

from presswork import jobs
from presswork.plans.refresh import REPORT_TABLES, refresh_reports
from presswork.plans.report_updates import start_reports, update_reports
from presswork.session import scratch_path
from presswork.sources.warehouse import Warehouse
from tests.builders import doc, docs_frame, keyword, person
from tests.compare import normalized


def assert_rebuilt(spark, root, seed, min_row=500):
    """Every report in the warehouse equals one built from its tables now."""
    kept = {t: normalized(Warehouse(spark, root, seed=seed).table(t).collect()) for t in REPORT_TABLES}
    store = Warehouse(spark, root, seed=seed)
    refresh_reports(store, min_row)
    for t in REPORT_TABLES:
        assert kept[t] == normalized(store.table(t).collect()), t
    assert all(kept[t] for t in REPORT_TABLES if t != "classification_input")


def test_update_after_a_load_equals_a_rebuild(spark, odd):
    root = scratch_path(spark, "warehouse")
    rows = jobs.update_reports_after_load(spark, odd, root).collect()
    assert {r.report for r in rows} == {"articles_by_month", "articles_by_type", "articles_by_section", "section_keywords",
                                        "region_mentions"}
    assert any(r.value_before != r.value_after for r in rows) and all(r.value_before <= r.value_after for r in rows)
    again = jobs.update_reports_after_load(spark, odd, root).collect()
    assert {(r.report, r.group_name, r.value_after) for r in rows} == {(r.report, r.group_name, r.value_before) for r in again}
    assert all(r.value_before == r.value_after for r in again)
    assert_rebuilt(spark, root, odd)


def test_rows_move_on_to_the_classifier_input(spark):
    """Each section keeps its first two rows back; made-up articles that sort earlier push others out."""
    from presswork.plans.load import load_everything
    root = scratch_path(spark, "warehouse")
    store = Warehouse(spark, root)

    def batch(ids, text):
        return docs_frame(spark, [doc(f"{text}{i}", section=f"S{i % 2}", abstract=None if i == 9 else f"{text} {i} America",
                                      people=[person("Ada", "Vale")], keywords=[keyword(f"K{i}")]) for i in ids])

    load_everything(batch(range(7), "m"), store)
    start_reports(store, min_row=3)
    for ids, text in ((range(3), "z"), (range(10), "a")):
        before = {t: store.table(t) for t in jobs.WAREHOUSE}
        update_reports(store, before, load_everything(batch(ids, text), store), min_row=3)
    assert store.table("classification_input").where(F.col("abstract").startswith("m")).count() == 7
    assert_rebuilt(spark, root, None, min_row=3)
