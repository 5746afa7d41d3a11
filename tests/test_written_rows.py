from presswork.schemas import WAREHOUSE
from presswork.sources.warehouse import Warehouse


def test_written_rows_leave_the_seed_out_after_an_exchange(spark, tmp_path):
    def sections(*ids):
        return spark.createDataFrame([(i, f"Section {i}", None, None) for i in ids],
                                     "section_id int, section_name string, subsection_name string, news_desk string")

    def ids(df):
        return sorted(r.section_id for r in df.collect())

    Warehouse(spark, str(tmp_path / "first")).append("section", sections(1, 2))
    stored = Warehouse(spark, str(tmp_path / "first")).table("section")
    assert stored.schema == WAREHOUSE["section"]
    stored.write.parquet(str(tmp_path / "seed" / "wh_section.parquet"))
    wh = Warehouse(spark, str(tmp_path / "second"), seed=str(tmp_path / "seed"))
    wh.append("section", sections(3, 4))
    wh.replace_rows({"section": (sections(4).select("section_id"), sections(5))})
    assert ids(wh.written("section")) == [3, 5]
    assert ids(wh.table("section")) == [1, 2, 3, 5]
