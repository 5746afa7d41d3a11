"""Folders with damaged responses. All responses are made up."""

import json

from presswork.plans.response_files import load_responses, response_files
from presswork.session import scratch_path
from presswork.sources.warehouse import Warehouse


def response(*ids):
    return json.dumps({"response": {"docs": [{"_id": i, "headline": {"main": f"About {i}"}} for i in ids]}}, indent=1)


def test_damaged_responses_are_named_and_load_once_they_are_whole(spark, tmp_path):
    folder = tmp_path / "saved responses"
    (folder / "monthly").mkdir(parents=True)
    files = {"monthly/a.json": response("x", "y"), "monthly/b.json": response("y", "z")[:60],
             "c.json": '{"fault": {"faultstring": "Too many requests"}}', "d.json": "", "e.json": response()}
    for name, text in files.items():
        (folder / name).write_text(text)
    root = scratch_path(spark, "warehouse")
    wh = Warehouse(spark, root)

    def run():
        got = {r.response: (r.outcome, r.documents, r.new_articles) for r in load_responses(wh, str(folder)).collect()}
        assert got == {k: v for k, v in got.items() if k in files}
        return got

    assert run() == {"monthly/a.json": ("ok", 2, 2), "monthly/b.json": ("truncated", 0, 0), "c.json": ("failed", 0, 0),
                     "d.json": ("truncated", 0, 0), "e.json": ("ok", 0, 0)}
    assert "Too many requests" in response_files(wh).where("response = 'c.json'").first().detail
    (folder / "monthly" / "b.json").write_text(files["monthly/b.json"] + "!")
    (folder / "c.json").write_text(response("z", "x"))
    assert run() == {"monthly/b.json": ("truncated", 0, 0), "c.json": ("ok", 2, 1), "d.json": ("truncated", 0, 0)}
    (folder / "monthly" / "b.json").write_text(response("y", "w"))
    (folder / "d.json").unlink()
    assert run() == {"monthly/b.json": ("ok", 2, 1)}
    assert run() == {}
    wh = Warehouse(spark, root)
    assert sorted(r._id for r in wh.table("article").collect()) == ["w", "x", "y", "z"]
    assert response_files(wh).where("outcome <> 'ok'").count() == 1
